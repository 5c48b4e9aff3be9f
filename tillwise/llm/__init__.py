"""Preparation of text corpora for model training: cleaning, deduplication,
classification, tokenisation, packing and sharding of document tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
