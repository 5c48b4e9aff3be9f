"""tillwise: retail customer analytics on Spark.

Raw marketplace extracts (customers, orders, items, payments, reviews,
products, sellers, map pings and a category lookup) are staged, joined and
rolled up into a customer dimension, RFM segments, churn-risk features and
lifetime-value estimates.  The package also keeps an incrementally merged
item fact, a type-2 history of customer locations and a suite of data checks.

Every capability is a plain function over DataFrames built from native Spark
expressions, so Catalyst sees one plan per output and can prune, push down
and pick join strategies on its own.

Sub-packages:

* ``sources``   -- declared schemas, file readers, table writers, bronze load
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- staging, joins, marts, scoring, history and checks
* ``plans``     -- whole jobs: the daily build, incremental and history runs
* ``streaming`` -- Structured Streaming versions of the item and review upserts
"""

__version__ = "0.1.0"
