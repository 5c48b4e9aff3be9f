"""Cleaning of a document corpus for training, from language check to batches.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``;
all but the last return the documents that stay, with the columns they came
with.  ``run`` applies them to the table ``documents`` of a corpus folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import exact_dedup, language_id, near_dedup, packing, personal_data
from tillwise.llm.tables import read_table, stored


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns and the whole row, so that no other column meets an operator's own."""
    return docs.select(*columns, F.struct("*").alias("row"))


def _rows(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The rows again, with some columns changed."""
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a known language; a missing language is filled in."""
    model = language_id.train_language_model(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(_with_row(docs, "text"), model).where("not rejected")
    return _rows(found, docs, lang=F.coalesce(F.col("row.lang"), F.nullif("lang_pred", F.lit(language_id.UNKNOWN))))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = personal_data.redact(personal_data.find_personal_data(_with_row(docs, "doc_id", "text")))
    return _rows(clean, docs, text=F.col("text"), n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bucket and batch of every document that is left."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
