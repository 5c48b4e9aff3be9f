"""Jobs over the tables of a corpus folder: ``(spark, source_dir) -> DataFrame``.

Each runs one operator of this package over a whole table with its production
parameters and states the result in plain columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (exact_dedup, html_extraction, language_id, near_dedup, packing, page_layouts, passage_dedup,
                          periodic_runs, personal_data, pieces, quality_rules, sharding, source_divergence, vector_dedup)
from tillwise.llm.tables import read_table


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.find_copies(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    field = html_extraction.fit_field(page_layouts.labelled_pages())
    return html_extraction.extract_main_text(read_table(spark, source_dir, "pages"), field)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the rules
    find, and all spans, as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)),
                        F.sha2(_listed(F.col("rule_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return passage_dedup.remove_passages(read_table(spark, source_dir, "documents")).drop("kept")


def length_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket and batch of every document, with the least padding."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def piece_tokens(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document.  The vocabulary is ``model_file``, or
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, source_dir, "documents"), pieces.load_pieces(model_file))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near duplicates of every document, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, source_dir, "documents")).drop("row")


def minimax_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of nearly equal bytes; equal texts stay together."""
    return (sharding.shard_documents(read_table(spark, source_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from all but a held-out quarter."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.held_out()
    model = language_id.train_language_model(docs.where(~held_out))
    return (language_id.identify_languages(docs.drop("lang"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = quality_rules.apply_quality_rules(read_table(spark, source_dir, "documents"),
                                              read_table(spark, source_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "rule", "kept")


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one (of equal
    ones the first, then that of the smallest period), and digests of all runs and
    of the text without the repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.withColumn("exponent_milli", F.expr("1000 * length div period"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the words of each source depart from those of the other sources
    and of its language."""
    return source_divergence.source_divergence(read_table(spark, source_dir, "documents"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate vectors: links of every vector, and which one of each component stays."""
    return vector_dedup.linked_vectors(read_table(spark, source_dir, "embeddings"))
