"""Language identification by nearest centroid.

A text is the vector of its hashed letter n-grams (one to three bytes long,
letters only), weighted by TF-IDF and scaled to length one.  Every language has
several centroids, found by clustering labelled texts, and a text takes the
language of the centroid with the largest cosine.  A text further from its
centroid than labelled texts ever are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import whole_text

DIMENSIONS = 4096
SLICE_BYTES = 2_000_000
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """The text lower-cased, with one space for all that is not a letter."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """Hashed n-gram counts, one row per text, whole texts of any length."""
    counts = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in enumerate(texts):
        for begin in range(0, len(text), SLICE_BYTES):
            codes = np.frombuffer(b" " + text if begin == 0 else text, dtype=np.uint8)[begin:begin + SLICE_BYTES + 2]
            codes = codes.astype(np.uint32)
            pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)
            triples = (pairs[:-1] ^ codes[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
            grams = np.concatenate([codes, (pairs * np.uint32(0x165667B1)) >> np.uint32(20), triples >> np.uint32(20)])
            counts[row] += np.bincount(grams, minlength=DIMENSIONS)[:DIMENSIONS]
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _slices(texts: Iterable[str | None], rows: int = 512) -> Iterator[list[bytes]]:
    batch: list[bytes] = []
    for text in texts:
        batch.append((text or "").encode())
        if len(batch) == rows:
            yield batch
            batch = []
    if batch:
        yield batch


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]      # of each centroid
    centroids: np.ndarray     # unit rows
    weights: np.ndarray       # inverse document frequencies
    least: np.ndarray         # smallest accepted cosine of each centroid

    def vectors(self, texts: list[bytes]) -> np.ndarray:
        return _unit(np.log1p(gram_counts(texts)) * self.weights)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid and its cosine, for each text."""
        cosines = self.vectors(texts) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        return nearest, cosines[np.arange(len(texts)), nearest].clip(0, 1)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the mean and the rows furthest from all starts."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                   for k in range(len(centres))]))
    return centres


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """In how many labelled texts each hashed n-gram occurs; and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in batches:
            for texts in _slices(batch.column("text").to_pylist()):
                found += (gram_counts(texts) > 0).sum(axis=0)
                rows += len(texts)
        yield pa.RecordBatch.from_pydict({"gram": np.arange(-1, DIMENSIONS), "n": np.concatenate([[rows], found])})

    sums = (labelled.select(letters(F.col("text")).alias("text")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toPandas().set_index("gram")["n"])
    return sums.reindex(range(DIMENSIONS), fill_value=0).to_numpy(), int(sums.get(-1, 0))


def train_language_model(labelled: DataFrame, texts_per_language: int = 1000, clusters: int = 4) -> LanguageModel:
    """Fit on (doc_id, text, lang).  N-gram weights come from all labelled texts;
    centroids from about ``texts_per_language`` texts of each language, chosen
    by a hash of doc_id.  Without any labelled text the model knows no language."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.empty((0, DIMENSIONS), np.float32), np.empty(0, np.float32), np.empty(0))
    frequencies, total = _document_frequencies(labelled)
    weights = np.log((1 + total) / (1 + frequencies)).astype(np.float32) + 0.05

    million = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        limit = -(-1_000_000 * texts_per_language // size)
        chosen = chosen | ((F.col("lang") == lang) & (million < limit))

    def vectorise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), 256):
                part = frame.iloc[begin:begin + 256]
                vectors = _unit(np.log1p(gram_counts([t.encode() for t in part["text"]])) * weights)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang": part["lang"],
                                    "vector": [v.astype(np.float16).tobytes() for v in vectors]})

    sample = (labelled.where(chosen).select("doc_id", "lang", letters(F.col("text")).alias("text"))
              .mapInPandas(vectorise, "doc_id long, lang string, vector binary").toPandas()
              .sort_values(["lang", "doc_id", "vector"]))
    languages, centroids, least = [], [], []
    for lang, rows in sample.groupby("lang"):
        vectors = np.vstack([np.frombuffer(v, dtype=np.float16) for v in rows["vector"]]).astype(np.float32)
        centres = cluster(vectors, clusters)
        # A third of the cosine that one text in a hundred stays below: far outside.
        floor = np.quantile((vectors @ centres.T).max(axis=1), 0.01) / 3
        languages += [lang] * len(centres)
        centroids.append(centres)
        least += [floor] * len(centres)
    return LanguageModel(languages, np.vstack(centroids), weights, np.array(least))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` plus lang_pred, score (cosine) and rejected.

    Texts that are null or have no letter get language ``und``, score 0 and are
    rejected; other texts always get the nearest language, and are rejected if
    they are far from all centroids.  A model that knows no language gives ``und``
    and score 0 to every text, and rejects only those without a letter.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
                                 "rejected": ~whole_text().rlike(r"\p{L}")})
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known, parts = LanguageModel(*shared.value), []
        for batch in _slices(texts):
            nearest, cosine = known.predict(batch)
            parts.append(pd.DataFrame({"lang_pred": np.array(known.languages, dtype=object)[nearest], "score": cosine,
                                       "rejected": cosine < known.least[nearest]}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})

    lettered = whole_text().rlike(r"\p{L}")
    found = docs.withColumn("_found", identify(letters(whole_text()))).withColumn("_lettered", lettered)
    return (found.withColumn("lang_pred", F.when(F.col("_lettered"), F.col("_found.lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(F.col("_lettered"), F.col("_found.score").cast("double")).otherwise(0.0))
            .withColumn("rejected", ~F.col("_lettered") | F.col("_found.rejected"))
            .drop("_found", "_lettered"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
