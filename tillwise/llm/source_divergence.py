"""How far the vocabulary of each source departs from that of its language.

One ``bytes.translate`` lowers A-Z and turns every ASCII byte that is no letter
into a space; what ``bytes.split`` then yields are the terms.  A ``Counter`` of
each document gives its term frequencies and adds one to the document count of
each of its terms.  Each task sums these up per language and source and hands
them over in parts of bounded size, which Spark adds up.

A language keeps the terms that enough of its documents hold.  Each source, and
the language as a whole, gives every kept term a share in billionths, with one
occurrence added so that no share is zero.  Two shares p and q differ by
(p - q)**2 / q.  All arithmetic is on whole numbers, rounded down.

Most terms are missing from most sources, and missing terms of a source share
one value.  So only occurring terms are joined; the others are counted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import stored

LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
TERMS_IN_TASK = 200_000
COUNTS = "lang string, source string, term string, n long, documents long"


def document_terms(text: bytes) -> Counter:
    """Frequency of each term of a UTF-8 text."""
    return Counter(text.translate(LETTERS).split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, holders = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        # A row without a term stands for the group itself.
        rows = [(*group, term, n, holders[group][term]) for group, terms in totals.items() for term, n in terms.items()]
        columns = zip(*rows, *((*group, None, 0, 0) for group in totals))
        text = [pa.array(next(columns), pa.binary()).cast(pa.string()) for _ in range(3)]
        return pa.RecordBatch.from_arrays([*text, *(pa.array(c, pa.int64()) for c in columns)],
                                          names=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(column.cast(pa.binary()).to_pylist() for column in batch.columns)):
            found = document_terms(text)
            totals[lang, source].update(found)
            holders[lang, source].update(found.keys())
            if sum(map(len, totals.values())) > TERMS_IN_TASK:
                yield counted()
                totals.clear(), holders.clear()
    if totals:
        yield counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each language and source, and how many
    documents hold it.  One row per group has no term."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (texts.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(count: str | Column, total: str, terms: str = "terms") -> Column:
    """Billionths of all occurrences, each term having one more; null without terms."""
    count = F.col(count) if isinstance(count, str) else count
    whole = F.nullif(F.col(total) + F.col(terms), F.lit(0))
    return F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * (count + 1), whole.cast("decimal(20,0)")) + 1


def _gap(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """For each language and source: every other source of the language by how
    far it departs from it (part ``pair``), and the terms that the source uses
    more than its language does (part ``term``, the first ``top_terms``).

    ``docs`` has lang, source and text; null counts as empty text, other columns
    are ignored and repeated rows count each time.  Returns lang, source, part,
    item, value and rank, from 1; ties go by item.  A language without kept terms
    has pairs of value 0.  An empty table gives no rows.
    """
    counts = stored(term_counts(docs))
    kept = (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).drop("documents"))
    known = stored(counts.drop("documents").join(kept, ["lang", "term"]))
    vocabulary = (known.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total")))
    held = known.groupBy("lang", "source").agg(F.count("*").alias("held"), F.sum("n").alias("total"))
    groups = (counts.where("term is null").select("lang", "source")
              .join(vocabulary, "lang", "left").join(held, ["lang", "source"], "left").na.fill(0)
              .withColumn("missing", _share(F.lit(0), "total")))
    shares = known.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))

    terms = (shares.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value")))

    other = lambda df: df.select("lang", *(F.col(c).alias(f"other_{c}") for c in df.columns if c not in ("lang", "term")),
                                 *(["term"] if "term" in df.columns else []))
    pair = ["lang", "source", F.col("other_source").alias("item")]
    # As if each source's terms were missing from the other source ...
    apart = groups.join(other(groups), "lang").where("source <> other_source").select(*pair, F.coalesce(
        (F.col("terms") - F.col("held") - F.col("other_held")) * _gap("missing", "other_missing"), F.lit(0)).alias("value"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = alike.join(other(groups), "lang").where("source <> other_source")
    forth = alone.select(*pair, (F.col("times") * _gap("p", "other_missing")).alias("value"))
    back = alone.select("lang", F.col("other_source").alias("source"), F.col("source").alias("item"),
                        (F.col("times") * _gap("other_missing", "p")).alias("value"))
    # ... and what changes for the terms that both have.
    held_shares = shares.select("lang", "term", "source", "p", "missing")
    both = (held_shares.join(other(held_shares), ["lang", "term"]).where("source <> other_source")
            .select(*pair, (_gap("p", "other_p") - _gap("p", "other_missing") - _gap("missing", "other_p")
                            + _gap("missing", "other_missing")).alias("value")))
    pairs = (apart.unionByName(forth).unionByName(back).unionByName(both).groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    first = lambda df: df.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return first(pairs).unionByName(first(terms).where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
