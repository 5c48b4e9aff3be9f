"""A small corpus made up for the tests, with odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """``rows`` are (doc_id, text); extra columns have names that operators use inside."""
    full = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).selectExpr("*", "1 as name", "2 as bucket", "3 as node", "4 as copies")


def prose(seed, words=120, vocabulary=500):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_rows():
    """Nulls, empty texts, repeats, repeated ids, copies and near copies."""
    base = prose(1, 400)
    near = base.replace(base.split()[200], "changed", 1)
    return [(1, None), (2, ""), (3, " \n\t"), (4, base), (5, base.upper()), (6, near), (7, prose(2)), (7, prose(3)),
            (8, prose(4)), (8, prose(4)), (None, prose(5)), (None, None), (9, "é" * 3000), (10, "x"), (11, prose(6, 20_000)),
            (12, prose(7, 90) + " " + base[300:1400]), (13, "one two three"), (14, "one two three")]
