"""Divergence of sources against a direct computation over all terms."""

import random
import re
from collections import Counter, defaultdict

from tillwise.llm.source_divergence import source_divergence


def expected_rows(rows, top_terms):
    count, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        count[lang, source] += found
        holders[lang].update(found.keys())
        groups.add((lang, source))
    result = []
    for lang, source in groups:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        whole = sum((c for (other, _), c in count.items() if other == lang), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        p, all_ = shares(count[lang, source]), shares(whole)
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode())
                 for l2, other in groups if l2 == lang and other != source for q in [shares(count[lang, other])]]
        terms = [(-((p[t] - all_[t]) ** 2 // all_[t]), t.encode()) for t in kept
                 if count[lang, source][t] and p[t] > all_[t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            result += [(lang, source, part, item.decode(), -value, k + 1)
                       for k, (value, item) in enumerate(sorted(found)[:limit])]
    return sorted(result)


def test_equals_direct_computation(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "GAMMA", "ÉTÉ", "été", "don't", "x9y", "\u0085", "naïve", "漢字", "ß", "zeta"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]),
             " ".join(rng.choices(words, range(1, 13), k=rng.randrange(30)))) for _ in range(80)]
    rows += [("en", "d", None), ("de", "a", "rare words"), ("de", "b", ""), ("en", "e", "long " * 40_000), rows[0], rows[0]]
    # Columns named like those used inside are ignored.
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n", "3 as p")
    found = sorted(map(tuple, source_divergence(docs, top_terms=5).collect()))
    assert found == expected_rows(rows, 5)
    assert source_divergence(docs.limit(0)).count() == 0
