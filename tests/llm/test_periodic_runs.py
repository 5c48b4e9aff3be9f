"""Periodic runs against a brute-force search."""

import random
from hashlib import sha256

import pytest

from tests.llm.corpus import documents, odd_rows
from tillwise.llm.jobs import run_report
from tillwise.llm.periodic_runs import find_runs, word_runs


def every_run(words, min_length=6, exponent=4):
    """Tries all periods; a longer period within a run of a shorter one is none of its own."""
    runs = []
    for period in range(1, len(words) // exponent + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in runs)
                if length >= max(min_length, exponent * period) and not inside:
                    runs.append((start, length, period))
                start = None
    return sorted(runs)


@pytest.mark.parametrize("min_length, exponent", [(6, 4), (3, 2), (3, 8)])
def test_runs_equal_brute_force(min_length, exponent):
    rng = random.Random(exponent)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(40))]
        if words:
            at, period = rng.randrange(len(words)), rng.randrange(1, 7)
            for i in range(at + period, min(len(words), at + period * rng.randrange(2, 8))):
                words[i] = words[i - period]
        assert [tuple(r) for r in word_runs(words, min_length, exponent).tolist()] == every_run(words, min_length, exponent)


def test_long_periods_and_one_word():
    rng = random.Random(5)
    words = [b"w%d" % rng.randrange(900) for _ in range(3000)] * 6 + [b"x"] * 20_000
    assert word_runs(words).tolist() == [[0, 18_000, 3000], [18_000, 20_000, 1]]


def test_report_of_texts(spark):
    rng = random.Random(2)
    rows = [*odd_rows(), (20, "a b " * 4 + "c\x0bc\x0cc c c  c c c c c c end"), (21, "say it " * 3 + "say it again"), (22, "é ü " * 9)]
    rows += [(30 + k, " ".join(rng.choice("ab") for _ in range(60))) for k in range(20)]
    expected = []
    for doc_id, text in rows:
        words = [w for w in (text or "").encode().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")).split(b" ") if w]
        runs = every_run(words) if len(words) < 1000 else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        expected.append((doc_id, len(runs), start, length, period, length and 1000 * length // period,
                         sha256(lines.encode()).hexdigest(), sha256(kept).hexdigest()))
    found = run_report(documents(spark, rows)).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert find_runs(documents(spark, rows).limit(0)).count() == 0
