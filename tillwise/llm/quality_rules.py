"""Document quality by learned decision lists.

Simple statistics of every text are compared with labelled documents.  Rules
that catch low-quality documents are learned by sequential covering: a rule
starts empty, takes on the threshold that best separates the two kinds until
it catches low quality only, is pruned on documents held back, and is kept if
it stays precise there; what it catches is set aside and the next rule is
grown.  The list is an ordinary Spark conditional expression that can be read.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import stored

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
PUNCTUATION = b"!?.,;:-_=/\\()[]{}\"'+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_capitals", "n_digits", "n_punctuation", "n_distinct_words"]
#: What the rules may test: each statistic as a share of words or characters.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one whole text; null is empty."""
    if not text:
        return (0,) * len(STATISTICS)
    data = text.encode()
    words = data.split()  # on space and the control characters 9 to 13 only
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), without(SYMBOLS.encode()),
            len(lines) - len(set(lines)), _repeated_words(words),
            without(CAPITALS), without(DIGITS), without(PUNCTUATION), len(set(words)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the text statistics of every document."""

    @F.pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(text) for text in texts], columns=STATISTICS, dtype="int64")

    return docs.select("doc_id", statistics("text").alias("s")).select("doc_id", "s.*")


def feature(name: str) -> Column:
    part, whole = FEATURES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Test:
    """One threshold of a rule."""

    feature: str
    above: bool
    limit: float

    def on(self, values: pd.DataFrame) -> np.ndarray:
        column = values[self.feature].to_numpy()
        return column > self.limit if self.above else column <= self.limit

    def column(self) -> Column:
        return feature(self.feature) > self.limit if self.above else feature(self.feature) <= self.limit


def _caught(rule: list[Test], values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), dtype=bool), *(test.on(values) for test in rule)])


def _best_test(values: pd.DataFrame, bad: np.ndarray) -> Test | None:
    """The threshold with the largest information gain for low quality."""
    before, best, found = np.log2(bad.mean()), 1e-9, None
    for name in FEATURES:
        column = values[name].to_numpy()
        order = np.argsort(column, kind="stable")
        ordered, hits = column[order], np.cumsum(bad[order])
        ends = np.flatnonzero(np.diff(ordered) > 0)
        for above in (False, True):
            bad_in = hits[-1] - hits[ends] if above else hits[ends]
            rows_in = len(bad) - ends - 1 if above else ends + 1
            gain = np.where(bad_in > 0, bad_in * (np.log2(np.maximum(bad_in, 1) / rows_in) - before), 0)
            if len(gain) and gain.max() > best:
                k = int(np.argmax(gain))
                best, found = gain[k], Test(name, above, float(ordered[ends[k]] + ordered[ends[k] + 1]) / 2)
    return found


def learn_rules(values: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.9,
                min_caught: int = 5, max_tests: int = 4) -> list[list[Test]]:
    """Sequential covering over labelled features; every third row is held back."""
    held, rules = np.arange(len(values)) % 3 == 0, []
    while bad[~held].any() and bad[held].any():
        rule, grow = [], ~held
        while len(rule) < max_tests and not bad[grow].all():
            test = _best_test(values[grow], bad[grow])
            if test is None:
                break
            rule.append(test)
            grow = ~held & _caught(rule, values)

        def worth(tests: list[Test]) -> float:
            caught = _caught(tests, values) & held
            return (2 * bad[caught].sum() - caught.sum()) / max(caught.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        caught = _caught(rule, values)
        good_enough = all(caught[part].any() and bad[caught & part].mean() >= min_precision for part in (held, ~held))
        if not rule or caught.sum() < min_caught or not good_enough:
            break
        rules.append(rule)
        values, bad, held = values[~caught], bad[~caught], held[~caught]
    return rules


def rule_column(rules: list[list[Test]]) -> Column:
    """The number of the first rule that catches a document, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        condition = F.lit(True)
        for test in rules[number - 1]:
            condition = condition & test.column()
        found = F.when(condition, F.lit(number)).otherwise(found)
    return found


def apply_quality_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = 50_000) -> DataFrame:
    """One row per document: doc_id, text statistics, base_failed, rule, kept.

    ``labels`` has doc_id and quality (1 good, 0 low); a doc_id labelled both
    ways, or null, teaches nothing.  About ``labelled_rows`` labelled documents
    are learned from, chosen by a hash of doc_id.  Texts under 50 words, or with
    more than half of their words in repeated windows, fail before the rules;
    so do null and empty texts.  Without labels nothing else is dropped.
    """
    measured = stored(with_statistics(docs))
    clear = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("doc_id is not null and quality = other"))
    share = min(1.0, labelled_rows / max(1, clear.count()))
    sample = (clear.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .join(measured, "doc_id").where("n_words >= 50")
              .select("doc_id", "quality", *(feature(name).alias(name) for name in FEATURES)).toPandas()
              .sort_values(["doc_id", *FEATURES], ignore_index=True))
    rules = learn_rules(sample, (sample["quality"] == 0).to_numpy()) if len(sample) else []
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", base_failed).withColumn("rule", rule_column(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
            .select("doc_id", *STATISTICS, "base_failed", "rule", "kept"))
