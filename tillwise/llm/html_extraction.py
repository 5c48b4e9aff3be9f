"""Main text of web pages, found by a linear-chain conditional random field.

A page is read as the sequence of its text blocks.  Each block is described by
the tags, classes and ids of its ancestors and by simple facts about its text.
The field scores both labels (main text or not) of every block and the change
of label between neighbours; Viterbi decoding picks the best labelling of the
whole page.  Its weights are fitted to labelled pages by maximum likelihood.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags inside running text; all others end a block.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
#: Block tags without content of their own, or whose end tag is often left out.
NOT_ANCESTORS = set("br hr p li dt dd td th tr option input meta link base source".split())


def _ancestor(tag: str, attributes: str) -> tuple[str, ...]:
    """What one open tag says about the blocks below it."""
    if not attributes:
        return (f"<{tag}>",)
    words = {w for m in ATTRIBUTES.finditer(attributes) for w in re.findall("[a-z]+", "".join(filter(None, m.groups())).lower())}
    return (f"<{tag}>", *sorted(words))


def page_blocks(page: str) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Text and features of each block, in page order."""
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    own: tuple[str, ...] = ()  # attributes of a paragraph, list item or the like
    linked, in_link, at = 0, False, 0

    def block() -> tuple[str, tuple[str, ...]] | None:
        text = " ".join(html.unescape("".join(parts)).split())
        if not text:
            return None
        facts = ["bias", "long" if len(text) > 120 else "short" if len(text) < 25 else "medium"]
        if 2 * linked >= len(text):
            facts.append("links")
        if text[-1] in ".!?…\"”":
            facts.append("sentence")
        return text, tuple(x for _, above in open_tags for x in above) + own + tuple(facts)

    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            in_link = not found["end"] if tag == "a" else in_link
            continue
        if parts and (ready := block()):
            yield ready
        parts, linked, own = [], 0, ()
        if tag in NOT_ANCESTORS:
            # A mark of the block itself says more than one of what holds it.
            own = () if found["end"] else 3 * _ancestor(tag, found["attributes"])[1:]
            continue
        if not found["end"]:
            if not found["attributes"].endswith("/"):
                open_tags.append((tag, _ancestor(tag, found["attributes"])))
        elif any(tag == name for name, _ in open_tags):
            while open_tags.pop()[0] != tag:
                pass
    parts.append(page[at:])
    if ready := block():
        yield ready


@dataclass(frozen=True)
class BlockField:
    """Weights of the field; positive favours main text."""

    features: dict[str, float]
    change: tuple[tuple[float, float], tuple[float, float]]  # [label before][label]

    def main_text(self, page: str | None) -> str:
        """Viterbi decoding; the blocks labelled main text, joined by a space."""
        blocks = list(page_blocks(page or ""))
        other, main, came = 0.0, 0.0, []
        for k, (_, features) in enumerate(blocks):
            score = sum(self.features.get(x, 0.0) for x in features)
            if k:
                (oo, om), (mo, mm) = self.change
                came.append((main + mo > other + oo, main + mm >= other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += score
        label, kept = main > other, []
        for k in range(len(blocks) - 1, -1, -1):
            if label:
                kept.append(blocks[k][0])
            label = came[k - 1][label] if k else label
        return " ".join(reversed(kept))


def fit_field(pages: Iterable[list[tuple[tuple[str, ...], bool]]], rounds: int = 200, ridge: float = 0.0003) -> BlockField:
    """Maximise the penalised likelihood of labelled block sequences.

    Forward and backward sums run over all pages at once, block by block."""
    pages = [page for page in pages if page]
    names = {x: k for k, x in enumerate(sorted({x for page in pages for features, _ in page for x in features}))}
    count, longest = len(pages), max(map(len, pages))
    values = np.zeros((count, longest, len(names)))
    label, real = np.zeros((count, longest), dtype=int), np.zeros((count, longest), dtype=bool)
    for i, page in enumerate(pages):
        for t, (features, main) in enumerate(page):
            for x, n in Counter(features).items():
                values[i, t, names[x]] = n
            label[i, t], real[i, t] = main, True
    both = real[:, 1:, None, None]
    seen = np.zeros((count, longest - 1, 2, 2))
    np.put_along_axis(seen.reshape(count, longest - 1, 4), (2 * label[:, :-1] + label[:, 1:])[..., None], 1, axis=2)
    weights, change, pace = np.zeros(len(names)), np.zeros((2, 2)), [np.zeros(len(names)), np.zeros((2, 2))]
    for _ in range(rounds):
        score = np.stack([np.zeros((count, longest)), values @ weights], axis=2) * real[..., None]
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + change, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(change + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        single = np.exp(ahead + behind - total)[..., 1]
        pair = np.exp(ahead[:, :-1, :, None] + change + (score + behind)[:, 1:, None, :] - total[..., None])
        slopes = [np.einsum("it,itf->f", (label - single) * real, values) / count - ridge * weights,
                  ((seen - pair) * both).sum(axis=(0, 1)) / count - ridge * change]
        for k, slope in enumerate(slopes):  # steps shrink where slopes have been large
            pace[k] += slope ** 2
        weights = weights + 0.5 * slopes[0] / np.sqrt(pace[0] + 1e-9)
        change = change + 0.5 * slopes[1] / np.sqrt(pace[1] + 1e-9)
    return BlockField({x: float(weights[k]) for x, k in names.items()}, tuple(map(tuple, change.tolist())))


def extract_main_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Null and empty pages, and pages without main text, give empty text.
    Pages of any length are read whole.
    """
    shared = pages.sparkSession.sparkContext.broadcast(astuple(field))

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        known = BlockField(*shared.value)
        return sources.map(known.main_text)

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
