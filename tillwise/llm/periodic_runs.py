"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, words q apart being equal,
that no neighbouring word extends.  Every run holds a Lyndon root: for one of the
two alphabetical orders, the longest Lyndon word at some position has length q.
So each position gives one candidate per order, which is then extended in both
directions as far as its period holds.

How far two positions agree is read from suffix trees of the words and of their
reversal, built by Ukkonen's algorithm.  It is the depth of the lowest common
ancestor of two leaves: the least depth on the Euler tour between them, found in
constant time in a table of minima over spans of doubling length.

A run that repeats its period often enough repeats each of its word triples, so
words outside such triples only separate the stretches that the trees hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start: long, length: long, period: long>"


def suffix_tree(symbols: list[int]) -> tuple[dict[int, dict[int, int]], list[int], list[int]]:
    """Ukkonen's tree of ``symbols``, whose last one must occur once.

    Returns the children of each inner node by first symbol, and where the label
    of the edge into each node starts and ends.  Node 0 is the root.
    """
    size = len(symbols)
    children, start, end, link = {0: {}}, [0], [0], [0]
    node, edge, length, pending = 0, 0, 0, 0  # the active point and the suffixes still to add
    for at, symbol in enumerate(symbols):
        pending += 1
        last = 0
        while pending:
            if not length:
                edge = at
            below = children[node]
            child = below.get(symbols[edge])
            if child is None:
                below[symbols[edge]] = len(start)
                start.append(at), end.append(size), link.append(0)
                if last:
                    link[last] = node
                last = 0
            else:
                span = min(end[child], at + 1) - start[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if symbols[start[child] + length] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                # Split the edge: an inner node above the child, with a new leaf.
                middle = len(start)
                start.append(start[child]), end.append(start[child] + length), link.append(0)
                below[symbols[edge]] = middle
                start[child] += length
                children[middle] = {symbols[start[child]]: child, symbol: middle + 1}
                start.append(at), end.append(size), link.append(0)
                if last:
                    link[last] = middle
                last = middle
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - pending + 1
    return children, start, end


def euler_tour(tree: tuple, size: int, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in alphabetical order, and the least depth on the tour from each
    of their leaves to the next one.  The smallest symbol, which ends the text,
    comes first in either order."""
    children, start, end = tree
    suffixes, least = [], []
    low, stack = 0, [(0, 0)]
    while stack:
        node, depth = stack.pop()
        if node < 0:  # back at an inner node
            low = min(low, depth)
        elif (below := children.get(node)) is None:
            if suffixes:
                least.append(low)
            suffixes.append(size - depth - end[node] + start[node])
            low = size
        else:
            depth += end[node] - start[node]
            order = sorted(below)
            if descending:
                order[1 if order[0] < 0 else 0:] = order[:0 if order[0] < 0 else None:-1]
            for symbol in reversed(order):
                stack += (below[symbol], depth), (-1, depth)
    return np.array(suffixes), np.array(least + [0])


class Agreement:
    """How many symbols agree from two positions on."""

    def __init__(self, symbols: list[int]):
        self.tree, self.size = suffix_tree([*symbols, -1]), len(symbols) + 1
        self.suffixes, least = euler_tour(self.tree, self.size)
        self.rank = np.empty(self.size, np.int64)
        self.rank[self.suffixes] = np.arange(self.size)
        self.minima = [least.astype(np.int32)]
        while (span := 1 << len(self.minima) - 1) * 2 <= self.size:
            self.minima.append(np.minimum(self.minima[-1][:-span], self.minima[-1][span:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For positions that differ; the end of the text agrees with none."""
        one, other = self.rank[one], self.rank[other]
        first, last = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            chosen = level == k
            row = self.minima[k]
            found[chosen] = np.minimum(row[first[chosen]], row[last[chosen] - (1 << int(k))])
        return found


def lyndon_lengths(suffixes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: the distance to the
    next suffix that is smaller."""
    rank = np.empty(len(suffixes), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    rank, smaller = rank.tolist(), [0] * len(suffixes)
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = smaller[j]
        smaller[i] = j
    return np.array(smaller[:-1], np.int64) - np.arange(len(rank) - 1)


def symbol_runs(symbols: list[int], min_length: int, exponent: int) -> np.ndarray:
    """All runs of symbols from 0 up, as ordered rows of start, length, period."""
    ahead, back = Agreement(symbols), Agreement(symbols[::-1])
    size, found = len(symbols), []
    for suffixes in (ahead.suffixes, euler_tour(ahead.tree, ahead.size, descending=True)[0]):
        period = lyndon_lengths(suffixes)
        at = np.arange(size)
        right = ahead(at, at + period)
        # In the reversal, the symbol before position i stands at size - i.
        left = back(size - at, size - at - period)
        length = left + period + right
        long_enough = length >= np.maximum(min_length, exponent * period)
        found.append(np.stack([at - left, length, period], 1)[long_enough])
    return np.unique(np.concatenate(found), axis=0)


def word_runs(words: list[bytes], min_length: int = 6, exponent: int = 4) -> np.ndarray:
    """Runs of at least ``min_length`` (3 or more) words and ``exponent`` (2 or more) periods, as rows
    of start, length and period, by start, then period."""
    none = np.empty((0, 3), np.int64)
    triples = Counter(zip(words, words[1:], words[2:]))
    # Of period 1, a run holds its triple length - 2 times; of a longer one, each exponent - 1 times.
    times = min(max(min_length, exponent) - 2, exponent - 1)
    if not triples or times > max(triples.values()):
        return none
    often = np.fromiter(map(triples.__getitem__, zip(words, words[1:], words[2:])), np.int64, len(words) - 2) >= times
    inside = np.zeros(len(words) + 1, bool)
    for k in range(3):
        inside[k:k + len(often)] |= often
    # One symbol for each word inside, and one of its own for each gap.
    places = np.flatnonzero(inside | np.append(False, inside[:-1]))
    number: dict[bytes, int] = {}
    symbols = [number.setdefault(words[i], len(number)) if inside[i] else None for i in places.tolist()]
    gaps = iter(range(len(number), len(number) + len(symbols)))
    symbols = [next(gaps) if s is None else s for s in symbols]
    runs = symbol_runs(symbols, min_length, exponent)
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find(min_length: int, exponent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, counts, collapsed = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = text.split()
                found = word_runs(words, min_length, exponent)
                if len(found):
                    start, length, period = found.T
                    edges = (np.bincount(start + period, minlength=len(words) + 1)
                             - np.bincount(start + length, minlength=len(words) + 1))
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                runs.append(found), counts.append(len(found)), collapsed.append(b" ".join(words))
            columns = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                              names=["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])
    return find


def find_runs(docs: DataFrame, min_length: int = 6, exponent: int = 4) -> DataFrame:
    """Runs of words of each text, and the text with each run cut to its first period.

    ``docs`` has doc_id and text; other columns are ignored.  Words are what ASCII
    white space separates, and are numbered from 0.  Returns doc_id, runs (start,
    length and period in words, by start, then period) and collapsed (the words
    that stay, joined by one space).  A null text has no words; repeated rows give
    one row each; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _find(min_length, exponent), f"doc_id {kind}, runs array<{RUN}>, collapsed string")
