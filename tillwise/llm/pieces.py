"""SentencePiece encoding and decoding with a unigram Viterbi search.

The vocabulary's pieces are held in a double-array trie: the child of a node by
a byte is one addition and one comparison away.  For each word the search keeps
the best-scored segmentation up to every byte.  Characters that no piece covers
become byte pieces, so every text can be encoded and decoded without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space in pieces
#: A space belongs to the word behind it; line breaks and a literal mark stand alone.
UNITS = re.compile(rf" *[^ \n{MARK}]+|\n|{MARK}| +")
CUT = "\x1f"  # parts words of texts that do not contain it
CACHED_WORDS = 400_000
LONG_WORD = 96  # bytes; longer words are searched one by one


def build_trie(pieces: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """Double array over ``pieces``: base, check and piece id (or -1) of each node."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for piece, number in pieces.items():
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][byte]
        ids[node] = number
    size = 2 * len(children) + 512
    base, check, value, free_from = [0] * size, [-1] * size, [-1] * size, 257
    place, check[0], crowded_to = {0: 0}, 0, 1
    for node, below in enumerate(children):
        at = place.pop(node)
        value[at] = ids[node]
        if not below:
            continue
        while check[free_from] >= 0:
            free_from += 1
        # Nodes with several children skip the part where few gaps are left.
        first = start = max(1, free_from - min(below), crowded_to if len(below) > 1 else 1)
        while any(check[start + byte] >= 0 for byte in below):
            start += 1
            if start + 256 >= len(check):
                base, check, value = base + [0] * size, check + [-1] * size, value + [-1] * size
        crowded_to = start if start - first > 50 and len(below) > 1 else crowded_to
        base[at] = start
        for byte, child in below.items():
            check[start + byte] = at
            place[child] = start + byte
    return base, check, value


@dataclass
class PieceModel:
    """Vocabulary and search; ``cache`` remembers words within one task."""

    base: list[int]
    check: list[int]
    value: list[int]
    scores: list[float]       # of each piece id
    surface: list[bytes]      # what each piece id decodes to
    byte_ids: list[int]       # of the 256 byte pieces
    fallback: float           # score of a character that no piece covers
    cache: dict[str, list[int]] = field(default_factory=dict)

    def search(self, word: bytes) -> list[int]:
        """Ids of the best segmentation of one word."""
        base, check, value, scores = self.base, self.check, self.value, self.scores
        size = len(word)
        best, back = [float("-inf")] * (size + 1), [(0, -1)] * (size + 1)
        best[0] = 0.0
        for begin in range(size):
            so_far = best[begin]
            if so_far == float("-inf"):
                continue
            node = 0
            for end in range(begin, size):
                child = base[node] + word[end]
                if check[child] != node:
                    break
                node, number = child, value[child]
                if number >= 0 and so_far + scores[number] > best[end + 1]:
                    best[end + 1], back[end + 1] = so_far + scores[number], (begin, number)
            lead = word[begin]
            end = begin + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            if so_far + self.fallback > best[end]:
                best[end], back[end] = so_far + self.fallback, (begin, -1)
        ids, end = [], size
        while end:
            begin, number = back[end]
            ids += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(word[begin:end])]
            end = begin
        return ids[::-1]

    def search_many(self, words: list[bytes]) -> list[list[int]]:
        """``search`` for many words at once, one byte position after the other."""
        base, check, value, scores = (np.asarray(x) for x in (self.base, self.check, self.value, self.scores))
        lengths = np.array([len(word) for word in words])
        longest, count = int(lengths.max()), len(words)
        text = np.frombuffer(b"".join(word.ljust(longest, b"\0") for word in words), np.uint8)
        text = np.ascontiguousarray(text.reshape(count, longest).T)
        best = np.full((longest + 1, count), -np.inf)
        back, chosen = np.zeros((longest + 1, count), np.int32), np.full((longest + 1, count), -1)
        best[0] = 0
        for begin in range(longest):
            started = np.flatnonzero((lengths > begin) & (best[begin] > -np.inf))
            rows, node, so_far = started, np.zeros(len(started), np.int64), best[begin, started]
            for end in range(begin, longest):
                child = base[node] + text[end, rows]
                there = (check[child] == node) & (lengths[rows] > end)
                rows, node, so_far = rows[there], child[there], so_far[there]
                if not len(rows):
                    break
                number = value[node]
                total = np.where(number >= 0, so_far + scores[number], -np.inf)
                better = total > best[end + 1, rows]
                best[end + 1, rows[better]] = total[better]
                back[end + 1, rows[better]], chosen[end + 1, rows[better]] = begin, number[better]
            lead = text[begin, started]
            end = begin + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            better = best[begin, started] + self.fallback > best[end, started]
            end, started = end[better], started[better]
            best[end, started], back[end, started], chosen[end, started] = best[begin, started] + self.fallback, begin, -1
        result = []
        for word, came, numbers in zip(words, back.T.tolist(), chosen.T.tolist()):
            ids, end = [], len(word)
            while end:
                begin, number = came[end], numbers[end]
                ids += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(word[begin:end])]
                end = begin
            result.append(ids[::-1])
        return result

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [[] if not text else
                 f" {text}".replace(" ", f"{CUT} ").split(CUT)[1:]
                 if "  " not in text and MARK not in text and CUT not in text and text[0] != " " != text[-1]
                 else UNITS.findall(" " + text) for text in texts]
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = {word for words in split for word in words if word not in cache}
        if MARK in new:  # a mark in the text itself is not a space
            new.remove(MARK)
            cache[MARK] = [self.byte_ids[b] for b in MARK.encode()]
        by_length = sorted(((word.replace(" ", MARK).encode(), word) for word in new), key=lambda x: len(x[0]))
        while by_length:
            size = next((k for k, (data, _) in enumerate(by_length) if len(data) > LONG_WORD), len(by_length))
            size = min(size, 20_000)
            if size:
                found = self.search_many([data for data, _ in by_length[:size]])
            else:
                size, found = 1, [self.search(by_length[0][0])]
            cache.update(zip((word for _, word in by_length[:size]), found))
            del by_length[:size]
        return [np.fromiter(chain.from_iterable(map(cache.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids) -> str:
        """The text of ``ids``; the space put before the first word is removed."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def load_pieces(model_file: str) -> PieceModel:
    """Read a SentencePiece vocabulary with byte pieces from ``model_file``."""
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers = range(source.get_piece_size())
    names, byte_ids = [source.id_to_piece(i) for i in numbers], [-1] * 256
    for i in numbers:
        if source.is_byte(i):
            byte_ids[int(names[i][3:5], 16)] = i
    if min(byte_ids) < 0:
        raise ValueError("the vocabulary lacks byte pieces")
    plain = {names[i].encode(): i for i in numbers
             if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
    if any(re.search(rf"[^{MARK}]{MARK}|\n.|.\n", piece.decode()) for piece in plain):
        raise ValueError("pieces that span words are not supported")
    surface = [names[i].replace(MARK, " ").encode() if names[i].encode() in plain else b"" for i in numbers]
    for byte, i in enumerate(byte_ids):
        surface[i] = bytes([byte])
    scores = [source.get_score(i) for i in numbers]
    return PieceModel(*build_trie(plain), scores, surface, byte_ids, min(scores[i] for i in plain.values()) - 10)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: doc_id, tokens (piece ids), n_tokens, restored.

    ``restored`` tells that decoding the ids gives the very text back.  Null
    and empty texts have no tokens.  Texts of any length are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(*shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                found = pieces.encode(texts)
                restored = [pieces.decode(ids.tolist()) == text for ids, text in zip(found, texts)]
                ends = np.cumsum([0, *map(len, found)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), tokens, pa.array(np.diff(ends).astype(np.int32)), pa.array(restored, pa.bool_())],
                    names=["doc_id", "tokens", "n_tokens", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, tokens array<int>, n_tokens int, restored boolean")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with a column text, decoded from its column tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(astuple(model))

    @F.pandas_udf("string")
    def decode(tokens):
        pieces = PieceModel(*shared.value)
        return tokens.map(lambda ids: "" if ids is None else pieces.decode(ids))

    return encoded.withColumn("text", decode("tokens"))
