"""Exact, near and passage deduplication against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_rows, prose
from tillwise.llm import exact_dedup, near_dedup, passage_dedup


@pytest.mark.parametrize("block_bytes", [64, 4096])
def test_exact_copies(spark, block_bytes):
    rows = odd_rows()
    fold = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    texts = [(i, (t or "").translate(fold)) for i, t in rows]
    ids = defaultdict(list)
    for i, t in texts:
        ids[t].append(i)
    expected = sorted(str((i, max((x for x in ids[t] if x is not None), default=None), len(ids[t]),
                           hashlib.sha256(t.encode()).hexdigest())) for i, t in texts)
    found = exact_dedup.find_copies(documents(spark, rows), block_bytes).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == expected
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in ids})
    docs = documents(spark, rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)


def _bag(text):
    words = (text or "").lower().split()
    return Counter(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else Counter([tuple(words)] if words else [])


def _check_near_copies(spark, rows):
    bags, root = [_bag(t) for _, t in rows], list(range(len(rows)))

    def top(x):
        return x if root[x] == x else top(root[x])

    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                root[top(i)] = top(j)
    sizes = Counter(top(i) for i in range(len(rows)))
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    size_of = sorted((str(i), sizes[top(k)]) for k, (i, _) in enumerate(rows))
    assert sorted((str(r.doc_id), r.class_size) for r in found) == size_of
    assert sum(r.kept for r in found) == len(sizes)


def test_near_copies_equal_all_pairs(spark):
    rows = odd_rows()
    for k in range(30):  # a group of near copies larger than a small bucket
        words = prose(50, 200).split()
        words[5 * k] = f"edit{k}"
        rows.append((100 + k, " ".join(words)))
    _check_near_copies(spark, rows)


def _pairs_with_boilerplate(count):
    """All texts are about 0.7 similar; only the two of each pair are above 0.8."""
    for k in range(count):
        words = prose(60, 300).split()
        words[:45] = prose(1000 + k // 2, 45).split()
        for place in (80, 150, 220):
            words[place + k % 2 * 10] = f"edit{k}"
        yield k, " ".join(words)


def test_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 50)
    _check_near_copies(spark, list(_pairs_with_boilerplate(240)))


def test_no_pair_is_lost_among_thousands_that_share_boilerplate(spark):
    found = near_dedup.near_duplicates(documents(spark, list(_pairs_with_boilerplate(3000)))).collect()
    assert Counter(r.class_size for r in found) == {2: 3000}


def test_similarities_equal_bags():
    texts = [prose(k % 7, 60, 3) + " " + prose(k, 20, 4) for k in range(60)] + ["", "one two"]
    bags = [_bag(t) for t in texts]
    expected = [[sum((a & b).values()) / max(1, sum((a | b).values())) for b in bags[25:]] for a in bags[:25]]
    assert np.allclose(near_dedup.similarities([t.encode() for t in texts], 25, 5), expected)


def test_signatures_estimate_weighted_similarity():
    ones, others = [], []
    for k in range(60):
        text = prose(k, 300)
        ones.append(text)
        others.append(text + (" " + " ".join(text.split()[:60])) * 3)
    found, _ = near_dedup.signatures([t.encode() for t in ones + others])
    estimate = (found[:60] == found[60:]).mean()
    exact = np.mean([sum((_bag(a) & _bag(b)).values()) / sum((_bag(a) | _bag(b)).values()) for a, b in zip(ones, others)])
    assert abs(estimate - exact) < 0.03


def _without_passages(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        yield len(text), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


@pytest.mark.parametrize("large_bucket", [1, 20_000])
def test_repeated_passages(spark, large_bucket):
    rows = odd_rows()
    shared = prose(77, 200)
    rows += [(200 + k, prose(300 + k, 40) + shared[7 * k:] + prose(400 + k, 40)) for k in range(12)]
    found = passage_dedup.remove_passages(documents(spark, rows), large_bucket=large_bucket).collect()
    expected = _without_passages([(t or "").encode() for _, t in rows], 400)
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == sorted(expected)


def test_passage_removal_shuffles_texts_once(spark, capsys):
    found = passage_dedup.remove_passages(documents(spark, odd_rows()))
    found.collect()
    capsys.readouterr()
    found.explain()
    final, _ = capsys.readouterr().out.split("== Initial Plan ==", 1)
    assert "ReusedExchange [doc_id" in final


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).where("false")
    assert exact_dedup.find_copies(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert passage_dedup.remove_passages(none).count() == 0
