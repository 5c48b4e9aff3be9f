"""Links of vectors against all pairs."""

import numpy as np

from tillwise.llm.vector_dedup import linked_vectors


def expected_rows(rows, threshold=0.93):
    """Compares all pairs of rows (vec_id, embedding, label)."""
    vectors = {}
    for vec_id, values, label in rows:
        vector = np.array(values if values is not None else [], float)
        good = label is not None and vector.any() and np.isfinite(vector).all()
        vectors[vec_id] = (label, vector / np.linalg.norm(vector)) if good else None
    links = {i: {j for j, b in vectors.items() if i != j and a and b and a[0] == b[0] and len(a[1]) == len(b[1])
                 and a[1] @ b[1] >= threshold} for i, a in vectors.items()}
    result = []
    for i in vectors:
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        result.append((i, len(links[i]), min(reached), i == min(reached)))
    return sorted(result)


def check(spark, rows):
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], label) for i, v, label in rows]
    # Columns named like those used inside are ignored.
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr(
        "*", "1 as node", "2 as size", "3 as centre", "4 as kind")
    assert sorted(map(tuple, linked_vectors(table).collect())) == expected_rows(rows)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(1000 + k, v, k % 3) for k, v in enumerate(rng.standard_normal((500, 24)))]
    # A dense group, one about as wide as the linking angle, a chain and pairs of any closeness.
    for first, count, spread in ((2000, 320, 0.03), (3000, 120, 0.075)):
        middle = rng.standard_normal(24)
        middle /= np.linalg.norm(middle)
        rows += [(first + k, middle + spread * v, 1) for k, v in enumerate(rng.standard_normal((count, 24)))]
    turn = np.linspace(0, 3, 12)
    rows += [(4000 - k, [np.cos(t), np.sin(t)] + [0] * 22, 0) for k, t in enumerate(turn)]
    rows += [(5000 + k, rows[k][1] + s * rng.standard_normal(24), rows[k][2]) for k, s in enumerate(np.linspace(0.05, 0.5, 60))]
    check(spark, rows)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    check(spark, [(1, one, 1), (2, one, 1), (3, one, None), (4, one, 2), (5, None, 1), (6, [0.0] * 3, 1), (7, [], 1),
                  (8, [1.0, float("nan"), 3.0], 1), (9, [1.0, None, 3.0], 1), (10, [1.0, 2.0], 1), (11, [2e150, 4e150, 6e150], 1),
                  (12, [float("inf"), 1.0, 1.0], 1), (13, one, 1), (13, one, 1), (-5, [-1.0, -2.0, -3.0], 1)])
    odd = spark.createDataFrame([(None, one, 1), (None, one, 1)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in linked_vectors(odd).collect()] == [(None, 0, None, True)]
    assert linked_vectors(odd.limit(0)).count() == 0
