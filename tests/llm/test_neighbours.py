import numpy as np

from citymesh.llm import neighbours as N

SCHEMA = "vec_id long, embedding array<double>, query string, id int, cell int"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], SCHEMA)


def _brute(queries, rows, k):
    """{query id: the k nearest (score, id)} by comparing everything."""
    out = {}
    for q, v in queries:
        near = [(float(np.sqrt(((np.array(v) - np.array(w)) ** 2).sum())), i) for i, w in rows if i != q and len(w) == len(v)]
        out[q] = sorted(near)[:k]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.score, r.id))
    return out


def test_recall_over_many_blocks_with_copies_and_clusters(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_ROWS", 128)
    monkeypatch.setattr(N, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 24)) * 4
    points = centres[rng.integers(0, 20, 2000)] + rng.standard_normal((2000, 24))
    # A third of all rows are copies of one vector.
    points[::3] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    queries = rows[::40]
    got = _found(N.nearest_neighbours(_frame(spark, queries), _frame(spark, rows), k=10))
    want = _brute(queries, rows, 10)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    shared = [len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want]
    assert np.mean(shared) >= 9
    # Scores are exact, and copies tie by id.
    assert all(abs(s - np.sqrt(((points[q] - points[i]) ** 2).sum())) < 1e-12 for q in got for s, i in got[q])
    assert got[120] == want[120]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0]), (4, [3.0, 4.0]), (10, [1.0, 1.0, 1.0])]
    odd = [(5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [nan, 1.0]), (11, [inf, 1.0]), (None, [1.0, 1.0])]
    rows = _frame(spark, good + odd)
    got = _found(N.nearest_neighbours(rows, rows, k=10))
    assert got == {q: near for q, near in _brute(good, good, 10).items() if near}
    assert got[1][0] == (0.0, 3)


def test_empty_tables(spark):
    rows = _frame(spark, [(1, [1.0]), (2, [2.0])])
    none = rows.limit(0)
    assert N.nearest_neighbours(none, rows).count() == N.nearest_neighbours(rows, none).count() == 0


def test_stopping_value():
    # The 0.95 quantile of the chi-square distribution with 8 degrees of freedom.
    assert abs(N._chi_square_quantile(0.95, 8) - 15.507313) < 1e-5
