import numpy as np
import pandas as pd

from citymesh.operators import graph as G
from citymesh.operators import stats as ST


def test_pagerank_matches_power_iteration(spark):
    # A made-up weighted graph with a dangling node (4) and a self-loop.
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 3, 1), (3, 4, 5), (2, 2, 2)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r.node: r.rank for r in G.pagerank(df, tol=1e-13).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    r = np.full(n, 1 / n)
    for _ in range(2000):
        contrib = np.array([sum(m[i, j] / out[j] * r[j] for j in range(n) if out[j] > 0) for i in range(n)])
        dang = sum(r[j] for j in range(n) if out[j] == 0)
        r = 0.15 / n + 0.85 * (contrib + dang / n)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-10


def test_components_label_by_smallest_id(spark):
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 7)], "node long")
    edges = spark.createDataFrame([(5, 2), (2, 7), (3, 4)], "a long, b long")
    got = {r.node: r.label for r in G.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 5: 2, 7: 2, 3: 3, 4: 3, 6: 6}


def test_components_of_a_long_path(spark):
    n = 3000
    order = np.random.default_rng(5).permutation(n).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    nodes = spark.range(n + 1).withColumnRenamed("id", "node")
    got = G.connected_components(nodes, edges).groupBy("label").count().collect()
    assert {(r["label"], r["count"]) for r in got} == {(0, n), (n, 1)}


def test_nearest_rank_quantiles_against_sorting(spark):
    rng = np.random.default_rng(3)
    vals = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 500), rng.integers(0, 60, 500))]
    df = spark.createDataFrame(vals, "g long, v double")
    got = {r.g: r for r in ST.nearest_rank_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    import math

    for g in {g for g, _ in vals}:
        xs = sorted(v for gg, v in vals if gg == g)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert getattr(got[g], name) == xs[math.ceil(p * len(xs)) - 1]
        assert got[g].trips == len(xs)


def test_selected_quantiles_equal_the_grouped_ones(spark):
    rng = np.random.default_rng(8)
    # Values over many magnitudes, both signs, zeros, repeats, nulls and a null group.
    values = [float(v) for v in np.concatenate([rng.lognormal(3, 4, 800), -rng.lognormal(0, 2, 200), np.zeros(50), np.full(300, 7.0)])]
    rows = [(i % 3 or None, v) for i, v in enumerate(values + [float("inf"), float("nan"), None, None, None])] + [(9, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    wanted = {"low": 0.001, "p50": 0.5, "p90": 0.9, "top": 1.0}
    got = {str(r) for r in ST.selected_quantiles(df, ["g"], "v", wanted).collect()}
    assert got == {str(r) for r in ST.nearest_rank_quantiles(df, ["g"], "v", wanted).collect()}
    assert ST.selected_quantiles(df.limit(0), ["g"], "v", wanted).count() == 0


def test_poisson_regression_solves_the_likelihood_equations(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([np.ones(500), rng.normal(10, 2, 500), rng.integers(0, 2, 500)])
    exposure = rng.integers(1, 2000, 500).astype(float)
    y = rng.poisson(exposure * np.exp(x @ np.array([1.0, -0.4, 0.7])))
    rows = [(int(c), float(e), float(a), float(b)) for c, e, (_, a, b) in zip(y, exposure, x)] + [(5, 1.0, None, 1.0)]
    df = spark.createDataFrame(rows, "y long, e double, a double, b double")
    fit = ST.poisson_regression(df, "y", ["a", "b"], "e")
    assert [term for term, _, _ in fit] == ["intercept", "a", "b"]
    mu = exposure * np.exp(x @ np.array([b for _, b, _ in fit]))
    assert np.abs(x.T @ (y - mu)).max() < 1e-6 * y.sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (mu[:, None] * x))))
    assert np.allclose([e for _, _, e in fit], errors, rtol=1e-6)
    assert ST.poisson_regression(df.where("y < 0"), "y", ["a"], "e") == [("intercept", None, None), ("a", None, None)]


def test_least_squares_recovers_coefficients(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, (200, 2)).astype(float)
    y = 3 + 2 * x[:, 0] - 1.5 * x[:, 1]
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    got = {r.term: r.coefficient for r in ST.least_squares(spark, df, "y", ["a", "b"]).collect()}
    assert abs(got["intercept"] - 3) < 1e-9 and abs(got["a"] - 2) < 1e-9 and abs(got["b"] + 1.5) < 1e-9
    assert abs(got["r_squared"] - 1) < 1e-9


def test_correlation_null_on_zero_variance(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 1.0, 4.0), (3.0, 1.0, 7.0)], "y double, flat double, x double")
    got = {r.feature: r.pearson_r for r in ST.correlations(df, ["flat", "x"], "y").collect()}
    assert got["flat"] is None and got["x"] > 0.98


def test_rank_correlations_against_pandas(spark):
    rng = np.random.default_rng(9)
    rows = [("ab"[i % 2], float(rng.integers(0, 12)), float(rng.integers(0, 5))) for i in range(80)]
    rows += [("a", None, 1.0), ("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("one", 1.0, 1.0)]
    got = {r.g: (r.matched_keys, r.spearman) for r in ST.rank_correlations(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()}
    assert got["flat"] == (2, None) and got["one"] == (1, None)
    for g in "ab":
        ranks = pd.DataFrame([r[1:] for r in rows if r[0] == g and r[1] is not None]).rank()
        assert got[g][0] == len(ranks) and abs(got[g][1] - np.corrcoef(ranks[0], ranks[1])[0, 1]) < 1e-12
