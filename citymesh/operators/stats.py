"""Statistics as aggregations: quantiles, correlations, least squares and count regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nearest_rank_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: row count and, for each p, the value at position ceil(p * n) in ascending order.

    ``percentile_disc`` keeps a value-to-count map per group and merges it
    map-side, so memory grows with the distinct values of a group (whole
    seconds of trip time), not with its rows; a hot group is reduced in
    every task before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("trips")]
    for name, p in quantiles.items():
        aggs.append(F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{value}`)").alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)


def _value_range(v: Column) -> Column:
    """The number of a value's range; a larger value never has a smaller one.

    A range spans about 4 percent of its values, so a few hundred ranges cover
    any usual column.  Infinity and NaN share the last range.
    """
    size = F.floor(F.least(F.log2(F.abs(v)) * 16, F.lit(17000.0))).cast("int") + 18000
    return F.when(v > 0, size).when(v < 0, -size).otherwise(0)


def selected_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """The result of ``nearest_rank_quantiles`` for few groups with very many different values.

    Rows are counted per value, then per range of values.  The range counts
    tell which range holds each wanted position, and only the values of
    those ranges are put in order, range by range.  No task needs all values of a group.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    values = values.withColumn("_range", _value_range(F.col("_v")))
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
    upwards = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select(*keys, "_range", (F.sum("_in").over(upwards) - F.col("_in")).alias("_before"), "_in",
                           F.sum("_in").over(Window.partitionBy(*keys)).alias("trips"))
    wanted = F.array(*[F.struct(F.lit(q).alias("name"), F.ceil(F.lit(p) * F.col("trips")).alias("rank")) for q, p in quantiles.items()])
    held = F.filter(wanted, lambda q: (q["rank"] > F.col("_before")) & (q["rank"] <= F.col("_before") + F.col("_in")))
    ranges = ranges.withColumn("_wanted", held).where(F.size("_wanted") > 0)
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys] + [F.col("r._range") == F.col("v._range")]
    found = values.alias("v").join(ranges.alias("r"), same).select(*[F.col(f"v.{k}") for k in keys], "v._range", "_v", "_n", "_before", "_wanted", "trips")
    inside = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumn("_upto", F.col("_before") + F.sum("_n").over(inside))
    hit = {q: F.expr(f"exists(_wanted, w -> w.name = '{q}' and w.rank <= _upto and w.rank > _upto - _n)") for q in quantiles}
    return found.groupBy(*keys).agg(F.max("trips").alias("trips"), *[F.max(F.when(h, F.col("_v"))).alias(q) for q, h in hit.items()])


def correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Sample Pearson correlation of each feature with ``target``; null when a variance is 0.

    The features are unpivoted with ``stack`` and correlated in one
    grouped aggregation.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in features)
    long = df.select(F.col(target).alias("_y"), F.expr(f"stack({len(features)}, {pairs}) AS (feature, _x)"))
    out = long.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("zones"),
        F.covar_samp("_x", "_y").alias("_cov"),
        F.stddev_samp("_x").alias("_sx"),
        F.stddev_samp("_y").alias("_sy"),
    )
    # Spark's corr divides by zero under ANSI mode for a constant input; the
    # sample covariance over the two deviations is the same coefficient.
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return out.select("feature", "zones", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), r).alias("pearson_r"))


def rank_correlations(pairs: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group, the number of pairs and their Spearman correlation; equal values share their mean rank.

    Pairs with a null are left out.  The correlation is null when either side has fewer than two values.
    """
    known = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())

    def mean_rank(c: str) -> Column:
        equal = F.count(F.lit(1)).over(Window.partitionBy(*keys, c))
        return F.rank().over(Window.partitionBy(*keys).orderBy(c)) + (equal - 1) / 2

    ranked = known.select(*keys, mean_rank(x).alias("_x"), mean_rank(y).alias("_y"))
    out = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matched_keys"), F.covar_samp("_x", "_y").alias("_cov"),
        F.stddev_samp("_x").alias("_sx"), F.stddev_samp("_y").alias("_sy"),
    )
    return out.select(*keys, "matched_keys", F.expr("if(_sx > 0 and _sy > 0, try_divide(_cov, _sx * _sy), null)").alias("spearman"))


def least_squares(spark: SparkSession, df: DataFrame, target: str, regressors: Sequence[str]) -> DataFrame:
    """Ordinary least squares with an intercept, and the coefficient of determination.

    The cross-product sums X'X, X'y and y'y are one distributed
    aggregation of fixed size (terms squared); only that small matrix
    reaches the driver, where the normal equations are solved.
    """
    terms = ["intercept"] + list(regressors)
    cols = {t: (F.lit(1.0) if t == "intercept" else F.col(t).cast("double")) for t in terms}
    y = F.col(target).cast("double")
    aggs = []
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(cols[a] * cols[b]).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(cols[a] * y).alias(f"xy_{a}"))
    aggs += [F.sum(y * y).alias("yy"), F.sum(y).alias("sy"), F.count(F.lit(1)).alias("n")]
    row = df.agg(*aggs).first().asDict()
    k = len(terms)
    xtx = np.zeros((k, k))
    for i, a in enumerate(terms):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{a}_{terms[j]}"] or 0.0
    xty = np.array([row[f"xy_{a}"] or 0.0 for a in terms])
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    n, yy, sy = row["n"], row["yy"] or 0.0, row["sy"] or 0.0
    sse = yy - 2 * beta @ xty + beta @ xtx @ beta
    sst = yy - sy * sy / n if n else 0.0
    r2 = float(1 - sse / sst) if sst > 0 else None
    rows = [(t, float(b)) for t, b in zip(terms, beta)] + [("r_squared", r2)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def poisson_regression(
    df: DataFrame, target: str, terms: Sequence[str], exposure: str, max_steps: int = 50
) -> list[tuple[str, float | None, float | None]]:
    """(term, coefficient, standard error) of counts with mean ``exposure * exp(intercept + sum of coefficient * term)``.

    Newton steps up the likelihood, each from one aggregation whose size
    depends only on the number of terms.  Rows with a null in any of the
    columns are left out.  Without any count above 0 there is no maximum, and all
    results are null.  ``df`` is read once a step, so pass a stored table.
    """
    names = ["intercept", *terms]
    rows = df.select(F.col(target).cast("double").alias("y"), F.col(exposure).cast("double").alias("e"), F.lit(1.0).alias("x0"),
                     *[F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms, 1)]).dropna()
    size = len(names)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def summed(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope and its curvature at ``beta``."""
        eta = " + ".join(f"({float(b)!r}D) * x{i}" for i, b in enumerate(beta))
        fitted = rows.selectExpr("*", f"{eta} as eta").selectExpr("*", "e * exp(eta) as mu")
        got = fitted.selectExpr(
            "sum(y * eta - mu)",
            *[f"sum((y - mu) * x{i})" for i in range(size)],
            *[f"sum(mu * x{i} * x{j})" for i, j in pairs],
        ).first()
        curve = np.zeros((size, size))
        for (i, j), v in zip(pairs, got[size + 1:]):
            curve[i, j] = curve[j, i] = v
        return got[0], np.array(got[1:size + 1]), curve

    total, exposed = rows.selectExpr("sum(y)", "sum(e)").first()
    if not total or not exposed:
        return [(name, None, None) for name in names]
    beta = np.zeros(size)
    beta[0] = np.log(total / exposed)
    likelihood, slope, curve = summed(beta)
    for _ in range(max_steps):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        tried = summed(beta + step)
        # A step too far lowers the likelihood: halve it.
        while not tried[0] >= likelihood - 1e-9 * abs(likelihood) and np.abs(step).max() > 1e-12:
            step = step / 2
            tried = summed(beta + step)
        beta = beta + step
        likelihood, slope, curve = tried
        if np.abs(step).max() < 1e-9:
            break
    errors = np.sqrt(np.diag(np.linalg.pinv(curve)))
    return [(name, float(b), float(e)) for name, b, e in zip(names, beta, errors)]
