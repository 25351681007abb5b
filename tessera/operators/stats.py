"""Profiling and exploratory statistics as distributed aggregations that return tidy
tables (one row per column, pair, bin or group).

NaN is turned into null before any statistic, so it neither passes comparisons nor
enters aggregates. Quartiles are exact, with linear interpolation at position
``q * (n - 1)``, and are found over many tasks (:func:`exact_quantiles`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import stored

APPROX_ACCURACY = 10_000


def clean(df: DataFrame, col: str) -> Column:
    """The column as double with NaN turned into null."""
    c = F.col(col).cast("double")
    if isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def _stack(row_exprs: Sequence[Column]) -> Column:
    return F.explode(F.array(*row_exprs))


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], by: str | None = None) -> DataFrame:
    """One row per column, or per column and value of ``by``: ``column_name``, ``by``,
    ``count`` and ``quantiles``, an array with one number for each of ``qs``. Nulls and NaN
    are ignored; a column without other values has no row.

    Equal values are counted first. The distinct values are then parted into ranges at
    approximate quantiles, and only the ranges that hold a wanted rank are sorted, each in a
    task of its own, so no task holds all the distinct values.
    """
    keys = ["column_name", "by"]
    values = df.select((F.col(by) if by else F.lit(None).cast("int")).alias("by"), _stack(
        [F.struct(F.lit(name).alias("column_name"), clean(df, name).alias("x")) for name in cols]).alias("v"))
    counts = stored(values.select("by", "v.*").where("x is not null").groupBy(*keys, "x").agg(
        F.count(F.lit(1)).alias("n")), "value-counts")
    ranges = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = stored(counts.groupBy(*keys).agg(
        F.percentile_approx("x", [i / ranges for i in range(1, ranges)], 4 * ranges).alias("cuts"),
        F.sum("n").alias("count")), "value-cuts")

    def same_keys(a: DataFrame, b: DataFrame) -> Column:
        return (a["column_name"] == b["column_name"]) & a["by"].eqNullSafe(b["by"])

    ranged = counts.join(cuts, same_keys(counts, cuts)).select(
        counts["column_name"], counts["by"], "x", "n", "count",
        F.size(F.filter("cuts", lambda cut: cut < F.col("x"))).alias("range"))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    spans = ranged.groupBy(*keys, "count", "range").agg(F.sum("n").alias("held")).withColumn(
        "before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    places = [F.lit(float(q)) * (F.col("count") - 1) for q in qs]
    ranks = [(F.floor(place), F.ceil(place)) for place in places]

    def holds(rank: Column, first: str, rows: str) -> Column:
        return (rank >= F.col(first)) & (rank < F.col(first) + F.col(rows))

    wanted = F.exists(F.array(*[rank for pair in ranks for rank in pair]), lambda rank: holds(rank, "before", "held"))
    spans = stored(spans.where(wanted).drop("count", "held"), "value-ranges")
    inner = Window.partitionBy(*keys, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(spans, same_keys(ranged, spans) & (ranged["range"] == spans["range"])).select(
        ranged["column_name"], ranged["by"], ranged["range"], "x", "n", "count", "before").withColumn(
        "first", F.col("before") + F.coalesce(F.sum("n").over(inner), F.lit(0)))
    found = ranked.groupBy(*keys, "count").agg(*[
        F.max(F.when(holds(rank, "first", "n"), F.col("x"))).alias(f"{end}{i}")
        for i, pair in enumerate(ranks) for end, rank in zip(("low", "high"), pair, strict=True)])
    return found.select(*keys, "count", F.array(*[
        F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise(
            (high - place) * F.col(f"low{i}") + (place - low) * F.col(f"high{i}"))
        for i, (place, (low, high)) in enumerate(zip(places, ranks, strict=True))]).alias("quantiles"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, rows that are null or NaN, and their percentage."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"m_{f.name}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"`m_{f.name}`").alias("missing")) for f in df.schema.fields]
    return one.select(_stack(rows).alias("r"), "__n").select(
        "r.column_name", "r.data_type", "r.missing",
        F.try_divide(F.col("r.missing") * 100.0, F.col("__n")).alias("missing_pct"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, over non-null non-NaN values: count, mean, sample deviation, minimum,
    quartiles and maximum."""
    aggs = []
    for i, name in enumerate(cols):
        c = clean(df, name)
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"sd{i}"),
                 F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                     F.col(f"sd{i}").alias("std"), F.col(f"min{i}").alias("min"),
                     F.col(f"max{i}").alias("max")) for i, name in enumerate(cols)]
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).select("column_name", "quantiles")
    return one.select(_stack(rows).alias("r")).select("r.*").join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", F.col("quantiles")[0].alias("p25"),
        F.col("quantiles")[1].alias("p50"), F.col("quantiles")[2].alias("p75"), "max")


def filter_funnel(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each cumulative filter, with shares of the input and of the
    previous step; the first step should be the unfiltered input (condition ``True``).
    All steps are counted in one pass."""
    conds, aggs = [], []
    for i, (_, cond) in enumerate(steps):
        conds.append(F.coalesce(cond, F.lit(False)))
        cumulative = conds[0]
        for c in conds[1:]:
            cumulative = cumulative & c
        aggs.append(F.count_if(cumulative).alias(f"s{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, (name, _) in enumerate(steps):
        prev = F.col(f"s{i - 1}") if i else F.col("s0")
        rows.append(F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), F.col(f"s{i}").alias("trips"),
                             F.try_divide(F.col(f"s{i}").cast("double"), F.col("s0")).alias("share_of_input"),
                             (F.lit(1.0) if i == 0 else F.try_divide(F.col(f"s{i}").cast("double"), prev))
                             .alias("share_of_previous")))
    return one.select(_stack(rows).alias("r")).select("r.*")


def fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_filter(df: DataFrame, cols: Sequence[str], k: float = 1.5,
               non_negative: bool = True) -> tuple[DataFrame, list[dict]]:
    """Drop rows with a missing (null or NaN) or, if ``non_negative``, negative value in any
    of ``cols``; then, column by column in order, keep rows inside
    ``[q1 - k*iqr, q3 + k*iqr]`` where the quartiles are computed on the rows surviving
    the earlier columns. Returns the survivors and one report per step (step 0 is the
    missing/negative filter). Each step's two quartiles are read back and applied as literal
    bounds, so the next scan can skip row groups by Parquet statistics."""
    survivors = df
    for name in cols:
        c = clean(df, name)
        cond = c.isNotNull() & (c >= 0) if non_negative else c.isNotNull()
        survivors = survivors.where(cond)
    reports = [{"step": 0, "column_name": None, "q1": None, "q3": None, "lower": None, "upper": None}]
    for i, name in enumerate(cols, start=1):
        c = F.col(name).cast("double")
        stats = exact_quantiles(survivors, [name], [0.25, 0.75]).first()
        reports[-1]["rows_after"] = stats["count"] if stats else 0  # rows entering this step left the previous one
        q1, q3 = stats["quantiles"] if stats else (None, None)
        lower, upper = fences(q1, q3, k)
        survivors = survivors.where(c.between(F.lit(lower), F.lit(upper))) if lower is not None else survivors.limit(0)
        reports.append({"step": i, "column_name": name, "q1": q1, "q3": q3, "lower": lower, "upper": upper})
    reports[-1]["rows_after"] = survivors.count()
    return survivors, reports


IQR_REPORT_SCHEMA = "step int, column_name string, q1 double, q3 double, lower double, upper double, rows_after bigint"


def iqr_profile(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: mean, median, sample deviation, extremes, quartiles, IQR and values
    strictly outside the fences. One pass each for the quartiles, the other statistics and
    the outlier counts of all columns."""
    aggs = []
    for i, name in enumerate(cols):
        c = clean(df, name)
        aggs += [F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"sd{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
    stats = df.agg(*aggs).first()
    quartiles = {r["column_name"]: r["quantiles"] for r in exact_quantiles(df, cols, [0.25, 0.5, 0.75]).collect()}
    rows, outlier_aggs = [], []
    for i, name in enumerate(cols):
        q = quartiles.get(name, [None, None, None])
        lo, hi = fences(q[0], q[2], k)
        c = clean(df, name)
        outlier_aggs.append(F.count_if((c < F.lit(lo)) | (c > F.lit(hi))).alias(f"o{i}") if lo is not None
                            else F.lit(0).cast("bigint").alias(f"o{i}"))
        rows.append((name, stats[f"mean{i}"], q[1], stats[f"sd{i}"], stats[f"min{i}"], stats[f"max{i}"], q[0], q[2],
                     (q[2] - q[0]) if q[0] is not None else None))
    out_counts = df.agg(*outlier_aggs)
    spark = df.sparkSession
    base = spark.createDataFrame(rows, "column_name string, mean double, median double, std double, min double, "
                                       "max double, q1 double, q3 double, iqr double")
    counts = out_counts.select(_stack([F.struct(F.lit(name).alias("column_name"), F.col(f"o{i}").alias("outliers"))
                                       for i, name in enumerate(cols)]).alias("r")).select("r.*")
    return base.join(counts, "column_name")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum, empty bins included; the
    last bin also holds the maximum. When all values are equal they fall in bin 0."""
    c = clean(df, col)
    mm = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if mm.lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("trips"))
    lo, hi = float(mm.lo), float(mm.hi)
    width = (hi - lo) / bins
    if width == 0:
        idx = F.lit(0)
    else:
        idx = F.least(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = df.where(c.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("trips"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def density_curve(df: DataFrame, col: str, grid: Sequence[float], by: str, groups: Sequence,
                  where: Column | None = None) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid, bandwidth ``s * n^(-1/5)``.

    Values are first reduced to (group, distinct value, count); each distinct value then
    contributes to every grid point, so the work grows with the distinct values times the
    grid, not with the rows, and no pair of rows is ever formed. Densities are null for a
    group with fewer than 2 values or no spread.
    """
    c = clean(df, col)
    base = df.select(F.col(by).alias("g"), c.alias("x")).where(F.col("x").isNotNull() & F.col("g").isin(list(groups)))
    if where is not None:
        base = base.where(where)
    stats = base.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    distinct = base.groupBy("g", "x").agg(F.count(F.lit(1)).alias("w"))
    points = F.array(*[F.lit(float(p)) for p in grid])
    spread = F.broadcast(stats)  # at most one row per listed group
    contrib = (distinct.join(spread, "g")
               .where(F.col("h") > 0)
               .select("g", "n", "h", "w", "x", F.explode(points).alias("grid_point"))
               .select("g", "grid_point", "n", "h",
                       (F.col("w") * F.exp(-0.5 * F.pow((F.col("grid_point") - F.col("x")) / F.col("h"), 2))).alias("k")))
    sums = contrib.groupBy("g", "grid_point").agg(
        (F.sum("k") / (F.first("n") * F.first("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
    spark = df.sparkSession
    frame = spark.createDataFrame([(g, float(p)) for g in groups for p in grid], f"g {df.schema[by].dataType.simpleString()}, grid_point double")
    out = frame.join(sums, ["g", "grid_point"], "left").join(F.broadcast(stats), "g", "left")  # listed groups only
    valid = (F.col("n") >= 2) & (F.col("s") > 0)
    return out.select(F.col("g").alias(by), "grid_point",
                      F.when(valid, F.coalesce("density", F.lit(0.0))).alias("density"))


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Per group: quartiles, whiskers at the furthest values inside the fences, and the
    number of values outside them. Quartiles per group first (one row per group), then
    those small fences are broadcast back for the whisker and outlier pass."""
    c = clean(df, col)
    base = df.select(F.col(by), c.alias("x")).where(F.col("x").isNotNull())
    q = exact_quantiles(base, ["x"], [0.25, 0.5, 0.75], by).select(
        F.col("by").alias(by), F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))
    q = stored(q.withColumn("lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + k * (F.col("q3") - F.col("q1"))), "fences")
    joined = base.join(q, by)  # one row per group
    inside = F.col("x").between(F.col("lo"), F.col("hi"))
    agg = joined.groupBy(by).agg(F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
                                 F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
                                 F.count_if(~inside).alias("outliers"))
    return q.join(agg, by).select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def _pair_stats(df: DataFrame, a: str, b: str, i: int) -> list[Column]:
    ca, cb = clean(df, a), clean(df, b)
    both = ca.isNotNull() & cb.isNotNull()
    ma, mb = F.when(both, ca), F.when(both, cb)
    corr = F.try_divide(F.covar_samp(ma, mb), F.stddev_samp(ma) * F.stddev_samp(mb))
    return [F.count_if(both).alias(f"n{i}"), corr.alias(f"r{i}")]


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (earlier column first), over rows where
    both values are present; null when undefined (fewer than 2 rows or a constant
    column), never an error. One aggregation for all pairs."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = [x for i, (a, b) in enumerate(pairs) for x in _pair_stats(df, a, b, i)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("pairs"),
                     F.col(f"r{i}").alias("correlation")) for i, (a, b) in enumerate(pairs)]
    return one.select(_stack(rows).alias("r")).select("r.*")


def rank_by_correlation(df: DataFrame, target: str, candidates: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` candidates most correlated with ``target`` by absolute value (ties by
    name), with their signed correlation; undefined correlations are never chosen."""
    aggs = [x for i, c in enumerate(candidates) for x in _pair_stats(df, c, target, i)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("correlation")) for i, c in enumerate(candidates)]
    ranked = one.select(_stack(rows).alias("r")).select("r.*").where(F.col("correlation").isNotNull())
    top = ranked.orderBy(F.abs("correlation").desc(), F.col("feature")).limit(k)
    # at most k rows: numbering them in one partition is free
    w = Window.orderBy(F.abs("correlation").desc(), F.col("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "correlation")


def rate_by_group(df: DataFrame, flag: Column, by: Column, by_name: str, z: float = 1.96) -> DataFrame:
    """Mean of a 0/1 flag per group with a normal-approximation interval
    ``mean -/+ z * sample deviation / sqrt(n)`` (null for fewer than 2 rows)."""
    g = df.select(by.alias(by_name), flag.alias("__f")).groupBy(by_name).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("__f").alias("rate"), F.stddev_samp("__f").alias("sd"))
    half = F.when(F.col("trips") >= 2, F.lit(z) * F.col("sd") / F.sqrt(F.col("trips")))
    return g.select(by_name, "trips", "rate", (F.col("rate") - half).alias("ci_low"), (F.col("rate") + half).alias("ci_high"))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles in one pass with bounded memory: each value returned is an
    input value whose rank is within ``n / accuracy`` of the exact rank."""
    c = clean(df, col)
    one = df.agg(F.percentile_approx(c, list(qs), accuracy).alias("v"))
    rows = [F.struct(F.lit(float(q)).alias("quantile"), F.col("v")[i].alias("value")) for i, q in enumerate(qs)]
    return one.select(_stack(rows).alias("r")).select("r.*")
