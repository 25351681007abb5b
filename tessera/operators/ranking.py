"""Reproducible splits and folds, and running sums over a sorted table, without ever
ordering a whole class or table inside one task.

A row's place is drawn from a seeded hash of its key (or of its whole content), so a
rerun or a repartitioning gives the same assignment. Exact per-class ranks of that draw
come from bucket counts: the draw is cut into equal-width buckets, the counts per
(class, bucket) give each bucket's offset, and rows are numbered only inside their own
bucket. A class holding most of the rows is therefore spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

_MASK53 = (1 << 53) - 1
ROWS_PER_BUCKET = 200_000


def uniform_draw(cols: Sequence[Column | str], seed: int) -> Column:
    """A number in [0, 1) that is a fixed function of ``cols`` and ``seed``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*parts, F.lit(seed))
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / float(1 << 53)


def row_content(df: DataFrame) -> list[Column]:
    """All columns of a row, for drawing from its content when it has no key."""
    return [F.col(f"`{c}`") for c in df.columns]


def class_ranks(df: DataFrame, label: str, draw: Column, tie: Sequence[Column] = ()) -> DataFrame:
    """Adds ``__u`` (the draw), ``__rank`` (0-based rank of the draw within the row's
    class, ties broken by ``tie``) and ``__class_rows`` (rows in the class)."""
    base = df.withColumn("__u", draw)
    class_rows = base.groupBy(label).agg(F.count(F.lit(1)).alias("__class_rows"))
    largest = class_rows.agg(F.max("__class_rows")).first()[0] or 0
    buckets = max(1, math.ceil(largest / ROWS_PER_BUCKET))
    base = base.withColumn("__b", F.least(F.floor(F.col("__u") * buckets), F.lit(buckets - 1)).cast("int"))
    per_bucket = base.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    w_off = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket.select(label, "__b", F.coalesce(F.sum("__nb").over(w_off), F.lit(0)).alias("__off"))
                         .join(class_rows, label))
    offsets = stored(offsets, "offsets")  # one row per (class, bucket)
    w_in = Window.partitionBy(label, "__b").orderBy("__u", *tie)
    ranked = base.join(offsets, [label, "__b"]).withColumn(
        "__rank", F.col("__off") + F.row_number().over(w_in) - 1)
    return ranked.drop("__b", "__off")


def _weighted_starts(counted: DataFrame, label: str, draw: Column, weight: str, tie: Sequence[Column]) -> DataFrame:
    """For unique rows carrying a multiplicity ``weight``: ``__start`` (rows of the class
    ranked before this row's copies) and ``__class_rows``, from bucket sums of the
    weights; the window runs inside one bucket of distinct rows."""
    base = counted.withColumn("__u", draw)
    class_rows = base.groupBy(label).agg(F.sum(weight).alias("__class_rows"), F.count(F.lit(1)).alias("__distinct"))
    largest = class_rows.agg(F.max("__distinct")).first()[0] or 0
    buckets = max(1, math.ceil(largest / ROWS_PER_BUCKET))
    base = base.withColumn("__b", F.least(F.floor(F.col("__u") * buckets), F.lit(buckets - 1)).cast("int"))
    per_bucket = base.groupBy(label, "__b").agg(F.sum(weight).alias("__nb"))
    w_off = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket.select(label, "__b", F.coalesce(F.sum("__nb").over(w_off), F.lit(0)).alias("__off"))
                         .join(class_rows.select(label, "__class_rows"), label))
    offsets = stored(offsets, "offsets")  # one row per (class, bucket)
    w_in = Window.partitionBy(label, "__b").orderBy("__u", *tie).rowsBetween(Window.unboundedPreceding, -1)
    return (base.join(offsets, [label, "__b"])
                .withColumn("__start", F.col("__off") + F.coalesce(F.sum(weight).over(w_in), F.lit(0)))
                .drop("__b", "__off", "__u"))


# Copies emitted per task when a group of identical rows is expanded back.
COPIES_PER_CHUNK = 100_000


def _expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times. A row standing for very many copies is first
    cut into chunks that are spread over tasks, so no task emits a whole hot group."""
    chunks = df.where(F.col(count_col) > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(count_col) - 1) / COPIES_PER_CHUNK).cast("long")))
        .alias("__c"))
    size = F.least(F.lit(COPIES_PER_CHUNK), F.col(count_col) - F.col("__c") * COPIES_PER_CHUNK)
    spread = chunks.withColumn("__size", size.cast("int")).repartition(
        F.xxhash64(*[F.col(f"`{c}`") for c in chunks.columns]))
    return spread.select("*", F.explode(F.array_repeat(F.lit(0), F.col("__size"))).alias("__x")).drop(
        "__c", "__size", "__x", count_col)


def _content_assignment(df: DataFrame, label: str, seed: int, pieces) -> DataFrame:
    """Assignment for rows without a key: identical rows are counted once (with their
    multiplicity), ranked by a draw from their content, and each group of copies is split
    by ``pieces(start, copies, class_rows)`` into (value, count) pairs, then expanded."""
    cols = row_content(df)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    starts = _weighted_starts(counted, label, uniform_draw(cols, seed), "__m", cols)
    parts = starts.select(*cols, F.explode(pieces(F.col("__start"), F.col("__m"), F.col("__class_rows"))).alias("__p"))
    flat = parts.select(*cols, F.col("__p.value").alias("__value"), F.col("__p.n").alias("__n"))
    return _expand_copies(flat, "__n")


def stratified_split(df: DataFrame, key: Sequence[str] | None, label: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``part`` (train or test): in each class of ``label`` with c rows, exactly
    round(test_fraction * c) rows are test. ``key`` columns (or the row content) and
    ``seed`` fix the assignment; without a key, identical rows are handled as one group
    of copies."""
    if key:
        cols = list(key)
        ranked = class_ranks(df, label, uniform_draw(cols, seed), tie=cols)
        test = F.col("__rank") < F.round(F.col("__class_rows") * F.lit(test_fraction))
        return ranked.withColumn("part", F.when(test, "test").otherwise("train")).drop("__u", "__rank", "__class_rows")

    def pieces(start, copies, class_rows):
        k = F.round(class_rows * F.lit(test_fraction)).cast("long")
        n_test = F.greatest(F.lit(0).cast("long"), F.least(copies, k - start))
        return F.array(F.struct(F.lit("test").alias("value"), n_test.alias("n")),
                       F.struct(F.lit("train").alias("value"), (copies - n_test).alias("n")))

    return _content_assignment(df, label, seed, pieces).withColumnRenamed("__value", "part")


def stratified_folds(df: DataFrame, key: Sequence[str] | None, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` (1..k): each class is cut into k near-equal consecutive runs of its
    ranked draws, so every fold keeps the class proportions. Without a key, identical rows
    are handled as one group of copies that may span folds."""
    if key:
        cols = list(key)
        ranked = class_ranks(df, label, uniform_draw(cols, seed), tie=cols)
        fold = (F.floor(F.col("__rank") * F.lit(k) / F.col("__class_rows")) + 1).cast("int")
        return ranked.withColumn("fold", fold).drop("__u", "__rank", "__class_rows")

    def pieces(start, copies, class_rows):
        # the ranks r with floor(r * k / c) = j - 1 form [ceil((j - 1) c / k), ceil(j c / k))
        out = []
        for j in range(1, k + 1):
            lo = F.ceil(class_rows * F.lit(j - 1) / F.lit(k))
            hi = F.ceil(class_rows * F.lit(j) / F.lit(k))
            n = F.greatest(F.lit(0).cast("long"), F.least(start + copies, hi) - F.greatest(start, lo))
            out.append(F.struct(F.lit(j).alias("value"), n.cast("long").alias("n")))
        return F.array(*out)

    return _content_assignment(df, label, seed, pieces).withColumnRenamed("__value", "fold")


def hash_split(df: DataFrame, key: Sequence[str] | None, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``part``: train with probability ``train_fraction``, as a fixed function of
    the key (an approximate split, no shuffle)."""
    cols = list(key) if key else row_content(df)
    return df.withColumn("part", F.when(uniform_draw(cols, seed) < train_fraction, "train").otherwise("test"))


def hash_folds(df: DataFrame, key: Sequence[str] | None, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` (1..k) as a fixed function of the key (or row content); no shuffle."""
    cols = list(key) if key else row_content(df)
    return df.withColumn("fold", (F.floor(uniform_draw(cols, seed) * k) + 1).cast("int"))


def running_sums_desc(df: DataFrame, order_col: str, value_cols: Sequence[str], partitions: int | None = None
                      ) -> DataFrame:
    """Adds ``cum_<v>`` = sum of ``v`` over rows whose ``order_col`` is greater than or
    equal to the row's (``order_col`` must be unique per row).

    The table is stored and cut into ranges at approximate quantiles of ``order_col`` (a number),
    which are read once, so that all steps agree on them. Each range is summed locally, and the
    per-range totals (one row per range) give the offsets, so no task sees more than one range.
    ``partitions`` is the number of ranges and defaults to the session's shuffle partitions.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = stored(df, "running-sums")
    cuts = df.approxQuantile(order_col, [i / partitions for i in range(1, partitions)], 1 / (4 * partitions))
    cut = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]).cast("array<double>")
    above = F.filter(cut, lambda c: F.coalesce(c > F.col(order_col), F.lit(True)))
    ranged = df.withColumn("__range", F.size(above))
    w = Window.partitionBy("__range").orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(w).alias(f"__l_{v}") for v in value_cols])
    totals = ranged.groupBy("__range").agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    w_off = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = totals.select("__range", *[F.coalesce(F.sum(f"__t_{v}").over(w_off), F.lit(0)).alias(f"__o_{v}")
                                         for v in value_cols])
    joined = local.join(F.broadcast(offsets), "__range")  # one row per range: at most `partitions`
    return joined.select(*df.columns, *[(F.col(f"__l_{v}") + F.col(f"__o_{v}")).alias(f"cum_{v}") for v in value_cols])
