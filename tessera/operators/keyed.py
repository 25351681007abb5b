"""Keyed-table and collection maintenance, expressed as transformations that return a new
DataFrame (the input is never modified in place)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple wins entirely.

    Written as a grouped ``max`` over a struct whose leading fields are the order
    columns, so Spark pre-aggregates on the map side and a key repeated millions of
    times never lands in one task as a whole group.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    return (df.groupBy(*keys).agg(F.max(packed).alias("__row"))
              .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload]))


def upsert_by_key(base: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Bulk load under a composite primary key: a repeated key keeps the row that is last
    by ``order``. Replaying ``changes`` gives the same table (the operation is idempotent)."""
    return latest_per_key(base.unionByName(changes), keys, order)


def _first_match(df: DataFrame, where: Column, id_col: str) -> DataFrame:
    # one row at most: the smallest id among the matches
    return df.where(where).agg(F.min(id_col).alias("__target")).where(F.col("__target").isNotNull())


def update_one(df: DataFrame, where: Column, assignments: Mapping[str, Column], id_col: str) -> DataFrame:
    """Set columns on a single matching row, the one with the lowest id; every other row,
    other matches included, is unchanged. With no match the output equals the input."""
    target = F.broadcast(_first_match(df, where, id_col))  # at most one row
    joined = df.join(target, df[id_col] == target["__target"], "left")
    hit = F.col("__target").isNotNull()
    cols = []
    for name in df.columns:
        if name in assignments:
            value = assignments[name].cast(df.schema[name].dataType)
            cols.append(F.when(hit, value).otherwise(df[name]).alias(name))
        else:
            cols.append(df[name])
    return joined.select(*cols)


def delete_one(df: DataFrame, where: Column, id_col: str) -> DataFrame:
    """Remove a single matching row, the one with the lowest id."""
    target = F.broadcast(_first_match(df, where, id_col))  # at most one row
    return df.join(target, df[id_col] == target["__target"], "left_anti")


def unique_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A batch inserted under a unique index on ``keys``: rows arriving per key and how many
    of them the index rejects (all but the first)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("arrived"))
              .withColumn("rejected", F.col("arrived") - 1))


def enforce_unique(base: DataFrame, new: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Mark each incoming row ``accepted`` or ``duplicate`` under a unique index on
    ``keys``: a row is a duplicate when its key is already stored or an earlier row of the
    batch (by ``order``, which must identify a row within a key) has the same key.

    The first row per key is found with a grouped ``min`` (pre-aggregated on the map
    side), not a window, so a key repeated very often is not gathered into one task.
    """
    stored = base.select(*[F.col(k).alias(f"__s_{k}") for k in keys]).distinct().withColumn("__stored", F.lit(True))
    first = new.groupBy(*[F.col(k).alias(f"__f_{k}") for k in keys]).agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("__first"))
    joined = (new.join(stored, [new[k].eqNullSafe(stored[f"__s_{k}"]) for k in keys], "left")
                 .join(first, [new[k].eqNullSafe(first[f"__f_{k}"]) for k in keys], "left"))
    is_first = F.struct(*[new[c] for c in order]) == F.col("__first")
    status = F.when(F.col("__stored").isNull() & is_first, "accepted").otherwise("duplicate")
    return joined.select(*[new[c] for c in new.columns], status.alias("status"))


def expire_rows(df: DataFrame, ts_col: str, ttl_seconds: int, as_of: str) -> DataFrame:
    """Drop rows older than the retention period before ``as_of`` (an explicit instant,
    never the wall clock); rows without a time are kept. The boundary is kept."""
    start = datetime.fromisoformat(as_of)
    if start.tzinfo is None:
        start = start.replace(tzinfo=timezone.utc)  # instants without a zone are UTC
    cutoff = F.timestamp_seconds(F.lit(start.timestamp() - ttl_seconds))
    return df.where(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))


# A term: a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def text_postings(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """(term, id, frequency) postings over several text fields: lower-cased, split into
    runs of letters and digits, counted over all the fields of a row together. Each id is
    one row, so the terms are counted within the row and nothing is shuffled."""
    terms = F.concat(*[F.coalesce(F.regexp_extract_all(F.lower(F.col(c)), F.lit(TERM_PATTERN), 0),
                                  F.array().cast("array<string>")) for c in cols])
    return df.select(F.col(id_col), terms.alias("__terms")).select(
        id_col, "__terms", F.explode(F.array_distinct("__terms")).alias("term")).select(
        "term", id_col, F.size(F.filter("__terms", lambda t: t == F.col("term"))).cast("bigint").alias("frequency"))


def range_distribution(df: DataFrame, key: str, split_points: Sequence[str]) -> DataFrame:
    """Rows and share per key range, as a shard-distribution report. Range 1 lies below
    the first split point (nulls included); range i+1 starts at split point i (inclusive).
    Empty ranges are reported with zero rows."""
    spark = df.sparkSession
    c = F.col(key)
    expr = None
    for i, point in enumerate(split_points):
        cond = c.isNull() | (c < F.lit(point)) if i == 0 else (c < F.lit(point))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    rid = expr.otherwise(F.lit(len(split_points) + 1)) if expr is not None else F.lit(1)
    counts = df.select(rid.alias("range_id")).groupBy("range_id").agg(F.count(F.lit(1)).alias("awards"))
    bounds = [None, *split_points]
    uppers = [*split_points, None]
    ranges = spark.createDataFrame(
        [(i + 1, bounds[i], uppers[i]) for i in range(len(split_points) + 1)],
        "range_id int, lower_bound string, upper_bound string")
    out = ranges.join(counts, "range_id", "left").withColumn("awards", F.coalesce("awards", F.lit(0)).cast("bigint"))
    total = F.sum("awards").over(Window.partitionBy())  # one row per range: a handful of rows
    return out.withColumn("share", F.try_divide(F.col("awards").cast("double"), total)).orderBy("range_id")
