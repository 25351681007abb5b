"""Feature preparation: typed loading of text records, category indexes, dummy coding,
scaling and smoothed target encoding.

Fitting a scaler or an encoder is one aggregation whose small result (a few numbers per
column, or one row per category) is read back or broadcast; applying it is a column
projection, so no step shuffles the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored


def minmax_scale(df: DataFrame, cols: Sequence[str], fitted: Mapping[str, tuple] | None = None
                 ) -> tuple[DataFrame, dict[str, tuple]]:
    """Adds ``<col>_scaled = (x - min) / (max - min)``: 0 when max equals min, null when x
    is null. ``fitted`` reuses bounds fitted elsewhere (on training rows only)."""
    if fitted is None:
        row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
        fitted = {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}
    out = df
    for c in cols:
        lo, hi = fitted[c]
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(f"{c}_scaled", scaled)
    return out, fitted


def standard_scale(df: DataFrame, cols: Sequence[str], fitted: Mapping[str, tuple] | None = None,
                   suffix: str = "_z") -> tuple[DataFrame, dict[str, tuple]]:
    """Adds ``<col><suffix> = (x - mean) / population deviation``: 0 when the deviation
    is 0, null when x is null. ``fitted`` reuses statistics fitted elsewhere."""
    if fitted is None:
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        fitted = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    out = df
    for c in cols:
        mean, sd = fitted[c]
        if mean is None:
            z = F.lit(None).cast("double")
        elif not sd:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"{c}{suffix}", z)
    return out, fitted


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, count) for every distinct non-null value of each column,
    computed in one aggregation over the stacked columns."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("p"))
    return (stacked.where(F.col("p.level").isNotNull())
                   .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.level").alias("level"))
                   .agg(F.count(F.lit(1)).alias("count")))


def string_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, each distinct value's index: 0, 1, 2, ... by frequency descending,
    ties by value ascending (the order a frequency-ordered string indexer uses). The
    window runs over distinct levels, one partition per column."""
    counts = level_counts(df, cols)
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("level"))
    return counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("double").alias("level_index"),
                         "count")


def one_hot_long(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Dummy coding in long form: one row per (id, column, level) for every level except
    each column's first in binary order; indicator 1 when the row's value is that level,
    else 0 (null gives 0 everywhere). A column with a single level gives no rows."""
    levels = level_counts(df, cols)
    first = levels.groupBy("column_name").agg(F.min("level").alias("__first"))
    kept = stored(levels.join(first, "column_name").where("level > __first").select("column_name", "level"), "levels")
    values = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("__v")) for c in cols])).alias("__p"))
    return values.select(id_col, "__p.*").join(kept, "column_name").select(
        id_col, "column_name", "level", F.when(F.col("__v") == F.col("level"), 1).otherwise(0).alias("indicator"))


def dummy_columns(df: DataFrame, col: str, levels: Sequence[str] | None = None, prefix: str | None = None
                  ) -> tuple[DataFrame, list[str]]:
    """Wide dummy coding: one 0/1 column per level except the first in binary order."""
    if levels is None:  # they become columns, so their names are read back
        found = df.select(F.col(col).cast("string").alias("v")).where("v is not null").distinct().collect()
        levels = sorted((r.v for r in found), key=lambda v: v.encode("utf-8"))[1:]
    kept = list(levels)
    names = []
    out = df
    for v in kept:
        name = f"{prefix or col}_{v}"
        out = out.withColumn(name, F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0))
        names.append(name)
    return out, names


def target_encode(labelled: DataFrame, key: str, label: str, is_train: Column | str,
                  min_samples: float = 20.0, smoothing: float = 10.0) -> DataFrame:
    """Smoothed label mean per category, fitted on training rows only:
    ``w * mean + (1 - w) * prior`` with ``w = 1 / (1 + exp(-(n - min_samples) / smoothing))``;
    categories seen only outside training get the prior. One row per category seen
    anywhere: ``key, train_rows, encoding``."""
    train = F.col(is_train) if isinstance(is_train, str) else is_train
    per_key = labelled.groupBy(key).agg(F.count_if(train).alias("train_rows"),
                                        F.sum(F.when(train, F.col(label))).alias("label_sum"))
    totals = per_key.agg(F.sum("label_sum").alias("s"), F.sum("train_rows").alias("n")).first()
    prior = (totals.s / totals.n) if totals.n else None
    n = F.col("train_rows")
    w = 1 / (1 + F.exp(-(n - F.lit(min_samples)) / F.lit(smoothing)))
    mean = F.try_divide(F.col("label_sum").cast("double"), n)
    enc = F.when(n == 0, F.lit(prior)).otherwise(w * mean + (1 - w) * F.lit(prior))
    return per_key.select(key, n.cast("bigint").alias("train_rows"), enc.cast("double").alias("encoding"))


def apply_encoding(df: DataFrame, encoding: DataFrame, key: str, out_col: str, default: float | None) -> DataFrame:
    """Replace a category by its encoding (stored first, so that Spark knows its size); categories
    without an encoding get ``default``."""
    enc = stored(encoding.select(F.col(key).alias("__k"), F.col("encoding").alias(out_col)), "encoding")
    joined = df.join(enc, df[key] == enc["__k"], "left").drop("__k")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(default)))
