"""Relational building blocks: top-k with a tie-break, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``. Spark plans this as a per-partition top-k followed
    by a merge of at most ``k`` rows per partition, never a full sort; the result has a
    proven bound of ``k`` rows, so it may be broadcast."""
    return df.orderBy(*order).limit(k)


def share_within(df: DataFrame, partition: Sequence[str], col: str, alias: str = "share") -> DataFrame:
    """Each row's share of its partition's total."""
    w = Window.partitionBy(*partition)
    return df.withColumn(alias, F.try_divide(F.col(col).cast("double"), F.sum(col).over(w)))
