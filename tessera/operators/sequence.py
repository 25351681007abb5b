"""Per-key sequence features that stay parallel when one key holds a large share of rows.

"The key's previous row" and "the maximum over the key's earlier rows" are usually a
window partitioned by the key, which puts every row of a key into one task. Here each
key's timeline is cut into time chunks instead:

1. a window partitioned by (key, chunk) gives the within-chunk previous row and prior
   maximum;
2. a per-(key, chunk) summary (its last row and its maximum) is small: one row per chunk;
3. a window over the summaries, partitioned by key, carries the last row and the running
   maximum of the earlier chunks;
4. joining the summaries back on (key, chunk) fixes up the first row of each chunk.

A hot key is therefore spread over as many tasks as it has chunks, and the summary
window holds at most one row per chunk of the key's time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


def time_chunk(ts_col: str, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col).cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], max_col: str,
                  chunk: Column) -> DataFrame:
    """Add ``has_prev``, ``prev_<c>`` for each ``carry`` column (from the key's previous
    row in ``order``) and ``prior_max`` (maximum of ``max_col`` over the key's strictly
    earlier rows; null on the first row). Rows whose key is null are returned with no
    previous row."""
    base = df.withColumn("__chunk", chunk)
    w_local = Window.partitionBy(key, "__chunk").orderBy(*order)
    local = base.select(
        "*",
        F.row_number().over(w_local).alias("__rn"),
        *[F.lag(c).over(w_local).alias(f"__lprev_{c}") for c in carry],
        F.max(max_col).over(w_local.rowsBetween(Window.unboundedPreceding, -1)).alias("__lmax"),
    )
    last = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carry]))
    # summarised from the windowed rows, which are already partitioned by (key, chunk):
    # no further shuffle of the rows, and the input is computed once
    summary = local.groupBy(key, "__chunk").agg(last.alias("__last"), F.max(max_col).alias("__cmax"))
    w_chunks = Window.partitionBy(key).orderBy("__chunk")
    carried = summary.select(
        key, "__chunk",
        F.lag("__last").over(w_chunks).alias("__plast"),
        F.max("__cmax").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("__pmax"),
    )
    joined = local.join(carried, [key, "__chunk"], "left")
    first = F.col("__rn") == 1
    out = joined.select(
        *df.columns,
        (~first | F.col("__plast").isNotNull()).alias("has_prev"),
        *[F.when(first, F.col(f"__plast.{c}")).otherwise(F.col(f"__lprev_{c}")).alias(f"prev_{c}") for c in carry],
        F.greatest(F.col("__lmax"), F.col("__pmax")).alias("prior_max"),
    )
    return out
