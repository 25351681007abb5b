"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a weight, which fixes how many words the mix takes from it, and a ramp,
which says how its share moves from the start of training (time 0) to its end (time 1). The
integral of a source's weight up to a time is the number of words wanted by then. Placing
the source's documents one after another and inverting that integral at each document's
first word gives the time at which it is due; sorting by that time gives the training order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import ROW, numbered, stored
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
# Share of a source at time t, relative to its mean: 1 + ramp * (2t - 1), so ramps lie between -1 and 1.
RAMPS = (-0.5, 0.0, 0.5)


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """One row per source with its words and its target.

    Sources in code-point order, null last, take ``weights`` and ``ramps`` in turn. Together
    they share ``share`` times all words by weight, but none gets more than ``most`` times its
    own; what a full source leaves goes to the others by weight. That is the level at which the
    sources filled to ``weight * level`` or to their limit hold the whole, found from sums over
    the sources sorted by how soon they are full. The windows see one row per source.
    """
    def pick(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("slot") % len(values) + 1)

    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    by_source = by_source.withColumn(
        "slot", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    by_source = by_source.withColumns({"weight": pick(weights), "ramp": pick(ramps),
                                       "limit": F.col("source_size") * F.lit(float(most))})
    whole, sooner = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), "slot")
    before = F.coalesce(F.sum("limit").over(sooner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(sooner.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - before) / left
    by_source = by_source.withColumn("level", level)
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole)
    return by_source.withColumn("target", F.least(F.coalesce(fits * F.col("weight"), F.col("limit")), "limit")).select(
        "source", "slot", "ramp", "rows", "source_size", "target")


def _due(done: Column, ramp: Column) -> Column:
    """The time by which a source has given the share ``done`` of its words."""
    root = F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * done)
    return F.when(ramp == 0, done).otherwise((root - (1 - ramp)) / (2 * ramp))


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS, share: float = 1.5,
             most: float = 2.0, seed: int = 17, also: Sequence[str] = ()) -> DataFrame:
    """One row per document, in training order: ``key``, size, source_size, target, taken
    (words that the mix takes, repeats counted) and positions (a time from 0 to 1 for each
    time that it is taken, none if it isn't).

    A source's documents follow each other in an order drawn from ``key`` and ``seed``, again
    and again until the target is reached, so only the last document taken may be cut. Null and
    empty texts have size 0 and are never taken; a null source is a source; rows with the same
    key are separate documents; an empty table gives an empty plan. The plan also has the columns
    ``also`` of ``docs``, which settle the order of rows with the same key and size.
    """
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size"), *also), "mix-sizes")
    targets = stored(source_targets(sizes, weights, ramps, share, most), "mix-targets")
    rows = targets.agg(F.sum("rows")).first()[0] or 0
    runs = max(1, math.isqrt(rows))  # so that neither a run nor the list of runs is long
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "key", "size", "slot", "ramp", "source_size", "target", F.xxhash64("key", F.lit(seed)).alias("draw"), *also)
    placed = placed.withColumn("run", F.pmod("draw", F.lit(runs)))
    starts = placed.groupBy("slot", "run").agg(F.sum("size").alias("in_run")).select(
        "slot", "run", F.coalesce(F.sum("in_run").over(
            Window.partitionBy("slot").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("run_start"))
    inner = Window.partitionBy("slot", "run").orderBy("draw", "key", "size", *also)
    placed = placed.join(starts, ["slot", "run"]).withColumn(
        "start", F.col("run_start") + F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    wanted = F.round("target").cast("long")
    whole = F.coalesce(F.try_divide(wanted - F.pmod(wanted, F.greatest("source_size", F.lit(1))), F.col("source_size")),
                       F.lit(0)).cast("long")
    placed = placed.withColumns({"wanted": wanted, "whole": whole})
    rest = F.col("wanted") - F.col("whole") * F.col("source_size") - F.col("start")
    last = F.greatest(F.lit(0), F.least(rest, F.col("size")))
    taken = (F.col("whole") * F.col("size") + last).cast("long")
    times = F.when(F.col("size") > 0, F.col("whole") + (last > 0).cast("long")).otherwise(0)
    positions = F.transform(
        F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda n: _due((n * F.col("source_size") + F.col("start")) / F.col("wanted"), F.col("ramp")))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", taken.alias("taken"),
                         positions.alias("positions"), *also).orderBy(
        F.try_element_at("positions", F.lit(1)).asc_nulls_last(), key)


def mix_documents(docs: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with the columns of
    ``docs``. A document whose last take would be cut is taken whole. Rows with the same key, or
    without one, are separate documents."""
    rows = numbered(docs, "mix-documents")
    due = plan_mix(rows, key, also=[ROW], **how).select(ROW, F.explode("positions").alias("__due"))
    return rows.join(due, ROW).orderBy("__due", key, ROW).select(*[f"`{c}`" for c in docs.columns])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixing plan of all documents."""
    return plan_mix(read_table(spark, root, "documents"))
