"""Hard negatives for contrastive training, found by segment summaries of the vectors.

A vector is cut into segments, of which only the mean and the standard deviation are kept. Over
a segment of n components, the inner product of two vectors is n times the product of their
means, give or take n times the product of their deviations. Summed over the segments that
bounds a score from both sides. Pairs whose bounds rule them out are dropped, the others are
bounded again with shorter segments, and what is left is scored exactly.

Rows are dealt into blocks, and every block meets all anchors. The anchors are the queries of
the search, a small share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored

VALUES_PER_BLOCK = 1 << 23  # vector components in a block, which a task holds at once
SEGMENTS = (1, 4, 16)  # into which vectors are cut, step by step
_PAIRS = 1 << 21  # pairs of an anchor and a row that are bounded at a time


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, values in zip(out, vectors, strict=True):
        row[:len(values)] = values
    return out


def _summary(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length."""
    parts = x.reshape(len(x), segments, -1)
    scale = math.sqrt(parts.shape[2])
    return parts.mean(2) * scale, parts.std(2) * scale


class Block:
    """Rows to search, in the order in which equal scores are ranked."""

    def __init__(self, rows: pd.DataFrame, width: int):
        self.ids, self.labels, self.x = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
        self.summaries = [_summary(self.x, n) for n in SEGMENTS]

    def best(self, anchors: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor the places and scores of the ``k`` allowed rows with the highest scores
        from ``least`` to ``most``."""
        least, most = least[:, None], most[:, None]
        for n, (means, spreads) in zip(SEGMENTS, self.summaries, strict=True):
            at = np.flatnonzero(allowed.any(0))
            own_means, own_spreads = _summary(anchors, n)
            middle, reach = own_means @ means[at].T, own_spreads @ spreads[at].T
            reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # more than rounding can take away
            open_yet = allowed[:, at] & (middle + reach >= least) & (middle - reach <= most)
            if len(at) > k:
                # rows that are surely in the range: nothing below the k-th best of them is needed
                sure = np.where(open_yet & (middle - reach >= least) & (middle + reach <= most), middle - reach, -np.inf)
                open_yet &= middle + reach >= np.partition(sure, -k, axis=1)[:, -k, None]
            allowed[:, at] = open_yet
        at = np.flatnonzero(allowed.any(0))
        scores = anchors @ self.x[at].T
        fits = allowed[:, at] & (scores >= least) & (scores <= most)
        for row, fit in zip(scores, fits, strict=True):
            found = np.flatnonzero(fit)
            found = found[np.argsort(-row[found], kind="stable")[:k]]
            yield at[found], row[found].astype(np.int64)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``anchors`` tells which rows are anchors. Each component x becomes floor(``scale`` * x), so
    that scores, the inner products, are whole numbers and exact (up to 2 ** 53). An anchor's
    positives are the ``positives`` best other rows with its label. For each of them the negatives
    are the best ``negatives`` rows with another label whose score is within ``band`` percent of the
    positive's, ranked from 1. Ties go to the smaller key.

    Rows take no part if their key, label or vector is null or the vector holds a null or
    non-finite number. Of rows with the same key, the one with the least label and vector counts.
    Shorter vectors are filled up with zeros. Without a positive or a negative there is no row.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                         F.coalesce(anchors, F.lit(False)).alias("anchor"))
    own = own.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    own = own.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows, ids, longest = own.agg(F.count(F.lit(1)), F.count_distinct("id"), F.max(F.size("vector"))).first()
    searched = own
    if ids < rows:  # combined before they are dealt, or all rows of a common key would meet in one task
        searched = stored(own.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "distinct-vectors")
    width = -(-max(longest or 0, 1) // max(SEGMENTS)) * max(SEGMENTS)
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-ids * width // VALUES_PER_BLOCK))
    kind, label_kind = (own.schema[c].dataType.simpleString() for c in ("id", "label"))
    known = f"array<struct<id: {kind}, score: bigint>>"

    def search(queries: DataFrame) -> DataFrame:
        """Each block's best positives of every query, or its best negatives for each of the query's known positives."""
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            place, held, block = None, [], None
            for batch in batches:
                for (number, asks), group in batch.groupby(["block", "asks"], sort=True):
                    if number != place:
                        place, held, block = number, [], None
                    if not asks:
                        held.append(group)
                        continue
                    if held:
                        block, held = Block(pd.concat(held), width), []
                    if block:
                        yield from answer(block, group)

        def answer(block: Block, group: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for at in range(0, len(group), max(1, _PAIRS // len(block.ids))):
                part = group[at:at + max(1, _PAIRS // len(block.ids))]
                ids, labels, x = part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width)
                same = labels[:, None] == block.labels
                if part["known"].iloc[0] is None:
                    ends = np.full(len(part), np.inf)
                    found = block.best(x, same & (ids[:, None] != block.ids), -ends, ends, positives)
                    out = [(a, other, None, None, score) for a, (places, scores) in zip(ids, found, strict=True)
                           for other, score in zip(block.ids[places], scores, strict=True)]
                else:
                    asked = [(n, p["id"], int(p["score"])) for n, found in enumerate(part["known"]) for p in found]
                    n = np.array([a[0] for a in asked])
                    least = np.array([-(-band[0] * a[2] // 100) for a in asked], float)
                    most = np.array([band[1] * a[2] // 100 for a in asked], float)
                    found = block.best(x[n], ~same[n], least, most, negatives)
                    out = [(ids[i], other, positive, known_score, score)
                           for (i, positive, known_score), (places, scores) in zip(asked, found, strict=True)
                           for other, score in zip(block.ids[places], scores, strict=True)]
                yield pd.DataFrame(out, columns=["anchor", "other", "positive", "positive_score", "score"]).astype(
                    {"positive_score": "Int64"})

        dealt = searched.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label",
                           "vector", F.lit(None).cast(known).alias("known"))
        asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id",
                               "label", "vector", "known")
        return dealt.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions(
            "block", "asks", "id", "label", "vector").mapInPandas(
            scan, f"anchor {kind}, other {kind}, positive {kind}, positive_score bigint, score bigint")

    chosen = own.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", F.col("row.label").cast(label_kind).alias("label"), "row.vector", F.lit(None).cast(known).alias("known"))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")  # at most ``positives`` rows from each block
    found = search(chosen).withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    found = found.groupBy("anchor").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("found"))
    chosen = stored(chosen.join(found, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", F.col("found").cast(known).alias("known")), "anchors")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return search(chosen).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
