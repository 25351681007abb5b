"""Near-duplicate vectors by an exact metric range join.

On unit vectors, a cosine of at least c is a distance of at most r = sqrt(2 - 2c). Pivots drawn
from the vectors split them into cells, each vector living in the cell of its nearest pivot. By
the triangle inequality a vector can only lie within r of another cell's members if it lies
within r of the boundary between both pivots, so it could visit those cells as a guest. Of two
cells, only one gets visits from the other, so that each pair meets once. Each cell then finds all
links among its members and between members and guests, independently of the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import components
from tessera.llm.store import stored
from tessera.sources.tables import read_table

LEAST_COSINE = 0.95
MEMBERS_PER_CELL = 16_384
_STRIPE = 128
# Single precision settles a cosine unless it is this close to the limit.
_UNSURE = 1e-4


def _unit(vectors: pd.Series | list) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _visits(home, other):
    """Whether those who live in ``home`` visit ``other``, and not the other way round. Every place
    gets visits from about half of the others. Takes numbers, arrays or columns."""
    return ((home + other) % 2 == 0) == (home > other)


class _Cell:
    """Members of one cell, their links so far, and which of them hang together."""

    def __init__(self, rows: pd.DataFrame, least: float):
        self.ids, self.copies, self.least = rows["id"].to_numpy(), rows["copies"].to_numpy(), least
        self.unit = _unit(rows["vector"])
        self.single = self.unit.astype(np.float32)
        self.group = np.arange(len(rows))
        self.links = self.copies.astype(np.int64)
        self.guests: list[tuple] = []
        for place, near in self._near(self.unit, later=True):
            self.links[place] += self._link(near, self.copies[place])
            self._tie(np.append(near, place))

    def _near(self, unit: np.ndarray, later: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Place of each given vector that has links, and the places of the members that it links with.
        If the vectors are the members themselves, ``later`` leaves out each one's links with those before it."""
        for at in range(0, len(unit), _STRIPE):
            first = at if later else 0
            cosines = unit[at:at + _STRIPE].astype(np.float32) @ self.single[first:].T
            close = cosines > self.least - _UNSURE
            for row in np.flatnonzero(close.any(1)):
                place, skipped = at + row, row + 1 if later else 0
                near = np.flatnonzero(close[row, skipped:]) + skipped
                unsure = cosines[row, near] < self.least + _UNSURE
                near += first
                if unsure.any():
                    others = self.unit[near[unsure]]
                    unsure[unsure] = np.einsum("ij,ij->i", others, np.repeat(unit[place:place + 1], len(others), 0)) < self.least
                    near = near[~unsure]
                if len(near):
                    yield place, near

    def _link(self, members: np.ndarray, copies: int) -> int:
        """Counts a vector's copies as links of ``members``; returns how many vectors these stand for."""
        self.links[members] += copies
        return self.copies[members].sum()

    def _tie(self, members: np.ndarray) -> None:
        groups = self.group[members]
        if (groups != groups[0]).any():
            self.group[np.isin(self.group, groups)] = groups[0]

    def receive(self, guests: pd.DataFrame) -> None:
        unit, ids, copies = _unit(guests["vector"]), guests["id"].to_numpy(), guests["copies"].to_numpy()
        for guest, near in self._near(unit):
            self.guests.append((ids[guest], near[0], self._link(near, copies[guest])))
            self._tie(near)

    def found(self) -> pd.DataFrame:
        """For each member and each linked guest an edge to the smallest member of its group here, and
        the number of vectors linked here. Members count as linked with themselves."""
        least = pd.Series(self.ids).groupby(self.group).transform("min").to_numpy()
        own = pd.DataFrame({"id": self.ids, "other": least, "links": self.links})
        if not self.guests:
            return own
        guests, places, links = zip(*self.guests, strict=True)
        return pd.concat([own, pd.DataFrame({"id": guests, "other": least[list(places)], "links": links}).astype(own.dtypes)])


def _link_dimension(vectors: DataFrame, least: float, members: int) -> DataFrame:
    """Edges and link counts of distinct vectors of one length: id, other, links."""
    reach = math.sqrt(2 - 2 * least) + 1e-9
    cells = math.ceil(vectors.count() / members)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").collect()
    pivots = _unit([r[0] for r in drawn])
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            cosines = _unit(batch["vector"]) @ pivots.T
            home = cosines.argmax(1)
            # distance to the plane halfway between the nearest pivot and each other one
            gap = cosines[np.arange(len(batch)), home][:, None] - cosines
            row, cell = np.nonzero(gap <= reach * apart[home] + 1e-12)
            here = (home[row] == cell) | _visits(home[row], cell)
            row, cell = row[here], cell[here]
            out = batch.iloc[row].copy()
            out["cell"], out["member"] = cell, home[row] == cell
            yield out

    schema = T.StructType([*vectors.schema, T.StructField("cell", T.IntegerType()), T.StructField("member", T.BooleanType())])
    placed = stored(vectors.mapInPandas(visit, schema), "cells")
    # a crowded cell is cut into blocks; whoever lives in one is a guest in half of the others
    blocks = placed.where("member").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / members).cast("int").alias("blocks"))
    placed = placed.join(F.broadcast(blocks), "cell").select(  # a row for each pivot
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    home = F.pmod(F.xxhash64("id"), "blocks")
    placed = placed.where(~F.col("member") | (home == F.col("block")) | _visits(home, F.col("block")))
    placed = placed.withColumn("member", F.col("member") & (home == F.col("block")))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, cell = None, [], None
        for batch in batches:
            for (c, b, member), rows in batch.groupby(["cell", "block", "member"], sort=False):
                if (c, b) != place:
                    if held or cell:
                        yield (cell or _Cell(pd.concat(held), least)).found()
                    place, held, cell = (c, b), [], None
                if member:
                    held.append(rows)
                else:
                    if not held:
                        continue
                    cell = cell or _Cell(pd.concat(held), least)
                    cell.receive(rows)
        if held:
            yield (cell or _Cell(pd.concat(held), least)).found()

    kind = vectors.schema["id"].dataType.simpleString()
    return placed.select("cell", "block", "member", "id", "copies", "vector").repartition("cell", "block").sortWithinPartitions(
        "cell", "block", F.desc("member")).mapInPandas(join, f"id {kind}, other {kind}, links bigint")


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE,
                 members: int = MEMBERS_PER_CELL) -> DataFrame:
    """``key``, n_links, component_id and kept of every row.

    Two vectors of the same length link when their cosine is at least ``least``. ``component_id``
    is the smallest key reachable by links, and the row with that key is kept. Equal vectors are
    compared once and counted each. Vectors that are null, empty or zero or hold a null or
    non-finite number link with nothing. Keys must be unique.
    """
    own = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stored(own.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                      .select("id", "copies", "vector"), "vectors")
    found = None
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        part = _link_dimension(distinct.where(F.size("vector") == length), least, members)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return own.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                          F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    groups = components(found, "id", "other")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = distinct.join(links, "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "vector", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = stored(joined.where("n_links > 0"), "linked-vectors")
    return own.join(joined, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near duplicates among all embeddings."""
    return link_vectors(read_table(spark, root, "embeddings"))
