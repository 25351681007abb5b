"""Near-duplicate documents by an exact join on the Jaccard distance of their word shingles.

The Jaccard distance of two sets is a metric, but nearly all documents are at distance 1 from
each other and from any pivot, so pivots alone cannot part a corpus. The join therefore works in
two steps.

1. Regions. Put all shingles into one order, rare ones first. Two similar sets then have a
   shingle in common among the first of each, as many as the larger may lack and one more.
   Documents that share such a shingle, directly or through others, make up a region. No link
   crosses regions, and a passage that many documents quote does not tie them together.
2. Pivots. Within a region, a document not yet placed becomes a pivot and draws in everything
   within the distance r of it. Then only pairs from two pivots' cells can still be missing, and
   by the triangle inequality both of such a pair lie within 2r of the other's pivot. These
   boundary documents are compared in full, unless their cells have become one group before.

A region with very many shingles is cut into blocks, and every two blocks are joined by a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.store import stored
from tessera.llm.words import Words, blocks, mix
from tessera.sources.tables import read_table

WORDS, PERCENT = 5, 80
SHINGLES_PER_BLOCK = 4_000_000
TEXT_BYTES = 1 << 18  # cut into shingles at once
_ODD = 0x9E3779B97F4A7C15


def shingle_sets(block: Words, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``words`` words; a shorter text
    is one shingle, and a text without words has none."""
    factors = [np.uint64(pow(_ODD, k + 1, 1 << 64)) for k in range(words)]
    sums = np.zeros(len(block.hashes), np.uint64)
    for k, factor in enumerate(factors):
        sums[:len(sums) - k] += block.hashes[k:] * factor
    sums = mix(sums)
    for begin, end in zip(block.offsets[:-1], block.offsets[1:], strict=True):
        if end - begin >= words:
            own = np.sort(sums[begin:end - words + 1])
            fresh = np.ones(len(own), bool)
            fresh[1:] = own[1:] != own[:-1]
            yield own[fresh]
        elif end > begin:
            whole = (block.hashes[begin:end] * np.array(factors[:end - begin])).sum(dtype=np.uint64)
            yield mix(np.array([whole + np.uint64(end - begin)]))
        else:
            yield sums[:0]


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for a set of shingles."""
    return int((mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def leading(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles among which a set's first ones are, and how many of them are not: the last by
    frequency. In the order of all shingles even ones stand before odd ones, so that only half of
    them need counting; odd ones follow by value."""
    first = len(shingles) * (100 - percent) // 100 + 1
    even = shingles[shingles & np.uint64(1) == 0]
    if len(even) < first:
        even = np.concatenate([even, shingles[shingles & np.uint64(1) == 1][:first - len(even)]])
    return even, max(len(even) - first, 0)


def join_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set: the number of one of the sets that it is connected with by links."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum([0, *sizes])
    names, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(ranks, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    first = np.searchsorted(ranks[order], np.arange(len(names) + 1))
    spread = np.diff(first)
    held_by = spread[ranks]
    # a shingle that no other set has is in no intersection: what is left bounds every similarity
    shared = np.add.reduceat((held_by > 1).astype(np.int64), ends[:-1])
    central = np.argsort(-np.add.reduceat(held_by, ends[:-1]) / sizes, kind="stable")
    mine, touched = np.zeros(len(names), bool), np.zeros(len(sets), bool)
    group = np.arange(len(sets))

    def slices(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = end - begin
        return np.repeat(end - np.cumsum(length), length) + np.arange(length.sum())

    def candidates(one: int, least: int) -> np.ndarray:
        """The other sets that may share ``least`` % with one. Such a set lacks few of its shingles,
        so it has one of the rarest ones."""
        own = ranks[ends[one]:ends[one + 1]]
        rarest = own[np.argsort(spread[own], kind="stable")[:len(own) * (100 - least) // 100 + 1]]
        touched[owners[slices(first[rarest], first[rarest + 1])]] = True
        touched[one] = False
        others = np.flatnonzero(touched)
        touched[others] = False
        most = np.minimum(shared[others], shared[one])
        return others[100 * most >= least * (sizes[one] + sizes[others] - most)]

    def similar(one: int, others: np.ndarray, least: int) -> np.ndarray:
        """Which of the others share ``least`` % with one."""
        if not len(others):
            return np.zeros(0, bool)
        own = ranks[ends[one]:ends[one + 1]]
        mine[own] = True
        at = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        common = np.add.reduceat(mine[ranks[slices(ends[others], ends[others + 1])]], at, dtype=np.int64)
        mine[own] = False
        return 100 * common >= least * (sizes[one] + sizes[others] - common)

    def link(one: int, others: np.ndarray) -> None:
        joined = np.unique(group[others])
        joined = joined[joined != group[one]]
        if len(joined):
            group[np.isin(group, joined)] = group[one]

    # sets that share most with the others come first: an original draws in its edited copies
    cell, near, done = np.full(len(sets), -1), {}, np.zeros(len(sets), bool)
    for pivot in central.tolist():
        if cell[pivot] < 0:
            done[pivot] = True
            if not len(candidates(pivot, percent)):
                continue  # links with nothing
            others = candidates(pivot, max(2 * percent - 100, 0))
            others = others[similar(pivot, others, max(2 * percent - 100, 0))]
            linked = similar(pivot, others, percent)
            link(pivot, others[linked])
            cell[pivot] = pivot
            cell[others[linked & (cell[others] < 0)]] = pivot
            near[pivot] = others[~linked]
    for pivot, visitors in near.items():
        for one in visitors[~done[visitors]].tolist():
            if group[one] != group[pivot]:
                others = candidates(one, percent)
                others = others[group[others] != group[one]]
                link(one, others[similar(one, others, percent)])
                done[one] = True
    return group


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """``key``, n_shingles and component_id of every row.

    Words are separated by ASCII white space, A-Z lower-cased. Two documents link when the
    intersection of their sets of ``words``-word shingles has at least ``percent`` % of the size of
    the union (50 or more); ``component_id`` is the smallest key reachable by links. A text of fewer
    words is one shingle; null, empty and blank texts have none and link with nothing. Equal texts
    are compared once. Rows with the same key are separate documents.
    """
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    @F.pandas_udf("size bigint, number bigint")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(s), set_number(s)) for _, block in blocks(texts.tolist(), most=TEXT_BYTES) for s in shingle_sets(block, words)]
        return pd.DataFrame(rows, columns=["size", "number"])

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for _, block in blocks(batch["text"].tolist(), most=TEXT_BYTES):
                found, about = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
                for own_set in shingle_sets(block, words):
                    number = set_number(own_set)
                    if len(own_set) and number not in seen:
                        seen.add(number)
                        first, spare = leading(own_set, percent)
                        found.append(first)
                        about.append(np.tile(np.array([[number, spare]], np.int64), (len(first), 1)))
                number, spare = np.concatenate(about).T
                yield pd.DataFrame({"shingle": np.concatenate(found).astype(np.int64), "number": number, "spare": spare})

    sets = stored(own.select("id", describe("text").alias("set")).select("id", "set.*"), "shingle-sets")
    leads = own.select("text").mapInPandas(lead, "shingle bigint, number bigint, spare bigint")
    shared = leads.withColumn("held_by", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("held_by > 1")
    last = F.dense_rank().over(Window.partitionBy("number").orderBy(F.desc("held_by"), F.desc("shingle")))
    first_ones = shared.withColumn("last", last).where("last > spare")
    least = F.min("number").over(Window.partitionBy("shingle"))
    touching = first_ones.withColumn("least", least).where("least != number").select("least", "number").distinct()
    regions = components(touching, "least", "number")
    regions = stored(regions.unionByName(regions.select(F.col("component").alias("node"), "component").distinct()), "regions")

    first = sets.where("size > 0").groupBy("number").agg(F.min("id").alias("id"), F.first("size").alias("size"),
                                                         F.count(F.lit(1)).alias("copies"))
    first = stored(first.join(regions, first["number"] == regions["node"], "left").where("copies > 1 or component is not null")
                   .select("number", "id", "size", F.col("component").alias("region")), "distinct-sets")
    cuts = first.where("region is not null").groupBy("region").agg(
        F.ceil(F.sum("size") / SHINGLES_PER_BLOCK).cast("int").alias("blocks"))
    placed = first.join(cuts, "region").withColumn("block", F.pmod(F.xxhash64("number"), "blocks").cast("int"))
    placed = stored(placed.select("id", "number", "region", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
                    .select("id", "number", "region", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b")),
                    "places")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, numbers, held = None, [], []

        def groups() -> pd.DataFrame:
            found = np.array(numbers, np.int64)
            return pd.DataFrame({"number": found, "other": found[join_region(held, percent)] if len(held) > 1 else found})

        for batch in batches:
            places = list(zip(batch["region"], batch["a"], batch["b"], batch["number"], strict=True))
            for begun, block in blocks(batch["text"].tolist(), most=TEXT_BYTES):
                for at, own_set in enumerate(shingle_sets(block, words), begun):
                    *here, number = places[at]
                    if here != place:
                        if held:
                            yield groups()
                        place, numbers, held = here, [], []
                    if set_number(own_set) == number and number not in numbers[-1:]:
                        numbers.append(number)
                        held.append(own_set)
        if held:
            yield groups()

    # shuffled at every size, so that the plan for a small corpus is also the one for a large corpus
    texts = own.join(placed.hint("merge"), "id").select("region", "a", "b", "number", "text").repartition("region", "a", "b")
    linked = stored(texts.sortWithinPartitions("region", "a", "b", "number").mapInPandas(join, "number bigint, other bigint"),
                    "set-links")
    groups = components(linked, "number", "other")
    roots = first.join(groups, first["number"] == groups["node"], "left").select(
        "number", "id", F.coalesce("component", "number").alias("root"))
    roots = stored(roots, "set-groups")
    least = stored(roots.groupBy("root").agg(F.min("id").alias("component_id")), "group-names")
    named = stored(roots.join(least, "root").select("number", "component_id"), "named-sets")
    return sets.join(named, "number", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).cast(kind).alias("component_id"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_documents(read_table(spark, root, "documents"), words=4, percent=85)
