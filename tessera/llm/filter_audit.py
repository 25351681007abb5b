"""What each filter of a cleaning chain removes, in every order that the filters could be applied in.

For every part of a corpus and every filter there is a sorted list of the documents that fail it,
cut into ranges of document numbers. A filter's share in a chain is the difference between its
list and the union of the lists of the filters before it. Lists are merged by galloping: the
list with the smallest head is copied up to the next list's head, which is found in steps that
double. Only the sizes leave a range, so adding them up gives the sizes for the whole part.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import combinations, permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import ROW, stored
from tessera.sources.tables import read_table

# Document numbers in a range: bounds the lists that a task holds at once.
RANGE = 1 << 16
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def gallop(ids: Sequence[int], least: int, at: int) -> int:
    """The first place from ``at`` on whose id is not below ``least``."""
    step = 1
    while at + step < len(ids) and ids[at + step] < least:
        at += step
        step *= 2
    return bisect_left(ids, least, at, min(at + step, len(ids)))


def union(lists: Sequence[Sequence[int]]) -> list[int]:
    """The ids in any of the sorted lists, sorted."""
    out: list[int] = []
    heads = [(ids[0], n, 0) for n, ids in enumerate(lists) if len(ids)]
    heapify(heads)
    while heads:
        first, n, at = heappop(heads)
        ids = lists[n]
        if heads and heads[0][0] == first:
            end = at + 1  # the other list gives it
        else:
            end = gallop(ids, heads[0][0], at) if heads else len(ids)
            out += ids[at:end]
        if end < len(ids):
            heappush(heads, (ids[end], n, end))
    return out


def difference(ids: Sequence[int], others: Sequence[int]) -> list[int]:
    """The sorted ids that are not among the others, which are sorted, too."""
    out: list[int] = []
    at = there = 0
    while at < len(ids):
        there = gallop(others, ids[at], there)
        if there == len(others):
            return out + list(ids[at:])
        end = gallop(ids, others[there], at)
        out += ids[at:end]
        at = end + (end < len(ids) and ids[end] == others[there])
    return out


def audit_filters(rows: DataFrame, part: Column, filters: Sequence[str], watched: Sequence[str]) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``filters`` names boolean columns of ``rows`` that are true where a row fails the filter, and
    ``watched`` those whose losses are counted; null is false. Columns: part (null is the empty
    string), filter_order (the filters' names joined), step (from 1), kept (rows left after it),
    removed (by it), redundant (rows that fail it but were gone before), unique_fails (rows that
    fail it only), ``<name>_lost`` for each watched column, and shapley (rows that the filter
    removes, summed over all orders). An empty table gives no rows.
    """
    names = [*filters, *watched]
    flags = stored(rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"),
                               *[F.col(n).alias(f"in{i}") for i, n in enumerate(names)],
                               F.monotonically_increasing_id().alias(ROW)), "filter-flags")
    place = F.pmod(F.col(ROW), F.lit(RANGE)).cast("int")
    lists = flags.groupBy("part", F.floor(F.col(ROW) / RANGE).alias("range")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sort_array(F.collect_list(F.when(F.col(f"in{i}"), place))).alias(f"in{i}") for i in range(len(names))])
    # few bytes, but much to merge: spread over all tasks
    lists = lists.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part", "range")
    before = ["".join(c) for n in range(len(filters)) for c in combinations(sorted(filters), n)]
    lost = [f"{n}_lost" for n in watched]
    sizes = ["total", "gone", "failing", "removed", *lost]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for part_name, _, total, *held in batch.itertuples(index=False, name=None):
                held = [ids.tolist() for ids in held]
                failing, marked = dict(zip(filters, held, strict=False)), held[len(filters):]
                for earlier in before:
                    gone = union([failing[f] for f in earlier])
                    for f in filters:
                        if f not in earlier:
                            fresh = difference(failing[f], gone)
                            out.append((part_name, earlier, f, total, len(gone), len(failing[f]), len(fresh),
                                        *[len(fresh) - len(difference(fresh, ids)) for ids in marked]))
            yield pd.DataFrame(out, columns=["part", "before", "filter", *sizes]).groupby(
                ["part", "before", "filter"], as_index=False).sum()

    found = lists.mapInPandas(merge, "part string, before string, filter string, " + ", ".join(f"`{s}` bigint" for s in sizes))
    found = found.groupBy("part", "before", "filter").agg(*[F.sum(s).alias(s) for s in sizes])
    n, own = len(filters), Window.partitionBy("part", "filter")  # 2 ** (n - 1) rows each
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.length("before") + 1)
    found = found.withColumns({
        "unique_fails": F.max(F.when(F.length("before") == n - 1, F.col("removed"))).over(own),
        "shapley": F.sum(orders * F.col("removed")).over(own)})
    steps = rows.sparkSession.createDataFrame(
        [("".join(order), k + 1, order[k], "".join(sorted(order[:k]))) for order in permutations(filters) for k in range(n)],
        "filter_order string, step int, filter string, before string")
    return found.join(F.broadcast(steps), ["filter", "before"]).select(  # as many rows as the filters have orders and steps
        "part", "filter_order", "step", (F.col("total") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *lost, "shapley")


def text_failures(docs: DataFrame, key: str = "doc_id", text: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """``key``, the columns ``also`` and which filters each whole text fails: A (few words), B (few distinct
    words), C (many capitals), D (holds marks of markup or tables) and E (repeats the text of a row
    with a smaller key).

    Null is an empty text. Rows with the same key don't repeat each other; rows without a key
    count as the last ones.
    """
    @F.pandas_udf("A boolean, B boolean, C boolean, D boolean, digest binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for body in texts:
            data = (body or "").encode("utf-8", "surrogatepass")
            words = data.split()
            out.append((len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
                        100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(body or ""),
                        len(data.translate(None, MARKS)) < len(data), hashlib.sha256(data).digest()))
        return pd.DataFrame(out, columns=["A", "B", "C", "D", "digest"])

    judged = stored(docs.select(F.col(key).alias("__key"), judge(text).alias("__found"), *also).select("__key", "__found.*", *also),
                    "filter-failures")
    # joined on the key as well, so that many equal texts spread over the tasks
    first = judged.groupBy("digest").agg(F.min("__key").alias("first")).withColumnRenamed("digest", "of")
    joined = judged.join(first, (F.col("digest") == F.col("of")) & F.col("__key").eqNullSafe(F.col("first")), "left")
    return joined.select(F.col("__key").alias(key), "A", "B", "C", "D", F.col("of").isNull().alias("E"), *also)


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """The five text filters in all their orders, for every source of the documents."""
    failures = text_failures(read_table(spark, root, "documents"), also=["source"])
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failures.join(labels, "doc_id", "left"), F.col("source"), "ABCDE", ["good", "toxic"])
