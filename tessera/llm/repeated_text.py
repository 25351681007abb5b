"""Removing passages that an earlier document has already, found by sorting suffixes.

A stretch of ``LENGTH`` bytes that repeats is removed wherever it stands but in the first document
that holds it. All stretches would have to be sorted to find them, so they are dealt out first:

1. Each stretch has an anchor, the run of ``ANCHOR`` bytes within it whose hash is smallest. Equal
   stretches have equal anchors, and neighbouring ones mostly share theirs. A stretch whose
   anchor stands in one document only can't repeat elsewhere.
2. What is left is cut into segments, each with the stretches around one anchor. Equal segments
   are counted once, for the first document that holds them. Every stretch reaches at least
   (``LENGTH`` - ``ANCHOR``) / 2 bytes beyond its anchor on one side. So a segment repeats nothing if no
   segment of another document has the same anchor and the same bytes on either side of it.
3. Other segments are cut out, and those of the same anchors go to the same task. Where the first
   ``HEAD`` bytes of none of its stretches begin a stretch of another document, a segment repeats
   nothing. The suffixes of the others are sorted (:mod:`tessera.llm.induced_sort`). Stretches that share ``LENGTH`` bytes with
   their neighbours in that order are the same, and repeat unless their document is the first of them.
4. Each document puts together what its segments say. In any but the first document with an
   equal segment, the whole segment repeats.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.induced_sort import BREAK, END, FIRST, falling_suffixes, scratch
from tessera.llm.store import ROW, briefly_stored, free_shuffles, stored
from tessera.llm.words import byte_values, mix, run_hashes
from tessera.sources.tables import read_table

LENGTH = 50
ANCHOR = 16  # a power of 2
HEAD = 32  # a multiple of 8
STRETCHES = 63  # most stretches in a segment, so that a number has a bit for each
SIDE = 13  # bits kept of the bytes on either side of an anchor
_ODD = 0x9E3779B97F4A7C15
_AHEAD = np.uint64(63)  # more than LENGTH - ANCHOR
_PLACE = 37  # bits for a segment's first stretch and number of stretches
_BLOCK = 1 << 18  # bytes that are worked on at once
_SLOTS = 1 << 22  # of the table of heads; two heads in one slot only cost some sorting
SEGMENT_BYTES = 1 << 25  # that a task sorts, unless an anchor has more
_LETTERS = bytes((byte + FIRST) % 256 for byte in range(256))  # UTF-8 doesn't use the last bytes


def anchors(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """The segments of the texts: number of the text, first stretch, stretches, anchor's hash, segment's hash,
    and ``SIDE`` bits for what stands left of the anchor and as many for what stands right of it."""
    begun, held, size = 0, [], 0
    for n, text in enumerate([*texts, None]):
        if held and (text is None or size + len(text) > _BLOCK):
            yield _anchors(begun, held)
            begun, held, size = n, [], 0
        if text is not None:
            held.append(text)
            size += len(text)


def _anchors(begun: int, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 6
    values, width = byte_values()[data], 1
    hashes = values
    while width < ANCHOR:
        hashes = hashes[:-width] + np.uint64(pow(_ODD, width, 1 << 64)) * hashes[width:]
        width *= 2
    mixed, reach, width = mix(hashes), LENGTH - ANCHOR + 1, 1
    # the last bits tell how far on the anchor is; of equal ones, the first counts
    least = mixed & ~_AHEAD
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:] + np.uint64(step))
        width += step
    # a stretch lies within its text
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    inside = owner[:len(least)] == owner[LENGTH - 1:]
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[:-1] - least[1:] != 1) | (inside[1:] != inside[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1])
    first = np.flatnonzero(fresh)
    # where an anchor is repeated at once, as in a ruled line, stretches stay together if their surroundings are alike
    anchor, at, far = least[first] & ~_AHEAD, first + (least[first] & _AHEAD).astype(np.int64), (LENGTH - ANCHOR) // 2
    left, right = (mixed[np.clip(at + by, 0, len(mixed) - 1)] >> np.uint64(64 - SIDE) for by in (-far, far))
    sides = (left << np.uint64(SIDE) | right).astype(np.int64)
    fresh = np.ones(len(first), bool)
    for own in (anchor, sides, inside[first], owner[first]):
        fresh[1:] &= own[1:] == own[:-1]
    fresh[1:] = ~fresh[1:]
    first, anchor, sides = first[fresh], anchor[fresh], sides[fresh]
    count = np.diff(first, append=len(least))
    within = inside[first]
    first, count, anchor, sides = first[within], count[within], anchor[within], sides[within]
    if len(count) and count.max() > STRETCHES:
        parts = -(-count // STRETCHES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, count = np.repeat(first, parts) + STRETCHES * nth, np.minimum(np.repeat(count, parts) - STRETCHES * nth, STRETCHES)
        anchor, sides = np.repeat(anchor, parts), np.repeat(sides, parts)
    text = owner[first]
    return (begun + text, first - (ends - np.diff(ends, prepend=0))[text], count,
            anchor.astype(np.int64), run_hashes(values, first, first + count + LENGTH - 1).astype(np.int64), sides)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeats(text: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each segment, a bit for each of its stretches: whether a segment of a smaller row holds it.
    ``text`` holds the segments' bytes as letters, with a break after each and the end."""
    begin = np.cumsum(sizes + 1) - sizes - 1
    hits = np.zeros(len(sizes), np.int64)

    def judge(suffixes: np.ndarray, fresh: np.ndarray) -> None:
        owner = np.searchsorted(begin, suffixes, side="right") - 1
        place = suffixes - begin[owner]
        group, own = np.cumsum(fresh) - 1, rows[owner]
        first = np.minimum.reduceat(own, np.flatnonzero(fresh))
        found = (place + LENGTH <= sizes[owner]) & (own > first[group])
        np.bitwise_or.at(hits, owner[found], np.int64(1) << place[found])

    held = [np.zeros(0, np.int64)]
    for suffixes, shared in falling_suffixes(text):
        # suffixes that share less with both neighbours repeat nothing
        starts = np.flatnonzero(shared < LENGTH)
        if not len(starts):
            held.append(suffixes)
            continue
        done = np.concatenate([*held, suffixes[:starts[-1]]])
        fresh = np.concatenate([np.arange(sum(map(len, held))) == 0, shared[:starts[-1]] < LENGTH])
        if len(done):
            fresh[0] = True
            alone = fresh & np.append(fresh[1:], True)
            judge(done[~alone], fresh[~alone]) if not alone.all() else None
        held = [suffixes[starts[-1]:]]
    done = np.concatenate(held)
    if len(done) > 1:
        judge(done, np.arange(len(done)) == 0)
    return hits


def may_repeat(text: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether the first ``HEAD`` bytes of some stretch of each segment also begin one of another row.
    ``text`` is as in :func:`repeats`."""
    ends = np.cumsum(sizes + 1)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], _BLOCK)), len(sizes)))
    words = np.ndarray((len(text) - HEAD + 1, HEAD // 8), np.uint64, text, strides=(1, 8))

    def heads() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first, last in zip(cuts, cuts[1:], strict=False):
            count = sizes[first:last] - LENGTH + 1
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found = words[np.repeat((ends - sizes - 1)[first:last], count) + nth]
            slots = found[:, 0]
            for column in found.T[1:]:
                slots = mix(slots) + column
            yield np.repeat(np.arange(first, last), count), (mix(slots) % np.uint64(_SLOTS)).astype(np.int64)

    held, shared, out = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, bool), np.zeros(len(sizes), bool)
    for owner, slots in heads():
        held[slots] = rows[owner]
    for owner, slots in heads():
        shared[slots[held[slots] != rows[owner]]] = True
    for owner, slots in heads():
        out[owner[shared[slots]]] = True
    return out


def sorted_repeats(text: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """:func:`repeats`, with only those segments sorted that may repeat something."""
    hits, left = np.zeros(len(sizes), np.int64), may_repeat(text, sizes, rows)
    if left.any():
        ends, at = np.cumsum(sizes + 1), 0
        kept = scratch(int((sizes[left] + 1).sum()) + 1, np.uint8)  # ends with END, which is 0
        for first in range(0, len(sizes), _BLOCK // LENGTH):
            own = slice(first, first + _BLOCK // LENGTH)
            part = text[ends[first] - sizes[first] - 1:ends[own][-1]][np.repeat(left[own], sizes[own] + 1)]
            kept[at:at + len(part)] = part
            at += len(part)
        hits[left] = repeats(kept, sizes[left], rows[left])
    return hits


def cut_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """anchor, segment (its bytes), row and number of the segments in the lists ``anchors``, ``places`` and
    ``numbers`` of each text, in frames of about ``_BLOCK`` bytes."""
    columns = ["anchor", "segment", "row", "number"]
    for batch in batches:
        out, held = [], 0
        for row, body, *found in zip(*(batch[c] for c in ("row", "text", "anchors", "places", "numbers")), strict=True):
            data = _encoded(body)
            for anchor, place, number in zip(*(f.tolist() for f in found), strict=True):
                segment = data[place >> 6:(place >> 6) + (place & 63) + LENGTH - 1]
                out.append((anchor, segment, row, number))
                held += len(segment)
                if held >= _BLOCK:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=columns)


def without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What :func:`remove_repeats` returns of each text, in frames of about ``_BLOCK`` bytes. ``places`` and
    ``numbers`` list the text's segments; ``judged`` and ``hits`` those that it is the first to hold."""
    bits = np.arange(STRETCHES)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"key": "Int64"})

    for batch in batches:
        out, held = [], 0
        for own, body, places, numbers, judged, hits_of in zip(
                *(batch[c] for c in ("key", "text", "places", "numbers", "judged", "hits")), strict=True):
            kept = data = _encoded(body)
            removed = spans = 0
            if places is not None:
                known = dict(zip(judged.tolist(), hits_of.tolist(), strict=True)) if judged is not None else {}
                change = np.zeros(len(data) + 1, np.int32)
                for place, number in zip(places.tolist(), numbers.tolist(), strict=True):
                    begin, count, hits = place >> 6, place & 63, known.get(number)
                    if hits is None:
                        change[begin] += 1
                        change[begin + count + LENGTH - 1] -= 1
                    elif hits:
                        at = begin + np.flatnonzero(hits >> bits & 1)
                        change[at] += 1
                        change[at + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed = int(np.count_nonzero(gone))
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if removed else data
            out.append((own, len(data), removed, spans, kept))
            held += len(kept)
            if held >= _BLOCK:
                yield frame(out)
                out, held = [], 0
        if out:
            yield frame(out)


def may_share(segments: DataFrame) -> DataFrame:
    """Adds to segments ``shares``: whether one of another row has the same anchor and the same bytes ``left`` or ``right`` of it."""
    def shared(side: str) -> Column:
        alike = Window.partitionBy("anchor", side)
        return F.min("row").over(alike) < F.max("row").over(alike)

    return segments.withColumn("shares", shared("left")).withColumn("shares", F.col("shares") | shared("right"))


def _in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts with a number for each row that follows the order of the keys: the key itself if it
    is there once in every row."""
    own = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    if not own.groupBy("key").count().where("count > 1 or key is null").limit(1).count():
        return own.withColumn(ROW, F.col("key"))
    return stored(own.orderBy(F.col("key").asc_nulls_last(), F.xxhash64("text")).withColumn(ROW, F.monotonically_increasing_id()),
                  "ordered-texts")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes left) of every row.

    Texts are UTF-8 bytes, null being empty. A byte is removed if it is in a stretch of ``LENGTH``
    bytes that also stands in a document with a smaller key; what is removed there counts, too. Keys
    are whole numbers. Rows without a key come last, and rows with the same key count in an order
    drawn from their texts, so of repeated rows one stays whole.
    """
    rows = _in_order(docs, key, text)

    spark, texts = docs.sparkSession, rows.select(F.col(ROW).alias("row"), "key", "text")

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["row"].to_numpy()
            for owner, first, count, anchor, number, sides in anchors([_encoded(t) for t in batch["text"]]):
                # one number with the sides on top, which takes less of the shuffle than two
                yield pd.DataFrame({"anchor": anchor, "row": own[owner], "place": sides << _PLACE | first << 6 | count, "number": number})

    leads = texts.select("row", "text").mapInPandas(lead, "anchor bigint, row bigint, place bigint, number bigint")
    shared = leads.groupBy("anchor").agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least < most").select("anchor")
    shared = stored(shared, "shared-anchors")
    free_shuffles(spark)
    segments = stored(leads.join(shared.hint("merge"), "anchor").select(
        "anchor", "row", F.col("place").bitwiseAND((1 << _PLACE) - 1).alias("place"), "number",
        F.shiftright("place", _PLACE).cast("int").alias("sides")), "segments")
    free_shuffles(spark)
    firsts = segments.groupBy("anchor", "number").agg(F.min(F.struct("row", "place", "sides")).alias("first")).select("anchor", "number", "first.*")
    firsts = may_share(firsts.withColumn("left", F.shiftright("sides", SIDE)).withColumn(
        "right", F.col("sides").bitwiseAND((1 << SIDE) - 1))).select("anchor", "number", "row", "place", "shares")
    size = F.sum(F.col("place").bitwiseAND(63) + LENGTH)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, rows, numbers = [], [], []
        with tempfile.TemporaryFile() as file:
            for batch in batches:
                for segment in batch["segment"]:
                    file.write(segment.translate(_LETTERS) + bytes([BREAK]))
                sizes.append(batch["segment"].map(len).to_numpy(np.int64))
                rows.append(batch["row"].to_numpy())
                numbers.append(batch["number"].to_numpy())
            if sum(map(len, sizes)):
                file.write(bytes([END]))
                file.flush()
                first = np.concatenate(rows)
                hits = sorted_repeats(np.memmap(file, np.uint8, "r"), np.concatenate(sizes), first)
                yield pd.DataFrame({"row": first, "number": np.concatenate(numbers), "hits": hits})

    # Cut segments are stored as they follow each other in a text, where they overlap and so take little
    # space. The texts' shuffle can then go before the sort needs the disk.
    with briefly_stored(firsts, "first-segments") as firsts:
        free_shuffles(spark)
        sharing = firsts.where("shares")
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (sharing.agg(size).first()[0] or 0) // SEGMENT_BYTES)
        found = sharing.groupBy("row").agg(F.collect_list(F.struct("anchor", "place", "number")).alias("found"))
        # lists of numbers take far less of a task's memory than a list of structs
        with briefly_stored(texts.select("row", "text").join(found.hint("merge"), "row").select(
                "row", "text", F.col("found.anchor").alias("anchors"), F.col("found.place").alias("places"),
                F.col("found.number").alias("numbers")).mapInPandas(
                cut_segments, "anchor bigint, segment binary, row bigint, number bigint"), "cut-segments") as pieces:
            free_shuffles(spark)
            judged = stored(pieces.repartition(parts, "anchor").mapInPandas(sort, "row bigint, number bigint, hits bigint").union(
                firsts.where("not shares").select("row", "number", F.lit(0).cast("bigint"))), "repeats")
    free_shuffles(spark)

    places = segments.groupBy("row").agg(F.collect_list(F.struct("place", "number")).alias("places"))
    judged = judged.groupBy("row").agg(F.collect_list(F.struct("number", "hits")).alias("firsts"))
    return texts.join(places.join(judged, "row", "left").hint("merge"), "row", "left").select(
        "key", "text", F.col("places.place").alias("places"), F.col("places.number").alias("numbers"),
        F.col("firsts.number").alias("judged"), "firsts.hits").mapInPandas(
        without_repeats, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumn(
        "key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as a checksum."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
