"""Packing documents into training sequences of fixed length, with few sequences.

Only the number of pieces of each length matters to how full sequences can be, and there are
at most as many lengths as a sequence has tokens. So the packing is planned on that small
table of counts and afterwards dealt out to the pieces, which are numbered within their
length by a distributed count.

The plan first applies the dominance reduction of Martello and Toth: where one sequence
holding the longest open piece is at least as good as every other that could hold it, it is
fixed and its pieces leave the instance. Best fit, longest first, packs what remains.
"""

from __future__ import annotations

import math
import os
import re
import uuid
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# A space between two other characters. Byte-level tokenizers always begin a word with it.
SPACE = re.compile(r" (?<=\S )(?=\S)")
# Bounds of a worker's dictionary of stretches.
MOST_STRETCHES, LONGEST_STRETCH = 1 << 20, 64


class _Stretches(dict):
    """The ids of each stretch of text with the space before it, encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.get(stretch) or self.encode(" " + stretch)
        if len(stretch) <= LONGEST_STRETCH:
            if len(self) >= MOST_STRETCHES:  # those in use come back from the older ones
                self.older = dict(self)
                self.clear()
            self[stretch] = ids
        return ids


class Encoder:
    """Gives texts' ids by the byte-level tokenizer in a JSON file, without ids that frame a text.

    Such a tokenizer encodes each word by itself, so a text can be cut at spaces, and the ids of
    stretches seen before come from a dictionary. Texts that hold one of the tokenizer's own marks
    are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.stretches = _Stretches(self.encode)

    def encode(self, text: str) -> bytes:
        # the call for many texts doesn't track where tokens stand, which makes it the faster one for a single text too
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit numbers."""
        if any(mark in text for mark in self.marks):
            return self.encode(text)
        first, *others = SPACE.split(text)
        return self.encode(first) + b"".join(map(self.stretches.__getitem__, others))


@lru_cache(maxsize=1)
def encoder_of(path: str, run: str) -> Encoder:
    """The tokenizer's encoder, kept with its dictionary for a worker's later tasks of the same run."""
    return Encoder(path)


def document_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, piece, start, length and ids_crc32 of every piece of every document.

    A document is its text's ids and the closing id; a null or empty text has the closing id
    alone. Documents longer than ``length`` are cut so that all pieces but the first are full.
    """
    run = uuid.uuid4().hex

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder_of(tokenizer, run)
        for batch in batches:
            rows = []
            for own, body in zip(batch["key"], batch["text"], strict=True):
                ids = (encode(body) if body else b"") + array("I", [END_OF_DOCUMENT]).tobytes()
                total = len(ids) // 4
                ends = range((total - 1) % length + 1, total + 1, length)
                for n, end in enumerate(ends):
                    start = ends[n - 1] if n else 0
                    rows.append((own, n, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _fix_dominant(left: Counter, size: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Fixes every sequence that provably dominates the others with its longest piece, and
    takes its pieces out of ``left``.

    Next to the longest piece, the longest other that fits is at least as good as any set of
    pieces whose total it reaches. That holds if it fills the gap, or if no two pieces fit.
    """
    fixed, lengths = [], sorted(left)
    for long in reversed(list(lengths)):
        while left[long]:
            if lengths[-1] != long:
                break
            gap, alone = size - long, left[long]
            at = bisect_left(lengths, gap + 1) - 1
            if at < 0:
                fixed.append((alone, ((long, 1),)))
                used = {long: alone}
            else:
                other = lengths[at]
                if other == long and alone == 1:
                    at -= 1
                    if at < 0:
                        fixed.append((1, ((long, 1),)))
                        left[long] = 0
                        lengths.remove(long)
                        break
                    other = lengths[at]
                least = lengths[0] * 2 if left[lengths[0]] > 1 else lengths[0] + (lengths[1] if len(lengths) > 1 else size)
                if other != gap and least <= gap:
                    return fixed + _fix_exact(left, lengths, size)
                many = alone // 2 if other == long else min(alone, left[other])
                fixed.append((many, ((long, 2),) if other == long else ((long, 1), (other, 1))))
                used = {long: 2 * many} if other == long else {long: many, other: many}
            for piece, n in used.items():
                left[piece] -= n
                if not left[piece]:
                    lengths.remove(piece)
    return fixed


def _fix_exact(left: Counter, lengths: list[int], size: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Pairs that fill a sequence exactly dominate whatever else could hold either piece."""
    fixed = []
    for long in [x for x in reversed(lengths) if 2 * x >= size]:
        other = size - long
        many = left[long] // 2 if other == long else min(left[long], left[other])
        if many:
            fixed.append((many, ((long, 2),) if other == long else ((long, 1), (other, 1))))
            left[long] -= 2 * many if other == long else many
            if other != long:
                left[other] -= many
    return fixed


def _best_fit(left: Counter, size: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Best fit, longest piece first. Equally filled sequences are kept as one group."""
    groups: dict[int, list] = {}
    gaps: list[int] = []
    done = []

    def keep(gap: int, group: tuple) -> None:
        if not gap:
            done.append(group)
            return
        if gap not in groups:
            groups[gap] = []
            insort(gaps, gap)
        groups[gap].append(group)

    for piece in sorted((x for x in left if left[x]), reverse=True):
        rest = left[piece]
        while rest:
            at = bisect_left(gaps, piece)
            if at == len(gaps):
                gap, (many, held) = size, (math.ceil(rest / (size // piece)), ())
            else:
                gap = gaps[at]
                many, held = groups[gap].pop()
                if not groups[gap]:
                    del groups[gap], gaps[at]
            each = gap // piece
            full = min(many, rest // each)
            if full:
                keep(gap - each * piece, (full, (*held, (piece, each))))
            rest -= full * each
            if full < many:
                some = 1 if rest else 0
                if some:
                    keep(gap - rest * piece, (1, (*held, (piece, rest))))
                    rest = 0
                if many - full - some and held:
                    keep(gap, (many - full - some, held))
    return done + [group for gap in gaps for group in groups[gap]]


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """How to fill sequences: (number of sequences, ((piece length, pieces of it in each), ...))."""
    left = Counter({k: v for k, v in counts.items() if v})
    return _fix_dominant(left, size) + _best_fit(left, size)


def _places(plan: list) -> np.ndarray:
    """For the pieces of each length from a first number on: (length, first number, pieces in
    a sequence, first sequence, offset there), sorted."""
    rows, seen, base = [], Counter(), 0
    for many, held in plan:
        offset = 0
        for piece, each in held:
            rows.append((piece, seen[piece], each, base, offset))
            seen[piece] += many * each
            offset += piece * each
        base += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The pieces of :func:`document_pieces`, each with its sequence_id and its offset there.

    Offsets leave no gaps and no sequence holds more than ``length`` tokens. Rows with the same
    key are separate documents. An empty table gives no pieces.
    """
    pieces = stored(document_pieces(docs, tokenizer, length, key, text), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``length`` rows
    runs = max(1, math.isqrt(sum(counts.values())))  # so that neither a run nor the list of runs is long
    pieces = pieces.withColumn("run", F.pmod(F.xxhash64("key", "piece"), F.lit(runs)))
    starts = pieces.groupBy("length", "run").count().select("length", "run", F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "run").orderBy("key", "piece", "ids_crc32")
    numbered = pieces.join(starts, ["length", "run"]).withColumn("number", F.col("before") + F.row_number().over(order) - 1)
    places = _places(plan_sequences(counts, length))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (places[:, 0].astype(np.uint64) << np.uint64(48)) + places[:, 1].astype(np.uint64)
        own = (size.to_numpy().astype(np.uint64) << np.uint64(48)) + number.to_numpy().astype(np.uint64)
        row = places[np.searchsorted(key, own, side="right") - 1]
        nth = number.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2],
                             "offset": row[:, 4] + nth % row[:, 2] * row[:, 0]})

    return numbered.withColumn("at", place("length", "number")).select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
