"""Sorted suffixes and the removal of repeated passages against plain Python."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import induced_sort, repeated_text
from tessera.llm.induced_sort import falling_suffixes
from tessera.llm.repeated_text import LENGTH, remove_repeats
from tessera.llm.store import FREES_SHUFFLES, briefly_stored, stored


@pytest.mark.parametrize(("short", "memory", "chunk"), [(1 << 21, 1 << 28, 1 << 20), (0, 1 << 28, 1 << 20), (0, 200, 32)])
def test_suffixes_are_sorted(monkeypatch, short, memory, chunk):
    for name, value in (("SHORT", short), ("MEMORY", memory), ("_CHUNK", chunk), ("_RANGE", 1 << 15 if chunk > 32 else 20)):
        monkeypatch.setattr(induced_sort, name, value)
    rng = np.random.default_rng(1)
    for letters in (1, 2, 3, 5, 240):
        for size in (10, 60, 400):
            text = rng.integers(1, 1 + letters, size).astype(np.uint8)
            for text in (text, np.tile(text, 3), np.repeat(text, 3)):
                data = np.append(text, 0).astype(np.uint8)
                plain = data.tobytes()
                found, shared = (np.concatenate(c).tolist() for c in zip(*falling_suffixes(data), strict=True))
                assert found == sorted(range(len(data)), key=lambda i: plain[i:], reverse=True)
                for a, b, n in zip(found, found[1:], shared[1:], strict=False):
                    n = min(n, 240)
                    assert plain[a:a + n] == plain[b:b + n] and (n == 240 or plain[a + n:a + n + 1] != plain[b + n:b + n + 1])


def left_over(texts: list[bytes], order: list[int]) -> list[tuple[int, int, int, bytes]]:
    seen, out = set(), {}
    for i in order:
        data = texts[i]
        own = [data[p:p + LENGTH] for p in range(len(data) - LENGTH + 1)]
        gone = [False] * len(data)
        for p, stretch in enumerate(own):
            if stretch in seen:
                gone[p:p + LENGTH] = [True] * LENGTH
        seen |= set(own)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return [out[i] for i in range(len(texts))]


def test_repeats_are_removed(spark, documents):
    rng = np.random.default_rng(2)
    pool = ["".join(map(chr, rng.integers(97, 101, rng.integers(30, 200)))) for _ in range(12)] + [" " * 400, "ab" * 150, "né漢😀" * 20]
    texts: list[str | None] = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 50]
    texts += ["".join(pool[i] for i in rng.integers(0, len(pool), rng.integers(1, 6))) for _ in range(80)]
    plain = [(t or "").encode() for t in texts]
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(documents(texts)).collect()}
    assert got == dict(enumerate(left_over(plain, list(range(len(texts))))))
    assert remove_repeats(documents(texts).limit(0)).collect() == []


def test_only_segments_that_may_repeat_are_sorted(monkeypatch):
    rng = np.random.default_rng(3)
    passages = [rng.integers(2, 240, 80).astype(np.uint8) for _ in range(3)]
    segments = [p[at:at + 60] for p in passages for at in (0, 5, 20)] + [rng.integers(2, 240, 70).astype(np.uint8) for _ in range(400)]
    text = np.concatenate([*(np.append(s, 1) for s in segments), [0]]).astype(np.uint8)
    sizes, rows = np.array([len(s) for s in segments]), np.arange(len(segments)) % 400
    whole, seen = repeated_text.repeats(text, sizes, rows), []
    monkeypatch.setattr(repeated_text, "falling_suffixes", lambda t: seen.append(len(t)) or falling_suffixes(t))
    assert (repeated_text.sorted_repeats(text, sizes, rows) == whole).all() and np.count_nonzero(whole) == 3
    assert seen[0] < len(text) // 10


def test_segments_that_share_only_their_anchor_are_not_cut_out(spark, documents, monkeypatch):
    rng = np.random.default_rng(4)
    letters = ["".join(map(chr, rng.integers(97, 123, 400))) for _ in range(60)]
    common, passage = "of the same kind, as", "".join(map(chr, rng.integers(97, 123, 60)))
    texts = [t[:200] + common + t[200:] + (passage if n in (7, 9) else "") for n, t in enumerate(letters)]
    kept, may_share = [], repeated_text.may_share
    monkeypatch.setattr(repeated_text, "may_share", lambda s: kept.append(may_share(s)) or kept[-1])
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(documents(texts)).collect()}
    assert got == dict(enumerate(left_over([t.encode() for t in texts], list(range(60))))) and got[9][1] == 60
    sharing = {r.row for r in kept[0].where("shares").collect()}
    assert kept[0].select("row").distinct().count() > 20 and sharing == {7, 9}


@pytest.mark.parametrize("seed", range(4))
def test_equal_stretches_agree_on_a_side_of_their_anchor(seed):
    rng = np.random.default_rng(seed)
    pool = [bytes(rng.integers(97, 99 + 8 * seed, n).astype(np.uint8)) for n in (7, 20, 60, 90)] + [b"=" * 120, b"ab" * 40, b"| --- " * 20]
    texts = [b"".join(pool[i] for i in rng.integers(0, len(pool), 6)) for _ in range(40)]
    seen: dict[bytes, list[tuple[int, int, int]]] = {}
    for text, first, count, anchor, _, sides in zip(*(np.concatenate(c).tolist() for c in zip(*repeated_text.anchors(texts), strict=True)), strict=True):
        for at in range(first, first + count):
            own = (anchor, sides >> repeated_text.SIDE, sides & (1 << repeated_text.SIDE) - 1)
            seen.setdefault(texts[text][at:at + LENGTH], []).append(own)
    assert len(seen) > 1000
    for found in seen.values():
        assert len({a for a, _, _ in found}) == 1 and (len({b for _, b, _ in found}) == 1 or len({c for _, _, c in found}) == 1)


def test_rows_with_the_same_key_or_none_keep_one_copy(spark):
    a, b = "".join(map(chr, range(97, 122))) * 5, "0123456789" * 9
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (0, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(got) == 6 and sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (90, 0), (90, 90), (125, 0), (125, 125), (125, 125)]
    assert {r.doc_id for r in got if r.n_bytes == 125 and not r.n_removed} == {1}


def test_large_batches_are_worked_on_in_small_frames(monkeypatch):
    monkeypatch.setattr(repeated_text, "_BLOCK", 1000)
    text, lists = "0123456789" * 50, {"anchors": [1] * 8, "places": [at << 6 | 10 for at in range(0, 80, 10)], "numbers": list(range(8))}
    batch = pd.DataFrame([{"row": n, "key": n, "text": text} | {k: np.array(v) for k, v in lists.items()} for n in range(40)])
    pieces = list(repeated_text.cut_segments([batch]))
    assert sum(map(len, pieces)) == 40 * 8 and max(p["segment"].map(len).sum() for p in pieces) < 1100
    assert pieces[0]["segment"][1] == text[10:69].encode()
    batch["judged"], batch["hits"] = batch["numbers"], [np.array([0] * 7 + [1])] * 40
    left = list(repeated_text.without_repeats([batch]))
    assert sum(map(len, left)) == 40 and max(map(len, left)) <= 3
    assert left[0].iloc[0].tolist() == [0, 500, 50, 1, (text[:70] + text[120:]).encode()]


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")}

    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    table = stored(counts, "counts")
    with briefly_stored(spark.range(1000).repartition(5, "id"), "ids") as ids:
        assert shuffled() <= before
        assert ids.count() == 1000 and table.where("count = 10").count() == 100
    assert spark.conf.get(FREES_SHUFFLES) == "false" and counts.count() == 100
