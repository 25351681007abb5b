"""Operators on the corpus as a whole: mixing, packing, web archives and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.mixing import mix_documents, plan_mix
from tessera.llm.packing import TOKENIZER_FILE, Encoder, pack_documents, plan_sequences
from tessera.llm.warc import archive_pages
from tessera.session import fresh_path


def test_mix_meets_its_targets(documents):
    sizes = [3, 0, 7, 100, 1, 1, 20, 8, 9, 300]
    docs = documents(["w " * n if n else None for n in sizes], source=["a", "a", "b", "b", "c", None, "c", "a", None, "d"])
    rows = plan_mix(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == dict(enumerate(sizes))
    per, taken = {}, Counter()
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        per[source[r.doc_id]] = (r.source_size, r.target)
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) and (r.taken > 0) == bool(r.positions)
    assert sum(t for _, t in per.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(t <= 2 * s and abs(taken[k] - t) <= 1 for k, (s, t) in per.items())
    level = {k: t / w for (k, (s, t)), w in zip(sorted(per.items(), key=lambda x: (x[0] is None, x[0])), (3, 1, 2, 3, 1), strict=True) if t < 2 * s}
    assert max(level.values()) == pytest.approx(min(level.values()))
    starts = [r.positions[0] for r in rows if r.positions]
    assert starts == sorted(starts) and rows == plan_mix(docs.repartition(5)).collect()
    assert mix_documents(docs).columns == docs.columns and plan_mix(docs.limit(0)).collect() == []


def test_mix_takes_rows_with_the_same_key_apart(documents):
    docs = documents([f"{i} b c d" for i in range(30)], source=["a"] * 30)
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 10, 7).when(F.col("doc_id") > 19, F.col("doc_id")))
    taken = Counter(r.text for r in mix_documents(docs).collect())
    assert len(taken) == 30 and sum(taken.values()) == 45 and max(taken.values()) == 2


def test_packing_is_an_exact_round_trip(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "<|endoftext|>", "a<|endoftext|> b", "new \u088f\u088f letters\u0558s", "a\x1fb\x85c \u2003 d", " " * 1_000_000, "\n" * 1_000_000, "It's 5 o'clock,\n\n  née Ünal 漢字 \U0001f600"] + ["word " * n for n in range(1, 60)]
    tokenizer, length = Tokenizer.from_file(path), 32
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(texts), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), length).collect():
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(parts[i], key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == length for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= length


def test_ids_do_not_depend_on_known_stretches(monkeypatch):
    """Texts of all kinds of white space, encoded one after another with a dictionary that is soon full."""
    monkeypatch.setattr("tessera.llm.packing.MOST_STRETCHES", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder, tokenizer, rng = Encoder(path), Tokenizer.from_file(path), np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", "\u3000", "\x1c", "\x85", "a", "It", "'s", "7", ".", "é", "中", "\u0301", "\U000e0fff"]
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 10)))
        assert np.frombuffer(encoder(text), "u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_plans_use_every_piece_once_and_few_sequences():
    rng = np.random.default_rng(6)
    for _ in range(200):
        size = int(rng.integers(5, 200))
        counts = Counter(rng.integers(1, size + 1, rng.integers(1, 300)).tolist())
        plan, used = plan_sequences(dict(counts), size), Counter()
        for many, held in plan:
            assert sum(piece * n for piece, n in held) <= size
            for piece, n in held:
                used[piece] += many * n
        assert used == counts
        bound = max(-(-sum(k * v for k, v in counts.items()) // size), sum(v for k, v in counts.items() if 2 * k > size))
        assert sum(many for many, _ in plan) <= 11 / 9 * bound + 1


def test_archives_give_back_what_they_hold(spark):
    pages = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 70_000, "\r\n\r\n", "<p>a</p>"]
    urls = ["http://a.org/1", None, "http://a.org/1", "no url", "http://b.a.org/?q=\n", "http://é.org/", "", "http://a.org/0"]
    table = spark.createDataFrame([(i, u, p, "x") for i, (u, p) in enumerate(zip(urls, pages, strict=True))],
                                  "page_id bigint, url string, html string, line string").repartition(3)
    bodies = [(p or "").encode() for p in pages]
    last = {body: i for i, body in enumerate(bodies)}
    got = {r.page_id: tuple(r)[1:] for r in archive_pages(table).collect()}
    assert got == {i: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(),
                       *(("response", None) if last[b] == i else ("revisit", last[b]))) for i, b in enumerate(bodies)}
    assert archive_pages(table.limit(0)).collect() == []


def test_texts_stay_if_no_language_is_known(spark, documents):
    docs = documents(["some words", "漢字", None, "", "12 !"], lang=[None] * 5)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_one_row_of_each_group_of_near_duplicates_stays(spark, documents):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcd")
    ids = [1, 1, 1, 2, 5, 5, None, None, None, 9]
    texts = [a, a, a, b, b + " more", c, d, d, c, None]
    docs = documents(texts, name=[str(i) for i in ids])
    docs = docs.withColumn("doc_id", F.expr("try_cast(name as bigint)"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (2, b), (5, c), (None, d), (9, None)])


def test_pipeline_stages_keep_their_columns(spark, documents):
    rng = np.random.default_rng(7)
    good = [" ".join(f"{w:x}" for w in rng.integers(0, 9**6, 80)) for _ in range(40)]
    texts = [*good, *good[:5], *["SPAM!!! " * 40] * 20, None, ""]
    docs = documents(texts, lang=["en"] * len(texts), source=["a", "b"] * 33 + ["a"])
    folder = fresh_path(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 45)) for i in range(65)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed <= set(range(40)) and len(packed) > 30
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
