"""Joins on similarity against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vector_join
from tessera.llm.components import components
from tessera.llm.shingle_join import link_documents
from tessera.llm.vector_join import link_vectors


def groups(n: int, linked) -> list[int]:
    """For each of n items the smallest one that it is connected with."""
    out = list(range(n))
    for _ in range(n):
        for i, j in linked:
            out[i] = out[j] = min(out[i], out[j])
    return out


def shingles(text: str | None, k: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def test_shingle_join_equals_all_pairs(documents):
    rng = np.random.default_rng(1)
    originals = [[f"w{w}" for w in rng.integers(0, 500, n)] for n in (30, 80, 200, 1500)]
    texts: list[str | None] = [None, "", " \t", "one two", "One  TWO", "one two three", "same " * 50]
    for _ in range(60):  # copies with a few words changed
        words = list(originals[rng.integers(4)])
        for at in rng.integers(0, len(words), rng.integers(0, 1 + len(words) // 20)):
            words[at] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(words))
    for k, percent in ((5, 80), (4, 85)):
        sets = [shingles(t, k) for t in texts]
        linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                  if a and b and 100 * len(a & b) >= percent * len(a | b)]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(documents(texts), words=k, percent=percent).collect()}
        assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, groups(len(sets), linked), strict=True))}


def test_shingle_join_cuts_large_regions(documents, monkeypatch):
    monkeypatch.setattr("tessera.llm.shingle_join.SHINGLES_PER_BLOCK", 300)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:i], "new", *words[i + 1:]]) for i in range(20)]
    assert {r.component_id for r in link_documents(documents(texts)).collect()} == {0}


def test_empty_tables(spark, documents):
    assert link_documents(documents(["a"]).limit(0)).collect() == []
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


def test_vector_join_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[rng.integers(12)] + rng.normal(scale=0.12, size=8)).tolist() for _ in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows = [(i, v, "x", 0) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector string, cell int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    names = groups(len(vectors), np.argwhere(near).tolist())
    want = {i: (int(near[i].sum()) - 1, c) for i, c in enumerate(names)} | {
        i: (0, i) for i in range(len(vectors), len(rows))}
    for members in (10_000, 40):
        got = link_vectors(table, members=members).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_each_pair_of_vectors_meets_once(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(400, 16)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    guests = spark.sparkContext.accumulator(0)

    class Cell(vector_join._Cell):
        def receive(self, rows):
            guests.add(len(rows) * len(self.ids))
            super().receive(rows)

    monkeypatch.setattr(vector_join, "_Cell", Cell)
    assert link_vectors(table, members=50).count() == 400
    assert 0 < guests.value <= 400 * 399 / 2


@pytest.mark.parametrize("members", [100, 3])
def test_vector_join_with_repeated_and_missing_keys(spark, members):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (None, [1.0, 0.02]), (None, [0.01, 1.0]), (3, [0.02, 1.0]), (3, [0.02, 1.0]), (4, [-1.0, 0.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), members=members).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, 6, 1, True), (1, 6, 1, True), (2, 2, 1, False), (3, 3, 1, False), (3, 3, 1, False), (4, 0, 4, True),
        (None, 0, None, True), (None, 0, None, True)]))


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in components(edges, "a", "b").collect()} == {(i, 0) for i in range(1, 201)}
