"""The filter audit and the search for hard negatives against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.filter_audit import audit_filters, difference, text_failures, union
from tessera.llm.hard_negatives import mine_hard_negatives


def test_merges_of_sorted_lists():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lists = [sorted(set(rng.integers(0, rng.integers(1, 90), rng.integers(0, 60)).tolist())) for _ in range(rng.integers(0, 5))]
        assert union(lists) == sorted(set().union(*lists))
        if len(lists) > 1:
            assert difference(lists[0], lists[1]) == sorted(set(lists[0]) - set(lists[1]))


def test_text_filters(spark, documents):
    texts = [None, "", "a " * 300, " ".join("ab") + " c", "AB " + "c " * 97, "AB" + "é" * 99, "x|y", "A" * 3 + "b" * 97, " ".join(map(str, range(250)))]
    texts += ["x|y", "", "a " * 300, "new"]

    def fails(i: int) -> tuple:
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                bool(re.search(r"[#$%&*|]", text)), any(text == (t or "") for t in texts[:i]))

    got = text_failures(documents(texts, source=["s"] * len(texts)), also=["source"]).collect()
    assert {r.doc_id: (r.A, r.B, r.C, r.D, r.E) for r in got} == {i: fails(i) for i in range(len(texts))}
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id int, text string")
    assert sorted((str(r.doc_id), r.E) for r in text_failures(rows).collect()) == [
        ("1", False), ("1", False), ("None", False), ("None", False), ("None", True)]


def test_audit_equals_applying_the_filters(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.filter_audit.RANGE", 16)
    rng = np.random.default_rng(2)
    names = ["A", "B", "C", "good"]
    rows = [(["x", "y", None][rng.integers(3)], *[bool(v) for v in rng.random(4) < (0.5, 0.2, 0.7, 0.5)]) for _ in range(200)]
    rows += [("clean", False, False, False, True), ("odd", None, None, True, None)]
    table = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, good boolean").repartition(3)
    want, totals = {}, {}
    for part in {r[0] or "" for r in rows}:
        own = [dict(zip(names, r[1:], strict=True)) for r in rows if (r[0] or "") == part]
        for order in permutations("ABC"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                only = sum(bool(r[f]) and sum(bool(r[g]) for g in "ABC") == 1 for r in own)
                want[part, "".join(order), step] = [len(left), len(gone), sum(bool(r[f]) for r in own) - len(gone), only,
                                                    sum(bool(r["good"]) for r in gone)]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(table, F.col("part"), "ABC", ["good"]).collect()}
    assert got == {k: [*v, totals[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert audit_filters(table.limit(0), F.col("part"), "ABC", ["good"]).collect() == []


@pytest.mark.parametrize("values", [1 << 23, 300])
def test_hard_negatives_equal_scoring_every_pair(spark, monkeypatch, values):
    monkeypatch.setattr("tessera.llm.hard_negatives.VALUES_PER_BLOCK", values)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(i, int(c := rng.integers(4)) % 3, (centres[c] + rng.normal(scale=0.8, size=20)).round(1).tolist()) for i in range(240)]
    rows += [(240, None, [1.0] * 20), (241, 1, None), (242, 1, [None] * 20), (243, 1, [math.inf] * 20), (None, 1, [1.0] * 20),
             (250, 9, [1.0] * 20), (251, 1, []), (252, 2, [5.0])]
    repeated = [(10, 5, [9.0] * 20), rows[3], rows[20]]
    table = spark.createDataFrame([(*r, "x") for r in rows + repeated], "vec_id int, label int, embedding array<double>, anchor string")
    used = {r[0]: (r[1], [math.floor(256 * x) for x in r[2]]) for r in rows
            if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])}

    def score(a: int, b: int) -> int:
        return sum(x * y for x, y in zip(used[a][1], used[b][1], strict=False))

    want = set()
    for a in [i for i in used if i % 10 == 0]:
        ranked = sorted((-score(a, b), b) for b in used if b != a)
        for p, positive in [r for r in ranked if used[r[1]][0] == used[a][0]][:5]:
            fits = [(n, b) for n, b in ranked if used[b][0] != used[a][0] and 30 * -p <= 100 * -n <= 90 * -p][:10]
            want |= {(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(fits, 1)}
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(want) > 500 and len(found) == len(want) and {tuple(r) for r in found} == want
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_rows_of_a_common_key_are_combined_before_the_search(spark, monkeypatch):
    vectors = [(7, i % 3, [1.0 + i, 2.0]) for i in range(2000)] + [(i, i % 2, [float(i), 1.0]) for i in range(10, 30)]
    table = spark.createDataFrame(vectors, "vec_id int, label int, embedding array<double>").repartition(4)
    read = spark.sparkContext.accumulator(0)
    plain = type(table).mapInPandas

    def counted(self, search, schema):
        def count(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch
        return plain(self, lambda batches: search(count(batches)), schema)

    monkeypatch.setattr(type(table), "mapInPandas", counted)
    found = mine_hard_negatives(table, F.col("vec_id") == 10).collect()
    want = mine_hard_negatives(spark.createDataFrame([(7, 0, [1.0, 2.0]), *vectors[2000:]], table.schema), F.col("vec_id") == 10).collect()
    assert found and sorted(found) == sorted(want)
    assert read.value < 200
