"""Keyed tables that are updated part by part."""

from __future__ import annotations

import random

from tessera.session import fresh_path
from tessera.sources.keyed_store import _places, read_keyed, upsert_keyed


def test_updates_in_any_order_and_repeated_give_the_last_rows(spark):
    rng, path = random.Random(1), fresh_path(spark, "keyed-test")
    assert read_keyed(spark, path) is None
    rows = [(rng.randrange(30), i, f"v{i}") for i in range(200)]
    batches = [rows[i:i + 50] for i in range(0, 200, 50)]
    for batch in (batches[0], batches[2], batches[1], batches[0], batches[3], batches[2]):
        upsert_keyed(spark.createDataFrame(batch, "k int, at int, v string"), path, ["k"], ["at"], parts=7)
    assert sorted(tuple(r) for r in read_keyed(spark, path).select("k", "at", "v").collect()) == sorted(
        {k: (k, at, v) for k, at, v in rows}.values())


def test_an_update_leaves_other_parts_alone(spark):
    path = fresh_path(spark, "keyed-test")
    upsert_keyed(spark.range(100).selectExpr("id as k", "0 as at"), path, ["k"], ["at"], parts=10)
    before = _places(spark, path)[1]
    assert upsert_keyed(spark.createDataFrame([(5, 1)], "k bigint, at int"), path, ["k"], ["at"], parts=10) == 1
    after = _places(spark, path)[1]
    assert sum(before[p] != after[p] for p in before) == 1 and read_keyed(spark, path).where("at = 1").count() == 1
    assert upsert_keyed(spark.range(0).selectExpr("id as k", "0 as at"), path, ["k"], ["at"], parts=10) == 0
