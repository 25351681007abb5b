"""The streaming fraud detector equals the batch rules under any split into micro-batches
and across a stop and restart, and sends invalid messages to its dead-letter sink."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import fraud as f
from tessera.sources.keyed_store import read_keyed
from tessera.sources.messages import decode_transactions
from tessera.streaming import fraud_stream
from tessera.streaming.fraud_stream import (
    MESSAGE_SCHEMA,
    OUTPUT_SCHEMA,
    alert_latency,
    file_messages,
    keep_suspects,
    run_fraud_stream,
    stored_alerts,
)

T0 = dt.datetime(2024, 3, 1)


def _messages(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 6)  # one user sends a large share
        ts = 1_709_251_200 + i * 60 + (rng.randint(-4000, 0) if rng.random() < 0.1 else 0)  # some arrive late
        value = round(rng.choice([5, 10, 20, 45, 100, 400]) * rng.random() + 1, 2)
        country = rng.choice(["BR", "BR", "BR", "AR", "br"])
        # made-up card-transaction payloads; every 17th one is truncated on purpose
        payload = (f'{{"timestamp": {ts}, "transaction_id": {i}, "user_id": {user}, "card_id": {user * 10}, '
                   f'"site_id": 1, "value": {value}, "location_id": 2, "country": "{country}"}}')
        if i % 17 == 0:
            payload = payload[:30]
        rows.append(("tx", i % 3, i, str(user), payload, T0 + dt.timedelta(seconds=30 * i)))
    return rows


def _write_stage(spark, rows, folder: str, index: int) -> None:
    staging = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(staging)
    part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
    path = os.path.join(folder, f"stage-{index:03d}.parquet")
    os.replace(os.path.join(staging, part), path)
    stamp = 1_700_000_000 + index
    os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("cuts", [(100,), (37, 150, 151, 260)])
def test_stream_equals_batch_across_restarts(spark, cuts):
    rows = _messages(300, seed=len(cuts))
    base = tempfile.mkdtemp(prefix="stream-")
    source, sink, checkpoint = (os.path.join(base, x) for x in ("source", "sink", "checkpoint"))
    os.makedirs(source)
    bounds = [0, *cuts, len(rows)]
    for i in range(len(bounds) - 1):
        _write_stage(spark, rows[bounds[i]:bounds[i + 1]], source, i)
        # one run per stage: the detector stops and resumes from its checkpoint each time
        for q in run_fraud_stream(file_messages(spark, source), sink, checkpoint, rocksdb_state=False):
            q.awaitTermination()
        if i != 1 or i == len(cuts):  # an update may cover two stages
            keep_suspects(spark, sink, f"{base}/suspects", checkpoint).awaitTermination()
    streamed = sorted(stored_alerts(spark, sink).collect())
    batch_messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    batch = sorted(f.detect_fraud(f.with_history(decode_transactions(batch_messages))).collect())
    assert streamed == batch and len(batch) > 0
    dead = spark.read.parquet(os.path.join(sink, "dead_letters"))
    assert dead.count() == sum(1 for i in range(len(rows)) if i % 17 == 0)
    assert dead.where(F.col("reason") != "malformed_json").count() == 0
    alerts = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{sink}/alerts")
    last = {(r.user_id, r.card_id): r.timestamp for r in alerts.orderBy("broker_ts", "partition", "offset").collect()}
    assert {(r.user_id, r.card_id): r.timestamp for r in read_keyed(spark, f"{base}/suspects").collect()} == last
    # all alerts again, as after a lost checkpoint
    keep_suspects(spark, sink, f"{base}/suspects", f"{base}/again").awaitTermination()
    assert {(r.user_id, r.card_id): r.timestamp for r in read_keyed(spark, f"{base}/suspects").collect()} == last
    latency = alert_latency(spark, sink).collect()
    assert sum(r.alerts for r in latency) == len(batch) and all(0 < r.median_delay_s <= r.longest_delay_s for r in latency)
    published = spark.read.json(os.path.join(sink, f.ALERT_TOPIC))
    assert published.count() == len(batch)


def test_detector_is_called_for_groups_of_users(spark, monkeypatch):
    monkeypatch.setattr(fraud_stream, "USER_GROUPS", 2)
    calls = spark.sparkContext.accumulator(0)
    plain = fraud_stream._stateful_detector

    def counted(t):
        detect = plain(t)

        def call(key, pdfs, state):
            calls.add(1)
            yield from detect(key, pdfs, state)
        return call

    monkeypatch.setattr(fraud_stream, "_stateful_detector", counted)
    # made-up transactions: each of 200 users pays twice within a minute
    payload = ('{"timestamp": %d, "transaction_id": 1, "user_id": %d, "card_id": 1, "site_id": 1, "value": %d, '
               '"location_id": 2, "country": "BR"}')
    rows = [("tx", 0, 2 * u + i, str(u), payload % (1_709_251_200 + 30 * i, u, 10 + i), T0 + dt.timedelta(seconds=i))
            for u in range(200) for i in range(2)]
    base = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{base}/source")
    for i in range(2):  # the second payments arrive in a later run
        _write_stage(spark, rows[i::2], f"{base}/source", i)
        for q in run_fraud_stream(file_messages(spark, f"{base}/source"), f"{base}/sink", f"{base}/checkpoint", rocksdb_state=False):
            q.awaitTermination()
    alerts = stored_alerts(spark, f"{base}/sink").collect()
    assert sorted(r.user_id for r in alerts) == list(range(200)) and {r.last_transaction_timestamp for r in alerts} == {1_709_251_200}
    assert 0 < calls.value <= 8
