"""Message decoding and the fraud rules: against SQL on the test tables, and on small
hand-made sequences that pin down the rule semantics."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import fraud as f
from tessera.sources.messages import decode_transactions, dead_letters
from tessera.streaming.fraud_stream import _rules_for_users
from tests.oracle import assert_same_rows

CASES = [
    ("decode", f.decode_messages, f.DECODE_TRANSACTIONS_SQL),
    ("dead_letters", f.dead_letter_messages, f.DEAD_LETTER_MESSAGES_SQL),
    ("high_frequency", f.high_frequency_alerts, f.HIGH_FREQUENCY_ALERTS_SQL),
    ("high_value", f.high_value_alerts, f.HIGH_VALUE_ALERTS_SQL),
    ("country_change", f.country_change_alerts, f.COUNTRY_CHANGE_ALERTS_SQL),
    ("fraud_alerts", f.fraud_alerts, f.FRAUD_ALERTS_SQL),
    ("alert_upsert", f.alert_upsert, f.ALERT_UPSERT_SQL),
    ("retention", f.message_retention, f.MESSAGE_RETENTION_SQL),
    ("daily_summary", f.fraud_alert_daily_summary, f.FRAUD_ALERT_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, sql)


MSG_SCHEMA = "topic string, partition int, offset bigint, msg_key string, payload string, broker_ts timestamp"
T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _messages(spark, payloads):
    # made-up broker messages for the test, one second apart in arrival order
    rows = [("t", 0, i, "1", p, T0 + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def _tx(ts, value, country, user=1, card=7):
    return (f'{{"timestamp": {ts}, "transaction_id": 1, "user_id": {user}, "card_id": {card}, "site_id": 2, '
            f'"value": {value}, "location_id": 3, "country": "{country}"}}')


def test_dead_letter_reasons(spark):
    msgs = _messages(spark, [
        "not json", "[1, 2]", '{"value": 1.0, "country": "BR", "timestamp": 5}',
        '{"user_id": 1, "value": "1.5", "country": "BR", "timestamp": 5}',
        '{"user_id": 1, "value": 2, "timestamp": 5}', '{"user_id": 1, "value": 2, "country": "BR"}',
        '{"user_id": 1, "value": 2, "country": "BR", "timestamp": 5, "card_id": 1.5}',
    ])
    reasons = {r.offset: r.reason for r in dead_letters(msgs).collect()}
    assert reasons == {0: "malformed_json", 1: "malformed_json", 2: "missing_user_id", 3: "missing_value",
                       4: "missing_country", 5: "missing_timestamp"}
    kept = decode_transactions(msgs).collect()
    assert [(r.offset, r.card_id, r.value) for r in kept] == [(6, None, 2.0)]


def test_rule_boundaries_and_priority(spark):
    msgs = _messages(spark, [
        _tx(1000, 10.0, "BR"),   # first: never alerts
        _tx(1300, 11.0, "BR"),   # gap exactly 300: no frequency alert
        _tx(1599, 22.0, "BR"),   # gap 299, different value -> frequency; 22 = 2 x 11 exactly: not high value
        _tx(1600, 50.0, "AR"),   # country change beats high value and frequency
        _tx(500, 50.0, "AR"),    # late arrival: negative gap, same value and country -> nothing
        _tx(8800, 120.0, "AR"),  # gap 8300: only high value (120 > 2 x 50)
        _tx(16000, 1.0, "US"),   # gap 7200 exactly: no country alert
    ])
    alerts = {r.offset: r for r in f.detect_fraud(f.with_history(decode_transactions(msgs))).collect()}
    assert {k: v.fraud_type for k, v in alerts.items()} == {2: f.HIGH_FREQUENCY, 3: f.COUNTRY_CHANGE, 5: f.HIGH_VALUE}
    assert alerts[2].value_difference == 11.0 and alerts[2].max_previous_value is None
    assert alerts[3].last_country == "BR" and alerts[3].time_difference == 1
    assert alerts[5].max_previous_value == 50.0 and alerts[5].current_value == 120.0


def test_chunked_history_equals_single_window(spark):
    """Cutting a user's timeline into chunks gives the same previous rows as one window."""
    msgs = _messages(spark, [_tx(1000 + 37 * i, float((i * 7919) % 101), "BR" if i % 3 else "AR") for i in range(300)])
    tx = decode_transactions(msgs)
    fine = f.detect_fraud(f.with_history(tx, chunk_seconds=5)).collect()
    whole = f.detect_fraud(f.with_history(tx, chunk_seconds=10**9)).collect()
    assert sorted(fine) == sorted(whole) and len(fine) > 0


def test_stream_state_continues_across_batches():
    import pandas as pd

    # made-up arrivals of one user split over two micro-batches
    rows = pd.DataFrame({
        "partition": [0, 0, 0], "offset": [0, 1, 2], "broker_ts": pd.to_datetime(["2024-03-01"] * 3),
        "timestamp": [100, 200, 250], "transaction_id": [1, 2, 3], "user_id": [1, 1, 1], "card_id": [5, 5, 5],
        "site_id": [1, 1, 1], "value": [10.0, 30.0, 31.0], "location_id": [1, 1, 1], "country": ["BR", "BR", "BR"]})
    rows["broker_ts"] = rows["broker_ts"] + pd.to_timedelta(rows["offset"], unit="s")
    out1, state = _rules_for_users(rows.iloc[:1], None, f.Thresholds())
    out2, state2 = _rules_for_users(rows.iloc[1:], state, f.Thresholds())
    assert out1.empty
    assert list(out2["fraud_type"]) == [f.HIGH_VALUE, f.HIGH_FREQUENCY]
    assert state2.to_numpy().tolist() == [[1, 250, 31.0, "BR", 31.0]]


def test_retention_keeps_boundary_and_null_time(spark):
    rows = [("t", 0, 0, "1", "{}", dt.datetime(2024, 3, 8, 0, 0, 0)),
            ("t", 0, 1, "1", "{}", dt.datetime(2024, 3, 7, 23, 59, 59)), ("t", 0, 2, "1", "{}", None)]
    kept = f.expire_rows(spark.createDataFrame(rows, MSG_SCHEMA), "broker_ts", 7 * 86400, "2024-03-15 00:00:00")
    assert sorted(r.offset for r in kept.collect()) == [0, 2]


def test_republish_keeps_user_order_in_one_partition(spark, sf01):
    out = f.republish_transactions(spark, sf01)
    target = os.path.dirname(out.inputFiles()[0])
    stored = spark.read.parquet(target)
    per_key = stored.groupBy("msg_key").agg(F.count_distinct("target_partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert stored.count() == f.decode_messages(spark, sf01).count()


def test_retention_does_not_depend_on_the_session_time_zone(spark, sf01):
    utc = f.message_retention(spark, sf01).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert f.message_retention(spark, sf01).count() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_payloads_that_are_no_strict_json_are_rejected(spark):
    good = _tx(5, 2.5, "BR")
    msgs = _messages(spark, [good, good.replace("2.5", '"NaN"'), good.replace("2.5", '"Infinity"'), good.replace('"', "'"), good + " x",
                             good + good, good + "," + good, good.replace("2.5", "NaN"), " " + good + "\n", None, good.replace("2.5", "1e999")])
    reasons = {r.offset: r.reason for r in dead_letters(msgs).collect()}
    assert reasons == {1: "missing_value", 2: "missing_value", 10: "missing_value"} | dict.fromkeys((3, 4, 5, 6, 7, 9), "malformed_json")
    assert sorted(r.offset for r in decode_transactions(msgs).collect()) == [0, 8]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_blocklist_and_delays(spark, data_dir, scale):
    """The three views of all transactions against plain Python over the decoded rows."""
    root = os.path.join(data_dir, scale)
    tx = sorted(f.decode_messages(spark, root).collect(), key=lambda r: (r.broker_ts, r.partition, r.offset))
    alerts = {(r.partition, r.offset): r.fraud_type for r in f.fraud_alerts(spark, root).collect()}
    seen, want = set(), {}
    for r in tx:
        if r.transaction_id is None or r.transaction_id not in seen:
            want[r.partition, r.offset] = (dt.datetime.fromtimestamp(r.timestamp, dt.timezone.utc).date(), r.value,
                                           alerts.get((r.partition, r.offset)))
            seen.add(r.transaction_id)
    archive = f.transaction_archive(spark, root).collect()
    assert {(r.partition, r.offset): (r.purchase_date, r.value, r.fraud_type) for r in archive} == want and len(archive) == len(want)
    known: dict = {}
    for r in tx:
        for kind in ("card", "user", "site"):
            entity = kind, r[f"{kind}_id"]
            alerted = (r.partition, r.offset) in alerts
            if entity[1] is not None:
                since, hits, rows, later = known.get(entity, (None, 0, 0, 0))
                known[entity] = (since or (r.broker_ts if alerted else None), hits + alerted, rows + 1, later + (since is not None))
    got = {(r.entity, r.entity_id): (r.known_since, r.alerts, r.transactions, r.later_transactions)
           for r in f.fraud_blocklist(spark, root).collect()}
    assert got == {k: v for k, v in known.items() if v[1]}
    hours: dict = {}
    for r in tx:
        hours.setdefault(r.broker_ts.replace(minute=0, second=0, microsecond=0), []).append(r)
    delays = {r.arrival_hour: r for r in f.transaction_delay_by_hour(spark, root).collect()}
    assert {k: r.transactions for k, r in delays.items()} == {k: len(v) for k, v in hours.items()}
    for hour, rows in hours.items():
        arrived = [r.broker_ts.replace(tzinfo=dt.timezone.utc).timestamp() for r in rows]
        late = [at - r.timestamp for at, r in zip(arrived, rows, strict=True) if r.timestamp is not None]
        assert delays[hour].peak_per_second == max(Counter(map(int, arrived)).values())
        assert [delays[hour].delay_p50, delays[hour].delay_p90] == pytest.approx(np.quantile(late, [0.5, 0.9]).tolist())
