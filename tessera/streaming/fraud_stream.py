"""The fraud detector as a continuous Structured Streaming job.

Messages are decoded as in batch; invalid ones go to a dead-letter sink by a second query
on the same source. Valid transactions are fed to a stateful function
(``applyInPandasWithState``) that keeps four values per user: the previous
transaction's time, value and country, and the running maximum value. A call costs
milliseconds however few rows it gets, so users are gathered into ``USER_GROUPS`` groups
and each call judges all users of a group at once. State never expires and no watermark is used, because a rule may compare with any earlier
transaction of the user. Offsets and state are checkpointed together, so a stopped job
resumes without losing or repeating alerts.

Spark gives no row order inside a group, so the rows of a micro-batch are sorted by user
and arrival (broker time, partition, offset) before the rules run; consecutive
micro-batches hold consecutive stretches of arrivals. The rules are vectorised over the
sorted rows with NumPy. ``maxFilesPerTrigger`` (or ``maxOffsetsPerTrigger`` for a
broker source) bounds the rows one user can contribute to a micro-batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.fraud import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    ALERT_TOPIC,
    COUNTRY_CHANGE,
    HIGH_FREQUENCY,
    HIGH_VALUE,
    Thresholds,
    alert_payload,
    publish_keyed,
)
from tessera.sources.keyed_store import upsert_keyed
from tessera.sources.messages import ARRIVAL_ORDER, TX_COLUMNS, parse_messages

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, msg_key string, payload string, "
                  "broker_ts timestamp")
STATE_SCHEMA = "users binary"  # an Arrow stream with a row for each user of the group
STATE_COLUMNS = ["user_id", "timestamp", "value", "country", "max_value"]
# Groups of users that share a state; a checkpoint is tied to this number.
USER_GROUPS = 1024
OUTPUT_SCHEMA = ALERT_SCHEMA + ", broker_ts timestamp"
OUTPUT_COLUMNS = ALERT_COLUMNS + ["broker_ts"]


def _packed(users: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(users, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(state: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(state).read_pandas()


def _rules_for_users(pdf: pd.DataFrame, known: pd.DataFrame | None, t: Thresholds) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Apply the three rules to the arrivals of some users, continuing from what is ``known`` of them:
    the alerts, and what is known now.

    A user's known values stand as a row before the user's arrivals, so that every rule only
    looks at the row before."""
    pdf = pdf.sort_values(["user_id", *ARRIVAL_ORDER], ignore_index=True)
    rows = pdf[["user_id", "timestamp", "value", "country"]].assign(max_value=pdf["value"], arrival=np.arange(len(pdf)))
    rest = None
    if known is not None:
        seen = known["user_id"].isin(pdf["user_id"])
        rest = known[~seen]
        rows = pd.concat([known[seen].assign(arrival=-1), rows], ignore_index=True).sort_values("user_id", kind="stable", ignore_index=True)
    rows["max_value"] = rows.groupby("user_id")["max_value"].cummax()
    user, arrival = rows["user_id"].to_numpy(), rows["arrival"].to_numpy()
    last = np.append(user[1:] != user[:-1], True)
    new_state = rows.loc[last, STATE_COLUMNS]
    if rest is not None and len(rest):
        new_state = pd.concat([rest, new_state], ignore_index=True)
    at = np.flatnonzero(arrival >= 0)  # the arrivals, in the order of pdf
    before = np.maximum(at - 1, 0)
    has_prev = (at > 0) & (user[before] == user[at])
    all_ts, all_values = rows["timestamp"].to_numpy(), rows["value"].to_numpy()
    all_countries = rows["country"].to_numpy(dtype=object)
    ts, value, country = all_ts[at], all_values[at], all_countries[at]
    prev_ts, prev_value, prev_country = all_ts[before], all_values[before], all_countries[before]
    prior_max = rows["max_value"].to_numpy()[before]
    gap = ts - prev_ts
    is_freq = has_prev & (gap < t.frequency_seconds) & (value != prev_value)
    is_high = has_prev & (value > t.value_factor * prior_max)
    is_country = has_prev & (country != prev_country) & (gap < t.country_seconds)
    hit = is_freq | is_high | is_country
    if not hit.any():
        return pd.DataFrame(columns=OUTPUT_COLUMNS), new_state
    c = is_country[hit]
    h = is_high[hit] & ~c
    f = is_freq[hit] & ~c & ~h
    kind = np.where(c, COUNTRY_CHANGE, np.where(h, HIGH_VALUE, HIGH_FREQUENCY))
    rows = pdf[hit]

    def masked(values, mask, dtype):
        return pd.array(np.where(mask, values, None), dtype=dtype)

    out = pd.DataFrame({
        "partition": rows["partition"].to_numpy(), "offset": rows["offset"].to_numpy(),
        "timestamp": rows["timestamp"].to_numpy(), "fraud_type": kind,
        "user_id": rows["user_id"].to_numpy(), "card_id": pd.array(rows["card_id"], dtype="Int64"),
        "last_transaction_timestamp": masked(prev_ts[hit], f, "Int64"),
        "current_transaction_timestamp": masked(ts[hit], f, "Int64"),
        "value_difference": masked((value - prev_value)[hit], f, "Float64"),
        "max_previous_value": masked(prior_max[hit], h, "Float64"),
        "current_value": masked(value[hit], h, "Float64"),
        "last_country": np.where(c, prev_country[hit], None), "current_country": np.where(c, country[hit], None),
        "time_difference": masked(gap[hit], c, "Int64"), "broker_ts": rows["broker_ts"].to_numpy(),
    })
    return out, new_state


def _stateful_detector(t: Thresholds):
    def detect(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        chunks = [chunk for chunk in pdfs if len(chunk)]
        if not chunks:
            return
        pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        alerts, users = _rules_for_users(pdf, _unpacked(state.get[0]) if state.exists else None, t)
        state.update((_packed(users),))
        if len(alerts):
            yield alerts
    return detect


def detect_fraud_stream(transactions: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """Streaming alerts from a streaming DataFrame of decoded transactions."""
    grouped = transactions.withColumn("user_group", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)))
    return grouped.groupBy("user_group").applyInPandasWithState(
        _stateful_detector(t), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def broker_messages(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int = 1_000_000) -> DataFrame:
    """Messages read from a Kafka topic from the earliest offset, in the message layout
    the decoder expects (needs Spark's Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", "earliest").option("maxOffsetsPerTrigger", max_offsets_per_trigger).load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("broker_ts"))


def file_messages(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Messages arriving as files in ``source_dir``, oldest file first."""
    return (spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .load(source_dir))


def _publisher(sink_dir: str, publish_format: str, publish_options: dict[str, str] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        messages = alert_payload(batch).withColumn("published_at", F.lit(dt.datetime.now(dt.timezone.utc)))
        if publish_format == "kafka":
            publish_keyed(messages, "msg_key", "payload", ARRIVAL_ORDER, fmt="kafka", topic=ALERT_TOPIC,
                          options=publish_options)
            return
        # one new folder per attempt: publishing is at-least-once, like a message broker;
        # readers key messages on (partition, offset)
        target = f"{sink_dir}/{ALERT_TOPIC}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        (messages.repartition("msg_key").sortWithinPartitions(*ARRIVAL_ORDER)
                 .select("msg_key", "payload", *ARRIVAL_ORDER, "published_at")
                 .write.format(publish_format).save(target))
    return write


def run_fraud_stream(messages: DataFrame, sink_dir: str, checkpoint_dir: str, t: Thresholds = Thresholds(),
                     publish_format: str = "json", publish_options: dict[str, str] | None = None,
                     available_now: bool = True, rocksdb_state: bool = True,
                     state_partitions: int | None = None) -> list:
    """Start the detector, its publisher and the dead-letter query over a streaming
    message source.

    Alerts go to ``sink_dir/alerts`` through Spark's exactly-once file sink (its
    metadata log commits each micro-batch once, so a replayed batch adds nothing). A
    second query follows that folder and publishes each alert as JSON keyed by user, to
    the alert topic or to files. Invalid messages go to ``sink_dir/dead_letters``, again
    through the exactly-once file sink. With ``available_now`` the queries process what
    is available and stop (the publisher starts once the detector is done); otherwise
    they run until stopped. ``state_partitions`` sets how many partitions hold the
    per-user state when a checkpoint is first created (later runs keep that number).
    Returns the started queries.
    """
    spark = messages.sparkSession
    if rocksdb_state:
        # state on local disk per task, checkpointed with the offsets; memory stays flat
        # however many users the state holds
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    parsed = parse_messages(messages)
    valid = parsed.where(F.col("reason").isNull()).select(*TX_COLUMNS)
    alerts = detect_fraud_stream(valid, t)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q_alerts = (alerts.writeStream.format("parquet").outputMode("append").option("path", f"{sink_dir}/alerts")
                    .option("checkpointLocation", f"{checkpoint_dir}/alerts").trigger(**trigger).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    dead = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload")
    q_dead = (dead.writeStream.format("parquet").option("path", f"{sink_dir}/dead_letters")
              .option("checkpointLocation", f"{checkpoint_dir}/dead_letters").trigger(**trigger).start())
    if available_now:
        q_alerts.awaitTermination()
    stored = spark.readStream.schema(OUTPUT_SCHEMA).parquet(f"{sink_dir}/alerts")
    q_publish = (stored.writeStream.foreachBatch(_publisher(sink_dir, publish_format, publish_options))
                 .option("checkpointLocation", f"{checkpoint_dir}/publish").trigger(**trigger).start())
    return [q_alerts, q_publish, q_dead]


def stored_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All alerts the detector has stored, with the batch alert columns."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{sink_dir}/alerts").select(*ALERT_COLUMNS)


def keep_suspects(spark: SparkSession, sink_dir: str, table: str, checkpoint_dir: str, available_now: bool = True):
    """Keeps the table of suspected users and cards in the folder ``table`` up to date from the alerts
    that the detector stores in ``sink_dir``; returns the started query.

    A row holds the time of the last-arrived alert of a user and card. Each micro-batch updates the
    parts of the table that it touches. Alerts are compared by arrival, so a micro-batch that runs
    again after a stop changes nothing. Alerts without a card go to ``<table>_dead_letters``,
    with a folder for each run of a micro-batch.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("user_id").isNotNull() & F.col("card_id").isNotNull())
        upsert_keyed(keyed.select("user_id", "card_id", "timestamp", *ARRIVAL_ORDER), table, ["user_id", "card_id"], ARRIVAL_ORDER)
        batch.where("user_id is null or card_id is null").select(
            "partition", "offset", F.lit("missing_card_id").alias("reason")).write.parquet(
            f"{table}_dead_letters/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    alerts = spark.readStream.schema(OUTPUT_SCHEMA).parquet(f"{sink_dir}/alerts")
    return alerts.writeStream.foreachBatch(update).option("checkpointLocation", f"{checkpoint_dir}/suspects").trigger(**trigger).start()


def alert_latency(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per micro-batch of published alerts: when it was published, its alerts, and the median and the
    longest time in seconds from a transaction's arrival at the broker to its alert. Of repeated
    runs of a micro-batch, the first counts."""
    published = spark.read.schema("broker_ts timestamp, published_at timestamp, batch bigint, attempt string").json(f"{sink_dir}/{ALERT_TOPIC}")
    delay = (F.unix_micros("published_at") - F.unix_micros("broker_ts")) / 1e6
    runs = published.groupBy("batch", "attempt").agg(
        F.min("published_at").alias("published_at"), F.count(F.lit(1)).alias("alerts"),
        F.percentile_approx(delay, 0.5, 10_000).alias("median_delay_s"), F.max(delay).alias("longest_delay_s"))
    return runs.groupBy("batch").agg(F.min(F.struct("published_at", "alerts", "median_delay_s", "longest_delay_s")).alias("run")).select(
        F.col("batch").alias("batch_id"), "run.*")
