"""Card-fraud rules over decoded transactions, in batch form, plus the message jobs around
them: retention, republishing keyed by user, and the keyed sink of the latest alerts.

The three rules compare a transaction with the same user's previously *arrived* valid
transaction (arrival order: broker time, then partition, then offset), with signed time
differences, so a late purchase has a negative gap:

- high frequency: less than 300 s after the previous one, with a different value;
- high value: more than twice the largest value the user spent before;
- country change: another country than the previous one, less than 7,200 s later.

A transaction gets at most one alert: country change beats high value beats high
frequency. Every valid transaction, flagged or not, becomes the user's previous one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed import expire_rows, upsert_by_key
from tessera.operators.sequence import DEFAULT_CHUNK_SECONDS, time_chunk, with_previous
from tessera.operators.stats import exact_quantiles
from tessera.session import fresh_path, stored
from tessera.sources.messages import ARRIVAL_ORDER, dead_letters, decode_transactions, read_messages
from tessera.sources.tables import store_table

# Alert labels, as published on the alert topic.
COUNTRY_CHANGE = "Outro País"
HIGH_VALUE = "Alto Valor"
HIGH_FREQUENCY = "Alta Frequência"

ALERT_TOPIC = "fraudulent-transaction"

ALERT_COLUMNS = ["partition", "offset", "timestamp", "fraud_type", "user_id", "card_id",
                 "last_transaction_timestamp", "current_transaction_timestamp", "value_difference",
                 "max_previous_value", "current_value", "last_country", "current_country", "time_difference"]

ALERT_SCHEMA = ("partition int, offset bigint, timestamp bigint, fraud_type string, user_id bigint, card_id bigint, "
                "last_transaction_timestamp bigint, current_transaction_timestamp bigint, value_difference double, "
                "max_previous_value double, current_value double, last_country string, current_country string, "
                "time_difference bigint")


@dataclass(frozen=True)
class Thresholds:
    """Rule parameters: the high-frequency window and the country-change window in
    seconds, and the multiple of the previous maximum that counts as a high value."""

    frequency_seconds: int = 300
    country_seconds: int = 7200
    value_factor: float = 2.0


def with_history(tx: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each transaction with its user's previous transaction and prior maximum value."""
    return with_previous(tx, "user_id", ARRIVAL_ORDER, ["timestamp", "value", "country"], "value",
                         time_chunk("broker_ts", chunk_seconds))


def _rules(t: Thresholds) -> tuple[Column, Column, Column]:
    gap = F.col("timestamp") - F.col("prev_timestamp")
    freq = F.col("has_prev") & (gap < t.frequency_seconds) & (F.col("value") != F.col("prev_value"))
    high = F.col("has_prev") & (F.col("value") > F.lit(t.value_factor) * F.col("prior_max"))
    country = F.col("has_prev") & (F.col("country") != F.col("prev_country")) & (gap < t.country_seconds)
    return freq, high, country


def high_frequency(history: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    freq, _, _ = _rules(t)
    return history.where(freq).select(
        "partition", "offset", "user_id", "card_id",
        F.col("prev_timestamp").alias("last_transaction_timestamp"),
        F.col("timestamp").alias("current_transaction_timestamp"),
        (F.col("value") - F.col("prev_value")).alias("value_difference"))


def high_value(history: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    _, high, _ = _rules(t)
    return history.where(high).select(
        "partition", "offset", "user_id", "card_id",
        F.col("prior_max").alias("max_previous_value"), F.col("value").alias("current_value"))


def country_change(history: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    _, _, country = _rules(t)
    return history.where(country).select(
        "partition", "offset", "user_id", "card_id",
        F.col("prev_country").alias("last_country"), F.col("country").alias("current_country"),
        (F.col("timestamp") - F.col("prev_timestamp")).alias("time_difference"))


def detect_fraud(history: DataFrame, t: Thresholds = Thresholds(), keep_arrival: bool = False) -> DataFrame:
    """At most one alert per transaction; only the winning rule's detail columns are set."""
    freq, high, country = _rules(t)
    kind = F.when(country, COUNTRY_CHANGE).when(high, HIGH_VALUE).when(freq, HIGH_FREQUENCY)
    flagged = history.withColumn("fraud_type", kind).where(F.col("fraud_type").isNotNull())
    is_f, is_h, is_c = (F.col("fraud_type") == x for x in (HIGH_FREQUENCY, HIGH_VALUE, COUNTRY_CHANGE))
    cols = [
        "partition", "offset", "timestamp", "fraud_type", "user_id", "card_id",
        F.when(is_f, F.col("prev_timestamp")).alias("last_transaction_timestamp"),
        F.when(is_f, F.col("timestamp")).alias("current_transaction_timestamp"),
        F.when(is_f, F.col("value") - F.col("prev_value")).alias("value_difference"),
        F.when(is_h, F.col("prior_max")).alias("max_previous_value"),
        F.when(is_h, F.col("value")).alias("current_value"),
        F.when(is_c, F.col("prev_country")).alias("last_country"),
        F.when(is_c, F.col("country")).alias("current_country"),
        F.when(is_c, F.col("timestamp") - F.col("prev_timestamp")).alias("time_difference"),
    ]
    if keep_arrival:
        cols.append("broker_ts")
    return flagged.select(*cols)


def alert_payload(alerts: DataFrame) -> DataFrame:
    """Alerts as messages keyed by user: ``timestamp, fraud_type, user_id, card_id`` and
    a ``details`` object holding only the winning rule's fields (nulls are omitted)."""
    details = F.struct(*[F.col(c) for c in ALERT_COLUMNS[6:]])
    body = F.struct("timestamp", "fraud_type", "user_id", "card_id", details.alias("details"))
    return alerts.select(F.col("user_id").cast("string").alias("msg_key"), F.to_json(body).alias("payload"),
                         *[c for c in alerts.columns])


def latest_alert_per_card(alerts: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert of alerts into a table keyed on (user, card) that keeps the timestamp of the
    last-arrived alert (not the largest). Alerts without a card cannot be keyed and are
    returned separately as dead letters. Replaying alerts leaves the table unchanged."""
    keyed = alerts.where(F.col("card_id").isNotNull() & F.col("user_id").isNotNull())
    rejected = alerts.where(F.col("card_id").isNull() | F.col("user_id").isNull())
    batch = keyed.select("user_id", "card_id", "timestamp", *ARRIVAL_ORDER)
    base = existing if existing is not None else batch.limit(0)
    return upsert_by_key(base, batch, ["user_id", "card_id"], ARRIVAL_ORDER), rejected


def publish_keyed(df: DataFrame, key_col: str, value_col: str, order: list[str], fmt: str = "parquet",
                  target: str | None = None, topic: str | None = None, partitions: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Publish messages keyed by ``key_col`` so that one key's messages go to one target
    partition in ``order``.

    Rows are hash-partitioned by key and sorted within each partition, so a single task
    writes each key's messages in order. ``fmt='kafka'`` writes to ``topic`` through
    Spark's Kafka sink (its partitioner hashes the key); any file format writes one file
    per target partition to ``target`` (a new location). ``partitions`` is the number of
    target partitions (for a topic, its partition count); it defaults to the session's
    shuffle partitions.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(partitions, F.col(key_col)).sortWithinPartitions(*order)
    if fmt == "kafka":
        (ordered.select(F.col(key_col).alias("key"), F.col(value_col).alias("value"))
                .write.format("kafka").options(**(options or {})).option("topic", topic).save())
        return df
    ordered.withColumn("target_partition", F.spark_partition_id()).write.format(fmt).save(target)
    return df.sparkSession.read.format(fmt).load(target)


# --------------------------------------------------------------------------- jobs

def _transactions(spark: SparkSession, root: str) -> DataFrame:
    return decode_transactions(read_messages(spark, root))


def _history(spark: SparkSession, root: str) -> DataFrame:
    # stored once: the history joins the transactions with a summary of themselves
    return with_history(stored(_transactions(spark, root), "transactions"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return _transactions(spark, root)


def dead_letter_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that cannot be evaluated, written to the dead-letter store and read back."""
    return stored(dead_letters(read_messages(spark, root)), "dead-letters")


def high_frequency_alerts(spark: SparkSession, root: str) -> DataFrame:
    return high_frequency(_history(spark, root))


def high_value_alerts(spark: SparkSession, root: str) -> DataFrame:
    return high_value(_history(spark, root))


def country_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    return country_change(_history(spark, root))


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    return detect_fraud(_history(spark, root))


def alert_upsert(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """Alerts upserted into ``existing``, the table that an earlier run stored (none at first),
    which then takes its place as ``alerts.latest_alert_per_card``."""
    alerts = stored(detect_fraud(_history(spark, root), keep_arrival=True), "alerts")
    table, rejected = latest_alert_per_card(alerts, existing)
    # alerts without a card cannot be keyed: they go to the dead-letter output
    rejected.withColumn("reason", F.lit("missing_card_id")).write.parquet(
        fresh_path(spark, "dead_letters", "alerts_without_key"))
    return store_table(table, "alerts", "latest_alert_per_card").select("user_id", "card_id", "timestamp")


def delays_by_hour(tx: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: transactions, the most within one second, and the median and
    90th percentile of the seconds from purchase to arrival."""
    arrived = F.unix_micros(F.col("broker_ts").cast("timestamp")) / 1e6
    rows = tx.select(F.floor(arrived).alias("second"), (arrived - F.col("timestamp")).alias("delay"))
    hour = F.timestamp_seconds(F.floor(F.col("second") / 3600) * 3600).alias("arrival_hour")
    peaks = rows.groupBy("second").agg(F.count(F.lit(1)).alias("n")).groupBy(hour).agg(
        F.sum("n").alias("transactions"), F.max("n").alias("peak_per_second"))
    delays = exact_quantiles(rows.select(hour, "delay"), ["delay"], [0.5, 0.9], by="arrival_hour").select(
        F.col("by").alias("arrival_hour"), "quantiles")
    return peaks.where("arrival_hour is not null").join(delays, "arrival_hour", "left").select(
        "arrival_hour", "transactions", "peak_per_second", F.col("quantiles")[0].alias("delay_p50"),
        F.col("quantiles")[1].alias("delay_p90"))


def transaction_delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return delays_by_hour(stored(_transactions(spark, root), "transactions"))


def _with_alerts(tx: DataFrame) -> DataFrame:
    alerts = stored(detect_fraud(with_history(tx)).select("partition", "offset", "fraud_type"), "alerts")
    return tx.join(alerts, ["partition", "offset"], "left")


def archive_transactions(tx: DataFrame) -> DataFrame:
    """Every transaction once, as first delivered, with its purchase date and the alert it raised;
    those without an id are all kept. A later delivery changes nothing that is already there."""
    first = tx.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first")).select("first.partition", "first.offset")
    marked = _with_alerts(tx)
    kept = marked.where("transaction_id is not null").join(first, ["partition", "offset"], "left_semi").unionByName(
        marked.where("transaction_id is null"))
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return kept.select("partition", "offset", day.alias("purchase_date"), "timestamp", "transaction_id", "user_id", "card_id",
                       "site_id", "value", "location_id", "country", "fraud_type")


def transaction_archive(spark: SparkSession, root: str) -> DataFrame:
    rows = archive_transactions(stored(_transactions(spark, root), "transactions"))
    return store_table(rows, "transactions", "archive", partition_by=["purchase_date"]).select(*rows.columns)


def blocklist(tx: DataFrame) -> DataFrame:
    """Every card, user and site with an alert: since when it is known, its alerts and
    transactions, and how many of these arrived after the first alerted one."""
    entities = F.array(*[F.struct(F.lit(kind).alias("entity"), F.col(f"{kind}_id").alias("entity_id"))
                         for kind in ("card", "user", "site")])
    rows = _with_alerts(tx).select(F.struct(*ARRIVAL_ORDER).alias("arrival"), F.col("fraud_type").isNotNull().alias("alerted"),
                                   F.explode(entities).alias("e")).select("e.*", "arrival", "alerted").where("entity_id is not null")
    known = stored(rows.where("alerted").groupBy("entity", "entity_id").agg(
        F.min("arrival").alias("first"), F.count(F.lit(1)).alias("alerts")), "known-entities")
    return rows.join(known, ["entity", "entity_id"]).groupBy("entity", "entity_id").agg(
        F.first("first.broker_ts").alias("known_since"), F.first("alerts").alias("alerts"), F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("arrival") > F.col("first")).alias("later_transactions")).select(
        "entity", "entity_id", "known_since", "alerts", "transactions", (F.col("alerts") / F.col("transactions")).alias("alert_share"),
        "later_transactions")


def fraud_blocklist(spark: SparkSession, root: str) -> DataFrame:
    return blocklist(stored(_transactions(spark, root), "transactions"))


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC purchase day and fraud type, with the distinct users and cards
    involved: the daily view a fraud team monitors."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return alerts.groupBy(day.alias("day"), "fraud_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("card_id").alias("cards"))


def fraud_alert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return alert_summary(detect_fraud(_history(spark, root)))


# Retention parameters: the instant the retention is evaluated at, and the period kept.
RETENTION_AS_OF = "2024-03-15 00:00:00"
RETENTION_SECONDS = 7 * 24 * 3600


def message_retention(spark: SparkSession, root: str) -> DataFrame:
    return expire_rows(read_messages(spark, root), "broker_ts", RETENTION_SECONDS, RETENTION_AS_OF)


def republish_transactions(spark: SparkSession, root: str) -> DataFrame:
    tx = _transactions(spark, root)
    body = F.struct("timestamp", "transaction_id", "user_id", "card_id", "site_id", "value", "location_id", "country")
    messages = tx.select("partition", "offset", *[c for c in ARRIVAL_ORDER if c not in ("partition", "offset")],
                         F.col("user_id").cast("string").alias("msg_key"), F.to_json(body).alias("payload"))
    out = publish_keyed(messages, "msg_key", "payload", ARRIVAL_ORDER, target=fresh_path(spark, "published", "transactions"))
    return out.select("partition", "offset", "msg_key", "payload")


# --------------------------------------------------------------------------- the same results in SQL
# The same results in plain SQL over the raw message table, used by the tests as an
# independent statement of what each job returns.

PARSED_CTE = """
WITH m AS (
  SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj
  FROM card_tx_messages),
t AS (
  SELECT "partition", "offset", broker_ts, payload, is_obj,
    CASE WHEN is_obj AND json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN is_obj AND json_type(payload, '$.transaction_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.transaction_id') AS BIGINT) END AS transaction_id,
    CASE WHEN is_obj AND json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN is_obj AND json_type(payload, '$.card_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.card_id') AS BIGINT) END AS card_id,
    CASE WHEN is_obj AND json_type(payload, '$.site_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.site_id') AS BIGINT) END AS site_id,
    CASE WHEN is_obj AND json_type(payload, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(payload, '$.value') AS DOUBLE) END AS value,
    CASE WHEN is_obj AND json_type(payload, '$.location_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.location_id') AS BIGINT) END AS location_id,
    CASE WHEN is_obj AND json_type(payload, '$.country') = 'VARCHAR'
         THEN json_extract_string(payload, '$.country') END AS country
  FROM m),
v AS (
  SELECT "partition", "offset", broker_ts, "timestamp", transaction_id, user_id, card_id, site_id, value, location_id,
         country
  FROM t WHERE is_obj AND user_id IS NOT NULL AND value IS NOT NULL AND country IS NOT NULL AND "timestamp" IS NOT NULL)
"""

HISTORY_CTE = PARSED_CTE + """,
h AS (
  SELECT *, row_number() OVER w > 1 AS has_prev, lag("timestamp") OVER w AS prev_ts, lag(value) OVER w AS prev_value,
         lag(country) OVER w AS prev_country,
         max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY broker_ts, "partition", "offset")),
r AS (
  SELECT *, has_prev AND "timestamp" - prev_ts < 300 AND value <> prev_value AS is_freq,
         has_prev AND value > 2 * prior_max AS is_high,
         has_prev AND country <> prev_country AND "timestamp" - prev_ts < 7200 AS is_country
  FROM h)
"""

DECODE_TRANSACTIONS_SQL = PARSED_CTE + "SELECT * FROM v"

DEAD_LETTER_MESSAGES_SQL = PARSED_CTE + """
SELECT "partition", "offset",
       CASE WHEN NOT is_obj THEN 'malformed_json' WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN value IS NULL THEN 'missing_value' WHEN country IS NULL THEN 'missing_country'
            ELSE 'missing_timestamp' END AS reason,
       payload
FROM t WHERE NOT (is_obj AND user_id IS NOT NULL AND value IS NOT NULL AND country IS NOT NULL AND "timestamp" IS NOT NULL)
"""

HIGH_FREQUENCY_ALERTS_SQL = HISTORY_CTE + """
SELECT "partition", "offset", user_id, card_id, prev_ts AS last_transaction_timestamp,
       "timestamp" AS current_transaction_timestamp, value - prev_value AS value_difference
FROM r WHERE is_freq
"""

HIGH_VALUE_ALERTS_SQL = HISTORY_CTE + """
SELECT "partition", "offset", user_id, card_id, prior_max AS max_previous_value, value AS current_value
FROM r WHERE is_high
"""

COUNTRY_CHANGE_ALERTS_SQL = HISTORY_CTE + """
SELECT "partition", "offset", user_id, card_id, prev_country AS last_country, country AS current_country,
       "timestamp" - prev_ts AS time_difference
FROM r WHERE is_country
"""

FRAUD_ALERTS_BODY = """
a AS (
  SELECT *, CASE WHEN is_country THEN 'Outro País' WHEN is_high THEN 'Alto Valor' WHEN is_freq THEN 'Alta Frequência'
            END AS fraud_type
  FROM r)
SELECT "partition", "offset", "timestamp", fraud_type, user_id, card_id,
       CASE WHEN fraud_type = 'Alta Frequência' THEN prev_ts END AS last_transaction_timestamp,
       CASE WHEN fraud_type = 'Alta Frequência' THEN "timestamp" END AS current_transaction_timestamp,
       CASE WHEN fraud_type = 'Alta Frequência' THEN value - prev_value END AS value_difference,
       CASE WHEN fraud_type = 'Alto Valor' THEN prior_max END AS max_previous_value,
       CASE WHEN fraud_type = 'Alto Valor' THEN value END AS current_value,
       CASE WHEN fraud_type = 'Outro País' THEN prev_country END AS last_country,
       CASE WHEN fraud_type = 'Outro País' THEN country END AS current_country,
       CASE WHEN fraud_type = 'Outro País' THEN "timestamp" - prev_ts END AS time_difference
"""

FRAUD_ALERTS_SQL = HISTORY_CTE + "," + FRAUD_ALERTS_BODY + "FROM a WHERE fraud_type IS NOT NULL"

ALERT_UPSERT_SQL = HISTORY_CTE + """,
a AS (SELECT * FROM r WHERE (is_country OR is_high OR is_freq) AND card_id IS NOT NULL)
SELECT user_id, card_id, arg_max("timestamp", (broker_ts, "partition", "offset")) AS "timestamp"
FROM a GROUP BY user_id, card_id
"""

MESSAGE_RETENTION_SQL = """
SELECT * FROM card_tx_messages
WHERE broker_ts IS NULL OR broker_ts >= TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 7 DAY
"""

FRAUD_ALERT_DAILY_SUMMARY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day, fraud_type,
       count(*) AS alerts, count(DISTINCT user_id) AS users, count(DISTINCT card_id) AS cards
FROM (""" + FRAUD_ALERTS_SQL + """) al
GROUP BY 1, 2
"""
