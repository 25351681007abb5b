"""Card-transaction messages as stored by a message broker: decoding and dead-lettering.

A message carries a JSON payload. Each payload is parsed once; a field is kept only when
its JSON value has the field's type (an integer for ids and times, any number for the
amount, a string for the country), so a decimal in ``card_id`` or a quoted amount
becomes null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payload fields and the JSON value types each accepts (as variant type names).
INTEGER_FIELDS = ["timestamp", "transaction_id", "user_id", "card_id", "site_id", "location_id"]
REQUIRED_FIELDS = ["user_id", "value", "country", "timestamp"]
ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]
TX_COLUMNS = ["partition", "offset", "broker_ts", "timestamp", "transaction_id", "user_id", "card_id", "site_id",
              "value", "location_id", "country"]


# Payload schema: ids and times must be JSON integers and the amount any JSON number
# (the JSON reader nulls a value of another type and keeps the other fields); the country
# is read as a variant first so that only a JSON string is accepted.
PAYLOAD_FIELDS = ("timestamp: bigint, transaction_id: bigint, user_id: bigint, card_id: bigint, site_id: bigint, "
                  "value: double, location_id: bigint, country: variant")


def parse_messages(messages: DataFrame) -> DataFrame:
    """All messages with their payload fields typed, and for invalid messages the reason:
    ``malformed_json`` when the payload is not a JSON object, else the first missing
    required field. The payload is parsed once."""
    # read as the only element of a list, so that nothing may follow the object
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), f"array<struct<{PAYLOAD_FIELDS}>>",
                        {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    # The parse is emitted through a one-element generator: filters on its fields (the
    # valid/invalid split below) then stay above it instead of being pushed down with a
    # copy of the parse per referenced field, so each payload is parsed exactly once.
    parsed = messages.select("*", F.inline(F.array(F.struct(alone.alias("__list"))))).select(
        *messages.columns, F.coalesce(F.col("payload").rlike(r"^\s*\{") & (F.size("__list") == 1), F.lit(False)).alias("__object"),
        F.try_element_at("__list", F.lit(1)).alias("__j"))
    country = F.col("__j.country")
    fields = [F.when(F.col("__object"), F.col(f"__j.{name}")).alias(name) for name in INTEGER_FIELDS]
    # NaN and infinite amounts are no JSON numbers
    fields.append(F.when(F.col("__object") & (F.abs("__j.value") < float("inf")), F.col("__j.value")).alias("value"))
    fields.append(F.when(F.col("__object") & (F.schema_of_variant(country) == "STRING"),
                         F.try_variant_get(country, "$", "string")).alias("country"))
    typed = parsed.select(*messages.columns, "__object", *fields)
    reason = F.when(~F.col("__object"), F.lit("malformed_json"))
    for name in REQUIRED_FIELDS:
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing_{name}"))
    return typed.withColumn("reason", reason).drop("__object")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Typed rows of the valid messages (repeated deliveries included)."""
    return parse_messages(messages).where(F.col("reason").isNull()).select(*TX_COLUMNS)


def dead_letters(messages: DataFrame) -> DataFrame:
    """The messages that cannot be evaluated, each with its reason and payload unchanged."""
    return parse_messages(messages).where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload")


def read_messages(spark: SparkSession, root: str, name: str = "card_tx_messages") -> DataFrame:
    from tessera.sources.tables import read_table

    return read_table(spark, root, name)
