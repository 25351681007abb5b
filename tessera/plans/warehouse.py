"""Warehouse-style roll-ups: revenue by region and category over a date range, and
frequent event kinds per user read from JSON log text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k


def sales_by_region_category(sales: DataFrame, start: str, end: str, k: int = 100) -> DataFrame:
    """Revenue and distinct buyers per (region, category) for sales dated ``start`` to
    ``end`` inclusive; the ``k`` groups with the highest revenue, ties by region then
    category. Expects ``region, product_category, sales_amount, customer_id, date``.
    Every row is a sale, repeated rows included."""
    in_range = sales.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    totals = in_range.groupBy("region", "product_category").agg(
        F.sum("sales_amount").alias("total_sales"), F.count_distinct("customer_id").alias("unique_customers"))
    return top_k(totals, [F.col("total_sales").desc(), F.col("region"), F.col("product_category")], k)


def frequent_events(logs: DataFrame, start: str, end: str, more_than: int = 10, text_col: str = "line") -> DataFrame:
    """Users with more than ``more_than`` events of one type whose ``timestamp`` text lies
    between ``start`` and ``end`` (compared as strings), read from JSON log lines."""
    entries = logs.select(
        F.get_json_object(text_col, "$.user_id").alias("user_id"),
        F.get_json_object(text_col, "$.event_type").alias("event_type"),
        F.get_json_object(text_col, "$.timestamp").alias("ts"))
    counts = (entries.where(F.col("ts").between(F.lit(start), F.lit(end)))
                     .groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("event_count")))
    return counts.where(F.col("event_count") > more_than)
