"""A shop's customers and orders: who bought at a merchant site, sales per state, and customer
documents of other shapes added to the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.documents import append_documents, field_counts, holders_of, parse_documents
from tessera.sources.tables import read_table, store_table

SITE = 1005


def buyers_of_site(spark: SparkSession, root: str, site: int = SITE) -> DataFrame:
    """Customers with an order at the site, each once."""
    customers, orders = read_table(spark, root, "shop_customers"), read_table(spark, root, "shop_orders")
    return holders_of(customers, "customer_id", orders, "customer_id", "site_ids", site).select("customer_id", "name", "email")


def state_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per customer state, those without a known state as the null state. Orders are summed
    per customer before the join, so a customer with very many orders is one row in it."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    each = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"), F.count(amount).alias("valued"), F.sum(amount).alias("total"),
                                             F.max(amount).alias("high"), F.min(amount).alias("low"))
    states = customers.select("customer_id", F.col("address.state").alias("state"))
    return each.join(states, "customer_id", "left").groupBy("state").agg(
        F.sum("sales").alias("sales"), F.sum("total").alias("total_value"), F.try_divide(F.sum("total"), F.sum("valued")).alias("mean_value"),
        F.max("high").alias("max_value"), F.min("low").alias("min_value"))


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    return state_sales(read_table(spark, root, "shop_orders"), read_table(spark, root, "shop_customers"))


def document_append(spark: SparkSession, root: str) -> DataFrame:
    """Adds the delivered customer documents to the collection and stores it with the fields of
    both sides. Returns each field with the documents of either side that hold a value there."""
    customers = read_table(spark, root, "shop_customers")
    delivered = parse_documents(read_table(spark, root, "shop_customer_docs"), "document")
    store_table(append_documents(customers, delivered), "shop", "customer_documents")
    before = field_counts(customers).withColumnRenamed("documents", "stored_documents")
    added = field_counts(delivered).withColumnRenamed("documents", "appended_documents")
    return before.join(added, ["path", "kind"], "full").na.fill(0, ["stored_documents", "appended_documents"]).where(
        "path = '$' or stored_documents + appended_documents > 0")
