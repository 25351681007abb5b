"""Inventory of what was delivered: whether each source table can be read, its rows and columns,
as a check after a load or a restore, and the types of the yearly files' columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.lines import column_types
from tessera.sources.tables import read_table
from tessera.sources.tables import table_stats as stats_of

# The source tables every job here reads.
SOURCE_TABLES = ["film_titles", "film_ratings", "film_episodes", "film_akas", "film_principals", "film_crew",
                 "film_people", "accident_lines", "scholarship_lines", "card_tx_messages", "taxi_trips",
                 "stroke_patients"]


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats_of(spark, root, SOURCE_TABLES)


def delivered_column_types(spark: SparkSession, root: str) -> DataFrame:
    """The type that fits each column of each yearly accident and scholarship file, which shows
    where a column changes type between years."""
    accidents, scholarships = (read_table(spark, root, name).select("source_file", "line_no", "line")
                               for name in ("accident_lines", "scholarship_lines"))
    return column_types(accidents.unionByName(scholarships))


TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS present, count(*) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS column_count FROM {t}" for t in SOURCE_TABLES)
