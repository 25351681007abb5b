"""Table sources and sinks: Parquet scans, catalogue tables, CSV exports, table statistics."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_database, fresh_path


# Values keep their spaces, quotes and backslashes; an empty text reads back as null.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Columnar scan of one source table; filters and projections applied later are
    pushed into the Parquet reader by the optimizer."""
    return spark.read.parquet(table_path(root, name))


def store_table(df: DataFrame, database: str, table: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), fmt: str = "parquet", options: Mapping[str, object] | None = None) -> DataFrame:
    """Replace a catalogue table with ``df`` and return the stored table.

    The database is created (in the shared folder) if absent. Each version of the table
    is written to a location no earlier version used, under a name of its own, which then
    takes the table's place: a failed write leaves the old contents, and no stored file is
    ever deleted by a rerun. ``partition_by`` writes one directory per value, null
    included; ``cluster_by`` sorts rows inside each file so Parquet min/max statistics
    can skip row groups on those columns.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    out = df
    if partition_by:
        # range-partition on the partition and cluster columns: each task writes few
        # partition values, and a value holding many rows is split over several tasks
        out = out.repartitionByRange(*partition_by, *cluster_by)
    if partition_by or cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    location = fresh_path(spark, "warehouse", f"{database}.db", table)
    writer = out.write.mode("errorifexists").format(fmt).options(**(options or {})).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    name, new = f"`{database}`.`{table}`", f"`{database}`.`{table}_{uuid.uuid4().hex[:12]}`"
    writer.saveAsTable(new)
    # the old table keeps another name until the new one has its place, so that no crash loses both
    old = f"`{database}`.`{table}_{uuid.uuid4().hex[:12]}`" if spark.catalog.tableExists(f"{database}.{table}") else None
    if old:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    if old:
        spark.sql(f"DROP TABLE {old}")  # external table: its files stay
    return spark.table(name)


def table_stats(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """Existence, row count and column count per table, in one job.

    A table that cannot be read yields ``present = false`` and null counts. The counts of
    all readable tables are computed by a single union of global aggregates.
    """
    present: list[DataFrame] = []
    absent: list[str] = []
    for name in names:
        try:
            df = read_table(spark, root, name)
        except AnalysisException:
            absent.append(name)
            continue
        present.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("present"),
            F.col("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")))
    schema = "table_name string, present boolean, row_count bigint, column_count int"
    missing = spark.createDataFrame([(n, False, None, None) for n in absent], schema)
    result = missing
    for part in present:
        result = result.unionByName(part)
    return result
