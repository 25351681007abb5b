"""All delivered yearly files in one typed table per kind.

Loading each year by itself gives a column another type whenever a year's values differ, and
reading later years with an earlier type turns values into null. Here the types are found over
all years first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.scholarships import HEADER_RENAMES
from tessera.sources.lines import file_headers, read_lines, typed_rows
from tessera.sources.tables import read_table, store_table

DATABASE = "yearly_files"


def load_lines(lines: DataFrame, table: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Stores the files in a line table as ``yearly_files.<table>``, in place of what it held, and
    returns a row for each column: its type, the files that have it, its values, and the lowest and
    highest number."""
    stored = store_table(typed_rows(lines, renames=renames), DATABASE, table)
    files = file_headers(lines, renames=renames).select("source_file", F.explode("header").alias("column_name")).groupBy(
        "column_name").agg(F.count_distinct("source_file").alias("files"))
    columns = [f for f in stored.schema if f.name not in ("source_file", "line_no")]
    found = []
    for field in columns:
        value, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
        number = F.lit(None).cast("double") if kind == "string" else value.cast("double")
        found.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(kind).alias("column_type"), F.count(value).alias("filled"),
                              F.min(number).alias("lowest"), F.max(number).alias("highest")))
    report = stored.agg(F.array(*found).alias("found")).select(F.inline("found"))
    return report.join(files, "column_name").select(
        F.lit(table).alias("table_name"), "column_name", "column_type", "files", "filled", "lowest", "highest")


def load_folder(spark: SparkSession, folder: str, table: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """The same for a folder that holds the files themselves."""
    return load_lines(read_lines(spark, folder), table, renames)


def yearly_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the accident and the scholarship files."""
    return load_lines(read_table(spark, root, "accident_lines"), "accidents").unionByName(
        load_lines(read_table(spark, root, "scholarship_lines"), "scholarships", HEADER_RENAMES))
