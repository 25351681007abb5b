"""Intermediate tables in the shared working folder."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path

ROW = "__row"
FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet, after which Spark deletes the shuffle files of that write: only the table is read again."""
    spark = df.sparkSession
    before = spark.conf.get(FREES_SHUFFLES, "false")
    spark.conf.set(FREES_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREES_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and not a
    recomputation, and Spark plans the following joins from the real size.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but only until the end of the ``with`` block, so that a long job's disk
    holds what is still read. Nothing computed from it may be read later without being stored."""
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    _write(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a mark of its own for each row in the column ``ROW``, which stays the same however
    often the rows are read. Rows that come straight from Parquet files are marked by file and
    place there; others are stored with a number."""
    try:
        return df.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        return stored(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def free_shuffles(spark: SparkSession) -> None:
    """Has Spark delete the shuffle files of finished steps. It does so only once the driver has
    collected garbage, which may come too late for the disks of a long job."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
