"""Session construction and the shared working folder.

Jobs that store tables, checkpoints or exports write below one shared folder. On a
cluster that folder is the one named by ``spark.checkpoint.dir`` (it must be on
storage every executor can reach). Only when the setting is absent, as in a local
run, a fresh private folder is created for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE with skew-join
    splitting, and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session: the checkpoint folder that is set, as
    ``spark.checkpoint.dir`` or on the context. Only a local session without one gets a private
    folder, made once; on a cluster executors could not see it, so there that is an error."""
    context = spark.sparkContext
    if context.applicationId in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[context.applicationId]
    configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tessera-")
    context.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    _LOCAL_FALLBACK[context.applicationId] = folder
    return folder


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run used."""
    return shared_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, *name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back: later steps read
    the same rows instead of computing them again, and Spark plans joins from their real size."""
    path = fresh_path(df.sparkSession, "intermediate", *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalogue database, located in the shared folder, if it is absent."""
    location = shared_path(spark, "warehouse", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored
    copy: later actions read it instead of recomputing the plan, and a lost executor
    does not send recomputation back to the sources."""
    spark = df.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return df.checkpoint(eager=True)
