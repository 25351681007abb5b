"""A keyed table in a folder, updated part by part.

The keys are spread over parts. An update reads and writes only the parts that its keys fall
into, each to a new place, and then adds a line to the folder's list of parts for each of them;
the last line counts. A reader sees the table before or after an update, never in between, and
the files of other parts stay as they are. Files that no longer count are not deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed import latest_per_key, upsert_by_key

PARTS = 64


def _places(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The number of the last update, and where each part lies (at most as many as there are parts)."""
    try:
        listed = spark.read.schema("version bigint, part int, place string").parquet(f"{path}/parts")
    except AnalysisException:
        return 0, {}
    rows = listed.groupBy("part").agg(F.max(F.struct("version", "place")).alias("last")).collect()
    return max((r.last.version for r in rows), default=0), {r.part: r.last.place for r in rows}


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None before the first update."""
    places = _places(spark, path)[1]
    return spark.read.parquet(*sorted(places.values())) if places else None


def upsert_keyed(changes: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], parts: int = PARTS) -> int:
    """Updates the table with ``changes`` and returns how many parts were written. Of the rows with a
    key, stored ones included, the last by ``order`` stays, so updating again changes nothing, even
    after later updates. ``parts`` must not change between updates; one update runs at a time."""
    spark = changes.sparkSession
    version, places = _places(spark, path)
    changes = latest_per_key(changes, keys, order).withColumn("__part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    staged = f"{path}/changes/{uuid.uuid4().hex}"
    changes.write.parquet(staged)
    changes = spark.read.schema(changes.schema).parquet(staged)
    touched = sorted(r[0] for r in changes.select("__part").distinct().collect())
    if not touched:
        return 0
    old = [places[part] for part in touched if part in places]
    merged = changes.drop("__part")
    if old:
        merged = upsert_by_key(spark.read.parquet(*old).select(*merged.columns), merged, keys, order)
    data = f"{path}/data/{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    merged.withColumn("__part", part).repartition("__part").write.partitionBy("__part").parquet(data)
    spark.createDataFrame([(version + 1, p, f"{data}/__part={p}") for p in touched], "version bigint, part int, place string").coalesce(
        1).write.mode("append").parquet(f"{path}/parts")
    return len(touched)
