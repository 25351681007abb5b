"""Stored tables and exports keep their contents, also when a write fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.sources.tables import CSV_OPTIONS, store_table


def test_failed_reload_leaves_the_old_table(spark):
    store_table(spark.range(3), "storage_test", "numbers")
    broken = spark.range(3).select(F.raise_error(F.lit("broken on purpose")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="broken on purpose"):
        store_table(broken, "storage_test", "numbers")
    assert sorted(r.id for r in spark.table("storage_test.numbers").collect()) == [0, 1, 2]
    assert store_table(spark.range(5), "storage_test", "numbers").count() == 5
    assert spark.table("storage_test.numbers").count() == 5


def test_exported_values_read_back_unchanged(spark):
    values = [" edge spaces ", 'a "quoted" word', "back\\slash\\", "a,b;c", None, "é", '"', "\\\""]
    table = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    back = store_table(table, "storage_test", "export", fmt="csv", options=CSV_OPTIONS)
    assert sorted(back.collect()) == sorted(table.collect())
