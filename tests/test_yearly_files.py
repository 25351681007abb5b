"""Folders of delimited files: numbered lines, and one type per column over all years."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.parsing import lenient_int
from tessera.plans.inventory import delivered_column_types
from tessera.plans.yearly_files import load_folder, load_lines, yearly_files_load
from tessera.sources.lines import read_lines

# made-up files whose columns move, change type and change encoding
FILES = {
    "a_2019.csv": "id;name;amount\n1;José;5\n2;;nan\n\n".encode("latin-1"),
    "a_2020.csv": b"\xef\xbb\xbf" + "amount;id;extra\n2.5;3;x\n1e2;4\n".encode(),
    "a_2021.csv": "id;amount;name\n9007199254740993;7;12\n".encode(),
}


def line_table(spark):
    rows = [(name, i + 1, bytearray(line)) for name, data in FILES.items() for i, line in enumerate(data.removesuffix(b"\n").split(b"\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line binary")


@pytest.fixture
def folder(tmp_path):
    for name, data in FILES.items():
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


def test_folder_equals_the_line_table(spark, folder):
    assert sorted(map(tuple, read_lines(spark, folder).collect())) == sorted(map(tuple, line_table(spark).collect()))
    assert sorted(load_folder(spark, folder, "from_folder").drop("table_name").collect()) == sorted(
        load_lines(line_table(spark), "from_lines").drop("table_name").collect())


def test_large_file_is_read_in_parts(spark, tmp_path):
    (tmp_path / "large.csv").write_text("".join(f"{i}\n" for i in range(1, 20_001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_lines(spark, str(tmp_path))
        assert lines.where(F.col("line_no") == F.col("line").cast("string").cast("bigint")).count() == 20_000
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_types_fit_all_years(spark):
    found = {r.column_name: tuple(r)[2:] for r in load_lines(line_table(spark), "typed").collect()}
    assert found == {"id": ("bigint", 3, 5, 1.0, 9007199254740993.0), "name": ("string", 2, 2, None, None),
                     "amount": ("double", 3, 4, 2.5, 100.0), "extra": ("string", 1, 1, None, None)}
    stored = spark.table("yearly_files.typed")
    assert {r.name for r in stored.collect()} == {"José", "12", None} and stored.count() == 5
    with pytest.raises(FileNotFoundError):
        load_lines(line_table(spark).limit(0), "typed")


def test_delivered_files_lose_no_value(spark, odd):
    loaded = yearly_files_load(spark, odd)
    filled = delivered_column_types(spark, odd).agg(F.sum("filled")).first()[0]
    assert loaded.agg(F.sum("filled")).first()[0] == filled


def test_whole_part_of_long_decimals(spark):
    texts = ["0.9999999999999999999", "-2.99999999999999999999", "1e+05", "7", "1,5", "3.2\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int("t")).collect()
    assert [r[0] for r in rows] == [0, -2, 100_000, 7, None, None]
