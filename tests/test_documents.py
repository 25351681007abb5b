"""Delimited text and JSON documents: exact round trips through files the tests write
from the catalogue tables, and small hand-made documents."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.sources.catalogue import decode_dump
from tessera.sources.documents import append_documents, holders_of, read_delimited, read_documents, union_all
from tessera.sources.tables import read_table


def test_tsv_round_trip_of_catalogue_titles(spark, sf01):
    titles = read_table(spark, sf01, "film_titles")
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "titles")
    # write the dump as tab-separated text: \N stays as text, quoting off
    (titles.write.option("header", True).option("sep", "\t").option("quote", "\u0000").option("escape", "\u0000")
           .option("nullValue", "\\N").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_delimited(spark, path, titles.schema)
    assert back.count() == titles.count()
    want = decode_dump(titles).select(*titles.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_unclosed_quote_does_not_swallow_fields(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "t.tsv")
    with open(path, "w", encoding="utf-8") as out:
        # made-up dump lines: a title opening with an unclosed quote, and a null year
        out.write("tconst\tprimaryTitle\tstartYear\n")
        out.write('tt1\t"Hello World\t1999\n')
        out.write("tt2\tPlain\t\\N\n")
    rows = read_delimited(spark, path, "tconst string, primaryTitle string, startYear int").collect()
    assert [(r.tconst, r.primaryTitle, r.startYear) for r in rows] == [("tt1", '"Hello World', 1999), ("tt2", "Plain", None)]


def test_documents_of_different_shapes(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    path = os.path.join(folder, "docs.json")
    with open(path, "w", encoding="utf-8") as out:
        # made-up customer documents: one has a nested address with a spaced field name
        out.write('{"_id": "a1", "name": "Ana", "orders": ["o1", "o2"]}\n')
        out.write('{"_id": "a2", "name": "Bo", "address": {"street name": "Rua 1", "city": "X"}}\n')
    docs = read_documents(spark, path)
    rows = {r["_id"]: r for r in docs.collect()}
    assert rows["a1"].address is None and rows["a2"].orders is None
    assert rows["a2"].address["street name"] == "Rua 1"
    extra = spark.createDataFrame([("a3", 7)], "_id string, age int")
    merged = append_documents(docs, extra)
    assert merged.count() == 3 and set(merged.columns) == {"_id", "name", "orders", "address", "age"}


def test_holders_of_is_a_semi_join(spark):
    customers = spark.createDataFrame([(1, "Ana"), (2, "Bo"), (3, "Cy")], "custkey int, name string")
    orders = spark.createDataFrame([(1, ["p1", "p2"]), (1, ["p2"]), (2, ["p3"]), (3, None)],
                                   "custkey int, parts array<string>")
    got = sorted(r.custkey for r in holders_of(customers, "custkey", orders, "custkey", "parts", "p2").collect())
    assert got == [1]
    plan = holders_of(customers, "custkey", orders, "custkey", "parts", "p2")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "LeftSemi" in plan


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, 2.0)], "k int, w double")
    out = union_all([a, a, b])
    assert out.count() == 3 and out.where(F.col("w").isNotNull()).count() == 1


def test_table_stats_reports_missing_tables(spark, sf01):
    from tessera.sources.tables import table_stats

    rows = {r.table_name: r for r in table_stats(spark, sf01, ["film_titles", "no_such_table"]).collect()}
    assert rows["no_such_table"].present is False and rows["no_such_table"].row_count is None
    assert rows["film_titles"].present is True and rows["film_titles"].column_count == 9


def test_inferred_csv_types(spark):
    from tessera.sources.documents import read_csv_inferred

    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "wine.csv")
    with open(path, "w", encoding="utf-8") as out:
        # made-up measurements separated by semicolons
        out.write("acidity;quality;label\n7.4;5;a\n7.8;6;b\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"acidity": "double", "quality": "int", "label": "string"}
