"""Accident and scholarship jobs over delimited files kept as byte lines: against SQL on
the test tables, and on small hand-made files covering header drift and dirty values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.parsing import lenient_int, parse_date, strict_int
from tessera.plans import accidents as a
from tessera.sources.lines import column_types


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, bytearray(line)))
    return spark.createDataFrame(rows, "source_file string, line_no int, line binary")


def test_headers_matched_by_name_across_encodings(spark):
    # made-up accident files: reordered columns, a UTF-8 file with a byte-order mark,
    # a file without the weather column, and a trailing empty line
    full = "id;data_inversa;dia_semana;classificacao_acidente;fase_dia;condicao_metereologica;mortos"
    moved = "mortos;id;data_inversa;classificacao_acidente;dia_semana;fase_dia;condicao_metereologica"
    files = {
        "a2017.csv": [full.encode("latin-1"), "1e+05;2017-1-5;sábado;Com Vítimas Fatais;Pleno dia;Sol;-2.7".encode("latin-1"),
                      b""],
        "a2021.csv": [moved.encode("latin-1"), "1,5;7;05/01/2021;X;domingo;Noite;Chuva".encode("latin-1"),
                      "3;8;2021-12-31;X;;;".encode("latin-1")],
        "a2023.csv": [b"\xef\xbb\xbf" + full.encode("utf-8"),
                      "9;2023-02-01;sábado;Com Vítimas Fatais;Anoitecer;Sol;1".encode("utf-8")],
        "a2020_sup.csv": ["id;data_inversa;dia_semana;classificacao_acidente;fase_dia;mortos".encode("latin-1"),
                          b"1;2020-01-01;x;y;z;1"],
    }
    lines = _lines(spark, files)
    audit = {r.source_file: r for r in a.audit_files(lines).collect()}
    assert audit["a2023.csv"].encoding == "UTF-8" and audit["a2017.csv"].encoding == "ISO-8859-1"
    assert audit["a2020_sup.csv"].missing_columns == ["condicao_metereologica"]
    assert audit["a2017.csv"].data_lines == 1
    rows, skipped = a.consolidate(lines)
    got = {(r.source_file, r.line_no): r for r in rows.collect()}
    assert skipped == ["a2020_sup.csv"]
    assert set(got) == {("a2017.csv", 2), ("a2021.csv", 3), ("a2023.csv", 2)}
    first = got[("a2017.csv", 2)]
    assert (first.id, first.ano, first.dia_semana, first.mortos) == (100000, 2017, "sábado", -2)
    moved_row = got[("a2021.csv", 3)]
    assert (moved_row.id, moved_row.mortos, moved_row.dia_semana, moved_row.fase_dia) == (8, 3, None, None)
    assert got[("a2023.csv", 2)].dia_semana == "sábado"


def test_keyed_load_keeps_last_arrival(spark):
    rows = spark.createDataFrame(
        [("f1", 2, 1, 2020, "a", "d", "C", "p", "w", 1), ("f1", 5, 1, 2020, "b", "d", "C", "p", "w", 2),
         ("f0", 9, 1, 2020, "c", "d", "C", "p", "w", 3), ("f1", 6, None, 2020, "x", "d", "C", "p", "w", 4)],
        "source_file string, line_no int, id bigint, ano int, data string, dia_semana string, "
        "classificacao_acidente string, fase_dia string, condicao_metereologica string, mortos bigint")
    out = a.keyed_load(rows).collect()
    assert [(r.id, r.data, r.mortos) for r in out] == [(1, "b", 2)]


def test_parsers(spark):
    df = spark.createDataFrame([(v,) for v in ["1e+05", "-2.7", "1,5", "1d", "", "2012.0", "2012", " 7", "NaN"]],
                               "v string")
    got = df.select("v", lenient_int("v").alias("li"), strict_int("v").alias("si")).collect()
    assert {r.v: (r.li, r.si) for r in got} == {
        "1e+05": (100000, None), "-2.7": (-2, None), "1,5": (None, None), "1d": (None, None), "": (None, None),
        "2012.0": (2012, None), "2012": (2012, 2012), " 7": (None, None), "NaN": (None, None)}
    dates = spark.createDataFrame([("31/02/2001",), ("1/2/2001",), ("01/02/2001",)], "v string")
    assert [r.d for r in dates.select(parse_date("v", "d/M/yyyy").alias("d")).collect()][0] is None


def test_keyed_table_prunes_partitions_and_reload_is_unchanged(spark, sf01):
    first = a.accident_keyed_load(spark, sf01)
    rows = sorted(first.collect())
    again = sorted(a.accident_keyed_load(spark, sf01).collect())
    assert rows == again
    stored = spark.table("accidents.accidents_by_key").where(F.col("ano") == 2019)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "(ano#" in plan


def test_store_table_keeps_earlier_versions(spark):
    from tessera.sources.tables import store_table

    v1 = store_table(spark.createDataFrame([(1,)], "x int"), "scratch", "versions")
    first_files = v1.inputFiles()
    v2 = store_table(spark.createDataFrame([(2,), (3,)], "x int"), "scratch", "versions")
    assert sorted(r.x for r in v2.collect()) == [2, 3]
    assert all(os.path.exists(f.replace("file:", "")) for f in first_files)


def test_column_types(spark):
    # made-up files: years that turn into decimals, a decimal comma, a number beyond 64 bits, a short line
    files = {"a": ["year;size;id;none;é", "2011;1,5;99999999999999999999;nan;-1", "", "2012.0;2;1;;+7"],
             "b": ["\ufeffyear;é", "2011;1e3", "2012", "nan; 4;5"]}
    rows = [(name, n, line.encode("utf-8" if name == "b" else "latin-1"))
            for name, lines in files.items() for n, line in enumerate(lines, 1)]
    got = column_types(spark.createDataFrame(rows, "source_file string, line_no int, line binary")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", 1, "year", "double", 2), ("a", 2, "size", "string", 2), ("a", 3, "id", "double", 2), ("a", 4, "none", None, 0),
        ("a", 5, "é", "bigint", 2), ("b", 1, "year", "bigint", 2), ("b", 2, "é", "string", 2)]
