"""Compare a Spark result with the same result computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "film_titles", "film_ratings", "film_episodes", "film_akas", "film_principals", "film_crew", "film_people",
    "accident_lines", "scholarship_lines", "card_tx_messages", "taxi_trips", "stroke_patients",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, root: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """Rows of ``df`` equal the SQL's rows as multisets (or in order when ``ordered``),
    with floating values rounded to ``digits`` places."""
    spark_rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    cols, duck = duckdb_rows(root, sql)
    duck_rows = [tuple(_norm(v, digits) for v in r) for r in duck]
    assert len(df.columns) == len(cols), (df.columns, cols)
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, (a, b)
