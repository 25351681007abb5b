"""Delimited files kept as raw byte lines: ``source_file, line_no, line``.

Each distinct ``source_file`` is one file and line 1 is its header. A file is UTF-8 when
its first bytes are the UTF-8 byte-order mark, otherwise ISO-8859-1. Fields are matched
by header name, never by position, so files whose columns were reordered, added or
dropped over the years are read correctly in one pass:

1. the header lines give one small row per file: its encoding and, for every wanted
   column, the column's position in that file (0 when absent);
2. that per-file table is stored and joined to the data lines (Spark broadcasts it if its
   size allows), which are decoded and split once; each wanted field is picked by its file's position.

A folder of such files becomes a line table by :func:`read_lines`. No file is read on the driver
and no per-file job is run; a file holding a large share
of the lines is spread over as many tasks as its lines occupy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored

UTF8_BOM = bytes.fromhex("efbbbf")
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder as they are, byte for byte: ``source_file, line_no, line``.

    Large files are read by many tasks, each of which takes a part. The lines of every part are
    counted first, and a line's number is its place in the part after all lines of the parts before.
    Spark leaves out a byte-order mark; it is put back where a file has three bytes more than its
    lines, which is why compressed files can't be read.
    """
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line"))
    parts = lines.groupBy("source_file", "part").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"),
        F.max("size").alias("size"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    earlier = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select(
        "source_file", "part", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        # the last line may lack its break
        (F.max("size").over(Window.partitionBy("source_file")) - F.sum("bytes").over(Window.partitionBy("source_file")) >= 2).alias("marked")),
        "file-parts")
    numbered = lines.join(parts, ["source_file", "part"]).withColumn("line_no", F.col("before") + F.col("place") - F.col("first") + 1)
    line = F.when(F.substring("line", -1, 1) == F.lit(bytearray(b"\r")), F.expr("substring(line, 1, octet_length(line) - 1)")).otherwise(F.col("line"))
    return numbered.select("source_file", "line_no", F.when(
        F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit(bytearray(UTF8_BOM)), line)).otherwise(line).alias("line"))


def _decode(line: Column, utf8: Column) -> Column:
    return F.when(utf8, F.decode(line, UTF8)).otherwise(F.decode(line, LATIN1))


def file_headers(lines: DataFrame, sep: str = ";", renames: Mapping[str, str] | None = None) -> DataFrame:
    """One row per file: ``source_file``, ``encoding`` and ``header`` (the header's field
    names with the byte-order mark removed and ``renames`` applied)."""
    head = lines.where(F.col("line_no") == 1)
    has_bom = F.substring("line", 1, 3) == F.lit(bytearray(UTF8_BOM))
    text = F.when(has_bom, F.decode(F.expr("substring(line, 4)"), UTF8)).otherwise(F.decode(F.col("line"), LATIN1))
    names = F.split(text, sep, -1)
    if renames:
        mapping = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
        names = F.transform(names, lambda n: F.coalesce(F.try_element_at(mapping, n), n))
    return head.select("source_file", F.when(has_bom, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
                       names.alias("header"))


def with_positions(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``__pos_<c>`` (1-based position of column ``c`` in the file, 0 when absent)."""
    return headers.select("*", *[F.array_position("header", c).cast("int").alias(f"__pos_{c}") for c in columns])


def missing_columns(required: Sequence[str]) -> Column:
    """The required names absent from ``header``, in the order listed."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("header"), c))


def data_fields(lines: DataFrame, headers: DataFrame, columns: Sequence[str], sep: str = ";",
                empty_as_null: bool = True) -> DataFrame:
    """``source_file, line_no`` and one text column per wanted column for every non-empty
    data line of the files in ``headers`` (files absent from ``headers`` are skipped).
    An absent column or a missing trailing field is null; so is an empty field when
    ``empty_as_null``."""
    positioned = stored(with_positions(headers, columns), "headers")  # one row per file
    data = lines.where((F.col("line_no") > 1) & (F.length("line") > 0))
    joined = data.join(positioned, "source_file")
    fields = F.split(_decode(F.col("line"), F.col("encoding") == UTF8), sep, -1)
    with_fields = joined.select("source_file", "line_no", fields.alias("__fields"),
                                *[F.col(f"__pos_{c}") for c in columns])
    picked = []
    for c in columns:
        pos = F.col(f"__pos_{c}")
        value = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        if empty_as_null:
            value = F.nullif(value, F.lit(""))
        picked.append(value.alias(c))
    return with_fields.select("source_file", "line_no", *picked)


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: data lines after the header that are not empty."""
    return (lines.where(F.col("line_no") > 1)
                 .groupBy("source_file")
                 .agg(F.count_if(F.length("line") > 0).alias("data_lines")))


# Whole numbers and decimal numbers with an optional exponent, as text.
WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_types(lines: DataFrame, sep: str = ";", renames: Mapping[str, str] | None = None) -> DataFrame:
    """Per file and header column: ``position`` (from 1), ``column_name``, the narrowest of
    bigint, double and string that fits all its values, and how many values it has (``filled``).
    Empty fields and ``nan`` are no values; a column without values has no type."""
    headers = stored(file_headers(lines, sep, renames).distinct(), "headers")  # one row per file
    columns = headers.select("source_file", F.posexplode("header").alias("place", "column_name"))
    data = lines.where((F.col("line_no") > 1) & (F.length("line") > 0)).join(headers, "source_file")
    fields = F.split(_decode(F.col("line"), F.col("encoding") == UTF8), sep, -1)
    values = data.select("source_file", F.posexplode(fields).alias("place", "value")).where(~F.col("value").isin("", "nan"))
    whole = F.col("value").rlike(WHOLE) & F.expr("try_cast(value AS bigint)").isNotNull()
    found = values.groupBy("source_file", "place").agg(
        F.count(F.lit(1)).alias("filled"), F.bool_and(whole).alias("whole"),
        F.bool_and(F.col("value").rlike(DECIMAL)).alias("decimal"))
    kind = F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").when(F.col("filled") > 0, "string")
    return columns.join(found, ["source_file", "place"], "left").select(
        "source_file", (F.col("place") + 1).alias("position"), "column_name", kind.alias("inferred_type"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


# From the narrowest type to the one that fits everything.
TYPES = ("bigint", "double", "string")


def typed_rows(lines: DataFrame, sep: str = ";", renames: Mapping[str, str] | None = None) -> DataFrame:
    """The data lines of all files as one table with every column that any file has, each in the
    first of ``TYPES`` that fits its values in all files, so that no value is lost. Columns are
    matched by name. Empty fields and ``nan`` are null, as are columns that a file lacks."""
    found = column_types(lines, sep, renames)
    rank = F.array_position(F.array(*[F.lit(t) for t in TYPES]), F.col("inferred_type"))
    kinds = found.groupBy("column_name").agg(F.max(rank).alias("rank"), F.min("position").alias("position")).orderBy(
        "position", "column_name").collect()  # a row for each column
    if not kinds:
        raise FileNotFoundError("there is no file to load")
    fields = data_fields(lines, file_headers(lines, sep, renames).distinct(), [r.column_name for r in kinds], sep)
    columns = []
    for r in kinds:
        value = F.nullif(F.col(f"`{r.column_name}`"), F.lit("nan"))
        columns.append(value.cast(TYPES[r["rank"] - 1] if r["rank"] else "string").alias(r.column_name))
    return fields.select("source_file", "line_no", *columns)


def decoded_lines_sql(table: str) -> str:
    """SQL common table expressions that decode a line table in plain SQL, for tests that
    state a job's result independently: ``hdr`` (file, utf8, header names) and ``dat``
    (file, line number, fields of each non-empty data line). Latin-1 text is decoded
    byte by byte, each byte being the code point of its character."""
    return f"""
WITH raw AS (SELECT source_file, line_no, line, hex(line) AS hx FROM {table}),
enc AS (SELECT source_file, substr(hx, 1, 6) = 'EFBBBF' AS utf8 FROM raw WHERE line_no = 1),
txt AS (
  SELECT r.source_file, r.line_no, octet_length(r.line) AS nbytes, e.utf8,
         CASE WHEN e.utf8 THEN decode(r.line)
              ELSE array_to_string(list_transform(range(octet_length(r.line)),
                     lambda i: chr(('0x' || substr(r.hx, 2 * i + 1, 2))::INTEGER)), '') END AS text
  FROM raw r JOIN enc e ON r.source_file = e.source_file),
hdr AS (
  SELECT source_file, utf8, string_split(CASE WHEN utf8 THEN substr(text, 2) ELSE text END, ';') AS names
  FROM txt WHERE line_no = 1),
dat AS (SELECT source_file, line_no, string_split(text, ';') AS fields FROM txt WHERE line_no > 1 AND nbytes > 0)
"""
