"""Delimited text files and JSON document collections.

``read_delimited`` applies a fixed schema to tab- or comma-separated text with a header:
the null marker becomes null, text that does not parse as a column's type becomes null,
and quoting can be switched off so that a stray leading quote does not swallow the
following fields. ``read_documents`` scans JSON documents whose fields may be missing,
extra or nested; ``append_documents`` adds documents of a different shape to a
collection, filling absent fields (nested ones included) with null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import fresh_path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t",
                   null_marker: str = "\\N", quote: str = "", header: bool = True) -> DataFrame:
    """Typed scan of delimited text (``.gz`` is read directly). Values that do not parse
    as their column's type become null (permissive mode); ``quote=''`` turns quoting off."""
    return (spark.read.option("header", header).option("sep", sep).option("nullValue", null_marker)
            .option("quote", quote if quote else "\u0000").option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited text with a header and column types inferred from the data (one extra
    pass over the files)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON documents, one per line; fields a document lacks are null. Without a schema,
    the union of all documents' fields is inferred (one extra pass)."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_documents(texts: DataFrame, col: str) -> DataFrame:
    """The JSON objects in a text column as a collection with the fields of all of them. Texts
    that are no JSON object, or have anything after it, are left out."""
    # read as the only element of a list, so that nothing may follow the object
    alone = F.try_parse_json(F.concat(F.lit("["), F.col(col), F.lit("]")))
    objects = texts.where(F.col(col).rlike(r"^\s*\{")).select(alone.alias("list")).where(
        F.col("list").isNotNull() & F.try_variant_get("list", "$[1]", "variant").isNull())
    path = fresh_path(texts.sparkSession, "documents", col)
    objects.select(F.to_json(F.try_variant_get("list", "$[0]", "variant"))).write.text(path)
    return read_documents(texts.sparkSession, path)


def _fields(schema: T.StructType, path: str = "", parent: Column | None = None) -> list[tuple[str, str, Column]]:
    """Path, kind and column of every field, those of nested objects included."""
    kinds = {T.StructType: "object", T.ArrayType: "list", T.StringType: "text", T.BooleanType: "boolean"}
    found = []
    for field in schema:
        column = F.col(f"`{field.name}`") if parent is None else parent.getField(field.name)
        found.append((path + field.name, kinds.get(type(field.dataType), "number"), column))
        if isinstance(field.dataType, T.StructType):
            found += _fields(field.dataType, f"{path}{field.name}.", column)
    return found


def field_counts(docs: DataFrame) -> DataFrame:
    """Per field: ``path`` (nested names joined by dots), ``kind`` and the number of ``documents``
    with a value there. The path ``$`` stands for whole documents."""
    fields = [("$", "object", F.lit(1)), *_fields(docs.schema)]
    counts = docs.agg(*[F.count(column).alias(f"n{i}") for i, (_, _, column) in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(path).alias("path"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("documents"))
        for i, (path, kind, _) in enumerate(fields)])))


def append_documents(base: DataFrame, new: DataFrame) -> DataFrame:
    """Documents of both frames in one collection, matched by field name at every level;
    a field absent on one side (also inside nested objects) is null there."""
    return base.unionByName(new, allowMissingColumns=True)


def documents_with_member(docs: DataFrame, array_col: str, value) -> DataFrame:
    """Documents whose array field holds ``value`` (a scalar compared with an array field
    matches any element)."""
    return docs.where(F.array_contains(F.col(array_col), value))


def holders_of(parents: DataFrame, parent_key: str, children: DataFrame, child_key: str, array_col: str,
               value) -> DataFrame:
    """Parents that own at least one child document whose array field holds ``value``,
    each parent once (a semi-join, no key list is collected)."""
    matching = documents_with_member(children, array_col, value).select(F.col(child_key).alias("__k"))
    return parents.join(matching, parents[parent_key] == matching["__k"], "left_semi")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates; absent columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
