"""Film-catalogue dumps: tab-separated exports where the text ``\\N`` marks a missing value
and list fields are comma-joined text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import strict_int
from tessera.session import stored
from tessera.sources.tables import read_table

# The dump's missing-value marker: a backslash followed by a capital N.
NULL_MARKER = "\\N"

# The seven catalogue tables and the comma-list columns each one carries.
CATALOGUE_TABLES: dict[str, tuple[str, ...]] = {
    "film_titles": ("genres",),
    "film_ratings": (),
    "film_episodes": (),
    "film_akas": ("types", "attributes"),
    "film_principals": (),
    "film_crew": ("directors", "writers"),
    "film_people": ("primaryProfession", "knownForTitles"),
}


def decode_dump(df: DataFrame, list_columns: Sequence[str] = ()) -> DataFrame:
    """``\\N`` to null in every string column (nothing else is touched), and the named
    comma-list columns to ``array<string>`` (``\\N`` gives null, not an empty array)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.nullif(c, F.lit(NULL_MARKER))
            if field.name in list_columns:
                c = F.split(c, ",", -1)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_catalogue(spark: SparkSession, root: str, name: str, lists: bool = True) -> DataFrame:
    """One catalogue table with nulls decoded and, if ``lists``, list columns split."""
    return decode_dump(read_table(spark, root, name), CATALOGUE_TABLES[name] if lists else ())


# The dumps as delivered: the start of each one's file name, and the typed columns of its table.
DUMPS = {
    "title.basics": ("film_titles", "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult int, "
                                    "startYear int, endYear int, runtimeMinutes int, genres string"),
    "title.ratings": ("film_ratings", "tconst string, averageRating float, numVotes int"),
    "title.episode": ("film_episodes", "tconst string, parentTconst string, seasonNumber int, episodeNumber int"),
    "title.akas": ("film_akas", "titleId string, ordering int, title string, region string, language string, types string, "
                                "attributes string, isOriginalTitle int"),
    "title.principals": ("film_principals", "tconst string, ordering int, nconst string, category string, job string, "
                                            "characters string"),
    "title.crew": ("film_crew", "tconst string, directors string, writers string"),
    "name.basics": ("film_people", "nconst string, primaryName string, birthYear int, deathYear int, primaryProfession string, "
                                   "knownForTitles string"),
}


def read_dump_lines(lines: DataFrame, dump: str) -> DataFrame:
    """One dump's lines (``source_file, line_no, line``; line 1 is the header) as typed rows.

    Only tabs separate fields, so quotes and backslashes are ordinary text. ``\\N``, a missing
    trailing field and text that is no number in a number column are null.
    """
    table, columns = DUMPS[dump]
    own = lines.where(F.col("source_file").startswith(dump)).withColumn("__fields", F.split("line", "\t", -1))
    header = stored(own.where("line_no = 1").select("source_file", F.col("__fields").alias("__header")), "headers")
    own = own.where("line_no > 1").join(header, "source_file")
    picked = []
    for name, kind in (column.split() for column in columns.split(", ")):
        at = F.array_position("__header", name).cast("int")
        value = F.nullif(F.when(at > 0, F.try_element_at("__fields", at)), F.lit(NULL_MARKER))
        if kind == "int":
            value = strict_int(value, "int")
        elif kind == "float":
            value = value.try_cast("float")
        elif name in CATALOGUE_TABLES[table]:
            value = F.split(value, ",", -1)
        picked.append(value.alias(name))
    return own.select("source_file", "line_no", *picked)
