"""Catalogue jobs against their SQL statements, on two scales and on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalogue as c
from tests.oracle import assert_same_rows

CASES = [
    ("top_titles", c.top_titles, c.TOP_TITLES_SQL),
    ("titles_by_decade", c.titles_by_decade, c.TITLES_BY_DECADE_SQL),
    ("avg_translations", c.avg_translations, c.AVG_TRANSLATIONS_SQL),
    ("top_actors", c.top_actors, c.TOP_ACTORS_SQL),
    ("top_directors", c.top_directors, c.TOP_DIRECTORS_SQL),
    ("series_runtime", c.series_runtime, c.SERIES_RUNTIME_SQL),
    ("genre_distribution", c.genre_distribution, c.GENRE_DISTRIBUTION_SQL),
    ("runtime_by_type", c.runtime_by_type, c.RUNTIME_BY_TYPE_SQL),
    ("director_credits", c.director_credits, c.DIRECTOR_CREDITS_SQL),
    ("known_for_pairs", c.known_for_pairs, c.KNOWN_FOR_PAIRS_SQL),
    ("title_postings", c.title_postings, c.TITLE_POSTINGS_SQL),
    ("person_update_one", c.person_update_one, c.PERSON_UPDATE_ONE_SQL),
    ("person_delete_one", c.person_delete_one, c.PERSON_DELETE_ONE_SQL),
    ("akas_unique_index", c.akas_unique_index, c.AKAS_UNIQUE_INDEX_SQL),
    ("catalogue_load", c.catalogue_load, c.CATALOGUE_LOAD_SQL),
]

ORDERED = {"titles_by_decade", "top_actors", "top_directors", "genre_distribution"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, sql, ordered=name in ORDERED)


def test_update_and_delete_touch_only_lowest_id(spark):
    # made-up people for the test: two share a name, one differs only by case
    people = spark.createDataFrame(
        [("nm2", "Ana Arvelo", 1950, None), ("nm1", "Ana Arvelo", 1960, None), ("nm3", "ana arvelo", 1970, None)],
        "nconst string, primaryName string, birthYear int, deathYear int")
    from pyspark.sql import functions as F

    from tessera.operators.keyed import delete_one, update_one
    upd = {r.nconst: r.deathYear for r in update_one(people, F.col("primaryName") == "Ana Arvelo",
                                                     {"deathYear": F.lit(2024)}, "nconst").collect()}
    assert upd == {"nm1": 2024, "nm2": None, "nm3": None}
    left = sorted(r.nconst for r in delete_one(people, F.col("primaryName") == "Ana Arvelo", "nconst").collect())
    assert left == ["nm2", "nm3"]
    none = update_one(people, F.col("primaryName") == "Nobody", {"deathYear": F.lit(1)}, "nconst")
    assert sorted(none.collect()) == sorted(people.collect())


def test_top_set_when_best_ratings_lack_titles(spark):
    # made-up ratings whose best entries have no title
    ratings = spark.createDataFrame([(f"r{i}", 5.0, 1000 - i) for i in range(20)] + [("t1", 1.0, 1), ("t2", 2.0, 2)],
                                    "tconst string, averageRating float, numVotes int")
    titles = spark.createDataFrame([("t1", "movie"), ("t2", "short")], "tconst string, titleType string")
    top = c.top_set(ratings, titles, n=2).collect()
    assert [r.tconst for r in top] == ["t2", "t1"]


def test_enforce_unique_marks_stored_and_repeated_keys(spark):
    from tessera.operators.keyed import enforce_unique

    base = spark.createDataFrame([("t1", 1)], "titleId string, ordering int")
    # made-up batch: one key already stored, one key arriving twice, one null key
    new = spark.createDataFrame([("t1", 1, 0), ("t2", 1, 1), ("t2", 1, 2), (None, 1, 3), ("t3", 2, 4)],
                                "titleId string, ordering int, seq int")
    got = {r.seq: r.status for r in enforce_unique(base, new, ["titleId", "ordering"], ["seq"]).collect()}
    assert got == {0: "duplicate", 1: "accepted", 2: "duplicate", 3: "accepted", 4: "accepted"}


def test_upsert_is_idempotent_and_keeps_the_last_arrival(spark):
    from tessera.operators.keyed import upsert_by_key

    # made-up keyed rows: one key repeated many times, arrivals numbered by seq
    base = spark.createDataFrame([(1, 7, 100, 0)], "user_id int, card_id int, ts int, seq int")
    changes = spark.createDataFrame([(1, 7, 100 + i, i) for i in range(1, 500)] + [(2, 3, 5, 1)],
                                    "user_id int, card_id int, ts int, seq int")
    once = upsert_by_key(base, changes, ["user_id", "card_id"], ["seq"])
    twice = upsert_by_key(once, changes, ["user_id", "card_id"], ["seq"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {(r.user_id, r.card_id): r.ts for r in once.collect()} == {(1, 7): 599, (2, 3): 5}


def test_text_dumps_are_read_literally(spark):
    from tessera.sources.catalogue import read_dump_lines

    header = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"
    # made-up dump lines with quotes, a backslash, a year that is no number and missing last fields
    lines = [header, 't1\tmovie\t"Open\t back\\\t0\t19??\t\\N\t90\tDrama,Comedy', "t2\tshort\tB\t\\N\t1\t1999"]
    df = spark.createDataFrame([("title.basics.tsv", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no int, line string")
    rows = [tuple(r)[2:] for r in read_dump_lines(df, "title.basics").orderBy("line_no").collect()]
    assert rows == [("t1", "movie", '"Open', " back\\", 0, None, None, 90, ["Drama", "Comedy"]),
                    ("t2", "short", "B", None, 1, 1999, None, None, None)]


def test_top_set_takes_rated_titles_only_and_breaks_ties_by_id(spark):
    ratings = spark.createDataFrame([("a", 1.0, 5), ("b", 2.0, 9), ("c", 3.0, 5), ("d", 4.0, 99)], "tconst string, averageRating double, numVotes int")
    titles = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C"), ("e", "E")], "tconst string, primaryTitle string")
    assert [r.tconst for r in c.top_set(ratings, titles, 2).orderBy(F.desc("numVotes")).collect()] == ["b", "a"]
