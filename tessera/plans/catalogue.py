"""Film-catalogue analyses: the most-voted titles (the "top set") and the questions asked
of it, plus the catalogue load and the person and title maintenance jobs.

Every analysis starts from the top set, a bounded result of ``n`` rows, so it is
broadcast into the joins against the large credit, crew, episode and alternative-title
tables: those tables are filtered where they are scanned and never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed import delete_one, text_postings, unique_key_report, update_one
from tessera.operators.relational import top_k
from tessera.session import fresh_path, stored
from tessera.sources.catalogue import CATALOGUE_TABLES, DUMPS, decode_dump, read_catalogue, read_dump_lines
from tessera.sources.tables import read_table, store_table

CATALOGUE_DATABASE = "catalogue"
TOP_COLUMNS = ["tconst", "primaryTitle", "averageRating", "numVotes", "startYear", "titleType", "runtimeMinutes"]

# Role labels that count as acting credits.
ACTING_CATEGORIES = ["actor", "actress"]


# --------------------------------------------------------------------------- top set

def top_set(ratings: DataFrame, titles: DataFrame, n: int = 250) -> DataFrame:
    """The ``n`` most-voted titles (ties by ``tconst``), with the title's columns.

    Only rated titles that exist in ``titles`` qualify, so the ratings are first held against
    the title ids alone; the best ``n`` are then broadcast into the title scan.
    """
    order = [F.col("numVotes").desc(), F.col("tconst").asc()]
    rated = ratings.select("tconst", "averageRating", "numVotes").join(titles.select("tconst"), "tconst", "left_semi")
    best = stored(top_k(rated, order, n), "top-ratings")
    return top_k(titles.join(F.broadcast(best), "tconst"), order, n)  # best: at most n rows


def top_titles_table(ratings: DataFrame, titles: DataFrame, n: int = 250) -> DataFrame:
    """The top set with the reported columns, stored as a reusable catalogue table."""
    top = top_set(ratings, titles, n).select(*TOP_COLUMNS)
    return store_table(top, CATALOGUE_DATABASE, "top_titles")


def _load_top(spark: SparkSession, root: str, n: int = 250) -> DataFrame:
    return top_set(read_catalogue(spark, root, "film_ratings"), read_catalogue(spark, root, "film_titles"), n)


# --------------------------------------------------------------------------- analyses

def decade_counts(top: DataFrame) -> DataFrame:
    """Top-set titles per (decade, type), null years left out, both keys descending."""
    return (top.where(F.col("startYear").isNotNull())
               .withColumn("decade", (F.floor(F.col("startYear") / 10) * 10).cast("int"))
               .groupBy("decade", "titleType").agg(F.count(F.lit(1)).alias("count"))
               .orderBy(F.col("decade").desc(), F.col("titleType").desc()))


def translation_mean(top: DataFrame, akas: DataFrame) -> DataFrame:
    """Mean number of alternative-title rows per top-set title that has any, rounded half
    away from zero. Counts rows, so repeated rows count; titles without any are left out."""
    ids = F.broadcast(top.select(F.col("tconst").alias("titleId")))  # bounded by n
    per_title = akas.join(ids, "titleId", "left_semi").groupBy("titleId").agg(F.count(F.lit(1)).alias("n"))
    return per_title.agg(F.round(F.avg("n"), 0).cast("double").alias("avg_translations"))


def acting_credits(top: DataFrame, principals: DataFrame) -> DataFrame:
    """Acting credits per person in the top set; a person credited twice on a title counts twice."""
    ids = F.broadcast(top.select("tconst"))  # bounded by n
    return (principals.where(F.col("category").isin(ACTING_CATEGORIES)).join(ids, "tconst", "left_semi")
                      .groupBy("nconst").agg(F.count(F.lit(1)).alias("appearance_count")))


def actor_ranking(top: DataFrame, principals: DataFrame, people: DataFrame, k: int = 10) -> DataFrame:
    """People with the most acting credits in the top set, ties by ``nconst``."""
    # stored, so that Spark sees how few they are and need not shuffle all people
    credits = stored(acting_credits(top, principals), "credits")
    named = credits.join(people.select("nconst", F.col("primaryName").alias("actor_name")), "nconst")
    return top_k(named, [F.col("appearance_count").desc(), F.col("nconst").asc()], k).select(
        "nconst", "actor_name", "appearance_count")


def director_ranking(top: DataFrame, crew: DataFrame, people: DataFrame, k: int = 5) -> DataFrame:
    """People directing the most top-set titles, with ``Deceased`` when a death year is
    known and ``Alive`` otherwise."""
    ids = F.broadcast(top.select("tconst"))  # bounded by n
    counts = (crew.join(ids, "tconst", "left_semi")
                  .select(F.explode("directors").alias("nconst"))
                  .groupBy("nconst").agg(F.count(F.lit(1)).alias("appearance_count")))
    named = stored(counts, "credits").join(people.select("nconst", F.col("primaryName").alias("director_name"), "deathYear"), "nconst")
    ranked = top_k(named, [F.col("appearance_count").desc(), F.col("nconst").asc()], k)
    return ranked.select("nconst", "director_name", "appearance_count",
                         F.when(F.col("deathYear").isNotNull(), "Deceased").otherwise("Alive").alias("status"))


def series_runtimes(top: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per top-set series: distinct seasons, joined episode rows (a series without
    episodes reports 1 episode and 0 seasons, as a left join counts it), its runtime and
    episodes x runtime.

    Episodes are counted per series before the join (map-side partial aggregation), so a
    series with a very large share of the episodes never reaches one task as raw rows.
    """
    series = top.where(F.col("titleType") == "tvSeries").select("tconst", "primaryTitle", "runtimeMinutes")
    ids = F.broadcast(series.select(F.col("tconst").alias("parentTconst")))  # bounded by n
    per_series = (episodes.join(ids, "parentTconst", "left_semi")
                          .groupBy(F.col("parentTconst").alias("tconst"))
                          .agg(F.count(F.lit(1)).alias("__episodes"), F.count_distinct("seasonNumber").alias("__seasons")))
    joined = series.join(per_series, "tconst", "left")
    total_episodes = F.coalesce(F.col("__episodes"), F.lit(1)).cast("bigint")
    return (joined.select("tconst", "primaryTitle",
                          F.coalesce(F.col("__seasons"), F.lit(0)).cast("bigint").alias("total_seasons"),
                          total_episodes.alias("total_episodes"),
                          F.col("runtimeMinutes").alias("episode_duration"),
                          (total_episodes * F.col("runtimeMinutes")).cast("bigint").alias("total_runtime"))
                  .orderBy(F.col("total_runtime").desc_nulls_last(), F.col("tconst")))


def genre_counts(top: DataFrame) -> DataFrame:
    """Top-set titles per genre, most common first; titles without genres are absent."""
    return (top.select(F.explode(F.array_distinct("genres")).alias("genre"))
               .groupBy("genre").agg(F.count(F.lit(1)).alias("title_count"))
               .orderBy(F.col("title_count").desc(), F.col("genre").asc()))


def runtime_per_type(top: DataFrame) -> DataFrame:
    """Mean non-null runtime and title count per title type."""
    return (top.groupBy("titleType").agg(F.avg("runtimeMinutes").alias("avg_runtime"),
                                         F.count(F.lit(1)).alias("title_count"))
               .orderBy(F.col("avg_runtime").desc_nulls_last(), F.col("titleType")))


def director_pairs(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Every crew row paired with each listed director (0-based position) and the
    person's name; a title without directors yields one row of nulls."""
    exploded = crew.select("tconst", F.posexplode_outer("directors").alias("position", "nconst"))
    names = people.select("nconst", F.col("primaryName").alias("director_name"))
    # a handful of directors appear on a large share of titles: adaptive execution splits
    # the skewed partitions of the left side of this join
    return exploded.join(names, "nconst", "left").select(
        "tconst", F.col("position").cast("int").alias("position"), "nconst", "director_name")


def known_for(people: DataFrame) -> DataFrame:
    """(title, person) pairs from each person's known-for list, each pair once.

    Person ids are unique, so de-duplicating each list within its row is enough: no
    shuffle is needed.
    """
    return people.select(F.explode(F.array_distinct("knownForTitles")).alias("tconst"), "nconst",
                         F.col("primaryName").alias("person_name"))


def load_catalogue(spark: SparkSession, root: str, database: str = CATALOGUE_DATABASE) -> DataFrame:
    """Load the seven dumps as typed tables (nulls and lists decoded), replacing earlier
    contents, and report rows and columns of each stored table."""
    reports = []
    for name in CATALOGUE_TABLES:
        table = store_table(read_catalogue(spark, root, name), database, name)
        reports.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).cast("int").alias("column_count")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# --------------------------------------------------------------------------- jobs

def catalogue_load(spark: SparkSession, root: str) -> DataFrame:
    return load_catalogue(spark, root)


def catalogue_tsv_load(spark: SparkSession, root: str) -> DataFrame:
    """The seven text dumps stored as typed tables, replacing earlier contents; returns the titles."""
    lines = read_table(spark, root, "film_dump_lines")
    tables = {dump: store_table(read_dump_lines(lines, dump), "catalogue_dumps", name) for dump, (name, _) in DUMPS.items()}
    return tables["title.basics"]


def top_titles(spark: SparkSession, root: str) -> DataFrame:
    return top_titles_table(read_catalogue(spark, root, "film_ratings"), read_catalogue(spark, root, "film_titles"))


def titles_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return decade_counts(_load_top(spark, root))


def avg_translations(spark: SparkSession, root: str) -> DataFrame:
    return translation_mean(_load_top(spark, root), read_catalogue(spark, root, "film_akas", lists=False))


def _actors(spark: SparkSession, root: str) -> DataFrame:
    # filter the stored text before decoding, so the role filter reaches the Parquet reader
    # (the null marker is never an acting role, so the result is the same)
    return decode_dump(read_table(spark, root, "film_principals").where(F.col("category").isin(ACTING_CATEGORIES)))


def top_actors(spark: SparkSession, root: str) -> DataFrame:
    return actor_ranking(_load_top(spark, root), _actors(spark, root), read_catalogue(spark, root, "film_people", lists=False))


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    return director_ranking(_load_top(spark, root), read_catalogue(spark, root, "film_crew"),
                            read_catalogue(spark, root, "film_people", lists=False))


def series_runtime(spark: SparkSession, root: str) -> DataFrame:
    return series_runtimes(_load_top(spark, root), read_catalogue(spark, root, "film_episodes"))


def genre_distribution(spark: SparkSession, root: str) -> DataFrame:
    return genre_counts(_load_top(spark, root))


def runtime_by_type(spark: SparkSession, root: str) -> DataFrame:
    return runtime_per_type(_load_top(spark, root))


def director_credits(spark: SparkSession, root: str) -> DataFrame:
    return director_pairs(read_catalogue(spark, root, "film_crew"), read_catalogue(spark, root, "film_people", lists=False))


def known_for_pairs(spark: SparkSession, root: str) -> DataFrame:
    return known_for(read_catalogue(spark, root, "film_people"))


def title_postings(spark: SparkSession, root: str) -> DataFrame:
    titles = read_catalogue(spark, root, "film_titles", lists=False)
    return text_postings(titles, "tconst", ["primaryTitle", "originalTitle"]).select("term", "tconst", "frequency")


# Parameters of the single-person maintenance jobs.
PERSON_NAME = "Ana Arvelo"
DEATH_YEAR = 2024


def _write_new(df: DataFrame, name: str) -> DataFrame:
    """Write a maintenance result to a location no earlier run used, and read it back."""
    path = fresh_path(df.sparkSession, "maintenance", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def person_update_one(spark: SparkSession, root: str, name: str = PERSON_NAME, death_year: int = DEATH_YEAR) -> DataFrame:
    people = read_table(spark, root, "film_people")
    out = update_one(people, F.col("primaryName") == F.lit(name), {"deathYear": F.lit(death_year)}, "nconst")
    return _write_new(out, "film_people_updated")


def person_delete_one(spark: SparkSession, root: str, name: str = PERSON_NAME) -> DataFrame:
    people = read_table(spark, root, "film_people")
    return _write_new(delete_one(people, F.col("primaryName") == F.lit(name), "nconst"), "film_people_deleted")


def akas_unique_index(spark: SparkSession, root: str) -> DataFrame:
    return unique_key_report(read_table(spark, root, "film_akas"), ["titleId", "ordering"])


# --------------------------------------------------------------------------- the same results in SQL
# The same results in plain SQL over the raw dump tables, used by the tests as an
# independent statement of what each job returns.

TOP_SET_CTE = r"""
WITH top AS (
  SELECT t.tconst, nullif(t.primaryTitle, '\N') AS primaryTitle, r.averageRating, r.numVotes, t.startYear,
         nullif(t.titleType, '\N') AS titleType, t.runtimeMinutes, nullif(t.genres, '\N') AS genres
  FROM film_ratings r JOIN film_titles t ON r.tconst = t.tconst
  ORDER BY r.numVotes DESC, t.tconst ASC
  LIMIT 250)
"""

TOP_TITLES_SQL = TOP_SET_CTE + """
SELECT tconst, primaryTitle, averageRating, numVotes, startYear, titleType, runtimeMinutes FROM top
"""

TITLES_BY_DECADE_SQL = TOP_SET_CTE + """
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, titleType, count(*) AS count
FROM top WHERE startYear IS NOT NULL
GROUP BY 1, 2 ORDER BY decade DESC, titleType DESC
"""

AVG_TRANSLATIONS_SQL = TOP_SET_CTE + """
SELECT CAST(round(avg(n)) AS DOUBLE) AS avg_translations
FROM (SELECT titleId, count(*) AS n FROM film_akas WHERE titleId IN (SELECT tconst FROM top) GROUP BY titleId)
"""

TOP_ACTORS_SQL = TOP_SET_CTE + r"""
SELECT p.nconst, nullif(pe.primaryName, '\N') AS actor_name, count(*) AS appearance_count
FROM film_principals p JOIN film_people pe ON p.nconst = pe.nconst
WHERE p.tconst IN (SELECT tconst FROM top) AND p.category IN ('actor', 'actress')
GROUP BY p.nconst, pe.primaryName
ORDER BY appearance_count DESC, p.nconst
LIMIT 10
"""

TOP_DIRECTORS_SQL = TOP_SET_CTE + r""",
d AS (SELECT unnest(string_split(directors, ',')) AS nconst FROM film_crew
      WHERE tconst IN (SELECT tconst FROM top) AND directors IS NOT NULL AND directors <> '\N')
SELECT d.nconst, nullif(pe.primaryName, '\N') AS director_name, count(*) AS appearance_count,
       CASE WHEN pe.deathYear IS NOT NULL THEN 'Deceased' ELSE 'Alive' END AS status
FROM d JOIN film_people pe ON d.nconst = pe.nconst
GROUP BY d.nconst, pe.primaryName, pe.deathYear
ORDER BY appearance_count DESC, d.nconst
LIMIT 5
"""

SERIES_RUNTIME_SQL = TOP_SET_CTE + """
SELECT t.tconst, t.primaryTitle, count(DISTINCT e.seasonNumber) AS total_seasons, count(*) AS total_episodes,
       t.runtimeMinutes AS episode_duration, CAST(count(*) * t.runtimeMinutes AS BIGINT) AS total_runtime
FROM top t LEFT JOIN film_episodes e ON e.parentTconst = t.tconst
WHERE t.titleType = 'tvSeries'
GROUP BY t.tconst, t.primaryTitle, t.runtimeMinutes
ORDER BY total_runtime DESC NULLS LAST, t.tconst
"""

GENRE_DISTRIBUTION_SQL = TOP_SET_CTE + """
SELECT genre, count(DISTINCT tconst) AS title_count
FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM top WHERE genres IS NOT NULL)
GROUP BY genre ORDER BY title_count DESC, genre
"""

RUNTIME_BY_TYPE_SQL = TOP_SET_CTE + """
SELECT titleType, avg(runtimeMinutes) AS avg_runtime, count(*) AS title_count
FROM top GROUP BY titleType ORDER BY avg_runtime DESC NULLS LAST, titleType
"""

DIRECTOR_CREDITS_SQL = r"""
WITH c AS (SELECT tconst, nullif(directors, '\N') AS d FROM film_crew),
listed AS (SELECT tconst, unnest(range(len(string_split(d, ',')))) AS i, string_split(d, ',') AS arr
           FROM c WHERE d IS NOT NULL),
e AS (SELECT tconst, CAST(i AS INTEGER) AS position, arr[i + 1] AS nconst FROM listed
      UNION ALL
      SELECT tconst, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM c WHERE d IS NULL)
SELECT e.tconst, e.position, e.nconst, nullif(p.primaryName, '\N') AS director_name
FROM e LEFT JOIN film_people p ON p.nconst = e.nconst
"""

KNOWN_FOR_PAIRS_SQL = r"""
SELECT DISTINCT tconst, nconst, person_name FROM (
  SELECT unnest(string_split(knownForTitles, ',')) AS tconst, nconst, nullif(primaryName, '\N') AS person_name
  FROM film_people WHERE knownForTitles IS NOT NULL AND knownForTitles <> '\N')
"""

TITLE_POSTINGS_SQL = r"""
WITH t AS (SELECT tconst, nullif(primaryTitle, '\N') AS a, nullif(originalTitle, '\N') AS b FROM film_titles),
w AS (SELECT tconst, unnest(regexp_extract_all(lower(a), '[\p{L}\p{N}]+')) AS term FROM t WHERE a IS NOT NULL
      UNION ALL
      SELECT tconst, unnest(regexp_extract_all(lower(b), '[\p{L}\p{N}]+')) AS term FROM t WHERE b IS NOT NULL)
SELECT term, tconst, count(*) AS frequency FROM w GROUP BY term, tconst
"""

PERSON_UPDATE_ONE_SQL = """
SELECT nconst, primaryName, birthYear,
       CASE WHEN nconst = (SELECT min(nconst) FROM film_people WHERE primaryName = 'Ana Arvelo')
            THEN CAST(2024 AS INTEGER) ELSE deathYear END AS deathYear,
       primaryProfession, knownForTitles
FROM film_people
"""

PERSON_DELETE_ONE_SQL = """
SELECT * FROM film_people
WHERE nconst IS DISTINCT FROM (SELECT min(nconst) FROM film_people WHERE primaryName = 'Ana Arvelo')
"""

AKAS_UNIQUE_INDEX_SQL = """
SELECT titleId, ordering, count(*) AS arrived, count(*) - 1 AS rejected FROM film_akas GROUP BY titleId, ordering
"""

CATALOGUE_LOAD_SQL = """
SELECT 'film_titles' AS table_name, count(*) AS row_count, 9 AS column_count FROM film_titles
UNION ALL SELECT 'film_ratings', count(*), 3 FROM film_ratings
UNION ALL SELECT 'film_episodes', count(*), 4 FROM film_episodes
UNION ALL SELECT 'film_akas', count(*), 8 FROM film_akas
UNION ALL SELECT 'film_principals', count(*), 6 FROM film_principals
UNION ALL SELECT 'film_crew', count(*), 3 FROM film_crew
UNION ALL SELECT 'film_people', count(*), 6 FROM film_people
"""
