"""Patient records: the typed load of the text records and the feature preparation a
stroke model uses (category indexes, dummy coding, standardisation, a stratified split)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import strict_int
from tessera.operators.features import one_hot_long, standard_scale, string_indexes
from tessera.operators.ranking import stratified_split
from tessera.sources.tables import read_table

TEXT_COLUMNS = ["id", "gender", "ever_married", "work_type", "Residence_type", "smoking_status"]
INT_COLUMNS = ["age", "hypertension", "heart_disease", "stroke"]
FLOAT_COLUMNS = ["avg_glucose_level", "bmi"]
PATIENT_COLUMNS = ["id", "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
                   "Residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke"]
CATEGORICAL = ["gender", "ever_married", "work_type", "Residence_type", "smoking_status"]
SCALED = ["age", "avg_glucose_level", "bmi"]

# Plain decimal text: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def typed_patients(raw: DataFrame) -> DataFrame:
    """The patient schema applied to text records; text that does not parse as the
    declared type becomes null (``'45.5'`` is not an int, ``'N/A'`` not a float)."""
    cols = []
    for c in PATIENT_COLUMNS:
        if c in INT_COLUMNS:
            cols.append(strict_int(c, "int").alias(c))
        elif c in FLOAT_COLUMNS:
            cols.append(F.when(F.col(c).rlike(PLAIN_DECIMAL), F.col(c).try_cast("float")).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def complete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    return df.na.drop(how="any")


def load_patients(spark: SparkSession, root: str) -> DataFrame:
    return typed_patients(read_table(spark, root, "stroke_patients"))


# --------------------------------------------------------------------------- jobs

def patients_typed_load(spark: SparkSession, root: str) -> DataFrame:
    return load_patients(spark, root)


def patient_string_index(spark: SparkSession, root: str) -> DataFrame:
    return string_indexes(complete(load_patients(spark, root)), CATEGORICAL)


def patient_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return one_hot_long(load_patients(spark, root), "id", ["work_type", "smoking_status"])


def patient_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = standard_scale(load_patients(spark, root), SCALED)
    return scaled.select("id", *[f"{c}_z" for c in SCALED])


def patient_stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    patients = load_patients(spark, root).where(F.col("stroke").isNotNull()).select("id", "stroke")
    return stratified_split(patients, ["id"], "stroke", 0.2, seed).select("id", "stroke", "part")


# --------------------------------------------------------------------------- the same results in SQL

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_FLOAT = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({c} AS FLOAT) END"

TYPED_CTE = "WITH p AS (SELECT " + ", ".join(
    (_INT.format(c=c) + f" AS {c}") if c in INT_COLUMNS else (_FLOAT.format(c=c) + f" AS {c}") if c in FLOAT_COLUMNS
    else c for c in PATIENT_COLUMNS) + " FROM stroke_patients)\n"

PATIENTS_TYPED_LOAD_SQL = TYPED_CTE + "SELECT * FROM p"

PATIENT_STRING_INDEX_SQL = TYPED_CTE + """,
c AS (SELECT * FROM p WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in PATIENT_COLUMNS) + """),
l AS (""" + "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS count FROM c GROUP BY {c}"
                                 for c in CATEGORICAL) + """)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, level) - 1 AS DOUBLE)
       AS level_index, count
FROM l
"""

PATIENT_ONE_HOT_SQL = TYPED_CTE + """,
lv AS (SELECT 'work_type' AS column_name, work_type AS level FROM p WHERE work_type IS NOT NULL
       UNION SELECT 'smoking_status', smoking_status FROM p WHERE smoking_status IS NOT NULL),
kept AS (SELECT * FROM lv WHERE level > (SELECT min(level) FROM lv l2 WHERE l2.column_name = lv.column_name))
SELECT p.id, kept.column_name, kept.level,
       CASE WHEN (kept.column_name = 'work_type' AND p.work_type = kept.level)
              OR (kept.column_name = 'smoking_status' AND p.smoking_status = kept.level) THEN 1 ELSE 0 END AS indicator
FROM p, kept
"""

PATIENT_STANDARD_SCALE_SQL = TYPED_CTE + """,
s AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCALED) + """ FROM p)
SELECT id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_z"
    for c in SCALED) + " FROM p, s"
