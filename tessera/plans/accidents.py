"""Road-accident reports: yearly delimited files consolidated into one table, bulk-loaded
into a table keyed on (year, class, id), and rolled up into fatality statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import lenient_int, parse_date
from tessera.operators.keyed import latest_per_key
from tessera.operators.relational import share_within
from tessera.session import stored
from tessera.sources.lines import data_fields, decoded_lines_sql, file_headers, file_line_counts, missing_columns
from tessera.sources.tables import CSV_OPTIONS, read_table, store_table

log = logging.getLogger(__name__)

# Columns every accident file must carry.
REQUIRED = ["id", "data_inversa", "dia_semana", "classificacao_acidente", "fase_dia", "condicao_metereologica", "mortos"]
CONSOLIDATED = ["id", "ano", "data", "dia_semana", "classificacao_acidente", "fase_dia", "condicao_metereologica",
                "mortos"]
KEY = ["ano", "classificacao_acidente", "id"]
PARTITION_KEY = ["ano", "classificacao_acidente"]

# Labels of the roll-up: the fatal class, the weekend days, and the two day types.
FATAL_CLASS = "Com Vítimas Fatais"
WEEKEND_DAYS = ["sábado", "domingo"]
WEEKEND = "Fim de Semana"
WORKING_DAY = "Dia Útil"
DIMENSIONS = ["tipo_dia", "fase_dia", "condicao_metereologica"]


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: encoding, whether all required columns are present, which are missing,
    and its non-empty data lines."""
    headers = file_headers(lines).select("source_file", "encoding", missing_columns(REQUIRED).alias("missing_columns"))
    counts = file_line_counts(lines)
    return (headers.join(counts, "source_file", "left")
                   .select("source_file", "encoding", (F.size("missing_columns") == 0).alias("has_required"),
                           "missing_columns", F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines")))


def consolidate(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """The data lines of every file that has the required columns, as typed rows:
    ``ano`` is the year of ``data_inversa`` read as year-month-day (lines whose date does
    not parse are dropped), ``id`` and ``mortos`` are decimal text truncated toward zero.
    Returns the rows and the names of the skipped files."""
    headers = file_headers(lines)
    complete = F.size(missing_columns(REQUIRED)) == 0
    skipped = [r.source_file for r in headers.where(~complete).select("source_file").collect()]
    for name in skipped:
        log.warning("skipping %s: a required column is missing", name)
    fields = data_fields(lines, headers.where(complete), REQUIRED)
    typed = fields.select(
        "source_file", "line_no", lenient_int("id").alias("id"),
        F.year(parse_date("data_inversa", "yyyy-M-d")).alias("ano"), F.col("data_inversa").alias("data"),
        "dia_semana", "classificacao_acidente", "fase_dia", "condicao_metereologica",
        lenient_int("mortos").alias("mortos"))
    return typed.where(F.col("ano").isNotNull()), skipped


def keyed_load(consolidated: DataFrame) -> DataFrame:
    """One row per (year, class, id); rows arrive by file then line and the last arrival
    of a repeated key wins entirely. Unkeyable rows (a null key part) are dropped."""
    keyed = consolidated.where(F.col("ano").isNotNull() & F.col("classificacao_acidente").isNotNull()
                               & F.col("id").isNotNull())
    latest = latest_per_key(keyed, KEY, ["source_file", "line_no"])
    return latest.select("ano", "classificacao_acidente", "id", "data", "dia_semana", "fase_dia",
                         "condicao_metereologica", "mortos")


def rollup(keyed: DataFrame) -> DataFrame:
    """Deaths in fatal accidents per (year, day type, day phase, weather)."""
    day_type = F.when(F.col("dia_semana").isin(WEEKEND_DAYS), WEEKEND).otherwise(WORKING_DAY)
    return (keyed.where(F.col("classificacao_acidente") == FATAL_CLASS)
                 .withColumn("tipo_dia", day_type)
                 .groupBy("ano", "tipo_dia", "fase_dia", "condicao_metereologica")
                 .agg(F.sum("mortos").alias("mortos"))
                 .orderBy("ano", "tipo_dia", "fase_dia", "condicao_metereologica"))


def round_half_even(col, digits: int = 2):
    """Round to ``digits`` places with ties to even on the binary value (0.125 gives 0.12)."""
    scale = 10 ** digits
    return F.rint(col * scale) / scale


def mean_by_dimension(rolled: DataFrame) -> DataFrame:
    """Mean of the roll-up's death sums per year and, in turn, each dimension. The three
    dimensions are stacked into (dimension, value) rows and aggregated in one pass."""
    stacked = rolled.select("ano", "mortos", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])).alias("__d"))
    return (stacked.groupBy(F.col("__d.dimension").alias("dimension"), "ano", F.col("__d.value").alias("value"))
                   .agg(round_half_even(F.avg("mortos")).alias("mean_mortos")))


def log_mean_by_weather(means: DataFrame) -> DataFrame:
    """Per weather value: the mean over years of ln(1 + rounded mean deaths)."""
    return (means.where(F.col("dimension") == "condicao_metereologica")
                 .groupBy(F.col("value").alias("condicao_metereologica"))
                 .agg(F.avg(F.log1p("mean_mortos")).alias("mean_log_mortos")))


# --------------------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accident_lines")


def accident_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_files(_lines(spark, root))


def accident_consolidation(spark: SparkSession, root: str) -> DataFrame:
    rows, _skipped = consolidate(_lines(spark, root))
    rows = stored(rows, "accidents")
    store_table(rows.select(*CONSOLIDATED).repartition(1), "accidents", "consolidated", fmt="csv", options=CSV_OPTIONS | {"sep": ";"})
    return rows


def _keyed_table(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = consolidate(_lines(spark, root))
    return store_table(keyed_load(rows), "accidents", "accidents_by_key", partition_by=PARTITION_KEY)


def accident_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    return _keyed_table(spark, root).select("ano", "classificacao_acidente", "id", "data", "dia_semana", "fase_dia",
                                            "condicao_metereologica", "mortos")


def fatalities_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The roll-up, also exported as one CSV file; the table ``accidents.fatalities_export``
    always stands for the newest export."""
    rolled = stored(rollup(_keyed_table(spark, root)), "fatalities")
    store_table(rolled.repartition(1), "accidents", "fatalities_export", fmt="csv", options=CSV_OPTIONS)
    return rolled.orderBy("ano", "tipo_dia", "fase_dia", "condicao_metereologica")


# Phases of the day from dawn to night.
DAY_PHASES = ["Amanhecer", "Pleno dia", "Anoitecer", "Plena Noite"]


def deaths_by_phase(rolled: DataFrame) -> DataFrame:
    """The roll-up's deaths per year and day phase with their share of the year's deaths, phases
    from dawn to night and others last."""
    phase = F.array_position(F.array(*map(F.lit, DAY_PHASES)), F.col("fase_dia")).cast("int")
    sums = rolled.groupBy("ano", "fase_dia").agg(F.sum("mortos").alias("mortos"))
    shares = share_within(sums.withColumn("phase_order", F.nullif(phase, F.lit(0))), ["ano"], "mortos")
    return shares.select("ano", "fase_dia", "phase_order", "mortos", "share").orderBy("ano", F.col("phase_order").asc_nulls_last(), "fase_dia")


def fatalities_by_day_phase(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = consolidate(_lines(spark, root))
    return deaths_by_phase(rollup(keyed_load(rows)))


def accident_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition key (year, class) of the keyed accident table and their share
    of all keyed rows: how evenly the keyed table spreads over its partitions."""
    sizes = _keyed_table(spark, root).groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("rows"))
    # one row per partition key: years times classes
    return share_within(sizes, [], "rows").orderBy(*PARTITION_KEY)


def mean_fatalities_by(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = consolidate(_lines(spark, root))
    return mean_by_dimension(rollup(keyed_load(rows)))


def log_fatalities_by_weather(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = consolidate(_lines(spark, root))
    return log_mean_by_weather(mean_by_dimension(rollup(keyed_load(rows))))



# --------------------------------------------------------------------------- the same results in SQL
# The same results in plain SQL over the raw line table, used by the tests as an
# independent statement of what each job returns.

_FIELD = "nullif(d.fields[nullif(list_position(h.names, '{c}'), 0)], '')"
_LENIENT = ("CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            "THEN TRY_CAST(trunc(TRY_CAST({v} AS DOUBLE)) AS BIGINT) END")

CONSOLIDATED_CTE = decoded_lines_sql("accident_lines") + """,
kept AS (SELECT * FROM hdr WHERE list_has_all(names, ['id', 'data_inversa', 'dia_semana', 'classificacao_acidente',
                                                       'fase_dia', 'condicao_metereologica', 'mortos'])),
f AS (
  SELECT d.source_file, d.line_no, """ + ", ".join(
    _FIELD.format(c=c) + f" AS {c}" for c in REQUIRED) + """
  FROM dat d JOIN kept h ON d.source_file = h.source_file),
c AS (
  SELECT source_file, line_no, """ + _LENIENT.format(v="id") + """ AS id,
         CASE WHEN regexp_full_match(data_inversa, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(year(try_strptime(data_inversa, '%Y-%m-%d')) AS INTEGER) END AS ano,
         data_inversa AS data, dia_semana, classificacao_acidente, fase_dia, condicao_metereologica,
         """ + _LENIENT.format(v="mortos") + """ AS mortos
  FROM f),
cons AS (SELECT * FROM c WHERE ano IS NOT NULL),
keyed AS (
  SELECT ano, classificacao_acidente, id,
         arg_max(data, (source_file, line_no)) AS data, arg_max(dia_semana, (source_file, line_no)) AS dia_semana,
         arg_max(fase_dia, (source_file, line_no)) AS fase_dia,
         arg_max(condicao_metereologica, (source_file, line_no)) AS condicao_metereologica,
         arg_max(mortos, (source_file, line_no)) AS mortos
  FROM cons WHERE classificacao_acidente IS NOT NULL AND id IS NOT NULL
  GROUP BY ano, classificacao_acidente, id),
rolled AS (
  SELECT ano, CASE WHEN dia_semana IN ('sábado', 'domingo') THEN 'Fim de Semana' ELSE 'Dia Útil' END AS tipo_dia,
         fase_dia, condicao_metereologica, sum(mortos) AS mortos
  FROM keyed WHERE classificacao_acidente = 'Com Vítimas Fatais'
  GROUP BY 1, 2, 3, 4),
means AS (
  SELECT 'tipo_dia' AS dimension, ano, tipo_dia AS value, round_even(avg(mortos) * 100, 0) / 100 AS mean_mortos
  FROM rolled GROUP BY ano, tipo_dia
  UNION ALL
  SELECT 'fase_dia', ano, fase_dia, round_even(avg(mortos) * 100, 0) / 100 FROM rolled GROUP BY ano, fase_dia
  UNION ALL
  SELECT 'condicao_metereologica', ano, condicao_metereologica, round_even(avg(mortos) * 100, 0) / 100
  FROM rolled GROUP BY ano, condicao_metereologica)
"""

ACCIDENT_FILE_AUDIT_SQL = decoded_lines_sql("accident_lines") + """
SELECT h.source_file, CASE WHEN h.utf8 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
       len(list_filter(['id', 'data_inversa', 'dia_semana', 'classificacao_acidente', 'fase_dia',
                        'condicao_metereologica', 'mortos'], lambda c: NOT list_contains(h.names, c))) = 0
         AS has_required,
       list_filter(['id', 'data_inversa', 'dia_semana', 'classificacao_acidente', 'fase_dia',
                    'condicao_metereologica', 'mortos'], lambda c: NOT list_contains(h.names, c)) AS missing_columns,
       (SELECT count(*) FROM dat WHERE dat.source_file = h.source_file) AS data_lines
FROM hdr h
"""

ACCIDENT_CONSOLIDATION_SQL = CONSOLIDATED_CTE + "SELECT * FROM cons"

ACCIDENT_KEYED_LOAD_SQL = CONSOLIDATED_CTE + """
SELECT ano, classificacao_acidente, id, data, dia_semana, fase_dia, condicao_metereologica, mortos FROM keyed
"""

FATALITIES_ROLLUP_SQL = CONSOLIDATED_CTE + "SELECT * FROM rolled"

MEAN_FATALITIES_BY_SQL = CONSOLIDATED_CTE + "SELECT * FROM means"

LOG_FATALITIES_BY_WEATHER_SQL = CONSOLIDATED_CTE + """
SELECT value AS condicao_metereologica, avg(CASE WHEN mean_mortos > -1 THEN ln(1 + mean_mortos) END) AS mean_log_mortos
FROM means WHERE dimension = 'condicao_metereologica' GROUP BY value
"""

ACCIDENT_PARTITION_SIZES_SQL = CONSOLIDATED_CTE + """
SELECT ano, classificacao_acidente, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM keyed GROUP BY ano, classificacao_acidente
"""
