"""Taxi-trip profiling: missing values, summary statistics, the cleaning funnel, IQR
outlier removal, distributions, correlations, tip rates, derived time features, scaling
and a smoothed zone encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import minmax_scale, target_encode
from tessera.operators.stats import (
    IQR_REPORT_SCHEMA,
    approx_quantiles,
    box_stats,
    clean,
    correlation_pairs,
    density_curve,
    describe_numeric,
    filter_funnel,
    histogram,
    iqr_filter,
    iqr_profile,
    null_profile,
    rank_by_correlation,
    rate_by_group,
)
from tessera.sources.tables import read_table, store_table

MAIN_MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
IQR_COLUMNS = ["passenger_count", "trip_distance", "total_amount", "tip_amount"]
CORRELATED = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "congestion_surcharge"]
TIP_CANDIDATES = ["passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tolls_amount",
                  "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
CARD, CASH = 1, 2
FARE_GRID = [float(2 * i) for i in range(101)]  # 0, 2, ..., 200
FARE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
TRAINING_DAYS = ("2025-01-01", "2025-01-24")


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_trips")


def tip_flag(df: DataFrame) -> F.Column:
    """1 when the tip is positive, else 0 (null or NaN give 0)."""
    return F.when(clean(df, "tip_amount") > 0, 1).otherwise(0)


def duration_minutes(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> F.Column:
    """Signed, fractional minutes from ``start`` to ``end``."""
    # on zone-less timestamps the difference is plain wall-clock arithmetic (no zone, no
    # daylight-saving shift)
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)") / 6e7


def time_features(df: DataFrame) -> DataFrame:
    """Pickup hour, weekday (Monday = 0), month, signed duration and log-scaled amounts."""
    pickup = F.col("tpep_pickup_datetime")
    return df.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "tip_amount",
        F.hour(pickup).alias("pickup_hour"), F.weekday(pickup).alias("pickup_weekday"),
        F.month(pickup).alias("pickup_month"), duration_minutes().alias("trip_duration"),
        F.log1p(clean(df, "fare_amount")).alias("log_fare_amount"),
        F.log1p(clean(df, "tip_amount")).alias("log_tip_amount"))


def funnel_steps(df: DataFrame) -> list:
    positive = (clean(df, "passenger_count") > 0) & (clean(df, "trip_distance") > 0) & (clean(df, "total_amount") > 0)
    return [("all_trips", F.lit(True)), ("positive_values", positive), ("card_only", F.col("payment_type") == CARD)]


# --------------------------------------------------------------------------- jobs

def taxi_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_trips(spark, root))


def taxi_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric(_trips(spark, root), MAIN_MEASURES)


def taxi_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    trips = _trips(spark, root)
    return filter_funnel(trips, funnel_steps(trips))


def iqr_survivors(spark: SparkSession, root: str) -> tuple[DataFrame, list[dict]]:
    return iqr_filter(_trips(spark, root), IQR_COLUMNS)


def taxi_iqr_clean(spark: SparkSession, root: str) -> DataFrame:
    survivors, reports = iqr_survivors(spark, root)
    store_table(survivors, "taxi", "trips_iqr_clean")
    rows = [(r["step"], r["column_name"], r["q1"], r["q3"], r["lower"], r["upper"], r["rows_after"]) for r in reports]
    return spark.createDataFrame(rows, IQR_REPORT_SCHEMA)


def taxi_iqr_profile(spark: SparkSession, root: str) -> DataFrame:
    return iqr_profile(_trips(spark, root), IQR_COLUMNS)


def taxi_fare_histogram(spark: SparkSession, root: str) -> DataFrame:
    return histogram(_trips(spark, root), "fare_amount", 50)


def taxi_fare_density(spark: SparkSession, root: str) -> DataFrame:
    trips = _trips(spark, root)
    fare = F.col("x")
    return density_curve(trips, "fare_amount", FARE_GRID, "payment_type", [CARD, CASH],
                         where=(fare > 0) & (fare <= 200))


def taxi_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(_trips(spark, root), "total_amount", "payment_type")


def taxi_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlation_pairs(_trips(spark, root), CORRELATED)


def tip_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    return rank_by_correlation(_trips(spark, root), "tip_amount", TIP_CANDIDATES, 5)


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    trips = _trips(spark, root)
    card = trips.where(F.col("payment_type") == CARD)
    return rate_by_group(card, tip_flag(card), F.hour("tpep_pickup_datetime"), "pickup_hour").withColumnRenamed(
        "rate", "tip_rate")


def trip_time_features(spark: SparkSession, root: str) -> DataFrame:
    return time_features(_trips(spark, root))


def taxi_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    trips = _trips(spark, root)
    base = trips.select(clean(trips, "trip_distance").alias("trip_distance"),
                        clean(trips, "fare_amount").alias("fare_amount"),
                        duration_minutes().alias("trip_duration"), clean(trips, "total_amount").alias("total_amount"))
    cols = ["trip_distance", "fare_amount", "trip_duration", "total_amount"]
    scaled, _ = minmax_scale(base, cols)
    return scaled.select(*cols, *[f"{c}_scaled" for c in cols])


def tip_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    trips = _trips(spark, root)
    day = F.to_date("tpep_pickup_datetime")
    train = day.between(F.to_date(F.lit(TRAINING_DAYS[0])), F.to_date(F.lit(TRAINING_DAYS[1])))
    labelled = trips.select("PULocationID", tip_flag(trips).alias("label"), train.alias("is_train"))
    return target_encode(labelled, "PULocationID", "label", "is_train")


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_trips(spark, root), "fare_amount", FARE_QUANTILES)


# --------------------------------------------------------------------------- the same results in SQL
# The same results in plain SQL over the raw trip table, used by the tests as an
# independent statement of what each job returns.

def _is_nan(c: str) -> str:
    # NaN read back as text: robust to how the engine classifies NaN bit patterns
    return f"lower(CAST(CAST({c} AS DOUBLE) AS VARCHAR)) LIKE '%nan%'"


def _num(c: str) -> str:
    return f"CASE WHEN {_is_nan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END"


TAXI_DESCRIBE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT {_num(c)} AS x FROM taxi_trips)""" for c in MAIN_MEASURES)

_POSITIVE = " AND ".join(f"coalesce({_num(c)} > 0, false)" for c in ["passenger_count", "trip_distance", "total_amount"])
TAXI_FILTER_FUNNEL_SQL = f"""
WITH c AS (SELECT count(*) AS s0, count_if({_POSITIVE}) AS s1, count_if({_POSITIVE} AND payment_type = 1) AS s2
           FROM taxi_trips)
SELECT 1 AS step, 'all_trips' AS step_name, s0 AS trips, s0 / s0 AS share_of_input, 1.0 AS share_of_previous FROM c
UNION ALL SELECT 2, 'positive_values', s1, s1 / s0, s1 / s0 FROM c
UNION ALL SELECT 3, 'card_only', s2, s2 / s0, CASE WHEN s1 > 0 THEN s2 / s1 END FROM c
"""

TAXI_IQR_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std, min(x) AS min,
       max(x) AS max, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
       (SELECT count(*) FROM (SELECT {_num(c)} AS y FROM taxi_trips) WHERE
          y < (SELECT quantile_cont(z, 0.25) - 1.5 * (quantile_cont(z, 0.75) - quantile_cont(z, 0.25))
               FROM (SELECT {_num(c)} AS z FROM taxi_trips))
          OR y > (SELECT quantile_cont(z, 0.75) + 1.5 * (quantile_cont(z, 0.75) - quantile_cont(z, 0.25))
                  FROM (SELECT {_num(c)} AS z FROM taxi_trips))) AS outliers
FROM (SELECT {_num(c)} AS x FROM taxi_trips)""" for c in IQR_COLUMNS)

_IQR_BASE = " AND ".join(f"{_num(c)} >= 0" for c in IQR_COLUMNS)


def _interpolated(p: float, a: str, b: str) -> str:
    """Linear interpolation between the order statistics at floor and ceil of
    ``p * (n - 1)``, weighted as ``(hi - pos) * a + (pos - lo) * b``."""
    pos = f"({p} * (n - 1))"
    return f"CASE WHEN floor({pos}) = ceil({pos}) OR {a} = {b} THEN {a} " \
           f"ELSE (ceil({pos}) - {pos}) * {a} + ({pos} - floor({pos})) * {b} END"


TAXI_IQR_CLEAN_SQL = f"""
WITH s0 AS (SELECT * FROM taxi_trips WHERE {_IQR_BASE}),
""" + ",\n".join(f"""o{i} AS (SELECT {c} AS x, row_number() OVER (ORDER BY {c}) - 1 AS rn, count(*) OVER () AS n FROM s{i - 1}),
k{i} AS (SELECT any_value(n) AS n,
                max(x) FILTER (WHERE rn = floor(0.25 * (n - 1))) AS a1, max(x) FILTER (WHERE rn = ceil(0.25 * (n - 1))) AS b1,
                max(x) FILTER (WHERE rn = floor(0.75 * (n - 1))) AS a3, max(x) FILTER (WHERE rn = ceil(0.75 * (n - 1))) AS b3
         FROM o{i}),
f{i} AS (SELECT {_interpolated(0.25, 'a1', 'b1')} AS q1, {_interpolated(0.75, 'a3', 'b3')} AS q3 FROM k{i}),
s{i} AS (SELECT s{i - 1}.* FROM s{i - 1}, f{i}
         WHERE {c} BETWEEN f{i}.q1 - 1.5 * (f{i}.q3 - f{i}.q1) AND f{i}.q3 + 1.5 * (f{i}.q3 - f{i}.q1))"""
                 for i, c in enumerate(IQR_COLUMNS, start=1)) + """
SELECT 0 AS step, NULL AS column_name, NULL::DOUBLE AS q1, NULL::DOUBLE AS q3, NULL::DOUBLE AS lower,
       NULL::DOUBLE AS upper, (SELECT count(*) FROM s0) AS rows_after
""" + "".join(f"""UNION ALL SELECT {i}, '{c}', q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), (SELECT count(*) FROM s{i})
FROM f{i}
""" for i, c in enumerate(IQR_COLUMNS, start=1))

TAXI_FARE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_num('fare_amount')} AS x FROM taxi_trips),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
b AS (SELECT CASE WHEN m.w = 0 THEN 0 ELSE least(CAST(floor((x - m.lo) / m.w) AS INTEGER), 49) END AS bin, count(*) AS n
      FROM v, m WHERE x IS NOT NULL GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, m.lo + g.i * m.w AS lower, m.lo + (g.i + 1) * m.w AS upper, coalesce(b.n, 0) AS trips
FROM range(50) g(i) CROSS JOIN m LEFT JOIN b ON b.bin = g.i
"""

TAXI_BOX_STATS_SQL = f"""
WITH v AS (SELECT payment_type, {_num('total_amount')} AS x FROM taxi_trips),
q AS (SELECT payment_type, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v WHERE x IS NOT NULL GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.payment_type, f.q1, f.median, f.q3, min(x) FILTER (WHERE x BETWEEN lo AND hi) AS lower_whisker,
       max(x) FILTER (WHERE x BETWEEN lo AND hi) AS upper_whisker, count_if(NOT x BETWEEN lo AND hi) AS outliers
FROM v JOIN f ON v.payment_type = f.payment_type WHERE x IS NOT NULL
GROUP BY f.payment_type, f.q1, f.median, f.q3
"""


def _corr_sql(a: str, b: str) -> str:
    return f"""(SELECT count(*) AS n,
        covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
      FROM (SELECT {_num(a)} AS x, {_num(b)} AS y FROM taxi_trips) WHERE x IS NOT NULL AND y IS NOT NULL)"""


TAXI_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, n AS pairs, r AS correlation FROM {_corr_sql(a, b)}"
    for i, a in enumerate(CORRELATED) for b in CORRELATED[i + 1:])

TIP_FEATURE_RANKING_SQL = "SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, feature) AS INTEGER) AS rank, " \
    "feature, correlation FROM (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, r AS correlation FROM {_corr_sql(c, 'tip_amount')}" for c in TIP_CANDIDATES) + \
    ") WHERE correlation IS NOT NULL ORDER BY abs(correlation) DESC, feature LIMIT 5"

TIP_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips, avg(f) AS tip_rate,
       CASE WHEN count(*) >= 2 THEN avg(f) - 1.96 * stddev_samp(f) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(f) + 1.96 * stddev_samp(f) / sqrt(count(*)) END AS ci_high
FROM (SELECT tpep_pickup_datetime, CASE WHEN {_num('tip_amount')} > 0 THEN 1 ELSE 0 END AS f
      FROM taxi_trips WHERE payment_type = 1)
GROUP BY 1
"""

TRIP_TIME_FEATURES_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, tip_amount,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_weekday,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS trip_duration,
       CASE WHEN {_num('fare_amount')} > -1 THEN ln(1 + fare_amount) END AS log_fare_amount,
       CASE WHEN {_num('tip_amount')} > -1 THEN ln(1 + tip_amount) END AS log_tip_amount
FROM taxi_trips
"""

_MM_COLS = {"trip_distance": _num("trip_distance"), "fare_amount": _num("fare_amount"),
            "trip_duration": "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7",
            "total_amount": _num("total_amount")}
TAXI_MINMAX_SCALE_SQL = "WITH b AS (SELECT " + ", ".join(f"{e} AS {c}" for c, e in _MM_COLS.items()) + \
    " FROM taxi_trips), m AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _MM_COLS) + \
    " FROM b) SELECT " + ", ".join(_MM_COLS) + ", " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END "
        f"AS {c}_scaled" for c in _MM_COLS) + " FROM b, m"

TIP_TARGET_ENCODING_SQL = f"""
WITH l AS (SELECT PULocationID, CASE WHEN {_num('tip_amount')} > 0 THEN 1 ELSE 0 END AS label,
                  CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-24' AS is_train
           FROM taxi_trips),
p AS (SELECT avg(label) AS prior FROM l WHERE is_train),
z AS (SELECT PULocationID, count_if(is_train) AS n, avg(label) FILTER (WHERE is_train) AS m FROM l GROUP BY 1)
SELECT PULocationID, n AS train_rows,
       CASE WHEN n = 0 THEN p.prior
            ELSE (1 / (1 + exp(-(n - 20) / 10))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10))) * p.prior END AS encoding
FROM z, p
"""

# Spark type names of the trip table's columns, as the profile reports them.
TRIP_COLUMN_TYPES = [("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"), ("trip_distance", "double"), ("RatecodeID", "int"), ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "int"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"), ("cbd_congestion_fee", "double")]

TAXI_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"count_if({c} IS NULL{' OR ' + _is_nan(c) if t == 'double' else ''}) AS missing, "
    f"100.0 * count_if({c} IS NULL{' OR ' + _is_nan(c) if t == 'double' else ''}) / count(*) AS missing_pct "
    f"FROM taxi_trips" for c, t in TRIP_COLUMN_TYPES)

