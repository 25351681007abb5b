"""Trip profiling against SQL, and the statistics without a SQL statement against
brute-force NumPy versions on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tessera.operators.stats import density_curve, exact_quantiles, histogram, iqr_filter
from tessera.plans import taxi as x
from tests.oracle import assert_same_rows

NAMES = ["taxi_null_profile", "taxi_describe", "taxi_filter_funnel", "taxi_iqr_clean", "taxi_iqr_profile",
         "taxi_fare_histogram", "taxi_box_stats", "taxi_correlations", "tip_feature_ranking", "tip_rate_by_hour",
         "trip_time_features", "taxi_minmax_scale", "tip_target_encoding"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    assert_same_rows(getattr(x, name)(spark, root), root, getattr(x, name.upper() + "_SQL"))


def _fares(spark, root, payment=None):
    df = spark.read.parquet(os.path.join(root, "taxi_trips.parquet"))
    if payment is not None:
        df = df.where(f"payment_type = {payment}")
    v = np.array([r[0] for r in df.select("fare_amount").collect()], dtype=float)
    return v[~np.isnan(v)]


def test_density_equals_brute_force(spark, sf01):
    got = {(r.payment_type, r.grid_point): r.density for r in x.taxi_fare_density(spark, sf01).collect()}
    assert len(got) == 2 * 101
    for payment in (1, 2):
        v = _fares(spark, sf01, payment)
        v = v[(v > 0) & (v <= 200)]
        n, s = len(v), v.std(ddof=1)
        h = s * n ** (-0.2)
        for g in (0.0, 10.0, 50.0, 200.0):
            want = np.exp(-0.5 * ((g - v) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
            assert got[(payment, g)] == pytest.approx(want, rel=1e-9, abs=1e-15)


def test_density_null_for_degenerate_groups(spark):
    # made-up trips: one group has a single fare, the other a constant fare
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (2, 7.0)], "payment_type int, fare_amount double")
    out = density_curve(df, "fare_amount", [0.0, 2.0], "payment_type", [1, 2]).collect()
    assert len(out) == 4 and all(r.density is None for r in out)


def test_approx_quantiles_within_rank_error(spark, sf01):
    v = np.sort(_fares(spark, sf01))
    n = len(v)
    for r in x.approx_fare_quantiles(spark, sf01).collect():
        target = math.ceil(r.quantile * n)
        ranks = np.nonzero(v == r.value)[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - target)) <= 0.001 * n


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (float("nan"),), (None,)], "v double")
    rows = histogram(df, "v", 5).collect()
    assert [(r.bin, r.trips) for r in rows if r.trips] == [(0, 2)] and all(r.lower == 3.0 for r in rows)
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,)], "v double")
    counts = {r.bin: r.trips for r in histogram(df, "v", 2).collect()}
    assert counts == {0: 1, 1: 2}


def test_iqr_order_matters_and_missing_rows_drop(spark):
    # made-up rows: a negative and a NaN value are dropped before any fence
    rows = [(float(i), float(i % 7)) for i in range(40)] + [(1000.0, 1.0), (-1.0, 1.0), (float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    survivors, reports = iqr_filter(df, ["a", "b"])
    assert reports[0]["rows_after"] == 41
    assert reports[1]["rows_after"] == 40 and survivors.count() == reports[2]["rows_after"]


def test_exact_quantiles_equal_numpy(spark):
    # made-up measures: ties, one value in a third of the rows, a group of one, a group without values
    rng = np.random.default_rng(3)
    rows = [("a", float(v), 1.0) for v in np.round(rng.exponential(20, 900), 1)]
    rows += [("a", 7.5, float("nan"))] * 450 + [("b", -3.0, 2.0), ("c", None, 5.0), (None, 4.0, None), (None, 6.0, 9.0)]
    df = spark.createDataFrame(rows, "g string, u double, v double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    whole = {r["column_name"]: r for r in exact_quantiles(df, ["u", "v"], qs).collect()}
    groups = {r["by"]: r for r in exact_quantiles(df, ["u"], qs, "g").collect()}
    assert set(whole) == {"u", "v"} and set(groups) == {"a", "b", None}
    for found, values in [(whole["u"], [r[1] for r in rows]), (whole["v"], [r[2] for r in rows]),
                          *[(groups[g], [r[1] for r in rows if r[0] == g]) for g in groups]]:
        values = [v for v in values if v is not None and not math.isnan(v)]
        assert found["count"] == len(values)
        assert found["quantiles"] == pytest.approx(np.quantile(values, qs).tolist())
    assert not exact_quantiles(df.limit(0), ["u"], qs).count()
