"""Plan shape: filters and projections reach the Parquet reader, bounded sides are
broadcast, batch jobs stay free of Python functions, and per-key windows are partitioned."""

from __future__ import annotations

import re

import pytest

from tessera.plans import accidents, catalogue, fraud, taxi


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_actors_filters_at_scan_and_broadcasts_top_set(spark, sf01):
    plan = plan_of(catalogue.acting_credits(catalogue._load_top(spark, sf01), catalogue._actors(spark, sf01)))
    assert re.search(r"PushedFilters: \[[^\]]*In\(category", plan), plan
    assert "BroadcastExchange" in plan and "LeftSemi" in plan
    assert "ReadSchema: struct<tconst:string,nconst:string,category:string>" in plan


@pytest.mark.parametrize("job", [catalogue.top_actors, catalogue.top_directors, catalogue.title_postings])
def test_people_and_terms_are_not_shuffled(spark, sf01, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")  # less than all people take
    try:
        assert "Exchange hashpartitioning" not in plan_of(job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_describe_reads_only_the_measured_columns(spark, sf01):
    plan = plan_of(taxi.taxi_describe(spark, sf01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(x.split(":")[0] for x in schema.split(",")) == sorted(taxi.MAIN_MEASURES)


def test_retention_filter_is_pushed_to_the_reader(spark, sf01):
    plan = plan_of(fraud.message_retention(spark, sf01))
    assert re.search(r"PushedFilters: \[.*broker_ts", plan), plan


@pytest.mark.parametrize("job", [
    catalogue.top_directors, catalogue.director_credits, catalogue.title_postings, fraud.fraud_alerts,
    fraud.decode_messages, accidents.accident_consolidation,
    taxi.taxi_describe, taxi.taxi_fare_density, taxi.trip_time_features,
])
def test_batch_jobs_run_no_python(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


def test_fraud_windows_are_partitioned_by_user_and_chunk(spark, sf01):
    plan = plan_of(fraud.fraud_alerts(spark, sf01))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("user_id" in w for w in windows), windows
    assert any("__chunk" in w for w in windows)


def test_keyed_load_aggregates_instead_of_windowing(spark, sf01):
    rows, _ = accidents.consolidate(spark.read.parquet(f"{sf01}/accident_lines.parquet"))
    plan = plan_of(accidents.keyed_load(rows))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan
