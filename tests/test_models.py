"""Patient features, splits, metrics and the modelling jobs: against SQL where the
result is fixed, against brute-force versions and planted signals where it is not."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.operators.metrics import classification_report, confusion_matrix, confusion_table, roc_auc, roc_curve, weighted_metrics
from tessera.operators.ranking import class_ranks, hash_split, running_sums_desc, stratified_folds, stratified_split
from tessera.plans import models as m
from tessera.plans import patients as pt
from tessera.session import fresh_path
from tests.oracle import assert_same_rows

CASES = [
    ("patients_typed_load", pt.patients_typed_load, pt.PATIENTS_TYPED_LOAD_SQL),
    ("patient_string_index", pt.patient_string_index, pt.PATIENT_STRING_INDEX_SQL),
    ("patient_one_hot", pt.patient_one_hot, pt.PATIENT_ONE_HOT_SQL),
    ("patient_standard_scale", pt.patient_standard_scale, pt.PATIENT_STANDARD_SCALE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, sql)


def test_typed_load_rejects_fractions_and_markers(spark):
    # made-up patient text records
    raw = spark.createDataFrame(
        [("1", "Male", "0.64", "0", "1", "Yes", "Private", "Urban", "N/A", "28.1", "smokes", "0"),
         ("2", "Female", "45", "+1", "x", "No", "Govt_job", "Rural", "101.5", "1e3", "never", "1")],
        ", ".join(f"{c} string" for c in pt.PATIENT_COLUMNS))
    rows = {r.id: r for r in pt.typed_patients(raw).collect()}
    assert rows["1"].age is None and rows["1"].avg_glucose_level is None and rows["1"].heart_disease == 1
    assert rows["2"].age == 45 and rows["2"].hypertension == 1 and rows["2"].heart_disease is None
    assert rows["2"].bmi is None and abs(rows["2"].avg_glucose_level - 101.5) < 1e-4


def test_stratified_split_is_exact_per_class_and_stable(spark, sf01):
    split = pt.patient_stratified_split(spark, sf01).collect()
    again = pt.patient_stratified_split(spark, sf01)
    again = {r.id: r.part for r in again.repartition(3).collect()}
    assert {r.id: r.part for r in split} == again
    for cls in (0, 1):
        rows = [r for r in split if r.stroke == cls]
        test = sum(r.part == "test" for r in rows)
        assert abs(test - round(0.2 * len(rows))) <= 1


def test_class_ranks_are_a_permutation_even_with_many_buckets(spark, monkeypatch):
    import tessera.operators.ranking as ranking

    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 7)
    # made-up rows: one class holds nine tenths of them
    df = spark.createDataFrame([(i, 0 if i % 10 else 1) for i in range(500)], "id int, label int")
    ranked = class_ranks(df, "label", ranking.uniform_draw(["id"], 3), tie=[F.col("id")]).collect()
    for cls in (0, 1):
        ranks = sorted(r["__rank"] for r in ranked if r.label == cls)
        assert ranks == list(range(len(ranks)))
    folds = stratified_folds(df, ["id"], "label", 5, 1).groupBy("label", "fold").count().collect()
    assert {(r.label, r.fold): r["count"] for r in folds} == {(0, f): 90 for f in range(1, 6)} | {
        (1, f): 10 for f in range(1, 6)}
    parts = stratified_split(df, ["id"], "label", 0.2, 5).groupBy("label", "part").count().collect()
    assert {(r.label, r.part): r["count"] for r in parts} == {(0, "test"): 90, (0, "train"): 360,
                                                             (1, "test"): 10, (1, "train"): 40}


def test_running_sums_match_numpy(spark):
    rng = random.Random(7)
    vals = rng.sample(range(10_000), 400)
    df = spark.createDataFrame([(float(v), v % 3) for v in vals], "t double, w int")
    got = {r.t: r.cum_w for r in running_sums_desc(df, "t", ["w"], partitions=5).collect()}
    for v in vals[:50]:
        assert got[float(v)] == sum(u % 3 for u in vals if u >= v)


def test_roc_and_auc_against_brute_force_and_mllib(spark):
    rng = np.random.default_rng(3)
    # made-up scores with ties and a planted signal
    labels = rng.integers(0, 2, 300)
    scores = np.round(labels * 0.3 + rng.random(300), 1)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label int, score double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    assert roc_auc(df).first().auc == pytest.approx(want, abs=1e-12)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("label").cast("double")))
    assert mllib == pytest.approx(want, abs=1e-9)
    curve = {r.threshold: (r.fpr, r.tpr) for r in roc_curve(df).collect()}
    for t in set(scores.tolist()):
        assert curve[t] == pytest.approx((np.mean(neg >= t), np.mean(pos >= t)))


def test_metrics_known_answer(spark):
    # made-up predictions: 3 true positives, 1 false negative, 2 false positives, 4 true negatives
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    pred = spark.createDataFrame(rows, "label int, prediction int")
    cm = confusion_matrix(pred, classes=[0, 1])
    w = weighted_metrics(cm).first()
    p1, r1 = 3 / 5, 3 / 4
    p0, r0 = 4 / 5, 4 / 6
    f1 = 2 * p1 * r1 / (p1 + r1)
    f0 = 2 * p0 * r0 / (p0 + r0)
    assert w.accuracy == pytest.approx(0.7)
    assert w.weighted_f1 == pytest.approx((4 * f1 + 6 * f0) / 10)
    rep = {r.row_label: r for r in classification_report(cm).collect()}
    assert rep["macro avg"].f1 == pytest.approx((f0 + f1) / 2) and rep["1"].support == 4
    scores = m.scores_from_counts(m.confusion_counts(pred), [0, 1])
    assert scores["weighted_f1"] == pytest.approx(w.weighted_f1)


def test_stroke_model_laws(spark, sf01):
    report = {(r.part, r.metric): r.value for r in m.stroke_model(spark, sf01).collect()}
    complete = pt.complete(pt.load_patients(spark, sf01)).count()
    total = sum(report[(p, k)] for p in ("train", "test") for k in ("tp", "fn", "tn", "fp"))
    assert total == complete
    for part in ("train", "test"):
        tp, fn, tn, fp = (report[(part, k)] for k in ("tp", "fn", "tn", "fp"))
        assert report[(part, "accuracy")] == pytest.approx((tp + tn) / (tp + fn + tn + fp))


def test_planted_signal_is_recovered_by_ridge_logistic(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(2000, 2))
    y = (x[:, 0] * 3 - x[:, 1] + rng.normal(scale=0.3, size=2000) > 0).astype(int)
    df = spark.createDataFrame([(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                               "id int, a double, b double, y int")
    report, model = m.cv_ridge_logistic(df, ["a", "b"], "y", ["id"], C=1.0, scaled=["a", "b"])
    acc = {r.fold: r.accuracy for r in report.collect()}
    assert acc[0] > 0.9 and model.coefficients[0] > 0 > model.coefficients[1]


def test_hash_split_is_disjoint_and_about_seventy_percent(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    parts = hash_split(df, ["key"], 0.7, 42)
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == 5000 and abs(counts["train"] / 5000 - 0.7) < 0.03


def test_content_split_and_folds_handle_a_large_group_of_copies(spark, monkeypatch):
    import tessera.operators.ranking as ranking

    monkeypatch.setattr(ranking, "COPIES_PER_CHUNK", 7)
    # made-up rows without a key: one row repeated 300 times, plus distinct rows
    rows = [(1, "same")] * 300 + [(i % 2, f"r{i}") for i in range(100)]
    df = spark.createDataFrame(rows, "label int, v string")
    split = stratified_split(df, None, "label", 0.2, 42)
    counts = {(r.label, r.part): r["count"] for r in split.groupBy("label", "part").count().collect()}
    assert counts[(1, "test")] == round(0.2 * 350) and counts[(0, "test")] == round(0.2 * 50)
    assert sum(counts.values()) == 400 and split.where("v = 'same'").count() == 300
    folds = stratified_folds(df, None, "label", 5, 42)
    per = {(r.label, r.fold): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    assert [per[(1, f)] for f in range(1, 6)] == [70] * 5 and [per[(0, f)] for f in range(1, 6)] == [10] * 5
    assert sorted(folds.drop("fold").collect()) == sorted(df.collect())


def test_one_hot_without_a_second_level(spark):
    from tessera.operators.features import one_hot_long

    df = spark.createDataFrame([("1", "a", None), ("2", None, None)], "id string, v string, w string")
    assert one_hot_long(df, "id", ["v", "w"]).collect() == []


def test_auc_of_many_scores_is_exact_and_stable(spark):
    rows = spark.range(200_000).select((F.rand(3) + F.col("id") % 2 * 0.2).alias("score"), (F.col("id") % 2).cast("int").alias("label"))
    got = rows.toPandas()
    rank = got["score"].rank()
    pos = int((got["label"] == 1).sum())
    want = (rank[got["label"] == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(got) - pos))
    assert {round(roc_auc(rows).first().auc, 12) for _ in range(3)} == {round(want, 12)}


def test_stroke_scores_come_from_the_kept_model(spark, sf01, monkeypatch):
    report = m.stroke_model(spark, sf01).collect()
    monkeypatch.setattr(m, "stroke_model", None)  # scoring must not train
    scores = m.stroke_risk_scores(spark, sf01)
    rows = pt.complete(pt.load_patients(spark, sf01)).select("id", "stroke").join(scores, "id")
    counts = {(r.stroke, r.prediction): r["count"] for r in rows.groupBy("stroke", "prediction").count().collect()}
    for name, cell in (("tp", (1, 1)), ("fn", (1, 0)), ("tn", (0, 0)), ("fp", (0, 1))):
        assert counts.get(cell, 0) == sum(r.value for r in report if r.metric == name)
    model = m.kept_stroke_model(spark, sf01)
    first = pt.complete(pt.load_patients(spark, sf01)).orderBy("id").limit(1)
    odd = first.unionByName(first.withColumn("gender", F.lit("unheard of"))).unionByName(first.withColumn("bmi", F.lit(None).cast("float"))) \
               .unionByName(first.withColumn("stroke", F.lit(None).cast("int"))).unionByName(first.withColumn("work_type", F.lit(None).cast("string")))
    got = [tuple(r)[1:] for r in m.score_stroke_risk(odd, model).collect()]
    assert sorted(r[0] for r in got) == [False, False, False, True, True]
    assert {r for r in got if not r[0]} == {(False, None, None)} and len({r for r in got if r[0]}) == 1


def test_tip_model_finds_a_planted_signal_and_scores_after_reloading(spark, sf01):
    # made-up tips: long trips are tipped
    trips = spark.read.parquet(f"{sf01}/taxi_trips.parquet").withColumn("tip_amount", F.when(F.col("trip_distance") > 2.5, 3.0).otherwise(0.0))
    report, *parts = m.train_tip_model(trips, folds=2, grid=(1e-7, 100.0))
    values = {r.metric: r.value for r in report.collect()}
    assert values["best_c"] == 100.0 and values["auc"] > 0.95 and values["f1_1"] > 0.85
    folder = fresh_path(spark, "tip-model-test")
    m.save_tip_model(folder, *parts)
    again = m.score_tips(trips, *m.load_tip_model(spark, folder))
    assert sorted(again.collect()) == sorted(m.score_tips(trips, *parts).collect()) and again.count() > 1000


def test_network_learns_what_no_line_can_part(spark):
    rng = np.random.default_rng(12)
    x = rng.uniform(-1, 1, size=(1200, 2))
    rows = [(float(a), float(b), int(a * b > 0)) for a, b in x]
    report, _ = m.cv_neural(spark.createDataFrame(rows, "a double, b double, y int"), ["a", "b"], "y", max_iter=200)
    assert {r.fold: r.accuracy for r in report.collect()}[0] > 0.9


def test_wide_confusion_matrix_equals_the_long_one(spark):
    pred = spark.createDataFrame([(0, 0), (0, 2), (1, 0), (1, 0)], "label int, prediction int")
    wide = {r.label: list(r)[1:] for r in confusion_table(pred, [0, 1, 2]).collect()}
    assert wide == {0: [1, 0, 1], 1: [2, 0, 0], 2: [0, 0, 0]}
