"""Supervised modelling jobs on MLlib: a logistic stroke classifier, a tuned tip
classifier, and cross-validated least squares, ridge logistic, decision-tree and
one-hidden-layer network jobs.

Training uses MLlib's distributed estimators; no solver is written here. Splits and
folds are fixed functions of a key (or of the row content) and a seed. Scalers and
encoders are fitted on training rows only and applied as column expressions. Fitted
models are saved below the shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import apply_encoding, minmax_scale, standard_scale, target_encode
from tessera.operators.metrics import regression_metrics, roc_auc
from tessera.operators.ranking import hash_folds, hash_split, stratified_folds, stratified_split
from tessera.operators.stats import clean, iqr_filter, rank_by_correlation
from tessera.session import cut_lineage, fresh_path
from tessera.sources.tables import read_table, store_table

log = logging.getLogger(__name__)

SEED = 42


def _population_mean_std(values: Sequence[float]) -> tuple[float | None, float | None]:
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    return mean, (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[tuple, int]:
    """Rows per (label, prediction), read back from one aggregation (one number per
    pair of classes, as MLlib's own evaluators do)."""
    rows = pred.groupBy(F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("p")).count().collect()
    return {(r.y, r.p): r["count"] for r in rows}


def scores_from_counts(counts: dict[tuple, int], classes: Sequence[int]) -> dict[str, object]:
    """Accuracy, per-class precision/recall/F1 (0/0 counts as 0), and their macro and
    support-weighted means, from confusion counts."""
    total = sum(counts.values())
    per = {}
    for c in classes:
        tp = counts.get((c, c), 0)
        support = sum(n for (y, _), n in counts.items() if y == c)
        predicted = sum(n for (_, p), n in counts.items() if p == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per[c] = {"precision": precision, "recall": recall, "f1": f1, "support": support}
    weight = sum(v["support"] for v in per.values())
    out: dict[str, object] = {"per_class": per,
                              "accuracy": sum(counts.get((c, c), 0) for c in classes) / total if total else None}
    for name in ("precision", "recall", "f1"):
        out[f"macro_{name}"] = sum(v[name] for v in per.values()) / len(per) if per else None
        out[f"weighted_{name}"] = sum(v[name] * v["support"] for v in per.values()) / weight if weight else None
    return out


def in_parallel(tasks, workers: int = 5) -> list:
    """Run independent fits concurrently from driver threads; Spark schedules their jobs
    side by side, as MLlib's own tuning does with its ``parallelism`` setting."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    row = pred.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()
    return row[0]


def ridge_logistic(C: float, n_rows: int, features: str = "features", label: str = "label",
                   max_iter: int = 200) -> LogisticRegression:
    """Logistic regression with the penalty ``||w||^2 / (2 C)`` on the summed log-loss,
    i.e. MLlib's mean-loss objective with ``regParam = 1 / (C n)`` on unstandardised
    features; ``n`` is the number of rows of that fit."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (C * max(n_rows, 1)),
                              elasticNetParam=0.0, standardization=False, maxIter=max_iter)


# Rows per partition of a cached training frame: iterative solvers run one job per
# iteration, so a small frame spread over many partitions pays task overhead each time.
ROWS_PER_PARTITION = 100_000


def training_frame(df: DataFrame, rows: int) -> DataFrame:
    """Cache a training frame in partitions sized to its rows (``rows`` known); the steps before
    it keep their own partitions."""
    return df.repartition(max(1, -(-rows // ROWS_PER_PARTITION))).persist()


def _save(model, name: str, spark: SparkSession) -> str:
    path = fresh_path(spark, "models", name)
    model.save(path)
    return path


# --------------------------------------------------------------------------- stroke

STROKE_CATEGORICAL = ["gender", "ever_married", "work_type", "Residence_type", "smoking_status"]
STROKE_NUMERIC = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi"]


def train_stroke_model(rows: DataFrame, seed: int = SEED, train_fraction: float = 0.7
                       ) -> tuple[DataFrame, PipelineModel]:
    """Index the five categories (fitted on all complete rows, most frequent first),
    assemble ten features, split about 70/30 by a seeded function of ``id``, fit an
    unpenalised logistic regression (10 iterations) on the training part, and report
    (part, metric, value) on both parts."""
    indexer = StringIndexer(inputCols=STROKE_CATEGORICAL, outputCols=[f"{c}_index" for c in STROKE_CATEGORICAL],
                            stringOrderType="frequencyDesc").fit(rows)
    assembler = VectorAssembler(inputCols=[f"{c}_index" for c in STROKE_CATEGORICAL] + STROKE_NUMERIC,
                                outputCol="features")
    split = hash_split(rows, ["id"], train_fraction, seed)
    train = split.where(F.col("part") == "train")
    lr = LogisticRegression(featuresCol="features", labelCol="stroke", maxIter=10, regParam=0.0, threshold=0.5)
    model = Pipeline(stages=[indexer, assembler, lr]).fit(train)
    out = []
    for part in ("train", "test"):
        pred = model.transform(split.where(F.col("part") == part)).select(
            F.col("stroke").alias("label"), F.col("prediction").cast("int").alias("prediction"))
        counts = confusion_counts(pred)
        m = scores_from_counts(counts, [0, 1])
        for name in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
            out.append((part, name, m[name]))
        for name, cell in (("tp", (1, 1)), ("fn", (1, 0)), ("tn", (0, 0)), ("fp", (0, 1))):
            out.append((part, name, float(counts.get(cell, 0))))
    report = rows.sparkSession.createDataFrame(out, "part string, metric string, value double")
    return report, model


def stroke_model(spark: SparkSession, root: str) -> DataFrame:
    from tessera.plans.patients import complete, load_patients

    typed = load_patients(spark, root)
    rows = complete(typed)
    log.info("stroke model: %d rows before dropping incomplete ones, %d after", typed.count(), rows.count())
    report, model = train_stroke_model(rows)
    path = _save(model, "stroke_logistic", spark)
    store_table(spark.createDataFrame([(root, path)], "source string, path string"), "models", "stroke_logistic")
    lr = model.stages[-1]
    log.info("stroke model saved to %s: coefficients %s, intercept %s", path, lr.coefficients, lr.intercept)
    return report


def score_stroke_risk(patients: DataFrame, model: PipelineModel) -> DataFrame:
    """``id``, scored, probability of stroke and prediction of every patient by a trained model.

    Patients who lack a feature, or have a category that the model was not trained with, are not
    scored: their probability and prediction are null."""
    indexer = model.stages[0]
    known = [F.col(c).isin(list(labels)) for c, labels in zip(STROKE_CATEGORICAL, indexer.labelsArray, strict=True)]
    scored = F.lit(True)
    for condition in known + [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in STROKE_NUMERIC]:
        scored = scored & F.coalesce(condition, F.lit(False))
    # unscored patients pass the model with any features, so that none has to be taken out and put back
    usual = {c: F.when(k, F.col(c)).otherwise(F.lit(labels[0])) for c, k, labels in zip(STROKE_CATEGORICAL, known, indexer.labelsArray, strict=True)}
    usual |= {c: F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in STROKE_NUMERIC}
    risk = vector_to_array("probability")[1]
    found = model.transform(patients.select("id", scored.alias("scored"), *[v.alias(c) for c, v in usual.items()]))
    return found.select("id", "scored", F.when(F.col("scored"), risk).alias("probability"),
                        F.when(F.col("scored"), (risk > 0.5).cast("int")).alias("prediction"))


def kept_stroke_model(spark: SparkSession, root: str) -> PipelineModel:
    """The model that ``stroke_model`` kept for these patients; it runs first if it has not yet."""
    def path() -> str | None:
        if not spark.catalog.tableExists("models.stroke_logistic"):
            return None
        found = spark.table("models.stroke_logistic").where(F.col("source") == root).first()
        return found and found.path

    if not path():
        stroke_model(spark, root)
    return PipelineModel.load(path())


def stroke_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's risk of stroke by the kept model."""
    from tessera.plans.patients import load_patients

    return score_stroke_risk(load_patients(spark, root), kept_stroke_model(spark, root))


# --------------------------------------------------------------------------- tips

TIP_NUMERIC = ["trip_distance", "trip_duration", "total_amount"]
TIP_CATEGORICAL = ["PULocationID", "pickup_hour", "pickup_weekday", "pickup_month"]
C_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)


def tip_features(trips: DataFrame) -> DataFrame:
    from tessera.plans.taxi import duration_minutes, tip_flag

    pickup = F.col("tpep_pickup_datetime")
    return trips.select(clean(trips, "trip_distance").alias("trip_distance"), duration_minutes().alias("trip_duration"),
                        clean(trips, "total_amount").alias("total_amount"), "PULocationID",
                        F.hour(pickup).alias("pickup_hour"), F.weekday(pickup).alias("pickup_weekday"),
                        F.month(pickup).alias("pickup_month"), tip_flag(trips).alias("label"))


def _encode(train: DataFrame, others: list[DataFrame], min_samples: float, smoothing: float):
    """Fit min-max bounds and target encodings on ``train``; apply them to every frame."""
    prior = train.agg(F.avg("label")).first()[0]
    _, bounds = minmax_scale(train, TIP_NUMERIC)
    encodings = {c: target_encode(train, c, "label", F.lit(True), min_samples, smoothing) for c in TIP_CATEGORICAL}
    out = []
    for df in [train, *others]:
        df, _ = minmax_scale(df, TIP_NUMERIC, bounds)
        for c in TIP_CATEGORICAL:
            df = apply_encoding(df, encodings[c], c, f"{c}_enc", prior)
        out.append(df)
    return out, bounds, encodings, prior


TIP_FEATURES = [f"{c}_scaled" for c in TIP_NUMERIC] + [f"{c}_enc" for c in TIP_CATEGORICAL]


def train_tip_model(trips: DataFrame, card_only: bool = False, seed: int = SEED, folds: int = 5,
                    grid: Sequence[float] = C_GRID, min_samples: float = 20.0, smoothing: float = 10.0):
    """IQR-clean, derive features, split 80/20 stratified, fit scalers and encoders on the
    training part, choose C by mean positive-class F1 over stratified folds, refit on the
    training part, and report metrics on the test part."""
    from tessera.plans.taxi import IQR_COLUMNS

    survivors, _ = iqr_filter(trips, IQR_COLUMNS)
    if card_only:
        survivors = survivors.where(F.col("payment_type") == 1)
    base = tip_features(survivors)
    split = cut_lineage(stratified_split(base, None, "label", 0.2, seed))
    train, test = split.where(F.col("part") == "train").drop("part"), split.where(F.col("part") == "test").drop("part")
    (train_enc, test_enc), bounds, encodings, prior = _encode(train, [test], min_samples, smoothing)
    assembler = VectorAssembler(inputCols=TIP_FEATURES, outputCol="features")
    folded = stratified_folds(assembler.transform(train_enc), None, "label", folds, seed).select(
        "features", "label", "fold")
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    n_train = sum(sizes.values())
    folded = training_frame(folded, n_train)

    def fold_f1(C: float, f: int):
        def run() -> float:
            model = ridge_logistic(C, n_train - sizes.get(f, 0)).fit(folded.where(F.col("fold") != f))
            pred = model.transform(folded.where(F.col("fold") == f))
            return scores_from_counts(confusion_counts(pred), [0, 1])["per_class"][1]["f1"]
        return run

    combos = [(C, f) for C in grid for f in range(1, folds + 1)]
    f1s = in_parallel([fold_f1(C, f) for C, f in combos])
    mean_f1 = {C: sum(v for (c, _), v in zip(combos, f1s) if c == C) / folds for C in grid}
    best_c = max(grid, key=lambda C: (mean_f1[C], -grid.index(C)))
    final = ridge_logistic(best_c, n_train).fit(folded)
    folded.unpersist()
    pred = final.transform(assembler.transform(test_enc)).select(
        "label", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("score"))
    counts = confusion_counts(pred)
    m = scores_from_counts(counts, [0, 1])
    auc = roc_auc(pred).first().auc
    p1 = m["per_class"][1]
    metrics = [("best_c", best_c), ("accuracy", m["accuracy"]), ("precision_1", p1["precision"]),
               ("recall_1", p1["recall"]), ("f1_1", p1["f1"]), ("macro_f1", m["macro_f1"]),
               ("weighted_f1", m["weighted_f1"]), ("auc", auc)] + [
        (k, float(counts.get(cell, 0))) for k, cell in (("tp", (1, 1)), ("fp", (0, 1)), ("tn", (0, 0)), ("fn", (1, 0)))]
    report = trips.sparkSession.createDataFrame([(k, float(v) if v is not None else None) for k, v in metrics],
                                                "metric string, value double")
    return report, final, bounds, encodings, prior


def score_tips(trips: DataFrame, model, bounds: dict, encodings: dict[str, DataFrame], prior: float) -> DataFrame:
    """Label, prediction and score of trips by a trained tip model, with the scaling and encodings it was trained with."""
    rows, _ = minmax_scale(tip_features(trips), TIP_NUMERIC, bounds)
    for c in TIP_CATEGORICAL:
        rows = apply_encoding(rows, encodings[c], c, f"{c}_enc", prior)
    found = model.transform(VectorAssembler(inputCols=TIP_FEATURES, outputCol="features", handleInvalid="skip").transform(rows))
    return found.select("label", F.col("prediction").cast("int").alias("prediction"), vector_to_array("probability")[1].alias("score"))


def save_tip_model(folder: str, model, bounds: dict, encodings: dict[str, DataFrame], prior: float) -> None:
    """Writes all that :func:`score_tips` needs to a new folder."""
    model.save(f"{folder}/model")
    for c, encoding in encodings.items():
        encoding.write.parquet(f"{folder}/encoding_{c}")
    scaling = [(c, lo, hi, prior) for c, (lo, hi) in bounds.items()]
    next(iter(encodings.values())).sparkSession.createDataFrame(
        scaling, "column_name string, low double, high double, prior double").write.parquet(f"{folder}/scaling")


def load_tip_model(spark: SparkSession, folder: str) -> tuple:
    """What :func:`save_tip_model` wrote: model, bounds, encodings and prior."""
    scaling = spark.read.parquet(f"{folder}/scaling").collect()  # a row for each measure
    encodings = {c: spark.read.parquet(f"{folder}/encoding_{c}") for c in TIP_CATEGORICAL}
    return (LogisticRegressionModel.load(f"{folder}/model"), {r.column_name: (r.low, r.high) for r in scaling}, encodings,
            scaling[0].prior)


def tip_model(spark: SparkSession, root: str) -> DataFrame:
    report, model, bounds, encodings, prior = train_tip_model(read_table(spark, root, "taxi_trips"))
    save_tip_model(fresh_path(spark, "models", "tip_logistic"), model, bounds, encodings, prior)
    return report


# --------------------------------------------------------------------------- cross-validated jobs

def cv_least_squares(df: DataFrame, target: str, candidates: Sequence[str], n_features: int = 5, folds: int = 5,
                     seed: int = SEED) -> tuple[DataFrame, object, list[str]]:
    """Pick the ``n_features`` candidates most correlated with ``target``, standardise
    them (population deviation, fitted on the training folds), fit ordinary least
    squares per fold, and report RMSE and R-squared per fold plus their mean and
    population deviation on fold 0; then refit on all rows."""
    chosen = [r.feature for r in rank_by_correlation(df, target, candidates, n_features).collect()]
    data = df.select(*chosen, F.col(target).cast("double").alias("label")).na.drop()
    folded = hash_folds(data, None, folds, seed)
    folded = training_frame(folded, folded.count())
    z = [f"{c}_z" for c in chosen]
    def fold_scores(f: int):
        def run():
            train, test = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
            train_z, stats = standard_scale(train, chosen)
            test_z, _ = standard_scale(test, chosen, stats)
            assembler = VectorAssembler(inputCols=z, outputCol="features")
            model = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(
                assembler.transform(train_z))
            m = regression_metrics(model.transform(assembler.transform(test_z))).first()
            return m.rmse, m.r2
        return run

    results = in_parallel([fold_scores(f) for f in range(1, folds + 1)])
    rmses, r2s = [r[0] for r in results], [r[1] for r in results]
    folded.unpersist()
    all_z, _ = standard_scale(data, chosen)
    final = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(
        VectorAssembler(inputCols=z, outputCol="features").transform(all_z))
    rm, rs = _population_mean_std(rmses), _population_mean_std(r2s)
    rows = [(0, rm[0], rs[0], rm[1], rs[1])] + [(i + 1, a, b, None, None) for i, (a, b) in enumerate(zip(rmses, r2s))]
    report = df.sparkSession.createDataFrame(rows, "fold int, rmse double, r2 double, rmse_std double, r2_std double")
    return report, final, chosen


def cv_ridge_logistic(df: DataFrame, features: Sequence[str], label: str, key: Sequence[str] | None, C: float = 1.0,
                      folds: int = 5, seed: int = SEED, scaled: Sequence[str] = ()) -> tuple[DataFrame, object]:
    """Ridge logistic regression with penalty C, cross-validated over stratified folds;
    ``scaled`` columns are standardised on the training folds. Accuracy per fold, and
    the mean and population deviation on fold 0; then a refit on all rows."""
    data = df.select(*(key or []), *features, F.col(label).cast("double").alias("label"))
    folded = stratified_folds(data, key, "label", folds, seed)
    names = [f"{c}_z" if c in scaled else c for c in features]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    n = sum(sizes.values())
    folded = training_frame(folded, n)
    def fold_accuracy(f: int):
        def run():
            train, test = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
            train_z, stats = standard_scale(train, list(scaled))
            test_z, _ = standard_scale(test, list(scaled), stats)
            model = ridge_logistic(C, n - sizes.get(f, 0)).fit(assembler.transform(train_z))
            return accuracy(model.transform(assembler.transform(test_z)))
        return run

    accs = in_parallel([fold_accuracy(f) for f in range(1, folds + 1)])
    folded.unpersist()
    all_z, _ = standard_scale(data, list(scaled))
    final = ridge_logistic(C, n).fit(assembler.transform(all_z))
    mean, std = _population_mean_std(accs)
    rows = [(0, mean, std)] + [(i + 1, a, None) for i, a in enumerate(accs)]
    return df.sparkSession.createDataFrame(rows, "fold int, accuracy double, accuracy_std double"), final


def cv_decision_tree(df: DataFrame, features: Sequence[str], label: str, key: Sequence[str] | None,
                     max_depth: int = 3, folds: int = 5, seed: int = SEED, max_bins: int = 256
                     ) -> tuple[DataFrame, object]:
    """A depth-limited multiclass tree on unscaled features, cross-validated over
    stratified folds: (kind, name, value) rows with each fold's accuracy, the mean and
    population deviation, and the feature importances of a refit on all rows."""
    indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc").fit(df)
    data = indexer.transform(df.select(*(key or []), *features, label))
    folded = stratified_folds(data, key, "label", folds, seed)
    folded = training_frame(folded, folded.count())
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=seed)
    def fold_accuracy(f: int):
        def run():
            model = tree.fit(assembler.transform(folded.where(F.col("fold") != f)))
            return accuracy(model.transform(assembler.transform(folded.where(F.col("fold") == f))))
        return run

    accs = in_parallel([fold_accuracy(f) for f in range(1, folds + 1)])
    folded.unpersist()
    final = tree.fit(assembler.transform(data))
    mean, std = _population_mean_std(accs)
    rows = [("fold", str(i + 1), a) for i, a in enumerate(accs)]
    rows += [("summary", "mean_accuracy", mean), ("summary", "std_accuracy", std)]
    rows += [("importance", c, float(final.featureImportances[i])) for i, c in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, "kind string, name string, value double"), final


def cv_neural(df: DataFrame, features: Sequence[str], label: str, hidden: int = 10, max_iter: int = 1000, tol: float = 1e-4,
              folds: int = 5, seed: int = SEED) -> tuple[DataFrame, object]:
    """A one-hidden-layer classifier on standardised features (fitted on the training
    folds), cross-validated over stratified folds drawn from the row content: accuracy
    per fold and the mean and population deviation on fold 0; then a refit on all rows."""
    data = df.select(*features, F.col(label).cast("double").alias("label"))
    folded = stratified_folds(data, None, "label", folds, seed)
    folded = training_frame(folded, folded.count())
    z = [f"{c}_z" for c in features]
    assembler = VectorAssembler(inputCols=z, outputCol="features")
    classes = max(2, int(data.agg(F.max("label")).first()[0] or 0) + 1)  # labels count from 0
    net = MultilayerPerceptronClassifier(layers=[len(features), hidden, classes], maxIter=max_iter, tol=tol, seed=seed)
    def fold_accuracy(f: int):
        def run():
            train_z, stats = standard_scale(folded.where(F.col("fold") != f), list(features))
            test_z, _ = standard_scale(folded.where(F.col("fold") == f), list(features), stats)
            model = net.fit(assembler.transform(train_z))
            return accuracy(model.transform(assembler.transform(test_z)))
        return run

    accs = in_parallel([fold_accuracy(f) for f in range(1, folds + 1)])
    folded.unpersist()
    all_z, _ = standard_scale(data, list(features))
    final = net.fit(assembler.transform(all_z))
    mean, std = _population_mean_std(accs)
    rows = [(0, mean, std)] + [(i + 1, a, None) for i, a in enumerate(accs)]
    return df.sparkSession.createDataFrame(rows, "fold int, accuracy double, accuracy_std double"), final
