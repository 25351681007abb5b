"""Evaluation of predictions: confusion counts, weighted and per-class scores, the ROC
curve and its area, and regression errors. Everything is derived from aggregates (one
row per (label, prediction) pair or per distinct score), never from a collected list of
predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import running_sums_desc


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: Sequence | None = None) -> DataFrame:
    """Counts per (label, prediction), zero-filled over ``classes`` (or the classes seen),
    with each cell's share of its label's rows (null when the label has no rows)."""
    counts = pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = pred.sparkSession
    if classes is None:
        # the classes seen: one value per class, read back from the small count table
        seen = counts.select(F.col("label").alias("c")).union(counts.select(F.col("prediction").alias("c")))
        classes = sorted(r.c for r in seen.distinct().collect() if r.c is not None)
    dtype = pred.schema[label].dataType.simpleString()
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], f"label {dtype}, prediction {dtype}")
    full = grid.join(counts, ["label", "prediction"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("label")  # one row per class pair: a handful of rows
    return full.withColumn("row_share", F.try_divide(F.col("count").cast("double"), F.sum("count").over(w)))


def per_class_scores(confusion: DataFrame) -> DataFrame:
    """Per class: tp, support (true rows), predicted rows, precision, recall and F1
    (0/0 counts as 0)."""
    tp = confusion.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("cls"),
                                                                       F.col("count").alias("tp"))
    support = confusion.groupBy(F.col("label").alias("cls")).agg(F.sum("count").alias("support"))
    predicted = confusion.groupBy(F.col("prediction").alias("cls")).agg(F.sum("count").alias("predicted"))
    s = support.join(predicted, "cls", "full").join(tp, "cls", "left").fillna(0, ["tp", "support", "predicted"])
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return s.withColumn("precision", precision).withColumn("recall", recall).withColumn("f1", f1)


def confusion_table(pred: DataFrame, classes: Sequence, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The confusion matrix with a row for each label and a column ``predicted_<class>`` for each class, zeros filled in."""
    long = confusion_matrix(pred, label, prediction, classes)
    return long.groupBy("label").agg(*[
        F.sum(F.when(F.col("prediction") == c, F.col("count")).otherwise(0)).alias(f"predicted_{c}") for c in classes])


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, in one row."""
    s = per_class_scores(confusion)
    total = F.sum("support")
    return s.agg(
        F.try_divide(F.sum("tp").cast("double"), total).alias("accuracy"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("weighted_precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("weighted_recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("weighted_f1"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    s = per_class_scores(confusion)
    per = s.select(F.col("cls").cast("string").alias("row_label"), "precision", "recall", "f1",
                   F.col("support").cast("bigint").alias("support"))
    total = F.sum("support")
    macro = s.agg(F.lit("macro avg").alias("row_label"), F.avg("precision").alias("precision"),
                  F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.cast("bigint").alias("support"))
    weighted = s.agg(F.lit("weighted avg").alias("row_label"),
                     F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                     F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                     F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
                     total.cast("bigint").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """False and true positive rates at every distinct score t (rows with score >= t are
    called positive); null rates when a class is empty."""
    counts = _score_counts(scored, score, label)
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    cum = running_sums_desc(counts, "threshold", ["pos", "neg"])
    p, n = totals.p or 0, totals.n or 0
    return cum.select("threshold",
                      (F.col("cum_neg") / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"),
                      (F.col("cum_pos") / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs where the
    positive scores higher, ties counting half; null when a class is empty. Computed
    from per-score counts and their running sums, never from pairs."""
    counts = _score_counts(scored, score, label)
    cum = running_sums_desc(counts, "threshold", ["pos"])
    above = F.col("cum_pos") - F.col("pos")
    agg = cum.agg(F.sum(F.col("neg") * (above + 0.5 * F.col("pos"))).alias("wins"),
                  F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(F.try_divide(F.col("wins"), F.col("p") * F.col("n")).alias("auc"))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows used, RMSE and R-squared (null when the label has no spread)."""
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"), F.var_pop(label).alias("vp"))
    return agg.select("rows", F.sqrt(F.try_divide(F.col("sse"), F.col("rows"))).alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("vp") * F.col("rows"))).alias("r2"))
