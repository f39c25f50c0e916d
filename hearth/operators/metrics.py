"""Classification metrics derived from one confusion table.

Every metric comes from ``groupBy(by..., label, prediction).count()``: one
shuffle with map-side partial counts, after which all arithmetic runs on a
table of at most (classes squared x groups) rows. For class ``c``: precision is
``tp / predicted`` and recall is ``tp / support`` (0 when the denominator is 0),
F1 their harmonic mean (0 when both are 0); each is weighted by
``support / N``, summing over classes that occur as labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_NAMES = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f_measure")


def confusion_table(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                    by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(by..., label, prediction)`` pair that occurs, as ``n_rows``."""
    return scored.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def metrics_from_confusion(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and weighted precision, recall and F-measure per group of a confusion table."""
    by = list(by)
    # each row counts for its label's class and for its prediction's, so that the predictions behind ``conf`` are made once
    n, none = F.col("n_rows"), F.lit(0).cast("bigint")
    right = F.when(F.col("label") == F.col("prediction"), n).otherwise(none)
    sides = F.array(F.struct(F.col("label").alias("label"), n.alias("support"), none.alias("predicted"), right.alias("tp")),
                    F.struct(F.col("prediction").alias("label"), none.alias("support"), n.alias("predicted"), none.alias("tp")))
    per_class = conf.select(*by, F.inline(sides)).groupBy(*by, "label").agg(
        *[F.sum(c).alias(c) for c in ("support", "predicted", "tp")]).where("support > 0")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per_class = per_class.withColumn("p", precision.cast("double")).withColumn("r", recall.cast("double"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    per_class = per_class.withColumn("f1", f1)
    agg = per_class.groupBy(*by).agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"),
        F.sum(F.col("p") * F.col("support")).alias("_wp"),
        F.sum(F.col("r") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    return agg.select(
        *by,
        (F.col("_tp") / F.col("_n")).cast("double").alias("accuracy"),
        (F.col("_wp") / F.col("_n")).cast("double").alias("weighted_precision"),
        (F.col("_wr") / F.col("_n")).cast("double").alias("weighted_recall"),
        (F.col("_wf") / F.col("_n")).cast("double").alias("weighted_f_measure"),
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                           by: Sequence[str] = ()) -> DataFrame:
    """The four metrics per group of ``by`` (one row when ``by`` is empty)."""
    return metrics_from_confusion(confusion_table(scored, label, prediction, by), by)


def metrics_long(metrics: DataFrame, ids: Sequence[str], names: Sequence[str] = METRIC_NAMES,
                 metric: str = "metric", value: str = "value") -> DataFrame:
    """Reshape metric columns into ``ids..., metric, value`` rows, one series per metric."""
    return metrics.unpivot(list(ids), list(names), metric, value).withColumn(value, F.col(value).cast("double"))


def accuracy_by(scored: DataFrame, label: str, prediction: str, by: Sequence[str]) -> DataFrame:
    """Share of rows whose prediction equals the label (exact text), per group."""
    return scored.groupBy(*by).agg(
        (F.count_if(F.col(label) == F.col(prediction)) / F.count(F.lit(1))).cast("double").alias("accuracy"))


def mean_fold_accuracy(scores: DataFrame, model: str = "model", accuracy: str = "accuracy") -> DataFrame:
    """Unweighted mean of per-fold accuracies for each model (not a pooled accuracy)."""
    return scores.groupBy(model).agg(F.avg(accuracy).cast("double").alias("mean_accuracy"))


def rank_models(means: DataFrame, score: str = "mean_accuracy") -> DataFrame:
    """Add ``rank``: 1 for the highest score, ties sharing the lower rank."""
    from pyspark.sql import Window
    return means.withColumn("rank", F.rank().over(Window.orderBy(F.col(score).desc())).cast("int"))
