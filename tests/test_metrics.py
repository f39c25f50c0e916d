import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from hearth.operators import metrics

PAIRS = [("D", "D")] * 3 + [("D", "S")] + [("S", "S")] * 2 + [("S", "D")] * 2 + [("T", "S")] * 2


def test_metrics_from_confusion(spark):
    scored = spark.createDataFrame(PAIRS, "label string, prediction string")
    m = metrics.classification_metrics(scored).collect()[0]
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["weighted_precision"] == pytest.approx(0.4)
    assert m["weighted_recall"] == pytest.approx(0.5)
    assert m["weighted_f_measure"] == pytest.approx(0.444444, abs=1e-6)


def test_metrics_match_spark_evaluator(spark):
    scored = spark.createDataFrame(PAIRS * 3 + [("F", "F"), ("F", "T")], "label string, prediction string")
    ours = metrics.classification_metrics(scored).collect()[0]
    idx = StringIndexer(inputCols=["label"], outputCols=["l"]).fit(scored)
    labels = idx.labelsArray[0]
    numeric = idx.transform(scored)
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))])
    numeric = numeric.withColumn("p", F.coalesce(mapping[F.col("prediction")], F.lit(99.0)))
    for name in ("accuracy", "weightedPrecision", "weightedRecall", "weightedFMeasure"):
        ev = MulticlassClassificationEvaluator(labelCol="l", predictionCol="p", metricName=name)
        key = {"accuracy": "accuracy", "weightedPrecision": "weighted_precision",
               "weightedRecall": "weighted_recall", "weightedFMeasure": "weighted_f_measure"}[name]
        assert ours[key] == pytest.approx(ev.evaluate(numeric), abs=1e-12)


def test_metrics_by_group_and_long_form(spark):
    scored = spark.createDataFrame([(0, "D", "D"), (0, "S", "D"), (1, "T", "T")], "g int, label string, prediction string")
    wide = metrics.classification_metrics(scored, by=["g"])
    long = {(r["g"], r["metric"]): r["value"] for r in metrics.metrics_long(wide, ["g"]).collect()}
    assert long[(0, "accuracy")] == 0.5 and long[(1, "accuracy")] == 1.0
    assert len(long) == 8


def test_mean_fold_accuracy_is_unweighted(spark):
    scores = spark.createDataFrame([("m", 0, 1.0), ("m", 1, 0.0), ("n", 0, 0.5)], "model string, fold int, accuracy double")
    got = {r["model"]: r["mean_accuracy"] for r in metrics.mean_fold_accuracy(scores).collect()}
    assert got == {"m": 0.5, "n": 0.5}
    ranked = {r["model"]: r["rank"] for r in metrics.rank_models(metrics.mean_fold_accuracy(scores)).collect()}
    assert ranked == {"m": 1, "n": 1}


def brute_metrics(pairs):
    n = len(pairs)
    labels = {l for l, _ in pairs}
    acc = sum(l == p for l, p in pairs) / n
    wp = wr = wf = 0.0
    for c in labels:
        tp = sum(l == c and p == c for l, p in pairs)
        predicted = sum(p == c for _, p in pairs)
        support = sum(l == c for l, _ in pairs)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        wp, wr, wf = wp + prec * support / n, wr + rec * support / n, wf + f1 * support / n
    return acc, wp, wr, wf


def test_metrics_match_brute_force_on_random_pairs(spark):
    import random
    rng = random.Random(23)
    for trial in range(3):
        # Made-up labels and predictions; "Z" is predicted but never a label.
        pairs = [(rng.choice("DSTFO"), rng.choice("DSTFZ")) for _ in range(rng.randint(20, 400))]
        m = metrics.classification_metrics(spark.createDataFrame(pairs, "label string, prediction string")).collect()[0]
        want = brute_metrics(pairs)
        got = (m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f_measure"])
        assert got == pytest.approx(want, abs=1e-12)


def test_predictions_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def guess(label):
        made.add(1)
        return "a" if label < "c" else label

    scored = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "label string").withColumn("prediction", guess("label"))
    row = metrics.classification_metrics(scored).first()
    assert row["accuracy"] == row["weighted_recall"] == 0.75 and row["weighted_precision"] == 0.625 and made.value == 4
