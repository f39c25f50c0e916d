"""Property-type classification: hold-out fits, iteration sweeps and cross-validation.

The label is ``property_type`` as text. Features, in formula order: price, then
one-hot blocks of new_property, duration, district and county learned over all
complete rows (the last level of each dropped). The feature table, with its
80/20 split and fold columns, is written once to the checkpoint folder and read
by every fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import utc_year
from hearth.operators import classify, encoding, estimate, metrics, sampling, selection
from hearth.plans.common import complete_sales
from hearth.plans.sampling_jobs import SPLIT_WEIGHTS
from hearth.sales import CV_FOLDS, FEATURE_COLUMNS, KEY, LABEL, NUMERIC_FEATURES, SEED, SWEEP_ITERATIONS
from hearth.session import cut_lineage, scratch_path

#: What a home's price is estimated from, beside the date of sale.
PRICE_FACTORS = ["property_type", "new_property", "duration", "district", "county"]

MODELS = {
    "logistic_regression": lambda: classify.logistic_regression(50),
    "random_forest": lambda: classify.random_forest(5, SEED),
    "decision_tree": lambda: classify.decision_tree(5, SEED),
}


def model_table(spark: SparkSession, tables_dir: str, k: int = CV_FOLDS) -> DataFrame:
    """``transaction_id, property_type, features, split, fold`` for every complete sale."""
    return model_table_of(complete_sales(spark, tables_dir), k)


def model_table_of(sales: DataFrame, k: int = CV_FOLDS) -> DataFrame:
    """The materialised feature table of cleaned ``sales``, with split and fold columns."""
    sales = sales.select(KEY, LABEL, *NUMERIC_FEATURES, *FEATURE_COLUMNS)
    levels = encoding.learn_levels(sales, FEATURE_COLUMNS)
    table = encoding.assemble_features(sales, levels, NUMERIC_FEATURES, FEATURE_COLUMNS)
    table = sampling.random_split(table, SPLIT_WEIGHTS, KEY, SEED)
    table = sampling.assign_folds(table, KEY, k, SEED)
    return cut_lineage(table.select(KEY, LABEL, "features", "split", "fold"), KEY)


def _split(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    return table.filter(F.col("split") == "training"), table.filter(F.col("split") == "testing")


def _holdout_metrics(spark: SparkSession, tables_dir: str, estimator) -> DataFrame:
    train, test = _split(model_table(spark, tables_dir))
    model, labels = classify.fit(estimator, train, LABEL)
    scored = classify.predict(model, labels, test)
    return metrics.classification_metrics(scored, LABEL, "predicted_label")


def fit_logistic_regression(spark: SparkSession, tables_dir: str, max_iterations: int = 50) -> DataFrame:
    """Hold-out metrics of multinomial logistic regression trained on the 80% split."""
    return _holdout_metrics(spark, tables_dir, classify.logistic_regression(max_iterations))


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of a 20-tree, depth-5 random forest trained on the 80% split."""
    return _holdout_metrics(spark, tables_dir, classify.random_forest(5, SEED))


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of a depth-5 decision tree trained on the 80% split."""
    return _holdout_metrics(spark, tables_dir, classify.decision_tree(5, SEED))


def predict_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testing rows with the predicted property type text of a 50-iteration logistic regression."""
    train, test = _split(model_table(spark, tables_dir))
    model, labels = classify.fit(classify.logistic_regression(50), train, LABEL)
    return classify.predict(model, labels, test).select(KEY, LABEL, "predicted_label")


def holdout_confusion_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of the logistic regression on the testing rows."""
    scored = predict_property_type(spark, tables_dir)
    return metrics.confusion_table(scored, LABEL, "predicted_label")


def logistic_iteration_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics at iteration limits 3, 6, 10, 50 and 100 on one shared split."""
    train, test = _split(model_table(spark, tables_dir))
    sweep = selection.iteration_sweep(train, test, LABEL, SWEEP_ITERATIONS)
    return sweep


def metric_curves_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The iteration sweep as ``max_iterations, metric, value`` rows for charts."""
    return metrics.metrics_long(logistic_iteration_sweep(spark, tables_dir), ["max_iterations"])


def iteration_sweep_raw_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iteration sweep with categories learned from training rows only.

    Each learned level gets a slot; a testing value never seen in training gets
    an all-zero block, and a testing label never seen in training counts as wrong.
    """
    sales = complete_sales(spark, tables_dir).select(KEY, LABEL, *NUMERIC_FEATURES, *FEATURE_COLUMNS)
    sales = cut_lineage(sampling.random_split(sales, SPLIT_WEIGHTS, KEY, SEED), KEY)
    train_rows = sales.filter(F.col("split") == "training")
    levels = encoding.learn_levels(train_rows, FEATURE_COLUMNS)
    table = encoding.assemble_features(sales, levels, NUMERIC_FEATURES, FEATURE_COLUMNS, unseen="keep")
    table = cut_lineage(table.select(KEY, LABEL, "features", "split"), KEY)
    train, test = _split(table)
    return selection.iteration_sweep(train, test, LABEL, SWEEP_ITERATIONS)


def classifier_accuracy_by_year(spark: SparkSession, tables_dir: str, first_year: int = 2020) -> DataFrame:
    """How well a classifier trained on sales before ``first_year`` does in each later year.

    ``majority_accuracy`` is that of always naming the commonest type of the training
    sales. Categories are learned from training rows only.
    """
    sales = cut_lineage(complete_sales(spark, tables_dir).select(
        KEY, LABEL, *NUMERIC_FEATURES, *FEATURE_COLUMNS, utc_year().alias("year")), KEY)
    levels = encoding.learn_levels(sales.where(F.col("year") < first_year), FEATURE_COLUMNS)
    table = cut_lineage(encoding.assemble_features(sales, levels, NUMERIC_FEATURES, FEATURE_COLUMNS, unseen="keep").select(
        KEY, LABEL, "features", "year"), KEY)
    model, labels = classify.fit(classify.logistic_regression(50), table.where(F.col("year") < first_year), LABEL)
    scored = classify.predict(model, labels, table.where(F.col("year") >= first_year))
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("predicted_label") == F.col(LABEL)).cast("int")).alias("accuracy"),
        F.avg((F.col(LABEL) == labels[0]).cast("int")).alias("majority_accuracy"))


def classifier_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accuracy that a 50-iteration logistic regression loses without each of its features."""
    sales = sampling.random_split(complete_sales(spark, tables_dir), SPLIT_WEIGHTS, KEY, SEED)
    train, test = _split(cut_lineage(sales.select(KEY, LABEL, *NUMERIC_FEATURES, *FEATURE_COLUMNS, "split"), KEY))
    return selection.accuracy_without_features(train, test, LABEL, NUMERIC_FEATURES, FEATURE_COLUMNS, lambda: classify.logistic_regression(50))


def estimate_sale_prices(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """What each testing sale should have fetched, by a model of the training sales that is saved for later ones."""
    sales = sampling.random_split(complete_sales(spark, tables_dir).where("price > 0"), SPLIT_WEIGHTS, KEY, SEED)
    train, test = _split(cut_lineage(sales.select(KEY, "price", "date", *PRICE_FACTORS, "split"), KEY))
    path = model_path or scratch_path(spark, "price-model")
    estimate.price_model(train, "price", "date", PRICE_FACTORS).write().overwrite().save(path)
    return PipelineModel.load(path).transform(test).select(KEY, "price", "estimated_price")


def cross_validate_classifiers(spark: SparkSession, tables_dir: str, k: int = CV_FOLDS) -> DataFrame:
    """Per-fold hold-out accuracy of logistic regression, random forest and decision tree."""
    table = model_table(spark, tables_dir, k)
    return selection.cross_validate(table, LABEL, k, MODELS)


def _compare(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    scores = cross_validate_classifiers(spark, tables_dir, k)
    means = metrics.mean_fold_accuracy(scores)
    return metrics.rank_models(means).select("model", "mean_accuracy", "rank")


def compare_classifiers_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three classifiers ranked by mean accuracy over four folds."""
    return _compare(spark, tables_dir, CV_FOLDS)


def cross_validate_five_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three classifiers ranked by mean accuracy over five folds."""
    return _compare(spark, tables_dir, 5)


def train_saved_classifier(spark: SparkSession, tables_dir: str, model_path: str, max_iterations: int = 50) -> None:
    """Fit a logistic-regression scoring pipeline on all complete sales and save it at ``model_path``."""
    sales = complete_sales(spark, tables_dir).select(KEY, LABEL, *NUMERIC_FEATURES, *FEATURE_COLUMNS)
    pipeline = classify.scoring_pipeline(cut_lineage(sales, KEY), LABEL, NUMERIC_FEATURES, FEATURE_COLUMNS,
                                         classify.logistic_regression(max_iterations))
    pipeline.write().overwrite().save(model_path)
