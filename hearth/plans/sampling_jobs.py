"""Repeatable 80/20 splits and k-fold assignments of the cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import sampling
from hearth.plans.common import COMPLETE_SALES_CTE, complete_sales
from hearth.sales import CV_FOLDS, KEY, SEED

SPLIT_WEIGHTS = {"training": 0.8, "testing": 0.2}


def split_sales(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Cleaned sales with ``split`` (training or testing) drawn from seed and transaction_id."""
    return sampling.random_split(complete_sales(spark, tables_dir), SPLIT_WEIGHTS, KEY, seed)


def fold_sales(spark: SparkSession, tables_dir: str, k: int = CV_FOLDS, seed: int = SEED) -> DataFrame:
    """Cleaned sales with ``fold`` 0..k-1 drawn from seed and transaction_id."""
    return sampling.assign_folds(complete_sales(spark, tables_dir), KEY, k, seed)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned sale's split, 80% training and 20% testing, by transaction."""
    return split_sales(spark, tables_dir).select(KEY, "split")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the training and testing splits."""
    return sampling.group_sizes(split_sales(spark, tables_dir), "split")


def assign_folds(spark: SparkSession, tables_dir: str, k: int = CV_FOLDS) -> DataFrame:
    """Each cleaned sale's fold (0..k-1), seed 2023."""
    return fold_sales(spark, tables_dir, k).select(KEY, "fold")


def fold_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each of the four folds."""
    return sampling.group_sizes(fold_sales(spark, tables_dir), "fold")


def fold_holdout_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hold-out fold, every cleaned sale marked ``train`` or ``test``."""
    roles = sampling.fold_roles(fold_sales(spark, tables_dir), CV_FOLDS)
    return roles.select("holdout_fold", KEY, "role")


# SQL: the uniform number of a transaction under seed 2023 (first 32 bits of an md5 digest).
UNIFORM_SQL = "(('0x' || substr(md5('2023:' || transaction_id), 1, 8))::BIGINT / 4294967296.0)"

SPLIT_TRAIN_TEST_SQL = f"""WITH {COMPLETE_SALES_CTE}
SELECT transaction_id, CASE WHEN {UNIFORM_SQL} < 0.8 THEN 'training' ELSE 'testing' END AS split
FROM complete"""

SPLIT_SIZES_SQL = f"""WITH {COMPLETE_SALES_CTE}
SELECT CASE WHEN {UNIFORM_SQL} < 0.8 THEN 'training' ELSE 'testing' END AS split, count(*) AS n_rows
FROM complete GROUP BY 1"""

ASSIGN_FOLDS_SQL = f"""WITH {COMPLETE_SALES_CTE}
SELECT transaction_id, CAST(least(floor({UNIFORM_SQL} * 4), 3) AS INTEGER) AS fold FROM complete"""

FOLD_SIZES_SQL = f"""WITH {COMPLETE_SALES_CTE}
SELECT CAST(least(floor({UNIFORM_SQL} * 4), 3) AS INTEGER) AS fold, count(*) AS n_rows FROM complete GROUP BY 1"""

FOLD_HOLDOUT_SETS_SQL = f"""WITH {COMPLETE_SALES_CTE},
folded AS (SELECT transaction_id, CAST(least(floor({UNIFORM_SQL} * 4), 3) AS INTEGER) AS fold FROM complete)
SELECT CAST(h AS INTEGER) AS holdout_fold, transaction_id, CASE WHEN fold = h THEN 'test' ELSE 'train' END AS role
FROM folded, range(4) t(h)"""

