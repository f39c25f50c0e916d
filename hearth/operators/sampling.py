"""Repeatable splits and folds keyed on a record identifier.

Membership is a function of the seed and the key only (see
``hearth.functions.hashing.uniform_from_key``), so it survives repartitioning,
retries of lost tasks and re-reads, and copies of a record stay together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.hashing import uniform_from_key


def random_split(
    df: DataFrame, weights: Mapping[str, float], key: str, seed: int, out: str = "split"
) -> DataFrame:
    """Add ``out`` naming the split of each row, drawn with the given weights.

    ``weights`` maps split names to relative weights, in order; each row gets the
    first split whose cumulative share exceeds its key's uniform number.
    """
    total = float(sum(weights.values()))
    u = uniform_from_key(F.col(key), seed)
    expr, acc = None, 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        expr = F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def assign_folds(df: DataFrame, key: str, k: int, seed: int, out: str = "fold") -> DataFrame:
    """Add ``out``: a fold number 0..k-1 with equal expected sizes."""
    u = uniform_from_key(F.col(key), seed)
    return df.withColumn(out, F.least(F.floor(u * F.lit(k)), F.lit(k - 1)).cast("int"))


def fold_train_test(df: DataFrame, i: int, fold: str = "fold") -> tuple[DataFrame, DataFrame]:
    """Training rows (all folds but ``i``, repeats kept) and test rows (fold ``i``)."""
    return df.filter(F.col(fold) != F.lit(i)), df.filter(F.col(fold) == F.lit(i))


def fold_roles(df: DataFrame, k: int, fold: str = "fold", out_fold: str = "holdout_fold",
               role: str = "role") -> DataFrame:
    """Every row once per hold-out fold, marked ``test`` in its own fold and ``train`` elsewhere.

    This is the k-way training/test layout as one narrow transformation (an
    explode of k tags); nothing is shuffled.
    """
    folds = F.sequence(F.lit(0), F.lit(k - 1))
    exploded = df.select("*", F.explode(folds).alias(out_fold)).withColumn(out_fold, F.col(out_fold).cast("int"))
    return exploded.withColumn(
        role, F.when(F.col(fold) == F.col(out_fold), F.lit("test")).otherwise(F.lit("train")))


def group_sizes(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
