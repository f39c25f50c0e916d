"""Cleaning, projection, capping, coding and ordered prefixes of a sales table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.codes import ordinal_code as _ordinal_code
from hearth.session import checkpoint_dir


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, cols: Sequence[str]) -> Column:
    """Predicate true where every column in ``cols`` is non-null (and not NaN if floating)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if _is_floating(df, c):
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep rows whose ``required`` columns are all present; NaN counts as missing.

    The null checks are plain column predicates, so they reach the Parquet scan as
    pushed filters; repeated rows are all kept.
    """
    return df.filter(present(df, required))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` in the given order."""
    return df.select(*cols)


def filter_at_most(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Keep rows with ``col <= limit`` (inclusive); removes high outliers."""
    return df.filter(F.col(col) <= F.lit(limit))


def ordinal_code(
    df: DataFrame, col: str, out: str, mapping: Mapping[str, int], default: int
) -> DataFrame:
    """Add ``out``: the code of ``col`` under ``mapping`` by exact text match, else ``default``."""
    return df.withColumn(out, _ordinal_code(F.col(col), mapping, default))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """A few rows for inspection; ordered by ``order_by`` if given, else any ``n`` rows."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def number_rows(df: DataFrame, order_by: Sequence[str], position: str = "position",
                rows_per_task: int = 1_000_000) -> DataFrame:
    """Add ``position`` 1..count in ``order_by`` order (ascending, nulls last).

    The rows are range-partitioned on the sort keys and materialised, each partition's
    row count is fetched (one number per partition), and a row's position is its
    partition's offset plus its number within the partition.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    parts = max(1, -(-df.count() // rows_per_task))
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets = [(part, at - count) for (part, count), at in zip(sizes, accumulate(count for _, count in sizes))]
    starts = df.sparkSession.createDataFrame(offsets, "_part int, _start long")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranged.withColumn(position, within).join(starts, "_part").withColumn(
        position, (F.col("_start") + F.col(position)).cast("bigint")).drop("_part", "_start")


def first_n_rows(df: DataFrame, n: int, order_by: Sequence[str], position: str = "position",
                 accuracy: int = 10_000, rows_per_task: int = 1_000_000) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (ascending, nulls last), numbered 1..n.

    If the leading key is a number, date or timestamp, an approximate quantile of it
    (rank error at most ``rows / accuracy``) narrows the input first: rows beyond it
    cannot be among the first ``n``, and all rows equal to it stay. What remains is
    numbered in parallel, see ``number_rows``.
    """
    lead, rows = F.col(order_by[0]), df
    if isinstance(df.schema[order_by[0]].dataType, (T.NumericType, T.DateType, T.TimestampType)):
        total = df.agg(F.count(lead).alias("n")).first()["n"]
        if total > n:
            cut = df.select(F.percentile_approx(lead, F.lit(min(1.0, n / total + 2.0 / accuracy)), F.lit(accuracy)).alias("cut"))
            below = df.join(F.broadcast(cut), lead <= F.col("cut")).drop("cut")
            rows = below if below.count() >= n else df
    return number_rows(rows, order_by, position, rows_per_task).filter(F.col(position) <= F.lit(n))
