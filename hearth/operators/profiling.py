"""Table profiles: missing values, level counts, label balance and distinct estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stack_columns(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                  value: str = "level", keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per input row and column, holding the column's name and text value."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, f"_p.{name}", f"_p.{value}")


def missing_value_report(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per column: rows where the value is null (or NaN for floating columns), and if it is required.

    One aggregation pass computes every count; the single result row is then
    turned into one row per column.
    """
    counts = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        counts.append(F.count_if(miss).cast("bigint").alias(f.name))
    wide = df.agg(*counts)
    req = set(required)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_missing"),
                 F.lit(f.name in req).alias("required"))
        for f in df.schema.fields
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per ``(column_name, level)`` over ``cols``; nulls are not levels.

    A single shuffle with map-side partial counts: one pass serves every column.
    """
    long = stack_columns(df, cols).filter(F.col("level").isNotNull())
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def distinct_level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column (exact text comparison) and the one-hot width they imply."""
    return (
        level_counts(df, cols)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_levels"))
        .withColumn("one_hot_slots", (F.col("n_levels") - 1).cast("bigint"))
    )


def approx_distinct_levels(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one pass.

    The columns are stacked and sketched per column name: one sketch per group
    keeps the generated aggregation code small, where one sketch per column in
    a single wide aggregate would carry every sketch's registers in one buffer.
    """
    long = stack_columns(df, cols)
    return long.groupBy("column_name").agg(F.approx_count_distinct("level", rsd).cast("bigint").alias("approx_distinct"))


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value with its share of all rows.

    The share's denominator is a window over the aggregated table, which holds
    one row per label value, so it never sees row-level data.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("n_rows") / total).cast("double"))


def majority_class(df: DataFrame, label: str) -> DataFrame:
    """The most frequent label (ties to the smallest text) and its share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.min_by(F.col(label), F.struct(-F.col("n"), F.col(label))).alias("majority_label"),
        (F.max("n") / F.sum("n")).cast("double").alias("accuracy"),
    )


# What a text column's values look like, from the narrowest type to the widest.
TEXT_TYPES = {
    "integer": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$",
}


def text_columns(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, n_values, n_missing`` of each text column of ``df``.

    ``data_type`` is the narrowest of ``TEXT_TYPES`` that all values have, else string;
    a date must also exist in the calendar.
    """
    def fits(value, kind):
        return value.rlike(TEXT_TYPES[kind]) & (value.try_cast("timestamp").isNotNull() if kind == "timestamp" else F.lit(True))

    parts = []
    for i, c in enumerate(df.columns):
        value = F.col(f"`{c}`")
        kinds = [F.count_if(fits(value, kind)).alias(kind) for kind in TEXT_TYPES]
        parts.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                              F.count(value).alias("n_values"), F.count_if(value.isNull()).alias("n_missing"), *kinds))
    found = df.agg(F.array(*parts).alias("columns")).select(F.inline("columns"))
    kind = F.lit("string")
    for name in reversed(TEXT_TYPES):
        kind = F.when((F.col(name) == F.col("n_values")) & (F.col("n_values") > 0), name).otherwise(kind)
    return found.select("position", "column_name", kind.alias("data_type"), "n_values", "n_missing")
