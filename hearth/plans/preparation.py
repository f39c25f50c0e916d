"""Cleaning and profiling jobs over the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import cleaning, profiling
from hearth.plans.common import (
    COMPLETE_SALES_CTE, SALES_SELECT_SQL, TYPE_CODE_SQL, complete_sales, type_code,
)
from hearth.sales import (
    ADDRESS_COLUMNS, FEATURE_COLUMNS, KEY, LABEL, PRICE_CAP, REQUIRED_COLUMNS, SALES_COLUMNS,
)
from hearth.sources.tables import price_paid


def drop_incomplete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose twelve required fields are all present, all 16 columns unchanged."""
    return complete_sales(spark, tables_dir).select(*SALES_COLUMNS)


DROP_INCOMPLETE_SALES_SQL = f"WITH {COMPLETE_SALES_CTE} SELECT {SALES_SELECT_SQL} FROM complete"


def count_complete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales survive cleaning (repeated rows counted each time)."""
    return cleaning.row_count(complete_sales(spark, tables_dir))


COUNT_COMPLETE_SALES_SQL = f"WITH {COMPLETE_SALES_CTE} SELECT count(*) AS n_rows FROM complete"


MODEL_COLUMNS = [KEY, LABEL, "price", *FEATURE_COLUMNS]


def select_model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales projected onto the label and the five model features."""
    return cleaning.select_columns(complete_sales(spark, tables_dir), MODEL_COLUMNS)


SELECT_MODEL_COLUMNS_SQL = (
    f"WITH {COMPLETE_SALES_CTE} SELECT transaction_id, property_type, price, new_property, "
    "duration, district, county FROM complete"
)


def cap_price(spark: SparkSession, tables_dir: str, limit: float = PRICE_CAP) -> DataFrame:
    """Cleaned sales priced at most ``limit`` (inclusive)."""
    capped = cleaning.filter_at_most(complete_sales(spark, tables_dir), "price", limit)
    return capped.select(KEY, LABEL, "price")


CAP_PRICE_SQL = (
    f"WITH {COMPLETE_SALES_CTE} SELECT transaction_id, property_type, price FROM complete "
    "WHERE price <= 1000000"
)


def code_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned sale with its numeric property type code (D 0 ... O 4, other text 5)."""
    return complete_sales(spark, tables_dir).select(
        KEY, LABEL, "price", type_code().alias("property_type_numeric"))


CODE_PROPERTY_TYPE_SQL = (
    f"WITH {COMPLETE_SALES_CTE} SELECT transaction_id, property_type, price, "
    f"CAST({TYPE_CODE_SQL} AS INTEGER) AS property_type_numeric FROM complete"
)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A few cleaned rows for inspection (which rows is not fixed)."""
    return cleaning.preview(complete_sales(spark, tables_dir).select(*SALES_COLUMNS), n)


def first_n_sales_by_date(spark: SparkSession, tables_dir: str, n: int = 200_000) -> DataFrame:
    """The first ``n`` cleaned sales by date, then transaction_id, numbered from 1."""
    first = cleaning.first_n_rows(complete_sales(spark, tables_dir), n, ["date", KEY])
    return first.select("position", *SALES_COLUMNS)


FIRST_N_SALES_BY_DATE_SQL = f"""WITH {COMPLETE_SALES_CTE},
numbered AS (SELECT row_number() OVER (ORDER BY date, transaction_id) AS position, * FROM complete)
SELECT position, {SALES_SELECT_SQL} FROM numbered WHERE position <= 200000"""


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the register: missing values (null, or NaN for price) and whether required."""
    return profiling.missing_value_report(price_paid(spark, tables_dir), REQUIRED_COLUMNS)


MISSING_VALUE_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (" OR isnan(price)" if c == "price" else "")
    + f") AS n_missing, {'true' if c in REQUIRED_COLUMNS else 'false'} AS required FROM price_paid"
    for c in SALES_COLUMNS
) + ")"


LEVEL_COLUMNS = [LABEL, *FEATURE_COLUMNS]


def distinct_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the label and each categorical feature among cleaned sales."""
    return profiling.distinct_level_counts(complete_sales(spark, tables_dir), LEVEL_COLUMNS)


DISTINCT_LEVEL_COUNTS_SQL = f"WITH {COMPLETE_SALES_CTE} SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_levels, count(DISTINCT {c}) - 1 AS one_hot_slots "
    "FROM complete" for c in LEVEL_COLUMNS
) + ")"


def approx_distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of the address columns over all sales (about 1% error)."""
    return profiling.approx_distinct_levels(price_paid(spark, tables_dir), ADDRESS_COLUMNS)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales per property type with each type's share."""
    return profiling.label_distribution(complete_sales(spark, tables_dir), LABEL)


LABEL_DISTRIBUTION_SQL = f"""WITH {COMPLETE_SALES_CTE}
SELECT property_type, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM complete GROUP BY property_type"""


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting the most frequent property type."""
    return profiling.majority_class(complete_sales(spark, tables_dir), LABEL)


MAJORITY_CLASS_BASELINE_SQL = f"""WITH {COMPLETE_SALES_CTE},
counts AS (SELECT property_type, count(*) AS n FROM complete GROUP BY property_type)
SELECT property_type AS majority_label, n / (SELECT sum(n) FROM counts) AS accuracy
FROM counts ORDER BY n DESC, property_type LIMIT 1"""


def incomplete_sales_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district (as stored): sales, sales cleaning drops, and the dropped share.

    Shows whether cleaning removes rows unevenly across districts, which would
    bias what the models learn about them.
    """
    sales = price_paid(spark, tables_dir)
    complete = cleaning.present(sales, REQUIRED_COLUMNS)
    return sales.groupBy("district").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(~complete).cast("bigint").alias("n_incomplete"),
    ).withColumn("incomplete_share", (F.col("n_incomplete") / F.col("n_rows")).cast("double"))


INCOMPLETE_SALES_BY_DISTRICT_SQL = f"""WITH {COMPLETE_SALES_CTE},
flagged AS (
  SELECT p.district, CASE WHEN c.transaction_id IS NULL THEN 1 ELSE 0 END AS dropped
  FROM price_paid p LEFT JOIN (SELECT DISTINCT transaction_id FROM complete) c ON p.transaction_id = c.transaction_id
)
SELECT district, count(*) AS n_rows, sum(dropped)::BIGINT AS n_incomplete, sum(dropped) / count(*) AS incomplete_share
FROM flagged GROUP BY district"""
