"""Inputs shared by the jobs: cleaned sales, clustering points, and the SQL that defines them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.codes import ordinal_code
from hearth.operators.cleaning import drop_incomplete, filter_at_most
from hearth.sales import (
    OTHER_PROPERTY_TYPE_CODE, PRICE_CAP, PROPERTY_TYPE_CODES, REQUIRED_COLUMNS, SALES_COLUMNS,
)
from hearth.sources.tables import price_paid


def complete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose twelve required fields are present (price not NaN); repeats kept."""
    return drop_incomplete(price_paid(spark, tables_dir), REQUIRED_COLUMNS)


def type_code(col: str = "property_type"):
    """Numeric property type code for clustering (exact text match)."""
    return ordinal_code(F.col(col), PROPERTY_TYPE_CODES, OTHER_PROPERTY_TYPE_CODE)


def capped_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering points: ``transaction_id, property_type_numeric, price`` of capped complete sales."""
    sales = filter_at_most(complete_sales(spark, tables_dir), "price", PRICE_CAP)
    return sales.select("transaction_id", type_code().alias("property_type_numeric"), "price")


# SQL: the complete rows of price_paid, as a common table expression.
COMPLETE_SALES_CTE = """complete AS (
  SELECT * FROM price_paid
  WHERE transaction_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND date IS NOT NULL AND postcode IS NOT NULL AND property_type IS NOT NULL
    AND new_property IS NOT NULL AND duration IS NOT NULL AND street IS NOT NULL
    AND locality IS NOT NULL AND town IS NOT NULL AND district IS NOT NULL
    AND county IS NOT NULL
)"""

# SQL: the 16 register columns, with the date as a plain (UTC wall-clock) timestamp, which is
# how Spark returns timestamps to Python.
SALES_SELECT_SQL = ", ".join(
    "CAST(date AS TIMESTAMP) AS date" if c == "date" else c for c in SALES_COLUMNS
)

# SQL: the property type code of a complete sale.
TYPE_CODE_SQL = """CASE property_type WHEN 'D' THEN 0 WHEN 'S' THEN 1 WHEN 'T' THEN 2
    WHEN 'F' THEN 3 WHEN 'O' THEN 4 ELSE 5 END"""

# SQL: clustering points of capped complete sales.
CAPPED_POINTS_CTE = COMPLETE_SALES_CTE + """,
points AS (
  SELECT transaction_id, CAST(""" + TYPE_CODE_SQL + """ AS INTEGER) AS property_type_numeric, price
  FROM complete WHERE price <= 1000000
)"""
