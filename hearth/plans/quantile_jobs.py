"""Price quantiles and quartile bands of the cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import quantiles
from hearth.plans.common import COMPLETE_SALES_CTE, complete_sales
from hearth.sales import QUARTILE_PROBS, SUMMARY_PROBS


def price_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated minimum, quartiles and maximum of cleaned prices (before any cap)."""
    q = quantiles.exact_quantiles(complete_sales(spark, tables_dir), "price", SUMMARY_PROBS)
    return quantiles.quantile_table(spark, q)


PRICE_QUANTILES_EXACT_SQL = f"""WITH {COMPLETE_SALES_CTE},
q AS (SELECT quantile_cont(price, [0.0, 0.25, 0.5, 0.75, 1.0]) AS v FROM complete)
SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0])::DOUBLE AS prob, unnest(v) AS value FROM q"""


def _banded(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    sales = complete_sales(spark, tables_dir)
    return quantiles.quantile_bucket(sales, "price", "price_category", QUARTILE_PROBS, exact=exact)


def price_quartile_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and price range of each exact price quartile band of the cleaned sales."""
    return quantiles.band_summary(_banded(spark, tables_dir, True), "price_category", "price")


PRICE_QUARTILE_BANDS_SQL = f"""WITH {COMPLETE_SALES_CTE},
q AS (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS c FROM complete),
banded AS (
  SELECT price, CASE WHEN price < c[1] THEN 0 WHEN price < c[2] THEN 1 WHEN price < c[3] THEN 2 ELSE 3 END
    AS price_category
  FROM complete, q
)
SELECT CAST(price_category AS INTEGER) AS price_category, count(*) AS n_rows, min(price) AS min_price,
  max(price) AS max_price
FROM banded GROUP BY price_category"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate minimum, quartiles and maximum of cleaned prices (rank error at most 0.0001 N)."""
    q = quantiles.approx_quantiles(complete_sales(spark, tables_dir), "price", SUMMARY_PROBS)
    return quantiles.quantile_table(spark, q)


def approx_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile bands from approximate cuts, with rows and price range per band."""
    return quantiles.band_summary(_banded(spark, tables_dir, False), "price_category", "price")
