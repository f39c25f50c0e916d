"""Reports on the property market: prices by area, resales, unusual prices, place names and sale history."""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.dates import utc_year
from hearth.operators import updates
from hearth.operators.effects import fit_effects
from hearth.plans.common import COMPLETE_SALES_CTE, complete_sales
from hearth.sales import KEY, SALES_COLUMNS
from hearth.session import scratch_path
from hearth.sources.tables import price_paid, price_paid_updates

PLACE_COLUMNS = ["town", "district", "county"]
# Prices this close to a limit, as a share of it, count as on it.
ROUNDING = 1e-9


def annual_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, median price and its change on the year before, per year, for the country, counties and districts.

    Sales are first counted by price, so the medians are taken over different prices
    instead of sales and the country's years are no heavier than a district's.
    """
    sales = complete_sales(spark, tables_dir).dropDuplicates([KEY])
    counts = sales.groupBy("county", "district", utc_year().alias("year"), "price").agg(F.count(F.lit(1)).alias("n"))
    levels = {"country": F.lit(""), "county": F.col("county"), "district": F.col("district")}
    areas = F.array(*[F.struct(F.lit(level).alias("area_level"), area.alias("area")) for level, area in levels.items()])
    by_area = counts.select(F.explode(areas).alias("a"), "year", "price", "n").groupBy("a.area_level", "a.area", "year", "price").agg(
        F.sum("n").alias("n"))
    report = by_area.groupBy("area_level", "area", "year").agg(
        F.sum("n").alias("n_sales"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"))
    years = Window.partitionBy("area_level", "area").orderBy("year").rangeBetween(-1, -1)
    return report.withColumn("change", F.try_divide("median_price", F.first("median_price").over(years)) - 1)


ANNUAL_PRICE_REPORT_SQL = f"""WITH {COMPLETE_SALES_CTE},
sales AS (SELECT DISTINCT ON (transaction_id) *, CAST(year(date) AS INTEGER) AS year FROM complete),
areas AS (
  SELECT 'country' AS area_level, '' AS area, year, price FROM sales
  UNION ALL SELECT 'county', county, year, price FROM sales
  UNION ALL SELECT 'district', district, year, price FROM sales
),
report AS (SELECT area_level, area, year, count(*) AS n_sales, median(price) AS median_price FROM areas GROUP BY ALL)
SELECT r.*, r.median_price / nullif(b.median_price, 0) - 1 AS change
FROM report r LEFT JOIN report b ON r.area_level = b.area_level AND r.area = b.area AND r.year = b.year + 1"""


def hedonic_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index (first year 100) adjusted for the property types, districts, tenure and new builds sold.

    A year's index compares its effect on the log price with that of the first year. Copies
    of a sale count once, and sales for nothing are left out.
    """
    sales = complete_sales(spark, tables_dir).where("price > 0").dropDuplicates([KEY]).select(
        F.log("price").alias("log_price"), utc_year().alias("year"), "property_type", "new_property", "duration", "district")
    effects = fit_effects(sales, "log_price", ["year", "property_type", "new_property", "duration"], group="district")
    years = {int(level): found for (name, level), found in effects.items() if name == "year"}
    first = years[min(years)][1] if years else 0.0
    rows = [(year, n, 100 * exp(effect - first)) for year, (n, effect) in sorted(years.items())]
    return spark.createDataFrame(rows, "year int, n_sales long, index double")


def resold_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale of a property sold before, with the sale before it and the price growth between them.

    A property is a postcode with a house name or number and, if any, a flat.
    """
    known = "date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND postcode IS NOT NULL AND PAON IS NOT NULL"
    sales = price_paid(spark, tables_dir).where(known).dropDuplicates([KEY])
    history = Window.partitionBy("postcode", "PAON", "SAON").orderBy("date", KEY)
    before = [F.lag(c).over(history).alias(f"previous_{c}") for c in (KEY, "date", "price")]
    resold = sales.select(KEY, "date", "price", *before).where(F.col("previous_date").isNotNull())
    return resold.select(KEY, f"previous_{KEY}", "date", "previous_date", "price", "previous_price",
                         (F.try_divide("price", "previous_price") - 1).alias("growth"))


RESOLD_PROPERTIES_SQL = """WITH sales AS (
  SELECT DISTINCT ON (transaction_id) * FROM price_paid
  WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND postcode IS NOT NULL AND PAON IS NOT NULL
)
SELECT transaction_id, lag(transaction_id) OVER w AS previous_transaction_id, CAST(date AS TIMESTAMP) AS date,
  CAST(lag(date) OVER w AS TIMESTAMP) AS previous_date, price, lag(price) OVER w AS previous_price,
  price / nullif(lag(price) OVER w, 0) - 1 AS growth
FROM sales WINDOW w AS (PARTITION BY postcode, PAON, SAON ORDER BY date, transaction_id)
QUALIFY lag(date) OVER w IS NOT NULL"""


def unusual_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales priced far outside the usual range of their district, property type and year.

    The range reaches one and a half times the distance between the quartiles of the
    log prices beyond them. Quartiles are taken over counted prices.
    """
    peers = ["district", "property_type", "year"]
    sales = complete_sales(spark, tables_dir).where("price > 0").dropDuplicates([KEY]).select(
        KEY, "district", "property_type", utc_year().alias("year"), "price")
    counts = sales.groupBy(*peers, "price").agg(F.count(F.lit(1)).alias("n"))
    quartiles = F.percentile(F.log("price"), F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    low, high = F.col("q")[0], F.col("q")[1]
    limits = counts.groupBy(*peers).agg(quartiles.alias("q")).select(
        *peers, F.exp(low - 1.5 * (high - low)).alias("low_limit"), F.exp(high + 1.5 * (high - low)).alias("high_limit"))
    outside = (F.col("price") < F.col("low_limit") * (1 - ROUNDING)) | (F.col("price") > F.col("high_limit") * (1 + ROUNDING))
    return sales.join(limits, peers).where(outside).select(KEY, *peers, "price", "low_limit", "high_limit")


UNUSUAL_SALE_PRICES_SQL = f"""WITH {COMPLETE_SALES_CTE},
sales AS (SELECT DISTINCT ON (transaction_id) *, CAST(year(date) AS INTEGER) AS year FROM complete WHERE price > 0),
quartiles AS (
  SELECT district, property_type, year, quantile_cont(ln(price), 0.25) AS q1, quantile_cont(ln(price), 0.75) AS q3
  FROM sales GROUP BY ALL
),
limits AS (
  SELECT district, property_type, year, exp(q1 - 1.5 * (q3 - q1)) AS low_limit, exp(q3 + 1.5 * (q3 - q1)) AS high_limit
  FROM quartiles
)
SELECT transaction_id, district, property_type, year, price, low_limit, high_limit
FROM sales JOIN limits USING (district, property_type, year)
WHERE price < low_limit * (1 - 1e-9) OR price > high_limit * (1 + 1e-9)"""


def place_spellings(sales: DataFrame) -> DataFrame:
    """Every spelling in the place columns, its rows, and the commonest spelling of the same place.

    Spellings are of one place if only case or white space at the ends differs.
    """
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in PLACE_COLUMNS]))
    counts = sales.select(names.alias("s")).select("s.*").where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(
        F.count(F.lit(1)).alias("n_rows"))
    place = F.lower(F.regexp_replace("spelling", r"(?U)^\s+|\s+$", ""))
    commonest = Window.partitionBy("column_name", place).orderBy(F.desc("n_rows"), "spelling")
    return counts.select("column_name", "spelling", F.first("spelling").over(commonest).alias("standard_name"), "n_rows")


def with_standard_places(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """``sales`` with each place column in its standard spelling and all else unchanged."""
    columns, other = sales.columns, spellings.where("spelling <> standard_name")
    for c in PLACE_COLUMNS:
        names = other.where(F.col("column_name") == c).select(F.col("spelling").alias("_spelling"), F.col("standard_name").alias("_standard"))
        sales = sales.join(names, F.col(c) == F.col("_spelling"), "left").withColumn(
            c, F.coalesce("_standard", c)).select(*columns)
    return sales


def harmonise_place_names(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the register with one spelling per place; returns every spelling with its standard name."""
    sales, report = price_paid(spark, tables_dir), scratch_path(spark, "place-spellings")
    place_spellings(sales).write.parquet(report)
    spellings = spark.read.parquet(report)
    with_standard_places(sales, spellings).write.mode("overwrite").parquet(output_path or scratch_path(spark, "standard-places"))
    return spellings


HARMONISE_PLACE_NAMES_SQL = """WITH names AS (
  SELECT 'town' AS column_name, town AS spelling FROM price_paid
  UNION ALL SELECT 'district', district FROM price_paid
  UNION ALL SELECT 'county', county FROM price_paid
),
counts AS (SELECT column_name, spelling, count(*) AS n_rows FROM names WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT column_name, spelling, first_value(spelling) OVER (
    PARTITION BY column_name, lower(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g')) ORDER BY n_rows DESC, spelling
  ) AS standard_name, n_rows
FROM counts"""


def sales_version_history(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every version of each sale, from the register and its monthly changes, with the months it was valid.

    Versions of the register itself have no ``valid_from``; versions still valid have no ``valid_to``.
    """
    out = output_path or scratch_path(spark, "sales-history")
    base = price_paid(spark, tables_dir).select(*SALES_COLUMNS).dropDuplicates([KEY]).select(
        "*", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("starts"))
    changes = updates.valid_updates(price_paid_updates(spark, tables_dir)).dropDuplicates([KEY, updates.BATCH]).select(
        *SALES_COLUMNS, F.col(updates.BATCH).alias("valid_from"), (F.col("record_status") != "D").alias("starts"))
    in_time = Window.partitionBy(KEY).orderBy(F.asc_nulls_first("valid_from"))
    versions = base.unionByName(changes).select(
        "*", F.lead("valid_from").over(in_time).alias("valid_to"),
        F.count_if("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"))
    versions.where("starts").select(KEY, "version", "valid_from", "valid_to", *[c for c in SALES_COLUMNS if c != KEY]
                                    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SALES_VERSION_HISTORY_SQL = f"""WITH records AS (
  SELECT DISTINCT {", ".join(SALES_COLUMNS)}, NULL::TIMESTAMPTZ AS valid_from, true AS starts FROM price_paid
  UNION ALL
  SELECT DISTINCT {", ".join(SALES_COLUMNS)}, batch_month, record_status <> 'D' FROM price_paid_updates
  WHERE record_status IN ('A', 'C', 'D')
),
versions AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, CAST(count(*) FILTER (WHERE starts) OVER w AS INTEGER) AS version
  FROM records WINDOW w AS (PARTITION BY transaction_id ORDER BY valid_from NULLS FIRST)
)
SELECT transaction_id, version, CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to,
  {", ".join("CAST(date AS TIMESTAMP) AS date" if c == "date" else c for c in SALES_COLUMNS if c != KEY)}
FROM versions WHERE starts"""
