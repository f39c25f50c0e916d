"""Jobs that follow each property through its sales: identity, repeat-sales price index and missing places."""

from __future__ import annotations

from math import exp

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import utc_year
from hearth.operators import properties
from hearth.sales import KEY
from hearth.session import scratch_path
from hearth.sources.tables import price_paid, price_paid_resales

#: Columns whose missing values other sales of the same postcode can supply.
PLACES = ["street", "locality", "town", "district", "county"]


def identify_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The property that each resale belongs to, and how often that property was sold."""
    return properties.identify_properties(price_paid_resales(spark, tables_dir))


IDENTIFY_PROPERTIES_SQL = r"""WITH homes AS (
  SELECT DISTINCT transaction_id,
    lower(regexp_replace(postcode, '[\s\x{0B}\x{85}\p{Z}]+', '', 'g')) AS code,
    lower(trim(regexp_replace(concat_ws(' ', SAON, PAON), '[\s\x{0B}\x{85}\p{Z},]+', ' ', 'g'))) AS words
  FROM price_paid_resales
),
keyed AS (SELECT transaction_id, CASE WHEN code <> '' AND words <> '' THEN code || ' ' || words ELSE '  ' || transaction_id END AS address FROM homes)
SELECT transaction_id, min(transaction_id) OVER (PARTITION BY address) AS property_id, count(*) OVER (PARTITION BY address) AS n_sales
FROM keyed"""


def yearly_effects(steps: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """Effect of each year on the log price, the earliest year's being 0, with the least squared errors over all steps.

    ``steps`` has ``(year, later year, number of pairs, sum of their log growth)``. Years that no
    chain of steps links to the earliest have no effect.
    """
    if not steps:
        return {}
    linked, grown = set(), {min(a for a, *_ in steps)}
    while grown - linked:
        linked |= grown
        grown = {y for a, b, *_ in steps if a in linked or b in linked for y in (a, b)}
    first, *others = sorted(linked)
    at = {year: i for i, year in enumerate(others)}
    products, sums = np.zeros((len(at), len(at))), np.zeros(len(at))
    for a, b, n, growth in steps:
        for year, other, change in ((b, a, growth), (a, b, -growth)):
            if year in at:
                products[at[year], at[year]] += n
                sums[at[year]] += change
                if other in at:
                    products[at[year], at[other]] -= n
    return {first: 0.0, **{year: float(e) for year, e in zip(others, np.linalg.solve(products, sums))}}


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index (first year 100) that compares each home only with itself.

    A year's ``n_pairs`` counts the resales in it. Pairs of sales within one year say nothing
    about the difference between years, so only their number is kept. The fit needs one row
    per pair of years. The index is null for years that no resales link to the first.
    """
    known = "date IS NOT NULL AND price > 0 AND price < double('Infinity')"
    sales = price_paid_resales(spark, tables_dir).where(known).dropDuplicates([KEY])
    found = properties.yearly_price_steps(sales, utc_year()).groupBy("year", "previous_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_within").alias("n_within"), F.sum("log_growth").alias("growth")).collect()
    pairs = dict.fromkeys(sorted({r["year"] for r in found}), 0)
    for r in found:
        pairs[r["year"]] += r["n_within"] + (r["n"] if r["previous_year"] is not None else 0)
    effects = yearly_effects([(r["previous_year"], r["year"], r["n"], r["growth"]) for r in found if r["previous_year"] is not None])
    if pairs:
        first = min(pairs)
        effects = effects if first in effects else {first: 0.0}
    rows = [(year, n, 100 * exp(effects[year]) if year in effects else None) for year, n in pairs.items()]
    return spark.createDataFrame(rows, "year int, n_pairs long, index double")


def usual_places(sales: DataFrame) -> DataFrame:
    """``usual_postcode`` with ``usual_<column>`` for each place column: what most of the postcode's sales have there.

    Copies of a sale count once, nulls don't count, and ties go to the smallest text.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("place"), F.col(c).alias("value")) for c in PLACES]))
    counts = sales.where("postcode IS NOT NULL").dropDuplicates([KEY]).select("postcode", values.alias("v")).where(
        "v.value IS NOT NULL").groupBy("postcode", "v.place", "v.value").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(-F.col("n"), F.col("value"))
    return counts.groupBy(F.col("postcode").alias("usual_postcode")).agg(
        *[F.min_by("value", F.when(F.col("place") == c, order)).alias(f"usual_{c}") for c in PLACES])


def fill_missing_places(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the register with missing places filled from sales of the same postcode; returns what was filled.

    All rows are kept and nothing but nulls in the place columns changes.
    """
    sales, path = price_paid(spark, tables_dir), scratch_path(spark, "usual-places")
    usual_places(sales).write.parquet(path)
    usual = spark.read.parquet(path)
    same = F.col("postcode") == F.col("usual_postcode")
    filled = [F.coalesce(c, f"usual_{c}").alias(c) if c in PLACES else F.col(c) for c in sales.columns]
    sales.join(usual, same, "left").select(*filled).write.mode("overwrite").parquet(output_path or scratch_path(spark, "filled-places"))
    lacking = sales.where(" OR ".join(f"{c} IS NULL" for c in PLACES)).dropDuplicates([KEY]).join(usual, same)
    fills = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNull(), F.col(f"usual_{c}")).alias("value")) for c in PLACES])
    return lacking.select(KEY, F.explode(fills).alias("f")).select(KEY, "f.column_name", "f.value").where("value IS NOT NULL")


FILL_MISSING_PLACES_SQL = f"""WITH sales AS (SELECT DISTINCT ON (transaction_id) * FROM price_paid),
places AS ({" UNION ALL ".join(f"SELECT transaction_id, postcode, '{c}' AS column_name, {c} AS value FROM sales" for c in PLACES)}),
usual AS (
  SELECT postcode, column_name, value FROM places WHERE postcode IS NOT NULL AND value IS NOT NULL GROUP BY postcode, column_name, value
  QUALIFY row_number() OVER (PARTITION BY postcode, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT transaction_id, column_name, usual.value FROM places JOIN usual USING (postcode, column_name) WHERE places.value IS NULL"""
