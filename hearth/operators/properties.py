"""Recognising sales of one property by its address, however it is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.sales import KEY


def address_key(postcode: str = "postcode", flat: str = "SAON", house: str = "PAON") -> Column:
    """Text that two sales share if they are of one property; null where the address doesn't tell.

    Postcodes are compared without white space. Flat and house are read as one address, whose
    words in their order count, not the white space and commas between them. Case is ignored.
    """
    code = F.regexp_replace(postcode, r"(?U)\s+", "")
    words = F.trim(F.regexp_replace(F.concat_ws(" ", flat, house), r"(?U)[\s,]+", " "))
    return F.when((code != "") & (words != ""), F.lower(F.concat_ws(" ", code, words)))


def identify_properties(sales: DataFrame) -> DataFrame:
    """``transaction_id, property_id, n_sales`` of each transaction; copies of one count once.

    ``property_id`` is the smallest transaction id among the property's sales. A sale without
    a usable address is a property of its own. Sales are grouped with partial counts and then
    joined to their groups, so an address with very many sales can be split over tasks.
    """
    homes = sales.select(KEY, address_key().alias("address")).dropDuplicates([KEY])
    groups = homes.where("address IS NOT NULL").groupBy("address").agg(F.min(KEY).alias("property_id"), F.count(F.lit(1)).alias("n_sales"))
    return homes.join(groups, "address", "left").select(
        KEY, F.coalesce("property_id", KEY).alias("property_id"), F.coalesce("n_sales", F.lit(1)).cast("bigint").alias("n_sales"))


def yearly_price_steps(sales: DataFrame, year: Column) -> DataFrame:
    """``year, previous_year, n_within, log_growth`` for every property sold more than once and year it was sold in.

    ``sales`` has one row per transaction. A property's sales are followed by date, then id.
    ``n_within`` counts those of the year that follow another one of the same year;
    ``log_growth`` leads from the last price of ``previous_year`` to the first of ``year``, both
    null in the property's first year. Sales are reduced to one row per property and year before
    they are put in order, so a property with very many sales is no burden.
    """
    order = F.struct("date", KEY)
    years = sales.select(address_key().alias("address"), year.alias("year"), "date", KEY, "price").where("address IS NOT NULL").groupBy("address", "year").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"))
    one_year = F.struct("year", "n", "first_price", "last_price")
    homes = years.groupBy("address").agg(F.array_sort(F.collect_list(one_year)).alias("years"), F.sum("n").alias("n_sales")).where("n_sales > 1")
    steps = F.transform("years", lambda now, i: F.struct(now.alias("now"), F.when(i > 0, F.get("years", i - 1)).alias("before")))
    return homes.select(F.explode(steps).alias("s")).select(
        F.col("s.now.year").alias("year"), F.col("s.before.year").alias("previous_year"), (F.col("s.now.n") - 1).alias("n_within"),
        (F.log("s.now.first_price") - F.log("s.before.last_price")).alias("log_growth"))
