"""Jobs that follow properties, on sales made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import sale
from hearth.operators import properties
from hearth.plans import model_jobs, property_jobs, update_jobs
from hearth.sales import LINES_SCHEMA, SALES_SCHEMA, UPDATES_SCHEMA


@pytest.fixture()
def stored(spark, scratch):
    def store(name, rows, schema=SALES_SCHEMA):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return store


def test_one_address_in_many_spellings(spark, stored):
    folder = stored("price_paid_resales", [
        sale("B", SAON="FLAT 12", PAON="7"), sale("A", PAON="flat 12, 7", postcode="aa11aa"), sale("A", PAON="flat 12, 7", postcode="aa11aa"),
        sale("C", PAON="FLAT 12 ,7", postcode="AA1 1AA "), sale("D", SAON="FLAT 1", PAON="27"), sale("E", SAON="7", PAON="FLAT 12"),
        sale("F", PAON=" , "), sale("G", PAON=None), sale("H", postcode=None), sale("I", postcode=" "), sale("J", PAON="É"), sale("K", PAON="e")])
    got = {r["transaction_id"]: (r["property_id"], r["n_sales"]) for r in property_jobs.identify_properties(spark, folder).collect()}
    assert got == {**{t: ("A", 3) for t in "ABC"}, **{t: (t, 1) for t in "DEFGHIJK"}}


def test_repeat_sales_index_is_the_least_squares_fit(spark, stored):
    pick = random.Random(3)
    sales = [(f"T{i:03}", float(pick.randint(1, 10**6)), dt.date(pick.randint(2001, 2008), pick.randint(1, 2), 1), str(pick.randint(1, 60))) for i in range(200)]
    pairs = []
    for home in {s[3] for s in sales}:
        own = sorted((s for s in sales if s[3] == home), key=lambda s: (s[2], s[0]))
        pairs += [(a[2].year, b[2].year, np.log(b[1] / a[1])) for a, b in zip(own, own[1:])]
    years = sorted({y for a, b, _ in pairs for y in (a, b)})
    rows = np.array([[(b == y) - (a == y) for y in years] for a, b, _ in pairs], float)
    fit = np.linalg.lstsq(rows, np.array([g for *_, g in pairs]), rcond=None)[0]

    made = [sale(t, p, str(d), PAON=home) for t, p, d, home in sales]
    folder = stored("price_paid_resales", [*made, *made[:7], sale("ZERO", 0.0), sale("NAN", float("nan")), sale("INF", float("inf"))])
    got = property_jobs.repeat_sales_index(spark, folder).collect()
    assert {r["year"]: r["n_pairs"] for r in got} == {y: sum(b == y for _, b, _ in pairs) for y in years}
    assert [r["index"] for r in got] == pytest.approx(list(100 * np.exp(fit - fit[0])), rel=1e-9)


def test_years_without_a_link_to_the_first_have_no_effect():
    assert property_jobs.yearly_effects([(2001, 2002, 2, 1.0), (2004, 2005, 1, 3.0)]) == pytest.approx({2001: 0.0, 2002: 0.5})
    assert property_jobs.yearly_effects([]) == {}


def test_index_without_resales_is_empty(spark, stored):
    assert property_jobs.repeat_sales_index(spark, stored("price_paid_resales", [sale("A"), sale("B", PAON="2")])).count() == 0


def test_sales_of_one_home_within_a_year(spark):
    sales = spark.createDataFrame([sale("A", 5.0), sale("B", 6.0), sale("C", 7.0)], SALES_SCHEMA)
    assert [tuple(r) for r in properties.yearly_price_steps(sales, F.year("date")).collect()] == [(2001, None, 2, None)]


def test_places_come_from_the_same_postcode(spark, stored, scratch):
    rows = [sale("A", town="X"), sale("A", town="X"), sale("B", town="Y"), sale("C", town="Y"), sale("D", town=None, street=None), sale("E", town=None, postcode=None),
            sale("F", town=None, postcode="OTHER"), sale("G", street=""), sale("H", street="", town="X"), sale("I", street="", town="Z"), sale("J", street="", town="Z")]
    folder = stored("price_paid", rows)
    got = sorted(tuple(r) for r in property_jobs.fill_missing_places(spark, folder, f"{scratch}/out/price_paid.parquet").collect())
    # T is the town of one sale; X, Y and Z have two each; four sales have an empty street, three have S
    assert got == [("D", "street", ""), ("D", "town", "X")]
    filled = spark.read.parquet(f"{scratch}/out/price_paid.parquet")
    assert filled.count() == len(rows) and filled.schema == spark.read.parquet(f"{folder}/price_paid.parquet").schema
    assert property_jobs.fill_missing_places(spark, f"{scratch}/out").count() == 0


def test_register_takes_the_record_that_counts(spark, stored, scratch):
    day = lambda n: dt.datetime(2020, 1, n)
    line = lambda tid, price: f'"{tid}","{price}","2001-01-01 00:00","P","D","N","F","1","","S","L","T","D","C","A","A"'
    stored("price_paid", [sale(t, 1.0) for t in ("KEPT", "LANDED", "CHANGED", "GONE")] + [sale("KEPT", 1.0)])
    stored("price_paid_lines", [("a", 1, line("LANDED", 2), day(2)), ("b", 1, line("LANDED", 3), day(2)), ("c", 9, line("LANDED", 4), day(1)),
                                ("a", 2, line("CHANGED", 5), day(9)), ("a", 3, line("BAD", "abc"), day(2)), ("a", 4, line("", 6), day(2)), ("a", 5, " ", day(2))], LINES_SCHEMA)
    folder = stored("price_paid_updates", [
        (*sale("CHANGED", 7.0, record_status="C"), day(3)), (*sale("CHANGED", 8.0, record_status="x"), day(4)), (*sale("GONE", record_status="C"), day(1)),
        (*sale("GONE", record_status="D"), day(2)), (*sale("NEW", 9.0), day(1))], UPDATES_SCHEMA)
    got = update_jobs.refresh_register(spark, folder, quarantine_path=f"{scratch}/left-out").collect()
    assert sorted((r["transaction_id"], r["price"], r["source"]) for r in got) == [
        ("CHANGED", 7.0, "update"), ("KEPT", 1.0, "register"), ("LANDED", 3.0, "extract"), ("NEW", 9.0, "update")]
    left_out = spark.read.parquet(f"{scratch}/left-out").collect()
    assert sorted((r["line_no"], r["reason"]) for r in left_out) == [(3, "price"), (4, "transaction_id")]


@pytest.fixture()
def two_kinds(stored):
    """Houses at about 900 and flats at about 100, each price differing a little; one district is rare."""
    return stored("price_paid", [sale(f"{t}{i}", p + i % 7, property_type=t, district="" if i == 3 else "D") for t, p in (("D", 900.0), ("F", 100.0)) for i in range(60)])


def test_estimates_follow_the_kind_of_home(spark, two_kinds):
    rows = model_jobs.estimate_sale_prices(spark, two_kinds).collect()
    assert len(rows) > 5 and all(r["estimated_price"] == pytest.approx(r["price"], rel=0.1) for r in rows)


def test_only_the_price_tells_houses_from_flats(spark, scratch):
    spark.createDataFrame([sale(f"{t}{i}", p + i % 7, property_type=t) for t, p in (("D", 900.0), ("F", 100.0)) for i in range(60)], SALES_SCHEMA).write.parquet(f"{scratch}/price_paid.parquet")
    rows = {r["feature"]: r for r in model_jobs.classifier_feature_importance(spark, scratch).collect()}
    assert set(rows) == {"price", "new_property", "duration", "district", "county"}
    assert all(r["accuracy"] == 1.0 for r in rows.values()) and rows["price"]["loss"] > 0.2
    assert all(r["loss"] == 0.0 for f, r in rows.items() if f != "price")
