import numpy as np
import pytest

from fixtures import sale
from hearth.plans import market_jobs, model_jobs
from hearth.sales import SALES_SCHEMA


@pytest.fixture()
def stored(spark, scratch):
    def store(*rows):
        spark.createDataFrame(list(rows), SALES_SCHEMA).write.parquet(f"{scratch}/price_paid.parquet")
        return scratch
    return store


def test_resales_follow_date_then_id(spark, stored):
    folder = stored(
        sale("A", 100.0, "2001-01-01"), sale("A", 100.0, "2001-01-01"), sale("C", 0.0, "2003-01-01"), sale("B", 150.0, "2003-01-01"),
        sale("D", 90.0, "2004-01-01"), sale("F1", 70.0, SAON="FLAT 1"), sale("F2", 80.0, SAON="FLAT 2"),
        sale("N", float("nan"), "2002-01-01"), sale("P", 5.0, PAON=None), sale("Q", 6.0, PAON=None))
    got = {r["transaction_id"]: (r["previous_transaction_id"], r["growth"]) for r in market_jobs.resold_properties(spark, folder).collect()}
    assert got == {"B": ("A", 0.5), "C": ("B", -1.0), "D": ("C", None)}


def test_change_skips_years_without_a_year_before(spark, stored):
    folder = stored(sale("A", 100.0, "2001-05-01"), sale("B", 200.0, "2001-06-01"), sale("C", 300.0, "2002-01-01"),
                    sale("D", 50.0, "2004-01-01"))
    rows = market_jobs.annual_price_report(spark, folder).where("area_level = 'country'").collect()
    assert {r["year"]: (r["n_sales"], r["median_price"], r["change"]) for r in rows} == {
        2001: (2, 150.0, None), 2002: (1, 300.0, 1.0), 2004: (1, 50.0, None)}


def test_price_scale_does_not_change_what_is_unusual(spark, stored):
    folder = stored(*[sale(f"N{i}", 1000.0 + i) for i in range(20)], sale("LOW", 1.0), sale("HIGH", 1e8), sale("ALONE", 7.0, district="E"))
    assert {r["transaction_id"] for r in market_jobs.unusual_sale_prices(spark, folder).collect()} == {"LOW", "HIGH"}


def test_standard_places_are_stable(spark, stored):
    folder = stored(sale("A", town="YORK"), sale("B", town="YORK"), sale("C", town=" York\t"), sale("D", town="NEW  YORK"),
                    sale("E", town=None), sale("F", town="b"), sale("G", town="B"))
    sales = spark.read.parquet(f"{folder}/price_paid.parquet")
    mended = market_jobs.with_standard_places(sales, market_jobs.place_spellings(sales))
    assert {r["transaction_id"]: r["town"] for r in mended.collect()} == {
        "A": "YORK", "B": "YORK", "C": "YORK", "D": "NEW  YORK", "E": None, "F": "B", "G": "B"}
    assert mended.columns == sales.columns
    assert market_jobs.place_spellings(mended).where("spelling <> standard_name").count() == 0


def test_later_years_are_scored_with_what_training_years_knew(spark, stored):
    training = [sale(f"{t}{i}", p + i, "2018-01-01", property_type=t) for t, p in (("D", 900.0), ("F", 100.0)) for i in range(20)]
    folder = stored(*training, sale("M", 901.0, "2019-12-31", property_type="D"), sale("A", 905.0, "2020-01-01"),
                    sale("B", 105.0, "2020-05-01", property_type="F", district="NEW"), sale("C", 105.0, "2022-01-01", property_type="O"))
    rows = model_jobs.classifier_accuracy_by_year(spark, folder).collect()
    assert {r["year"]: (r["n_rows"], r["accuracy"], r["majority_accuracy"]) for r in rows} == {2020: (2, 1.0, 0.5), 2022: (1, 0.0, 0.0)}


def test_price_index_is_the_least_squares_fit(spark, stored):
    rng = np.random.default_rng(5)
    picks = [("property_type", "DSTF"), ("new_property", "YN"), ("duration", "FL"), ("district", "PQRSTU")]
    rows = [{c: str(rng.choice(list(v))) for c, v in picks} | {"year": int(rng.integers(2001, 2006)), "price": float(rng.integers(1, 10**6))}
            for _ in range(300)]
    # One sale that alone has its type and its district: their effects can't be told apart.
    rows.append(rows[0] | {"property_type": "x", "district": "lone"})
    levels = [(c, v) for c in ("year", "property_type", "new_property", "duration", "district") for v in sorted({r[c] for r in rows})]
    indicators = np.array([[1.0, *(float(r[c] == v) for c, v in levels)] for r in rows])
    fit = np.linalg.lstsq(indicators, np.log([r["price"] for r in rows]), rcond=None)[0]
    want = {v: 100 * np.exp(fit[1 + i] - fit[1]) for i, (c, v) in enumerate(levels) if c == "year"}

    sales = [sale(f"S{i}", r["price"], f"{r['year']}-12-31", **{c: r[c] for c, _ in picks}) for i, r in enumerate(rows)]
    folder = stored(*sales, *sales[:9], sale("FREE", 0.0), sale("NULL", None))
    got = market_jobs.hedonic_price_index(spark, folder).collect()
    assert {r["year"]: r["index"] for r in got} == pytest.approx(want, rel=1e-9)
    assert sum(r["n_sales"] for r in got) == len(rows)


def test_price_index_of_no_sales_is_empty(spark, stored):
    assert market_jobs.hedonic_price_index(spark, stored(sale("NULL", None))).count() == 0
