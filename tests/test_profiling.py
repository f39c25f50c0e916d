import pytest

from hearth.operators import profiling


def frame(spark):
    # Made-up rows: a NaN and a null price, empty and padded text, a tie between S and T.
    rows = [("S", 1.0, "A"), ("T", float("nan"), "A"), ("S", None, " A"), ("T", 4.0, ""),
            (" S", 5.0, None), ("", 6.0, "B")]
    return spark.createDataFrame(rows, "label string, price double, town string")


def test_missing_value_report(spark):
    rows = {r["column_name"]: (r["n_missing"], r["required"])
            for r in profiling.missing_value_report(frame(spark), ["price"]).collect()}
    assert rows == {"label": (0, False), "price": (2, True), "town": (1, False)}


def test_level_counts_compare_text_exactly(spark):
    got = {r["column_name"]: (r["n_levels"], r["one_hot_slots"])
           for r in profiling.distinct_level_counts(frame(spark), ["label", "town"]).collect()}
    assert got == {"label": (4, 3), "town": (4, 3)}


def test_label_shares_and_majority_tie(spark):
    shares = {r["label"]: (r["n_rows"], r["share"]) for r in profiling.label_distribution(frame(spark), "label").collect()}
    assert shares["S"] == (2, pytest.approx(2 / 6)) and sum(s for _, s in shares.values()) == pytest.approx(1.0)
    top = profiling.majority_class(frame(spark), "label").collect()[0]
    assert top["majority_label"] == "S" and top["accuracy"] == pytest.approx(2 / 6)


def test_approx_distinct_small_counts_are_exact(spark):
    got = {r["column_name"]: r["approx_distinct"]
           for r in profiling.approx_distinct_levels(frame(spark), ["label", "town"]).collect()}
    assert got == {"label": 4, "town": 4}
