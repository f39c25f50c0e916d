from pyspark.ml.functions import vector_to_array

from hearth.operators import encoding


def test_levels_by_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    levels = encoding.learn_levels(df, ["v"])
    assert levels == {"v": ["c", "a", "b"]}
    long = {r["level"]: (r["level_index"], r["n_rows"]) for r in encoding.category_levels(df, ["v"]).collect()}
    assert long == {"c": (0, 2), "a": (1, 1), "b": (2, 1)}


def test_one_hot_drops_last_level(spark):
    df = spark.createDataFrame([("t1", "b"), ("t2", "a"), ("t3", "c"), ("t4", "c")], "k string, v string")
    levels, table = encoding.learn_levels(df, ["v"]), encoding.level_table(df, ["v"])
    rows = {r["k"]: (r["size"], r["active_index"]) for r in encoding.one_hot_long(df, table, ["v"], "k").collect()}
    assert rows == {"t1": (2, None), "t2": (2, 1), "t3": (2, 0), "t4": (2, 0)}
    vec = encoding.one_hot(encoding.index_categories(df, levels, ["v"]), ["v"])
    arrays = {r["k"]: r["a"] for r in vec.select("k", vector_to_array("v_encoded2").alias("a")).collect()}
    assert arrays == {"t1": [0.0, 0.0], "t2": [0.0, 1.0], "t3": [1.0, 0.0], "t4": [1.0, 0.0]}


def test_unseen_values_get_zero_block(spark):
    learn = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "c"), (4.0, "c")], "x double, v string")
    apply = spark.createDataFrame([(5.0, "z"), (6.0, "a")], "x double, v string")
    levels = encoding.learn_levels(learn, ["v"])
    out = encoding.assemble_features(apply, levels, ["x"], ["v"], unseen="keep")
    arrays = {r["x"]: r["a"] for r in out.select("x", vector_to_array("features").alias("a")).collect()}
    assert arrays == {5.0: [5.0, 0.0, 0.0, 0.0], 6.0: [6.0, 0.0, 1.0, 0.0]}
    report = encoding.unseen_level_report(learn, apply, ["v"]).collect()[0]
    assert (report["n_applied"], report["n_unseen"], report["block_size"]) == (2, 1, 3)


def test_design_matrix_and_slot_map(spark):
    df = spark.createDataFrame(
        [("t1", "D", 0.0, "N", "F"), ("t2", "S", 5.0, "Y", "L"), ("t3", "D", 7.0, "N", "F")],
        "k string, y string, price double, new string, dur string")
    levels = encoding.level_table(df, ["new", "dur", "y"])
    dm = encoding.design_matrix_long(df, levels, "k", "y", ["price"], ["new", "dur"])
    rows = sorted((r["k"], r["label_index"], r["width"], r["slot"], r["value"]) for r in dm.collect())
    assert rows == [("t1", 0, 3, 1, 1.0), ("t1", 0, 3, 2, 1.0), ("t2", 1, 3, 0, 5.0),
                    ("t3", 0, 3, 0, 7.0), ("t3", 0, 3, 1, 1.0), ("t3", 0, 3, 2, 1.0)]
    slots = [tuple(r) for r in encoding.slot_map(levels, ["price"], ["new", "dur"]).orderBy("slot").collect()]
    assert slots == [(0, "price", None), (1, "new", "N"), (2, "dur", "F")]


def test_type_codes_match_exactly(spark):
    from hearth.operators.cleaning import ordinal_code
    from hearth.sales import OTHER_PROPERTY_TYPE_CODE, PROPERTY_TYPE_CODES

    df = spark.createDataFrame([(v,) for v in ["D", "S", "T", "F", "O", "d", " S", "", "X"]], "t string")
    got = [r["c"] for r in ordinal_code(df, "t", "c", PROPERTY_TYPE_CODES, OTHER_PROPERTY_TYPE_CODE).collect()]
    assert got == [0, 1, 2, 3, 4, 5, 5, 5, 5]


def test_column_with_one_level_has_no_slots(spark):
    df = spark.createDataFrame([("t1", "F", "a", 1.0), ("t2", "F", "b", 2.0)], "k string, one string, two string, price double")
    levels = encoding.learn_levels(df, ["one", "two"])
    hot = encoding.one_hot(encoding.index_categories(df, levels, ["one", "two"]), ["one", "two"])
    assert [len(r["one_encoded2"]) for r in hot.collect()] == [0, 0]
    rows = encoding.assemble_features(df, levels, ["price"], ["one", "two"]).orderBy("k").collect()
    assert [list(r["features"].toArray()) for r in rows] == [[1.0, 1.0], [2.0, 0.0]]


def test_any_number_of_levels_and_copies_of_rows(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 10)
    rows = [(f"t{i}", "D", 1.0, f"v{i:03}") for i in range(50)]
    df = spark.createDataFrame([*rows, rows[0], ("t", "D", 0.0, None)], "k string, y string, price double, v string")
    levels = encoding.level_table(df, ["v", "y"])
    hot = sorted((r["k"], r["size"], r["active_index"]) for r in encoding.one_hot_long(df, levels, ["v"], "k").collect() if r["active_index"] is not None)
    assert hot == sorted([("t0", 49, 0), *((f"t{i}", 49, i) for i in range(49))])
    slots = encoding.design_matrix_long(df, levels, "k", "y", ["price"], ["v"])
    assert slots.where("slot = 0").count() == 51 and slots.where("slot > 0").count() == 50
