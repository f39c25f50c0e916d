import datetime as dt
import math

from fixtures import CSV_LINES
from hearth.operators.cleaning import drop_incomplete, first_n_rows, number_rows


def test_first_n_rows_with_a_dominant_key(spark):
    import random
    rng = random.Random(3)
    # Made-up rows: a third share one date; ids are text, some repeated (copies).
    rows = [(f"{{ID{rng.randint(0, 10**9):010d}}}", 5 if i % 3 == 0 else rng.randint(0, 40)) for i in range(6000)]
    rows += rows[:50] + [(None, 3), ("{ZZ}", None)]
    df = spark.createDataFrame(rows, "k string, d int").repartition(6)
    brute = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0] is None, r[0] or ""))
    for n in (1, 10, 1999, 2500, 6051):
        got = first_n_rows(df, n, ["d", "k"], accuracy=50).orderBy("position").collect()
        assert [(r["k"], r["d"]) for r in got] == brute[:n]
        assert [r["position"] for r in got] == list(range(1, n + 1))


def test_numbering_in_parallel_matches_one_window(spark):
    import random
    rng = random.Random(5)
    # Made-up keys with repeats and nulls.
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None, "c"])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "d int, k string").repartition(4)
    brute = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    got = number_rows(df, ["d", "k"], rows_per_task=400).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 3001))
    assert [(r["d"], r["k"]) for r in got] == brute
    cut = first_n_rows(df, 1234, ["d", "k"], rows_per_task=300).orderBy("position").collect()
    assert [(r["d"], r["k"]) for r in cut] == brute[:1234]


def test_first_n_rows_compares_whole_texts(spark):
    # Made-up keys that differ only after 100 shared characters.
    keys = ["x" * 100 + f"{i:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(4)
    got = first_n_rows(df, 5, ["k"], rows_per_task=200).orderBy("position").collect()
    assert [r["k"] for r in got] == keys[:5]


def test_register_loads_from_headerless_files(spark, scratch):
    from hearth.plans.extract_jobs import load_register
    lines = [*CSV_LINES, CSV_LINES[0].replace(" 00:00", "")]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/register")
    got = load_register(spark, f"{scratch}/register", f"{scratch}/typed")
    assert sorted(r["transaction_id"] for r in got.collect()) == ["{A1}", "{A1}", "{A2}", "{A6}", "{A7}"]
    assert got.where("transaction_id = '{A1}'").select("date").distinct().count() == 1
