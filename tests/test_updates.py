import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from hearth.operators import updates
from hearth.sales import SALES_COLUMNS, UPDATES_SCHEMA, SALES_SCHEMA


def rec(tid, price, status="A", month=None):
    row = [tid, float(price), dt.datetime(2000, 1, 1), "P", "D", "N", "F", None, None, "S", "L", "T", "D", "C", "A", status]
    return tuple(row) + ((dt.datetime(2001, month, 1),) if month else ())


def base(spark):
    # Made-up register: T1 twice (exact copies), T2, T3.
    return spark.createDataFrame([rec("T1", 100), rec("T1", 100), rec("T2", 200), rec("T3", 300)], SALES_SCHEMA)


def changes(spark):
    rows = [
        rec("T1", 110, "C", 1), rec("T1", 120, "C", 3), rec("T1", 120, "C", 3),  # latest C wins
        rec("T2", 0, "D", 2),                                                    # deleted
        rec("T3", 999, "X", 5), rec("T3", 999, None, 6), rec("T3", 999, "c", 7),  # invalid, ignored
        rec("T4", 400, "A", 2), rec("T4", 400, "D", 4), rec("T4", 450, "A", 6),  # re-added later
        rec("T5", 500, "C", 2),                                                  # change of an unknown sale
        rec("T6", 600, "A", 2), rec("T6", 600, "D", 3),                          # added then deleted
    ]
    return spark.createDataFrame(rows, UPDATES_SCHEMA)


EXPECTED = {"T1": 120.0, "T3": 300.0, "T4": 450.0, "T5": 500.0}


def as_map(df):
    return {r["transaction_id"]: r["price"] for r in df.collect()}


def test_latest_updates(spark):
    latest = {r["transaction_id"]: (r["record_status"], r["n_updates"]) for r in
              updates.latest_updates(changes(spark)).collect()}
    assert latest == {"T1": ("C", 2), "T2": ("D", 1), "T4": ("A", 3), "T5": ("C", 1), "T6": ("D", 2)}


def test_stopped_merge_leaves_the_table_and_can_be_replayed(spark, scratch, monkeypatch):
    path = f"{scratch}/sales"
    updates.create_table(base(spark), path, n_buckets=4)

    def stop(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(updates, "_publish", stop)
        updates.merge_into_table(spark, path, changes(spark))
    assert as_map(updates.read_table(spark, path)) == {"T1": 100.0, "T2": 200.0, "T3": 300.0}
    updates.merge_into_table(spark, path, changes(spark))
    merged = updates.read_table(spark, path)
    assert merged.count() == 4 and as_map(merged) == EXPECTED
    assert merged.columns == SALES_COLUMNS


def test_merge_into_an_empty_table(spark, scratch):
    path = f"{scratch}/sales"
    updates.create_table(base(spark).limit(0), path, n_buckets=4)
    assert updates.read_table(spark, path).count() == 0
    updates.merge_into_table(spark, path, changes(spark))
    assert as_map(updates.read_table(spark, path)) == {k: v for k, v in EXPECTED.items() if k != "T3"}


def test_merge_into_table_is_idempotent(spark, scratch):
    path = f"{scratch}/sales"
    updates.create_table(base(spark), path, n_buckets=4)
    updates.merge_into_table(spark, path, changes(spark))
    assert as_map(updates.read_table(spark, path)) == EXPECTED
    updates.merge_into_table(spark, path, changes(spark))
    assert as_map(updates.read_table(spark, path)) == EXPECTED


def test_older_batch_never_overrides_newer(spark, scratch):
    path = f"{scratch}/sales"
    updates.create_table(base(spark), path, n_buckets=4)
    updates.merge_into_table(spark, path, spark.createDataFrame([rec("T2", 0, "D", 6)], UPDATES_SCHEMA))
    stale = spark.createDataFrame([rec("T2", 250, "C", 2), rec("T3", 310, "C", 2)], UPDATES_SCHEMA)
    updates.merge_into_table(spark, path, stale)
    assert as_map(updates.read_table(spark, path)) == {"T1": 100.0, "T3": 310.0}


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    path = f"{scratch}/sales"
    # Made-up register of 200 sales spread over 8 buckets.
    rows = [rec(f"K{i}", 1000 + i) for i in range(200)]
    updates.create_table(spark.createDataFrame(rows, SALES_SCHEMA), path, n_buckets=8)

    def listing():
        out = {}
        for f in updates.read_table(spark, path).inputFiles():
            out.setdefault(f.split("/")[-2], set()).add(f)
        return out

    before = listing()
    change = spark.createDataFrame([rec("K7", 5, "C", 3)], UPDATES_SCHEMA)
    touched = change.select(updates.bucket_of(F.col("transaction_id"), 8).alias("b")).collect()[0]["b"]
    assert updates.merge_into_table(spark, path, change) == 1
    after = listing()
    assert set(before) == set(after)
    for d in before:
        if d == f"bucket={touched}":
            assert after[d] != before[d]
        else:
            assert after[d] == before[d]
    assert as_map(updates.read_table(spark, path))["K7"] == 5.0


def test_small_batch_leaves_the_stored_sales_in_place(spark, scratch):
    path = f"{scratch}/sales"
    # Made-up register of 400 sales in one bucket.
    updates.create_table(spark.createDataFrame([rec(f"K{i}", 1000 + i) for i in range(400)], SALES_SCHEMA), path, n_buckets=1)
    before = set(updates.read_table(spark, path).inputFiles())
    for month, price in ((3, 5), (3, 6), (2, 7)):
        updates.merge_into_table(spark, path, spark.createDataFrame([rec("K7", price, "C", month), rec("K8", 0, "D", month)], UPDATES_SCHEMA))
    table = updates.read_table(spark, path)
    assert before < set(table.inputFiles())
    assert as_map(table) == {f"K{i}": 1000.0 + i for i in range(400) if i != 8} | {"K7": 6.0}
    many = [rec(f"K{i}", 1, "C", 4) for i in range(200)]
    updates.merge_into_table(spark, path, spark.createDataFrame(many, UPDATES_SCHEMA))
    table = updates.read_table(spark, path)
    assert not before & set(table.inputFiles())
    assert as_map(table) == {f"K{i}": 1.0 if i < 200 else 1000.0 + i for i in range(400)}


def test_storing_a_table_leaves_no_shuffle_files(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffled()
    updates.create_table(base(spark), f"{scratch}/sales", n_buckets=4)
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
