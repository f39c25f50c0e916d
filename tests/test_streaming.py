import os



from fixtures import CSV_LINES, lines_frame
from hearth.streaming import extracts as sx


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{name}")
    for f in os.listdir(f"{folder}/_{name}"):
        if f.endswith(".parquet"):
            os.replace(f"{folder}/_{name}/{f}", f"{folder}/{name}.parquet")


def test_running_complete_count(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/count", f"{scratch}/ck"
    os.makedirs(landing)
    land(lines_frame(spark, CSV_LINES, "f1.csv"), landing, "f1")
    sx.start_complete_count(spark, landing, out, ck).awaitTermination()
    assert spark.read.parquet(out).collect()[0]["n_rows"] == 4
    land(lines_frame(spark, CSV_LINES[:2], "f2.csv"), landing, "f2")
    sx.start_complete_count(spark, landing, out, ck).awaitTermination()
    assert spark.read.parquet(out).collect()[0]["n_rows"] == 6


def test_update_stream_applies_each_arrival_once(spark, scratch):
    from hearth.operators import updates
    from hearth.streaming import updates as su
    from test_updates import EXPECTED, as_map, base, changes

    landing, table, ck = f"{scratch}/landing", f"{scratch}/sales", f"{scratch}/ck"
    os.makedirs(landing)
    updates.create_table(base(spark), table, n_buckets=4)
    rows = changes(spark)
    land(rows.filter("batch_month < '2001-04-01'"), landing, "a1")
    su.start_apply_updates(spark, landing, table, ck).awaitTermination()
    land(rows.filter("batch_month >= '2001-04-01'"), landing, "a2")
    su.start_apply_updates(spark, landing, table, ck).awaitTermination()
    su.start_apply_updates(spark, landing, table, ck).awaitTermination()
    assert as_map(updates.read_table(spark, table)) == EXPECTED


def test_monthly_prices_count_lines_once_however_late(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/monthly", f"{scratch}/ck"
    os.makedirs(landing)
    late = CSV_LINES[0].replace("{A1}", "{Z1}").replace("100000", "300000")
    for name, lines in (("f1", CSV_LINES), ("f2", [*CSV_LINES[:2], late, late])):
        land(lines_frame(spark, lines, f"{name}.csv"), landing, name)
        sx.start_monthly_prices(spark, landing, out, ck).awaitTermination()
    got = {(r["county"], r["month"].isoformat()[:10]): (r["n_sales"], r["mean_price"]) for r in spark.read.parquet(out).collect()}
    assert got == {("SHIRE", "1995-03-01"): (2, 200000.0), ("SHIRE", "1995-04-01"): (1, 60000.0), ("VALE", "1995-05-01"): (2, 1000000.5)}


def test_small_files_are_taken_together(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/typed", f"{scratch}/ck"
    os.makedirs(landing)
    for name in ("f1", "f2", "f3"):
        land(lines_frame(spark, CSV_LINES, f"{name}.csv"), landing, name)
    batches = lambda folder: len([f for f in os.listdir(f"{folder}/commits") if f.isdigit()])
    sx.start_ingest(spark, landing, table, ck).awaitTermination()
    assert (batches(ck), spark.read.parquet(table).count()) == (1, 3 * len(CSV_LINES))
    sx.start_ingest(spark, landing, table + "2", ck + "2", files_per_trigger=1).awaitTermination()
    assert (batches(ck + "2"), spark.read.parquet(table + "2").count()) == (3, 3 * len(CSV_LINES))
