import datetime as dt
import math
import random

from pyspark.sql import functions as F

from hearth.sales import SALES_COLUMNS, SALES_SCHEMA
from hearth.sources import csv, records


def row(tid, price, when, paon, street):
    return (tid, price, when, "AA1 1AA", "D", "N", "F", paon, None, street, "L", "T", "D", "C", "A", "A")


def test_round_trip_keeps_values(spark, scratch):
    # Made-up records with awkward text: quotes, commas, padding, non-ASCII, empty text.
    rows = [
        row("{R1}", 100000.0, dt.datetime(2001, 2, 3, 4, 5, 6, 789012), 'THE "OLD" HOUSE, 2', "HIGH ST"),
        row("{R2}", float("nan"), dt.datetime(1995, 1, 1), " 7", "ÅLESUND ROAD "),
        row("{R3}", None, None, "", "x"),
        row("{R4}", 123456789.0, dt.datetime(1995, 1, 1), "TWO\nLINES", "y"),
    ]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    path = f"{scratch}/csv"
    csv.write_csv(df, path, header=True)
    back = csv.read_typed_csv(spark, path, SALES_SCHEMA, header=True)
    got = {r["transaction_id"]: r for r in back.withColumn("us", F.unix_micros("date")).collect()}
    want = {r["transaction_id"]: r for r in df.withColumn("us", F.unix_micros("date")).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for c in SALES_COLUMNS:
            if c == "date":
                assert g["us"] == w["us"]
            elif c == "price" and w[c] is not None and math.isnan(w[c]):
                assert math.isnan(g[c])
            elif w[c] == "":
                assert g[c] is None
            else:
                assert g[c] == w[c], (k, c)
    header = spark.read.text(path).filter(F.col("value").startswith('"transaction_id"')).count()
    assert header >= 1


def test_inferred_read_takes_header_names(spark, scratch):
    df = spark.createDataFrame([("a", 1.5), ("b", 2.0)], "name string, amount double")
    path = f"{scratch}/inferred"
    csv.write_csv(df, path, header=True)
    back = csv.read_inferred_csv(spark, path)
    assert dict(back.dtypes) == {"name": "string", "amount": "double"}


def test_header_csv_is_imported_by_its_values(spark, scratch):
    from hearth.plans.extract_jobs import import_header_csv
    # Made-up records: whole numbers, numbers with NaN, dates, a date that does not exist, no values at all.
    rows = [("1", "1.5", "2020-01-31", "2020-02-30", None), ("-2", "NaN", "2020-01-31 10:00:00", "2020-01-01", ""), (None, "3", None, " ", None)]
    csv.write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), f"{scratch}/own")
    got = import_header_csv(spark, f"{scratch}/own", f"{scratch}/typed").orderBy("position").collect()
    assert [(r["column_name"], r["data_type"], r["n_values"], r["n_missing"]) for r in got] == [
        ("a", "integer", 2, 1), ("b", "double", 3, 0), ("c", "timestamp", 2, 1), ("d", "string", 3, 0), ("e", "string", 0, 3)]
    assert dict(spark.read.parquet(f"{scratch}/typed").dtypes) == {"a": "bigint", "b": "double", "c": "timestamp", "d": "string", "e": "string"}


def test_wide_integers_are_kept(spark, scratch):
    from hearth.plans.extract_jobs import import_header_csv
    # Made-up ids of 20 and of 45 digits.
    rows = [("12345678901234567890", "1" * 45, "5"), ("-7", "3", None)]
    csv.write_csv(spark.createDataFrame(rows, "a string, b string, c string"), f"{scratch}/wide")
    import_header_csv(spark, f"{scratch}/wide", f"{scratch}/typed")
    got = spark.read.parquet(f"{scratch}/typed")
    assert dict(got.dtypes) == {"a": "decimal(38,0)", "b": "string", "c": "bigint"}
    assert {(str(r["a"]), r["b"], r["c"]) for r in got.collect()} == {(a, b, c and int(c)) for a, b, c in rows}


def one_file(scratch, name, text):
    path = f"{scratch}/{name}"
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return path


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, scratch):
    pick = random.Random(2)
    # Made-up fields with line breaks, doubled quotes, commas and blank lines; some unquoted ones hold a quote.
    field = lambda: "".join(pick.choice(["a", "\n", '"', ",", "\r\n", " ", "é", "\n\n", '",']) for _ in range(pick.choice((0, 1, 3, 9, 200))))
    rows = [(str(i), field(), pick.choice(('5" pipe', "x", "")), field()) for i in range(400)]
    quoted = lambda v: '"' + v.replace('"', '""') + '"'
    lines = [f"{i},{quoted(b)},{c},{quoted(d)}" for i, b, c, d in rows]
    path = one_file(scratch, "own.csv", pick.choice(("\n", "\r\n")).join(["id,b,c,d", *lines, "", ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        assert records.text_lines(spark, path).rdd.getNumPartitions() > 20
        got = csv.read_text_csv(spark, path).collect()
        inferred = csv.read_inferred_csv(spark, path)
        kinds, count = dict(inferred.dtypes), inferred.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["id"], r["b"] or "", r["c"] or "", r["d"] or "") for r in got) == sorted(rows)
    assert kinds == {"id": "int", "b": "string", "c": "string", "d": "string"} and count == len(rows)


def test_plain_files_are_split(spark, scratch):
    path = one_file(scratch, "plain.csv", "id,size\n" + "".join(f'{i},"5"" wide, {i}"\n' for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000b")
    try:
        rows = csv.read_text_csv(spark, path)
        assert rows.rdd.getNumPartitions() > 10
        assert {(r["id"], r["size"]) for r in rows.collect()} == {(str(i), f'5" wide, {i}') for i in range(3000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
