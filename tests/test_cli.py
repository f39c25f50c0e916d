import duckdb

from hearth.__main__ import main


def test_cli_writes_job_result(spark, data_root, scratch):
    out = f"{scratch}/labels"
    main(["plans.preparation.count_complete_sales", f"{data_root}/sf0.001", out])
    n = duckdb.sql(f"SELECT n_rows FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert n == spark.read.parquet(out).collect()[0]["n_rows"] and n > 0
