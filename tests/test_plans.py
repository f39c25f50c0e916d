"""Plan shape: filters reach the scan, columns are pruned, no Python UDF runs."""

from hearth.plans import preparation, quantile_jobs


def plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_null_checks_are_pushed_to_the_scan(spark, data_root):
    text = plan(preparation.count_complete_sales(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(price)" in text
    read = text.split("ReadSchema: ")[-1].split("\n")[0]
    assert "PAON" not in read and "record_status" not in read


def test_cap_prunes_and_pushes(spark, data_root):
    text = plan(preparation.cap_price(spark, f"{data_root}/sf0.001"))
    assert "LessThanOrEqual(price,1000000.0)" in text
    read = text.split("ReadSchema: ")[-1].split("\n")[0]
    assert "SAON" not in read and "ppd" not in read


def test_no_python_udf_in_jobs(spark, data_root):
    for job in (preparation.label_distribution, preparation.missing_value_report, quantile_jobs.price_quartile_bands):
        text = plan(job(spark, f"{data_root}/sf0.001"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
