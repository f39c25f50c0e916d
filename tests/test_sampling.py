from pyspark.sql import functions as F

from hearth.operators import sampling


def keys(spark, n=4000):
    # Made-up transaction ids, each repeated twice (copies of one record).
    rows = [(f"{{T{i:06d}}}",) for i in range(n)] * 2
    return spark.createDataFrame(rows, "transaction_id string")


def test_split_is_partition_independent_and_complete(spark):
    df = keys(spark)
    a = sampling.random_split(df.repartition(3), {"training": 0.8, "testing": 0.2}, "transaction_id", 2023)
    b = sampling.random_split(df.repartition(11), {"training": 0.8, "testing": 0.2}, "transaction_id", 2023)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    per_key = a.groupBy("transaction_id").agg(F.count_distinct("split").alias("n")).filter("n > 1").count()
    assert per_key == 0
    share = a.filter(F.col("split") == "testing").count() / a.count()
    assert abs(share - 0.2) < 0.04


def test_folds_and_roles(spark):
    df = sampling.assign_folds(keys(spark), "transaction_id", 4, 2023)
    sizes = {r["fold"]: r["n_rows"] for r in sampling.group_sizes(df, "fold").collect()}
    assert set(sizes) == {0, 1, 2, 3} and sum(sizes.values()) == 8000
    roles = sampling.fold_roles(df, 4)
    assert roles.count() == 4 * 8000
    tests = roles.filter(F.col("role") == "test").groupBy("transaction_id").count()
    assert tests.filter("count <> 2").count() == 0
    train, test = sampling.fold_train_test(df, 1)
    assert train.count() + test.count() == 8000
    assert test.filter(F.col("fold") != 1).count() == 0


def test_three_way_split_shares(spark):
    df = sampling.random_split(keys(spark, 6000), {"a": 0.5, "b": 0.3, "c": 0.2}, "transaction_id", 7)
    sizes = {r["split"]: r["n_rows"] for r in sampling.group_sizes(df, "split").collect()}
    assert set(sizes) == {"a", "b", "c"} and sum(sizes.values()) == 12000
    assert abs(sizes["b"] / 12000 - 0.3) < 0.04
