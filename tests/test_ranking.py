from pyspark.sql import Window
from pyspark.sql import functions as F

from tickercast.operators.ranking import row_numbers


def test_row_numbers_equal_window_row_number_with_a_hot_group(spark):
    # Small test data would be coalesced into one partition; keep the range partitions apart so
    # the hot group really spans several of them.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        _check_hot_group(spark)
    finally:
        spark.conf.set(setting, before)


def _check_hot_group(spark):
    rows = [("hot", i % 97, f"u{i:05d}") for i in range(6000)]           # most rows in one group
    rows += [("cold", i % 3, f"c{i}") for i in range(7)]
    rows += [(None, 1, "n1"), (None, 1, "n0"), ("cold", 5, None)]       # a null group and a null url
    df = spark.createDataFrame(rows, "g string, hits int, url string")
    order = [F.col("hits").desc(), F.col("url").asc_nulls_last()]
    got = row_numbers(df, ["g"], order, "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
    spread = (df.repartitionByRange(F.col("g").asc_nulls_first(), *order)
              .where(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1


def test_row_numbers_several_group_columns(spark):
    df = spark.createDataFrame([("a", 1, 3.0), ("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 0.5)],
                               "k string, j int, v double")
    got = {(r["k"], r["j"], r["v"]): r["n"] for r in row_numbers(df, ["k", "j"], [F.col("v").asc()], "n").collect()}
    assert got == {("a", 1, 1.0): 1, ("a", 1, 3.0): 2, ("a", 2, 2.0): 1, ("b", 1, 0.5): 1}
