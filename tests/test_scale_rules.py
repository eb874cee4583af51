"""Row numbering, money totals and streams on inputs that span several partitions or files."""
from pyspark.sql import functions as F

from segmenta.functions.values import money_total
from segmenta.operators.indexing import with_dense_index
from segmenta.operators.ward import ward_tree
from segmenta.streaming import bronze_stream, silver_stream
from segmenta.operators.profile import label_encode
from segmenta.operators.rfm import attach_by_customer, rfm


def test_every_row_gets_its_own_number(spark):
    keys = spark.range(200_000).select(F.xxhash64("id").alias("key"))
    numbered = with_dense_index(keys, ["key"], "n", 4)
    low, high, kinds = numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert (low, high, kinds) == (0, 199_999, 200_000)
    assert numbered.selectExpr("corr(n, key)").first()[0] > 0.99


def test_ward_tree_has_every_node_once(spark):
    points = spark.range(1500).select(F.col("id").alias("key"), (F.xxhash64("id") / 1e18).alias("x"), F.sin("id").alias("y"))
    tree = ward_tree(points, "key", ["x", "y"])
    assert tree.agg(F.count("*"), F.countDistinct("node_id"), F.max("node_id")).first() == (2999, 2999, 2998)


def test_very_large_and_small_amounts_count(spark):
    rows = spark.createDataFrame([("a", 1e29), ("a", 5.0), ("b", 3e-11), ("b", None), ("c", None), ("d", 2e10), ("d", 0.1), ("d", 0.2)], "k string, v double")
    got = {r.k: r.v for r in rows.repartition(3).groupBy("k").agg(money_total("v").alias("v")).collect()}
    assert got == {"a": 1e29 + 5, "b": 3e-11, "c": 0.0, "d": 20000000000.3}


def test_streams_read_tables_of_several_files(spark, data_dir, scratch):
    sales = spark.read.parquet(f"{data_dir}/sf0.001/order_rows.parquet")
    sales.repartition(2).write.parquet(f"{scratch}/order_rows.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/landing_files.parquet").repartition(2).write.parquet(f"{scratch}/landing_files.parquet")
    assert sorted(silver_stream.stream_sales_to_silver(spark, scratch).collect()) == sorted(rfm(sales).collect())
    one = bronze_stream.stream_deliveries_to_bronze(spark, f"{data_dir}/sf0.001").count()
    assert bronze_stream.stream_deliveries_to_bronze(spark, scratch).count() == one > 0


def test_a_customer_with_many_rows_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        sales = spark.range(0, 200_000, 1, 8).selectExpr(
            "id", "IF(id % 3 > 0, 'hot', string(id % 1000)) AS customer_id", "sha2(string(id), 256) AS note")
        joined = attach_by_customer(sales, sales.groupBy("customer_id").agg(F.count("*").alias("n")))
        assert joined.where("customer_id = 'hot' AND n = 133333").count() == 133333
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_long_lists_of_labels_get_the_same_codes(spark):
    rows = spark.range(300).selectExpr("IF(id = 7, NULL, lpad(string(id), 3, '0')) AS long", "string(id % 3) AS short")
    for cols in (["short"], ["long", "short"]):
        got = label_encode(rows, cols).collect()
        assert len(got) == 300 and all(r.short_encoded == int(r.short) for r in got)
    assert sorted(r.long_encoded for r in got if r.long) == list(range(299))
    assert [r.long_encoded for r in got if r.long is None] == [None]
