"""Helpers that the corpus operators share."""

from pyspark.sql import functions as F

from ordersight.llm.tables import join_grouped


def test_rows_of_a_hot_key_are_joined_over_several_tasks(spark):
    hot = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    rows = spark.range(3_000_000).select(hot.alias("key"), F.col("id").alias("wrapped_key"))
    counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_grouped(rows, counts, "key").where("n > 1").groupBy("wrapped_key").agg(F.max("n").alias("n"))
        assert {tuple(r) for r in joined.collect()} == {(i, 1_000_000) for i in range(0, 3_000_000, 3)}
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_rows_without_a_partner_stay_in_a_left_join(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, name string")
    grouped = spark.createDataFrame([(1, 5)], "key long, n long")
    joined = join_grouped(rows, grouped, "key", "left")
    assert joined.columns == ["key", "name", "n"]
    assert {tuple(r) for r in joined.collect()} == {(1, "a", 5), (1, "b", 5), (2, "c", None), (None, "d", None)}
