"""Joins that spread null and hot keys give the rows of plain joins."""

import pytest
from pyspark.sql import functions as F

from ticketscope.operators.joins import hot_keys, join_hot_spread, left_join_spread


def test_left_join_spread_equals_plain_left_join(spark):
    # most left keys are null, one key is hot, some keys have no partner row
    left = spark.range(3000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, F.lit("hot"))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"),
    )
    right = spark.createDataFrame([("hot", "H")] + [(str(i), f"v{i}") for i in range(0, 50, 2)], "rk string, v string")
    got = left_join_spread(left, right, "k", "rk", ["row_id"]).select("row_id", "k", "v")
    want = left.join(right, F.col("k") == F.col("rk"), "left").select("row_id", "k", "v")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_spread_over_tasks(spark, how):
    # a third of the rows share one key, and as many have none
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.col("id").cast("string"))
    left = spark.range(6000).select("id", key.alias("k"), F.when(F.col("id") % 2 == 0, F.lit("x")).alias("k2"))
    right = left.where("id < 500").select("k", "k2", F.lit("found").alias("v")).distinct()
    counted = left.groupBy("k", "k2").agg(F.count(F.lit(1)).alias("rows"))
    hot = hot_keys(counted, ["k", "k2"])
    assert {r.k for r in hot.collect()} == {"hot", None}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_hot_spread(left, right, ["k", "k2"], hot, "id", how)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r.task for r in rows if r.k == "hot"}) > 4
    r = right.select(F.col("k").alias("rk"), F.col("k2").alias("rk2"), "v")
    plain = left.join(r, (F.col("k") == F.col("rk")) & F.col("k2").eqNullSafe(F.col("rk2")), how).select("id", "v")
    assert sorted((r.id, r.v or "") for r in rows) == sorted((r.id, r.v or "") for r in plain.collect())
