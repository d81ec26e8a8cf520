"""Hot keys: a third of all rows on one key or on null keys still spreads over many tasks, results whole."""

from pyspark.sql import functions as F

from convene.operators.common import latest_per_key, left_join_unique, spread_rank


def _no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return before


def test_null_keys_spread_over_tasks(spark):
    before = _no_broadcast(spark)
    try:
        left = spark.range(30000).select(
            F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 500).cast("string")).alias("k")
        )
        copies = spark.range(5000).select(F.lit(-1).cast("long").alias("id"), F.lit(None).cast("string").alias("k"))
        right = spark.range(500).select(F.col("id").cast("string").alias("rk"), (F.col("id") * 10).alias("v"))
        out = left_join_unique(left.unionByName(copies), right, ["k"], ["rk"])
        assert out.count() == 35000
        assert out.where(F.col("k").isNotNull() & F.col("v").isNull()).count() == 0
        tasks = out.where(F.col("k").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks >= 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_group_rank_is_exact(spark):
    df = spark.range(20000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g")
    )
    ranked = spread_rank(df, ["g"], "id", seed=888)
    per_group = ranked.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("d"), F.max("group_size").alias("m"),
    )
    assert per_group.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")) | (F.col("m") != F.col("n"))).count() == 0
    again = spread_rank(df.repartition(11), ["g"], "id", seed=888)
    a = {(r.id, r.rank) for r in ranked.select("id", "rank").collect()}
    b = {(r.id, r.rank) for r in again.select("id", "rank").collect()}
    assert a == b


def test_hot_key_newest_row(spark):
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), F.col("id").alias("t")
    )
    latest = latest_per_key(df, ["k"], [F.col("t").desc()])
    assert latest.count() == 20001
    assert latest.where(F.col("k") == 0).first().t == 29997
