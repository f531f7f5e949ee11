from pyspark.sql import functions as F

from quarry.operators import count_top, lookup_join, spread, take_ordered, top_k_per_group


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_only_below_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), "id")
        small = spark.range(0, 10).select(F.col("id").alias("k2"), (F.col("id") * 2).alias("v"))
        broadcast = lookup_join(big, small, F.col("k") == F.col("k2"))
        assert "BroadcastHashJoin" in plan(broadcast)
        shuffled = lookup_join(big, small, F.col("k") == F.col("k2"), max_broadcast_rows=5)
        assert "BroadcastHashJoin" not in plan(shuffled)
        assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
        assert broadcast.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_repartitions_narrow_inputs(spark):
    one = spark.range(0, 100, numPartitions=1)
    assert spread(one, 6).rdd.getNumPartitions() == 6
    many = spark.range(0, 100, numPartitions=9)
    assert spread(many, 6) is many
    assert sorted(r.id for r in spread(one, 6).collect()) == list(range(100))


def test_count_top_breaks_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "k string")
    got = [(r.k, r["count"]) for r in count_top(df, ["k"], 3).collect()]
    assert got == [("c", 2), ("a", 1), ("b", 1)]
    assert "TakeOrderedAndProject" in plan(count_top(df, ["k"], 3))


def test_take_ordered_and_top_k_per_group(spark):
    df = spark.createDataFrame([("x", 3), ("x", 1), ("x", 2), ("y", 5), ("y", 5)], "g string, v int")
    assert [r.v for r in take_ordered(df, ["v"], 2).collect()] == [1, 2]
    got = sorted((r.g, r.rank, r.v) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("x", 1, 3), ("x", 2, 2), ("y", 1, 5), ("y", 2, 5)]


def test_checkpoints_follow_the_session_setting(spark):
    from quarry.session import checkpoint_dir, enable_checkpoints

    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured
    assert enable_checkpoints(spark) == configured
    assert configured.rstrip("/").split("/")[-1] in spark.sparkContext.getCheckpointDir()
