"""The hot-key join returns exactly the rows of a plain left join."""

from __future__ import annotations

from starmart.operators.joins import broadcast_if_small, hot_keys, left_join_split_hot, measured_bytes
from tests.helpers import bag_diff, same_bag


def test_hot_keys_on_either_side_keep_left_join_rows(spark):
    # Made-up keys: "a" is hot on the left, "b" hot on the right, "z" matches nothing.
    left = [("a", i) for i in range(400)] + [("b", i) for i in range(3)] + [(f"k{i}", i) for i in range(500)]
    left += [(None, 1), ("z", 2)]
    right = [("a", "x"), ("a", "y")] + [("b", f"r{i}") for i in range(300)] + [(f"k{i}", "v") for i in range(0, 500, 2)]
    right += [(None, "n")]
    lf = spark.createDataFrame(left, "k string, lv long").repartition(4)
    rf = spark.createDataFrame(right, "k string, rv string").repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = left_join_split_hot(lf, rf, "k", right_bytes=1 << 60, hot_share=0.05).select("k", "lv", "rv")
        text_rows = got.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = lf.join(rf, "k", "left").select("k", "lv", "rv").collect()
    assert len(text_rows) == 400 * 2 + 3 * 300 + 500 + 2
    assert same_bag(text_rows, want), bag_diff(text_rows, want)


def test_small_right_side_is_broadcast(spark):
    lf = spark.createDataFrame([("a", 1), ("b", 2)], "k string, lv long")
    rf = spark.createDataFrame([("a", "x")], "k string, rv string")
    joined = left_join_split_hot(lf, rf, "k")
    assert sorted((r.k, r.rv) for r in joined.collect()) == [("a", "x"), ("b", None)]


def test_measured_bytes_counts_text(spark):
    df = spark.createDataFrame([("ab", 1), ("é", 2), (None, 3)], "s string, n long")
    assert measured_bytes(df) == (2 + 8) + (2 + 8) + (0 + 8)
    assert measured_bytes(df.limit(0)) == 0


def test_hot_keys_hold_their_share_of_the_rows(spark):
    # Made-up keys: one value on 30% of rows, one exactly at the share, one just below it, many rare ones.
    values = ["hot"] * 3000 + ["edge"] * 200 + ["below"] * 199 + [f"r{i}" for i in range(6551)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    assert hot_keys(df, "v", 0.02) == {"hot", "edge"}
    assert hot_keys(df.limit(0), "v", 0.02) == set()


def test_hot_keys_counted_on_other_rows_keep_left_join_rows(spark):
    left = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 0), (None, 0), ("z", 0)], "k string, lv long")
    right = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, rv long")
    got = left_join_split_hot(left, right, "k", right_bytes=1 << 60, counted=left.filter("lv < 3")).select("k", "lv", "rv")
    assert same_bag(got.collect(), left.join(right, "k", "left").collect())


def test_only_tables_that_the_driver_can_hold_are_broadcast(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, lv long")
    right = spark.createDataFrame([("a", "x")], "k string, rv string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [
            left.join(broadcast_if_small(right, mebibytes << 20), "k")._jdf.queryExecution().executedPlan().toString()
            for mebibytes in (1, 140)
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
