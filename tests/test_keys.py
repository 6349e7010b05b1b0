"""Surrogate keys are dense, follow the global order and survive repeated rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_surrogate_keys
from tests.helpers import same_bag


def test_keys_equal_a_global_row_number(spark):
    rows = [(i % 7, f"n{i % 5}" if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "grp long, name string").repartition(5)
    keyed = assign_surrogate_keys(df, ["grp"], "key")
    got = keyed.df.collect()
    assert keyed.rows == 300
    assert sorted(r.key for r in got) == list(range(1, 301))
    order = Window.orderBy(F.col("grp").asc_nulls_first(), F.col("name").asc_nulls_first())
    want = df.withColumn("key", F.row_number().over(order).cast("bigint")).select("key", "grp", "name").collect()
    assert same_bag(got, want)


def test_large_groups_of_copies_are_numbered_in_chunks(spark):
    # One row repeated 2,500 times, expanded in chunks of 1,000 across tasks.
    df = spark.range(2500).select(F.lit("hot").alias("v")).unionByName(spark.createDataFrame([("a",), ("z",)], "v string"))
    keyed = assign_surrogate_keys(df, ["v"], "key", chunk=1000)
    got = keyed.df.collect()
    assert keyed.rows == 2502
    assert sorted(r.key for r in got) == list(range(1, 2503))
    by_value = {}
    for r in got:
        by_value.setdefault(r.v, []).append(r.key)
    assert by_value["a"] == [1] and by_value["z"] == [2502]
    assert sorted(by_value["hot"]) == list(range(2, 2502))


def test_keys_do_not_change_between_uses(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "a long, b long")
    keyed = assign_surrogate_keys(df, ["a"], "key").df
    first = sorted(tuple(r) for r in keyed.collect())
    joined = keyed.alias("l").join(keyed.alias("r"), "key").select("key", "l.b", "r.b").collect()
    assert all(r[1] == r[2] for r in joined)
    assert sorted(tuple(r) for r in keyed.collect()) == first


def test_empty_input_gives_no_keys(spark):
    keyed = assign_surrogate_keys(spark.createDataFrame([], "a long"), ["a"], "key")
    assert keyed.rows == 0 and keyed.df.count() == 0


def test_keys_do_not_depend_on_partition_counts(spark):
    rows = [(i % 13, f"v{i % 4}") for i in range(400)]
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            df = spark.createDataFrame(rows, "a long, b string").repartition(int(partitions))
            results.append(sorted(tuple(r) for r in assign_surrogate_keys(df, ["a"], "key").df.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
