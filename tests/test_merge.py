"""Customer upserts converge to a full load, whatever the batch order, and repeat safely."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from starmart.plans.silver import read_upserted_customers, silver_customers, upsert_customers
from starmart.schemas import CRM_CUST_INFO
from tests.helpers import bag_diff, same_bag

D = dt.date

# Made-up customer records: updates, an older record arriving late, a tie on
# the create date, a missing date and a record without an id.
BATCHES = [
    [(1, "CU1", " Ann ", "Lee", "S", "F", D(2020, 1, 1)), (2, "CU2", "Bo", "Kim", "M", "M", None)],
    [(1, "CU1", "Ann", "Lee-Park", "M", "F", D(2022, 1, 1)), (3, "CU3", "Cy", "Day", " s", "x", D(2021, 5, 5))],
    [(1, "CU1", "Ann", "Old", "S", "F", D(2019, 1, 1)), (3, "CU3", "Cy", "Day", "M", "M", D(2021, 5, 5)),
     (2, "CU2", "Bo", "Kim", "S", "M", D(2020, 2, 2)), (None, "CU9", "No", "Id", "S", "F", D(2023, 1, 1))],
]


def _table(spark, scratch, order):
    table = f"upsert_test_{uuid.uuid4().hex[:8]}"
    for i in order:
        upsert_customers(spark, table, f"{scratch}/customers", spark.createDataFrame(BATCHES[i], CRM_CUST_INFO))
    return read_upserted_customers(spark, table)


def _keyed(rows):
    return {r.cst_id: (r.cst_lastname, r.cst_create_date) for r in rows}


def test_upserts_equal_a_full_load(spark, scratch):
    got = _table(spark, scratch, [0, 1, 2]).drop("dwh_create_date").collect()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], CRM_CUST_INFO)
    want = silver_customers(everything).drop("dwh_create_date").collect()
    assert _keyed(got) == _keyed(want)
    assert {r.cst_id for r in got} == {1, 2, 3}
    assert _keyed(got)[1] == ("Lee-Park", D(2022, 1, 1))


def test_batch_order_and_repeats_do_not_matter(spark, scratch):
    forward = _keyed(_table(spark, scratch, [0, 1, 2]).collect())
    backward = _keyed(_table(spark, scratch, [2, 1, 0, 0, 2]).collect())
    assert forward == backward


def test_reapplying_a_batch_changes_nothing(spark, scratch):
    table = f"upsert_test_{uuid.uuid4().hex[:8]}"
    for i in (0, 1):
        upsert_customers(spark, table, f"{scratch}/c", spark.createDataFrame(BATCHES[i], CRM_CUST_INFO))
    before = read_upserted_customers(spark, table).collect()
    upsert_customers(spark, table, f"{scratch}/c", spark.createDataFrame(BATCHES[1], CRM_CUST_INFO))
    after = read_upserted_customers(spark, table).collect()
    assert same_bag(before, after), bag_diff(before, after)
