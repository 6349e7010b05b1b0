"""Next purchases, doubled customers, customer history and repurchase scores on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid

from pyspark.sql import functions as F

from starmart import session
from starmart.plans import baskets
from starmart.plans.baskets import next_purchases
from starmart.plans.history import CustomerHistory
from starmart.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS

D = dt.date


def _sold(order, product, customer, day):
    return (order, product, customer, day, None, None, 10, 2, 5)


def _customer(number, first="A", last="B", key=None, marital="S", gender="F", created=D(2020, 1, 1)):
    return (number, key or f"CU{number}", first, last, marital, gender, created)


def test_next_purchases_by_hand(spark):
    raw = [
        _sold("1", "a", 1, 20250101), _sold("1", "a ", 1, 20250101), _sold("1", "b", 1, 0), _sold("2", "b", 1, 20250110),
        _sold("3", "c", 1, 20250410), _sold("4", "d", 1, 20250710),  # 90 days after order 2, then 91 days
        _sold("0", "a", 2, 20250101), _sold("00", "b", 2, 20250101),  # one day: ordered by number
        _sold("5", "x", 1, 20250230), _sold("6", "a", 9, 20250101), _sold("7", "b", 9, 20250102), _sold("8", "a", None, 20250101),
        _sold("1", "c", 3, 20250301),  # the same number is another order for another customer
    ]
    customers = spark.createDataFrame([_customer(1), _customer(1), _customer(2), _customer(3), _customer(None)], CRM_CUST_INFO)
    for block in (512, 1):
        got = next_purchases(spark.createDataFrame(raw, CRM_SALES_DETAILS), customers, block=block).collect()
        assert sorted(map(tuple, got)) == [("A", 1, "B", 2, 2), ("B", 1, "B", 1, 2), ("B", 2, "C", 1, 2)]


def test_next_purchases_deal_rows_to_as_many_tasks_as_they_need(spark, monkeypatch):
    stored = []

    def materialize(df, purpose):
        stored.append(df.rdd.getNumPartitions())
        return session.materialize(df, purpose)

    monkeypatch.setattr(baskets, "materialize", materialize)
    raw = [_sold(str(n), "ab"[n % 2], n // 2, 20250101 + n % 2) for n in range(400)]
    customers = spark.createDataFrame([_customer(n) for n in range(200)], CRM_CUST_INFO)
    got = next_purchases(spark.createDataFrame(raw, CRM_SALES_DETAILS), customers, rows_per_task=10).collect()
    assert sorted(map(tuple, got)) == [("A", 1, "B", 200, 200)]
    assert min(stored) >= 40


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


RECORDS = [
    _customer(1, " Ann", "Lee", created=D(2020, 1, 1)), _customer(1, "Ann", "Lee", created=D(2021, 1, 1)),
    _customer(1, "Ann", "Lee", created=D(2023, 1, 1)), _customer(1, "Ann", "Park", created=D(2022, 1, 1)),
    _customer(2, None, "Kim", created=D(2020, 5, 5)), _customer(2, "Bo", "Kim", created=D(2020, 5, 5)),
    _customer(2, None, "Kim", created=D(2021, 5, 5)), _customer(2, None, "Kim", created=D(2022, 5, 5)),
    _customer(3, created=None), _customer(None),
]
PERIODS = [
    (1, D(2020, 1, 1), D(2021, 12, 31), "Ann", "Lee"), (1, D(2022, 1, 1), D(2022, 12, 31), "Ann", "Park"),
    (1, D(2023, 1, 1), None, "Ann", "Lee"),
    (2, D(2020, 5, 5), D(2021, 5, 4), "Bo", "Kim"), (2, D(2021, 5, 5), None, None, "Kim"),
]


def test_history_does_not_depend_on_the_order_of_batches(spark, scratch):
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        run = uuid.uuid4().hex[:8]
        history = CustomerHistory(spark, f"history_{run}", f"versions_{run}", f"{scratch}/{run}", buckets=3)
        for k in order:
            history.apply(spark.createDataFrame(RECORDS[k::3], CRM_CUST_INFO))
        history.apply(spark.createDataFrame([], CRM_CUST_INFO))
        rows = history.read().orderBy("cst_id", "valid_from").collect()
        assert [(r.cst_id, r.valid_from, r.valid_to, r.cst_firstname, r.cst_lastname) for r in rows] == PERIODS


def _habitual(spark):
    """Made-up customers of two kinds: those who order every few weeks and those who order once a year or less."""
    dice = random.Random(3)
    lines = []
    for customer in range(1200):
        every = dice.choice([40, 60, 500, 900])
        day = D(2023, 1, 1) + dt.timedelta(days=dice.randint(0, 500))
        while day < D(2025, 12, 31):
            lines.append((customer, f"{customer}-{day}", day))
            day += dt.timedelta(days=max(1, int(dice.expovariate(1 / every))))
    return spark.createDataFrame(lines, "customer_id long, order_number string, order_date date")
