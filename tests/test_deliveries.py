"""Late lines, reconciliation and shared baskets, with results derived by hand from made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

from starmart.plans.baskets import products_bought_together
from starmart.plans.deliveries import late_sales_lines, reconcile_sales
from starmart.schemas import CRM_SALES_DELIVERIES, CRM_SALES_DETAILS

D = dt.date


def _delivered(day, line, ordered):
    return (D(2025, 3, day), line, 1, False, "SO1", "P", 1, ordered, None, None, 1, 1, 1)


def test_lines_are_late_only_against_earlier_deliveries(spark):
    rows = [
        _delivered(1, 1, 20250110), _delivered(1, 2, 20250101),  # no line of one delivery is late for another
        _delivered(2, 3, 20250105), _delivered(2, 3, 20250108), _delivered(2, 3, 20250230), _delivered(2, 4, 0),
        _delivered(2, 5, 20250201), _delivered(2, 5, 20250201), _delivered(2, 1, 20240101),  # line 1 is known
        _delivered(3, 5, 20250201),
        _delivered(4, 6, 20250131), _delivered(4, 7, 20250201),
    ]
    got = late_sales_lines(spark.createDataFrame(rows, CRM_SALES_DELIVERIES)).collect()
    assert sorted(map(tuple, got)) == [
        (D(2025, 3, 1), 2, 0, None),
        (D(2025, 3, 2), 3, 1, 5),
        (D(2025, 3, 3), 0, 0, None),
        (D(2025, 3, 4), 2, 1, 1),
    ]


def _sold(order, product, sales=10, quantity=2, price=5):
    return (order, product, 1, None, None, None, sales, quantity, price)


def test_reconciliation_lists_repaired_and_multiplied_orders(spark):
    raw = [
        _sold("same", "a"), _sold("same", "a"), _sold("repaired", "a", sales=None), _sold("multiplied", "b"),
        _sold("unknown", "a", sales=None, price=None), _sold("hidden", "a", sales=9), _sold("hidden", "a", sales=11),
    ]
    facts = [("same", 10), ("same", 10), ("repaired", 10), ("multiplied", 10), ("multiplied", 10), ("unknown", None), ("hidden", 10), ("hidden", 10)]
    fact = spark.createDataFrame(facts, "order_number string, sales_amount bigint")
    got = reconcile_sales(spark.createDataFrame(raw, CRM_SALES_DETAILS), fact).collect()
    assert sorted(map(tuple, got)) == [("multiplied", 1, 2, 10, 10, 20), ("repaired", 1, 1, None, 10, 10)]


def test_products_bought_together_by_hand(spark):
    raw = [_sold("1", "a"), _sold("1", "B "), _sold("1", "A"), _sold("2", "a"), _sold("2", "b"), _sold("2", "c"), _sold("3", "a"), _sold("4", None), _sold("5", "d")]
    got = {tuple(r)[:5]: r["lift"] for r in products_bought_together(spark.createDataFrame(raw, CRM_SALES_DETAILS)).collect()}
    assert got == {
        ("A", 1, "B", 2, 3): 2 * 4 / 6,
        ("A", 2, "C", 1, 3): 1 * 4 / 3,
        ("B", 1, "A", 2, 2): 2 * 4 / 6,
        ("B", 2, "C", 1, 2): 1 * 4 / 2,
        ("C", 1, "A", 1, 1): 1 * 4 / 3,
        ("C", 2, "B", 1, 1): 1 * 4 / 2,
    }


def test_a_large_order_is_paired_in_blocks(spark):
    products = [f"P{k:02}" for k in range(40)]
    raw = spark.createDataFrame([_sold("big", p) for p in products] + [_sold("small", p) for p in products[:3]], CRM_SALES_DETAILS)
    got = products_bought_together(raw, partners=100, block=7)
    pairs = {(r["product_number"], r["partner_number"]): r["orders_together"] for r in got.collect()}
    small = set(itertools.permutations(products[:3], 2))
    assert pairs == {p: 2 if p in small else 1 for p in itertools.permutations(products, 2)}
