"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math


def norm(value):
    """A comparable form of a cell: floats rounded, decimals as floats, NaN as None."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(values) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in values]


def same_bag(left, right) -> bool:
    """True when both row lists hold the same rows the same number of times."""
    return collections.Counter(rows(left)) == collections.Counter(rows(right))


def bag_diff(left, right, n: int = 3) -> str:
    a, b = collections.Counter(rows(left)), collections.Counter(rows(right))
    return f"only left: {list((a - b).items())[:n]}; only right: {list((b - a).items())[:n]}"
