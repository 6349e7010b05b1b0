"""Column expressions for the business arithmetic the warehouse rules rely on.

The rules were written for a database where integer division truncates,
averages of integers are integers, date differences count calendar
boundaries and concatenation treats NULL as empty.  Spark's defaults differ,
so each rule gets one small, tested expression here.  All are built-in
Catalyst expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero; NULL (not an error) for a zero divisor."""
    n, d = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    # ``div`` truncates toward zero; the CASE keeps a zero divisor from raising.
    return F.when(d != 0, F.call_function("div", n, d))


def int_mean(values: Column | str) -> Column:
    """Mean of integers truncated toward zero (an aggregate); NULL when no value is known."""
    v = _col(values)
    return int_div(F.sum(v), F.count(v))


def months_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("bigint")


def years_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("bigint")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space and last name, a NULL part counting as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def match_key(c: Column | str) -> Column:
    """Join form of a text key: case and trailing spaces are ignored."""
    return F.upper(F.rtrim(_col(c)))


def code(c: Column | str) -> Column:
    """Lookup form of a coded value: surrounding spaces and case are ignored."""
    return F.upper(F.trim(_col(c)))


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer written as yyyyMMdd as a date.

    NULL when the value is NULL, not positive, not exactly eight digits or not
    a real calendar day (such as the 31st of February).  Built from integer
    arithmetic so that no parser setting can change the answer: the first of
    the month plus the day offset must stay in the same month.
    """
    v = _col(c).cast("bigint")
    month = F.call_function("div", v, F.lit(100)) % 100
    day = v % 100
    plausible = (v >= 10000000) & (v <= 99999999) & month.between(1, 12) & day.between(1, 31)
    # make_date only runs for a month in range (CASE evaluates lazily).
    first_of_month = F.make_date(F.call_function("div", v, F.lit(10000)).cast("int"), month.cast("int"), F.lit(1))
    candidate = F.date_add(first_of_month, (day - 1).cast("int"))
    return F.when(plausible, F.when(F.month(candidate) == month, candidate))
