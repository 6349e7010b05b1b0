"""Table-to-table cleansing operators, parameterised by column.

Each takes a DataFrame and returns a DataFrame; none collects data or runs a
job.  Row-wise operators compile to one projection.  ``keep_latest`` is an
aggregation, so it combines rows on the map side and no single key, however
hot, is ever gathered whole into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from starmart.functions.codes import COUNTRY, NOT_AVAILABLE
from starmart.functions.dialect import code, int_div, yyyymmdd_to_date


def _newest_first(c: Column, dtype) -> Column:
    """A value that sorts ascending in the order newest-first of ``c``."""
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, NumericType):
        return -c
    raise TypeError(f"keep_latest orders by dates or numbers, not {dtype.simpleString()}")


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Drop rows with a NULL key and keep, per key, the row with the latest ``order_by``.

    A NULL ``order_by`` counts as oldest.  Rows that tie are ordered by the
    remaining columns ascending (NULL first) and the first is kept whole, so
    the result is the same on every run.  Implemented as a grouped minimum over
    a packed row, which Spark pre-aggregates before the shuffle.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c != order_by]
    order_col = F.col(order_by)
    packed = F.struct(
        order_col.isNull().alias("_missing"),
        _newest_first(order_col, df.schema[order_by].dataType).alias("_rank"),
        *[F.col(c) for c in rest],
        order_col.alias(order_by),
    )
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    latest = df.filter(not_null).groupBy(*keys).agg(F.min(packed).alias("_row"))
    return latest.select([F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing U+0020 spaces (other whitespace stays)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decode(c: Column | str, mapping: Sequence[tuple[Sequence[str], str]], default: str = NOT_AVAILABLE) -> Column:
    """Label of a coded value; codes compare trimmed and upper-cased, others get ``default``."""
    normalized = code(c)
    expr = None
    for codes, label in mapping:
        cond = normalized.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_codes(
    df: DataFrame, col: str, mapping: Sequence[tuple[Sequence[str], str]], default: str = NOT_AVAILABLE
) -> DataFrame:
    """Replace coded column ``col`` by its label (see ``decode``)."""
    return df.withColumn(col, decode(col, mapping, default))


def normalized_country(c: Column | str, mapping=COUNTRY) -> Column:
    """Country codes to names; blank or NULL to ``n/a``; other values trimmed, case kept."""
    trimmed = F.trim(F.col(c) if isinstance(c, str) else c)
    expr = None
    for codes, label in mapping:
        cond = F.upper(trimmed).isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE)).otherwise(trimmed)


def normalize_country(df: DataFrame, col: str) -> DataFrame:
    """Replace column ``col`` by its normalised country (see ``normalized_country``)."""
    return df.withColumn(col, normalized_country(col))


def split_product_key(df: DataFrame, col: str = "prd_key", category_col: str = "cat_id") -> DataFrame:
    """Split a raw product key into a category id and the product number.

    Characters 1-5 with ``-`` turned into ``_`` are the category id; character 7
    onward is the product number.  Both are computed from the raw key.
    """
    raw = F.col(col)
    return df.withColumns(
        {category_col: F.translate(F.substring(raw, 1, 5), "-", "_"), col: F.substring(raw, 7, 1 << 30)}
    )


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by defaults (other values, negatives too, stay)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn yyyyMMdd integer columns into dates; invalid values become NULL."""
    return df.withColumns({c: yyyymmdd_to_date(c) for c in cols})


def repaired_sales_amount(sales: str, qty: str, price: str) -> Column:
    """Raw amount, or quantity times |price| when the amount is missing, not positive or wrong.

    A positive amount is kept when quantity or price is unknown.
    """
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repaired_unit_price(sales: str, qty: str, price: str) -> Column:
    """Raw price when positive; otherwise the raw amount divided by quantity, truncated.

    NULL when the quantity is 0 or a needed value is NULL.
    """
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q)).otherwise(p)


def repair_sales(df: DataFrame, sales: str = "sls_sales", qty: str = "sls_quantity", price: str = "sls_price") -> DataFrame:
    """Repair amount and price together; both rules read the raw values."""
    return df.withColumns(
        {sales: repaired_sales_amount(sales, qty, price), price: repaired_unit_price(sales, qty, price)}
    )


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (matched in any case); the rest keeps its case."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(F.upper(v).startswith(prefix.upper()), F.substring(v, len(prefix) + 1, 1 << 30)).otherwise(v)


def conform_keys(df: DataFrame, col: str, prefix: str | None = None, drop: str | None = None) -> DataFrame:
    """Align ERP ids with CRM keys: strip one leading ``prefix`` and/or remove every ``drop``."""
    value = F.col(col)
    if prefix:
        value = strip_prefix(value, prefix)
    if drop:
        value = F.replace(value, F.lit(drop), F.lit(""))
    return df.withColumn(col, value)


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Dates after ``as_of`` become NULL; old dates are kept."""
    return df.withColumn(col, F.when(F.col(col) <= F.lit(as_of), F.col(col)))


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the load time, the same value on every row, as a timestamp without zone."""
    text = loaded_at.replace(tzinfo=None).isoformat(sep=" ")
    return df.withColumn(col, F.lit(text).cast("timestamp_ntz"))
