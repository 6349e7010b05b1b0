"""Column expressions shared by the operators."""

from starmart.functions.dialect import (
    code,
    full_name,
    int_div,
    int_mean,
    match_key,
    months_between_boundaries,
    years_between_boundaries,
    yyyymmdd_to_date,
)

__all__ = [
    "code",
    "full_name",
    "int_div",
    "int_mean",
    "match_key",
    "months_between_boundaries",
    "years_between_boundaries",
    "yyyymmdd_to_date",
]
