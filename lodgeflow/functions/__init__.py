"""Column expressions shared by the operators. All are built-in Spark expressions (no UDFs)."""

from lodgeflow.functions.values import (
    annual_integer,
    full_mask,
    is_contiguous_mask,
    lenient_number,
    month_bit,
    period_date,
    season_of,
    valid_month,
    valid_year,
)

__all__ = [
    "annual_integer",
    "full_mask",
    "is_contiguous_mask",
    "lenient_number",
    "month_bit",
    "period_date",
    "season_of",
    "valid_month",
    "valid_year",
]
