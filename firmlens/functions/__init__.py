"""Column functions: dates, keys, ratios and industry codes."""

from firmlens.functions.dates import (
    age_within_months,
    date_from_parts,
    date_literal,
    month_boundaries,
    month_end,
    month_index,
    month_start,
    period_end_from_parts,
    stat_day_number,
    within_calendar_months,
    year_of,
)
from firmlens.functions.industry import INDUSTRY12_RANGES, classify_ranges, in_ranges, industry12
from firmlens.functions.keys import digit_key, trim_key, zero_pad
from firmlens.functions.ratios import abs_error, fill_missing, safe_ratio, squared_error
from firmlens.functions.util import col_of, null_if_nan

__all__ = [
    "INDUSTRY12_RANGES",
    "abs_error",
    "age_within_months",
    "classify_ranges",
    "col_of",
    "date_from_parts",
    "date_literal",
    "digit_key",
    "fill_missing",
    "in_ranges",
    "industry12",
    "month_boundaries",
    "month_end",
    "month_index",
    "month_start",
    "null_if_nan",
    "period_end_from_parts",
    "safe_ratio",
    "squared_error",
    "stat_day_number",
    "trim_key",
    "within_calendar_months",
    "year_of",
    "zero_pad",
]
