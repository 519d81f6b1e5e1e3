"""Column expressions shared by the jobs: date parsing, number casts, text tests and rounding.

Every function takes and returns ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from eventlag.functions.dates import (
    compact_date_sql,
    days_between,
    epoch_day,
    month_start_date,
    parse_compact_date,
    utc_date,
)
from eventlag.functions.numbers import exact_median, rounded_ratio, whole_number
from eventlag.functions.text import (
    contains_ci,
    default_unknown,
    first_token,
    firm_key,
    missing_to_null,
    nulls_last_key,
    severity_flag,
    severity_sql,
)

__all__ = [
    "compact_date_sql",
    "contains_ci",
    "days_between",
    "default_unknown",
    "epoch_day",
    "exact_median",
    "firm_key",
    "first_token",
    "missing_to_null",
    "month_start_date",
    "nulls_last_key",
    "parse_compact_date",
    "rounded_ratio",
    "severity_flag",
    "severity_sql",
    "utc_date",
    "whole_number",
]
