"""Column expressions shared by the operators."""

from strata.functions.dates import (
    date_window,
    is_date_label,
    local_date,
    local_date_string,
    stamp_load,
    utc_date_string,
)

__all__ = [
    "date_window",
    "is_date_label",
    "local_date",
    "local_date_string",
    "stamp_load",
    "utc_date_string",
]
