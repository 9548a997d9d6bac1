"""Column expressions shared by the reports: exact percentages, text folding, postcodes, UTC parts."""

from salesdesk.functions.expressions import (
    POSTCODE,
    fold,
    percent,
    postcode_in,
    split_address_full,
    split_address_two_token,
    utc_date,
    utc_hour,
    utc_month,
    utc_weekday,
)

__all__ = [
    "POSTCODE",
    "fold",
    "percent",
    "postcode_in",
    "split_address_full",
    "split_address_two_token",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_weekday",
]
