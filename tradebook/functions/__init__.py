"""Column expressions used by the operators: trimming, number and date parsing, report text."""

from tradebook.functions.dates import parse_date, parse_datetime, utc_date
from tradebook.functions.formatting import reconcile_message, reject_text, summary_line, thousands, valid_rate
from tradebook.functions.numbers import notional, parse_price, parse_quantity
from tradebook.functions.text import blank, not_blank, null_as_empty, strip

__all__ = [
    "blank",
    "not_blank",
    "notional",
    "null_as_empty",
    "parse_date",
    "parse_datetime",
    "parse_price",
    "parse_quantity",
    "reconcile_message",
    "reject_text",
    "strip",
    "summary_line",
    "thousands",
    "utc_date",
    "valid_rate",
]
