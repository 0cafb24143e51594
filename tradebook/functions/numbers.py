"""Number parsing for quantity and price text.

A number is an optional sign, digits with an optional fraction (or a fraction
alone) and an optional exponent. Thousands separators, currency signs, ``NaN``
and infinities are not numbers. Parsing goes to exact decimals so that whole
quantities, sums and notionals never pick up binary rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tradebook.functions.text import strip

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Prices keep 8 decimal places (rounded half up); magnitudes of 1e10 or more
# do not fit and so are not numbers.
PRICE_TYPE = DecimalType(18, 8)
# Quantities below 1e18 in magnitude, with room to see a fractional part.
QUANTITY_TYPE = DecimalType(37, 19)
# A whole quantity, as used in notional = quantity x price.
WHOLE_QUANTITY_TYPE = DecimalType(18, 0)
# Exact product of a whole quantity and a price.
NOTIONAL_TYPE = DecimalType(37, 8)


def number_from_text(text: Column, dtype: DecimalType) -> Column:
    """An already trimmed text as an exact decimal, or null when it is not a number or does not fit.

    Exponents of four digits and more count as 999, which is as much out of
    range; taken as written, one such cell would keep a task busy.
    """
    exponent = text.contains("e") | text.contains("E")
    usual = F.when(exponent & text.rlike(r"[eE][+-]?\d{4}"), F.regexp_replace(text, r"[eE]([+-]?)0*(\d{1,3})\d*$", "e$1$2")).otherwise(text)
    return F.when(text.rlike(NUMBER_PATTERN), usual.try_cast(dtype))


def quantity_from_text(text: Column) -> Column:
    """A trimmed text as a quantity. One too small for its decimal places is the smallest there is, not 0."""
    value = number_from_text(text, QUANTITY_TYPE)
    least = F.when(text.startswith("-"), F.lit("-1e-19")).otherwise(F.lit("1e-19")).cast(QUANTITY_TYPE)
    # Only long texts and exponents can name such a number. Others are not parsed twice.
    may_vanish = (F.length(text) > 19) | text.contains("e") | text.contains("E")
    return F.when(may_vanish & (value == 0) & text.rlike("^[^eE]*[1-9]"), least).otherwise(value)


def parse_quantity(c: str | Column) -> Column:
    return quantity_from_text(strip(c))


def parse_price(c: str | Column) -> Column:
    return number_from_text(strip(c), PRICE_TYPE)


def is_whole(c: Column) -> Column:
    return c == F.floor(c)


def notional(quantity: Column, price: Column) -> Column:
    """quantity x price, exact; null when either side is null."""
    return (quantity.cast(WHOLE_QUANTITY_TYPE) * price.cast(PRICE_TYPE)).cast(NOTIONAL_TYPE)
