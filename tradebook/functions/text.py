"""Text expressions: Unicode trimming and blank checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.isspace() accepts: the characters a trade
# field may be padded with (tabs, no-break spaces, ideographic space, ...).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Spark's plain ``trim`` only removes the ASCII space, so tabs and no-break
    spaces would survive it. Trimming compares both ends with every character of
    the list, so texts that begin and end with a visible ASCII character skip it.
    """
    text = _col(c)
    return F.when(text.rlike(PADDED_PATTERN), F.btrim(text, F.lit(UNICODE_WHITESPACE))).otherwise(text)


# A text that may begin or end with white space: something else than a visible ASCII character stands there.
PADDED_PATTERN = r"^[^!-~]|[^!-~]\z"

# A character that is not white space. Visible ASCII characters are tried first: Java tests the others one by one.
FILLED_PATTERN = "[!-~]|[^" + UNICODE_WHITESPACE + "]"


def strips_to(c: str | Column, texts: Iterable[str]) -> Column:
    """Whether the value is one of ``texts`` (letters, digits and spaces) but for white space around it; null for null."""
    padding = "[" + UNICODE_WHITESPACE + "]*"
    return _col(c).rlike(f"^{padding}(?:{'|'.join(texts)}){padding}\\z")


def filled(c: str | Column) -> Column:
    """True when the value holds more than white space; null for null, so for conditions that take null as false."""
    return _col(c).rlike(FILLED_PATTERN)


def blank(c: str | Column) -> Column:
    """True when the value is null, empty or only white space. Never null."""
    return ~F.coalesce(filled(c), F.lit(False))


def not_blank(c: str | Column) -> Column:
    return ~blank(c)


def null_as_empty(c: str | Column) -> Column:
    """Raw text with null read as the empty string, for exact comparisons."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def text_digest(columns: Iterable[str]) -> Column:
    """SHA-256 of the columns' texts (null read as ''), each preceded by its length so that none runs into the next.

    Rows with equal digests have equal texts, so a digest stands for wide rows in a shuffle.
    """
    texts = [null_as_empty(c) for c in columns]
    return F.sha2(F.concat(*[part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), t)]), 256)
