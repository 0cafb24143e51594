"""Date parsing for trade and settlement dates.

Accepted after trimming: ``yyyy-MM-dd`` optionally followed by ``T`` or a
space and ``HH:mm[:ss[.fraction]]``; ``yyyyMMdd``; ``MM/dd/yyyy``. The text
must name a real calendar day and time. The formats are fixed, so a value
parses the same way whatever other rows hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.functions.text import strip

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
COMPACT_PATTERN = r"^\d{8}$"
US_PATTERN = r"^\d{2}/\d{2}/\d{4}$"


def parse_datetime(c: str | Column) -> Column:
    """Text as a ``timestamp_ntz`` (a date alone is midnight), or null."""
    text = strip(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")))
    return timestamp_from_parts(text, date_format_code(text))


def date_format_code(text: Column) -> Column:
    """1 for ISO, 2 for ``yyyyMMdd``, 3 for ``MM/dd/yyyy``, null otherwise (``text`` already trimmed)."""
    return F.when(text.rlike(ISO_PATTERN), 1).when(text.rlike(COMPACT_PATTERN), 2).when(text.rlike(US_PATTERN), 3)


def timestamp_from_parts(text: Column, code: Column) -> Column:
    """The instant a trimmed date text of a known format names, or null when it is not a real one.

    Short forms are put in ISO order first. Fractions beyond microseconds are cut off. Second 60 is not a time of day.
    """
    def ordered(*fields: tuple[int, int]) -> Column:
        return F.concat_ws("-", *[F.substring(text, pos, length) for pos, length in fields])

    iso = F.when(code == 1, text).when(code == 2, ordered((1, 4), (5, 2), (7, 2))).when(code == 3, ordered((7, 4), (1, 2), (4, 2)))
    return iso.try_cast("timestamp_ntz")


def with_parsed_dates(df, columns: dict[str, str]):
    """Add parsed instants to ``df``: ``{output: source column}``.

    Done in three projections (trim, recognise the format, build the
    instant), so the trimmed text and the format test are computed once per
    value rather than once per field they feed.
    """
    texts = {f"_{out}_text": strip(F.coalesce(F.col(src), F.lit(""))) for out, src in columns.items()}
    df = df.withColumns(texts)
    df = df.withColumns({f"_{out}_fmt": date_format_code(F.col(f"_{out}_text")) for out in columns})
    df = df.withColumns({out: timestamp_from_parts(F.col(f"_{out}_text"), F.col(f"_{out}_fmt")) for out in columns})
    return df.drop(*texts, *[f"_{out}_fmt" for out in columns])


def parse_date(c: str | Column) -> Column:
    """The calendar day of :func:`parse_datetime`; a time part is dropped."""
    return parse_datetime(c).cast("date")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
