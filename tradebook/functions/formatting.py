"""Report text: reconciliation messages and tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.columns import REJECT_PREFIX

# Reconciliation message templates; the dash is U+2014.
PASS_TEMPLATE = "PASS — all %s bronze rows accounted for (%s valid / %s rejected, %s%% valid rate)."
FAIL_TEMPLATE = "FAIL — %s bronze rows but only %s silver rows (%s unaccounted)."


def thousands(c: Column) -> Column:
    """Whole number with comma thousands separators, e.g. 1,234,567."""
    return F.format_number(c, 0)


def valid_rate(bronze: Column, valid: Column) -> Column:
    """100 x valid / bronze as a double; 0.0 for an empty batch."""
    return F.when(bronze == 0, F.lit(0.0)).otherwise(valid.cast("double") * 100.0 / bronze.cast("double"))


def reconcile_message(bronze: Column, valid: Column, rejected: Column) -> Column:
    """Standard PASS/FAIL reconciliation text for three layer counts.

    The rate is written to one decimal, rounded half to even on the binary
    value (``format_number`` does this, ``format_string('%.1f')`` does not).
    """
    silver = valid + rejected
    unaccounted = bronze - silver
    return F.when(
        unaccounted == 0,
        F.format_string(
            PASS_TEMPLATE,
            thousands(bronze),
            thousands(valid),
            thousands(rejected),
            F.format_number(valid_rate(bronze, valid), 1),
        ),
    ).otherwise(F.format_string(FAIL_TEMPLATE, thousands(bronze), thousands(silver), thousands(unaccounted)))


def reject_text(tags: Column) -> Column:
    """A comma-joined tag list as reason text: each tag written ``|REJECT:<tag>``, concatenated."""
    return F.when(tags == "", F.lit("")).otherwise(
        F.concat(F.lit(REJECT_PREFIX), F.replace(tags, F.lit(","), F.lit(REJECT_PREFIX))))


def warning_text(tags: Column) -> Column:
    """A comma-joined warning list written with '|' between tags."""
    return F.replace(tags, F.lit(","), F.lit("|"))


def summary_line(tag: Column, n: Column) -> Column:
    """``<tag>: <n> row(s)`` as printed when a run is gated."""
    return F.format_string("%s: %d row(s)", tag, n)
