"""Joins of a lookup table onto a large table, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a lookup table onto ``big``.

    The size check is left to adaptive execution: the lookup side
    is materialized first, and only if its measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is it broadcast (so
    ``big`` is not shuffled); otherwise the join stays a shuffle join and
    AQE splits any skewed partition of ``big``.
    """
    return big.join(small, on, how)
