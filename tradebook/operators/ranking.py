"""Ordering, ranking and top-k without pulling a table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; plans as a per-task top-k merged once."""
    return df.orderBy(*order).limit(k)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total ``order`` (ties must already be broken).

    A window with no partition would move every row into one task. Instead the
    rows are range-partitioned by the sort, each row gets its place inside its
    partition, and a table of partition sizes (one row per partition, so it is
    bounded by the partition count and safe to broadcast) turns that into a
    global position. The sorted rows are checkpointed to the shared
    checkpoint folder first: both the sizes and the rows must come from the
    same range partitioning, which two separately sampled sorts would not
    guarantee.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumns({
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    offsets = sizes.select(
        "_part", "_first_id",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_id") - F.col("_first_id")) + 1
    return ranked.withColumn(name, position.cast("bigint")).drop("_part", "_id", "_first_id", "_before")
