"""Connected components of links between 64-bit ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.shared_storage import stored


def _stars(links: DataFrame, wanted: str) -> DataFrame:
    """Join the neighbours of each node to the smallest of them: the larger neighbours, or the smaller ones."""
    both = links if wanted == "smaller" else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Each row of `both` lists neighbour b of node a.
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if wanted == "larger":
        new = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return new.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every id that occurs in ``links(a, b)``; the component id is its smallest member.

    Each step keeps at most one link per node and neighbour, so a hub is summed
    up on the map side and nothing is gathered in one task. Links of an id with
    itself and repeated links do no harm; rows with a null id are left out.
    """
    ends = links.where("a is not null and b is not null")
    now = stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                 "links")
    before = None
    while True:
        # Stars are all that is left once no node has two smaller neighbours and no centre is below another.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = stored(_stars(_stars(now, "larger"), "smaller"), "links")
    members = now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.union(now.select("b", "b").distinct())
