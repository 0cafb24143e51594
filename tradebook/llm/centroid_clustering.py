"""Cluster vectors around centroids, in whole numbers and with Spark expressions alone.

Components become integers, so that distances and centroids are exact and don't
depend on the order in which rows are added up. Every row is compared with a
constant array of centroids; only one row of sums per cluster comes back each round.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradebook.llm.shared_storage import stored


def whole_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the vector times ``scale`` in whole numbers, of every vector that can be clustered."""
    # Squared distances of components up to this size fit 64 bits.
    largest = math.isqrt((2 ** 63 - 1) // dimensions) // 2
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float(largest), F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def starting_centroids(points: DataFrame, clusters: int, salt: int) -> list[list[int]]:
    """The points whose ids have the smallest SHA-256; equal ones are ordered by their components."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [r["point"] for r in points.orderBy(digest, "point").limit(clusters).select("point").collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid to ``point``; of equally near ones, the first."""
    constant = F.from_json(F.lit(json.dumps(centroids)), "array<array<bigint>>")

    def distance(centroid: Column) -> Column:
        squares = F.zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.transform(constant, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def moved(centroids: list[list[int]], sums: list[Row]) -> list[list[int]]:
    """Each centroid at the mean of its points, rounded down; those without points stay."""
    result = list(centroids)
    for cluster, count, *totals in sums:
        result[cluster] = [total // count for total in totals]
    return result


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    salt: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` of every vector that can be clustered.

    ``distance`` is the squared distance to the final ``centroid``, in units of
    1/``scale``; its sums over the cluster and over all vectors are the inertias.
    Left out are vectors of another length than ``dimensions``, those that are
    null or hold a null or non-finite component, and those with components so
    large (over a million at 64 dimensions and a scale of 256) that a squared distance
    wouldn't fit 64 bits. With fewer vectors than ``clusters``, each starts a cluster
    of its own. Repeated rows and null ids are each returned; an empty table
    gives an empty result; other columns are ignored.
    """
    points = stored(whole_points(vectors, dimensions, scale), "points")
    centroids = starting_centroids(points, clusters, salt)
    for _ in range(rounds if centroids else 0):
        found = points.select("point", nearest(centroids)["cluster"].alias("cluster"))
        totals = [F.sum(F.col("point")[i]) for i in range(dimensions)]
        centroids = moved(centroids, found.groupBy("cluster").agg(F.count(F.lit(1)), *totals).collect())
    assigned = stored(points.select("vec_id", nearest(centroids).alias("found")).select("vec_id", "found.*"), "clusters")
    spread = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    inertia = sum(total for _, total in spread)
    # One row per cluster, so a bounded table.
    report = vectors.sparkSession.createDataFrame(
        [(cluster, int(total), int(inertia), centroids[cluster]) for cluster, total in spread],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
