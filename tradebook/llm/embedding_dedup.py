"""Group embeddings that point almost the same way.

Vectors are scaled to length 1, rotated and cut into blocks of a few dimensions.
If two vectors are near, then in at least one block they are near within that
block's share of the squared distance. So a range join in every block finds all
pairs. Each candidate is then verified on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.components import components
from tradebook.llm.shared_storage import stored
from tradebook.llm.vectors import comparable, matrices, matrix

BLOCK_DIMENSIONS = 8
# Rotated components are rounded to whole multiples of 1 / GRID. Squared distances of them are exact in
# single precision, so every task finds the same blocks near.
GRID = 1024
# Small cells send each vector to many neighbours, large ones compare more pairs.
ROWS_PER_CELL = 16384
# Vectors from which the cells of the range join are laid out. They only balance the work.
LAYOUT_ROWS = 8192


@dataclass
class Cells:
    """Boxes that divide a block's space, found by halving the layout rows again and again."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def halved(cls, points: np.ndarray, depth: int) -> Cells:
        boxes = [(points, np.full(points.shape[1], -2.0 * GRID), np.full(points.shape[1], 2.0 * GRID))]
        for _ in range(depth):
            halves = []
            for own, low, high in boxes:
                axis = int(np.ptp(own, 0).argmax()) if len(own) > 1 else 0
                cut = np.floor(np.median(own[:, axis])) if len(own) > 1 else low[axis]
                if not low[axis] < cut < high[axis]:
                    halves.append((own, low, high))
                    continue
                left_high, right_low = high.copy(), low.copy()
                left_high[axis] = right_low[axis] = cut
                halves += [(own[own[:, axis] < cut], low, left_high), (own[own[:, axis] >= cut], right_low, high)]
            boxes = halves
        return cls(np.array([b[1] for b in boxes]), np.array([b[2] for b in boxes]))

    def visits(self, points: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Point and cell for the cell of each point and the later ones within its budget, and whether it lies there.

        Of two near points in different cells, so only one visits the other.
        """
        gap = np.zeros((len(points), len(self.low)))
        for d in range(points.shape[1]):
            x = points[:, d, None]
            gap += np.maximum(np.maximum(self.low[:, d] - x, x - self.high[:, d] + 1), 0) ** 2
        own = (gap == 0).argmax(1)
        point, cell = np.nonzero((gap <= budget) & (np.arange(len(self.low)) >= own[:, None]))
        return point, cell, gap[point, cell] == 0


@dataclass
class RangeJoin:
    """The rotation, the blocks with their cells, and the squared distance that two linked vectors can have."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    cells: list[Cells]
    budgets: list[float]
    threshold: float

    @classmethod
    def laid_out(cls, sample: np.ndarray, rows: int, threshold: float, seed: int = 11) -> RangeJoin:
        size = sample.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        blocks = np.array_split(np.arange(size), max(1, size // BLOCK_DIMENSIONS))
        distance = 2 - 2 * threshold
        # Each block has its share of the distance by its dimensions; rounding moves a difference by 1 in each.
        budgets = [(GRID * np.sqrt(distance * len(b) / size) + np.sqrt(len(b))) ** 2 + 1 for b in blocks]
        join = cls(rotation, blocks, [], budgets, threshold)
        depth = int(np.ceil(np.log2(max(1, min(rows, LAYOUT_ROWS * ROWS_PER_CELL // 8) / ROWS_PER_CELL))))
        rotated = join.rotated(sample)
        join.cells = [Cells.halved(rotated[:, b], depth) for b in blocks]
        return join

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return np.rint(GRID * (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.rotation)

    def near(self, block: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which rows of ``a`` and ``b`` are within the budget of a block."""
        x, y = a[:, self.blocks[block]], b[:, self.blocks[block]]
        # One product gives the squared distances: the squares stand beside the components.
        left = np.column_stack([-2 * x, (x ** 2).sum(1), np.ones(len(x))]).astype(np.float32)
        right = np.column_stack([y, np.ones(len(y)), (y ** 2).sum(1)]).astype(np.float32)
        return left @ right.T <= np.float32(self.budgets[block])

    def linked(self, block: int, a: np.ndarray, b: np.ndarray, starts_with_a: bool = False) -> Iterator[
            tuple[np.ndarray, np.ndarray]]:
        """Positions of linked rows of ``a`` and ``b`` for which ``block`` is the first one near.

        If ``b`` starts with the rows of ``a``, pairs of those are given once.
        """
        turned_a, turned_b = self.rotated(a), self.rotated(b)
        unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
        for start in range(0, len(a), 512):
            skipped = start if starts_with_a else 0
            close = self.near(block, turned_a[start:start + 512], turned_b[skipped:])
            rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
            close = close[np.ix_(rows, columns)]
            rows, columns = rows + start, columns + skipped
            if starts_with_a:
                close &= rows[:, None] < columns
            for earlier in range(block):
                close &= ~self.near(earlier, turned_a[rows], turned_b[columns])
            close &= unit_a[rows] @ unit_b[columns].T >= self.threshold
            i, j = np.nonzero(close)
            yield rows[i], columns[j]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest known member) after joining the groups of ``a`` and ``b`` pairwise."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vectors(vec_id, embedding)``.

    Two rows are linked if their cosine is ``threshold`` or more. ``n_links``
    counts the other rows linked directly; ``component_id`` is the smallest
    ``vec_id`` that links reach, the row's own included. Equal vectors are compared
    once and counted in full. Vectors of different lengths have no cosine, so each
    is compared with those of its own length. Rows that cannot be compared (see
    :func:`~tradebook.llm.vectors.comparable`) link with nothing.
    """
    rows = vectors.select("vec_id", "embedding")
    distinct = stored(comparable(rows).groupBy("embedding").agg(F.min("vec_id").alias("first_id"),
                                                                F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("node")).limit(LAYOUT_ROWS).select("embedding").toArrow()["embedding"]
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not len(sample):
        return alone
    total = distinct.count()
    joins = {values.shape[1]: RangeJoin.laid_out(values, total * len(values) // len(sample), threshold)
             for _, values in matrices(sample)}

    def join_of(length: int) -> RangeJoin:
        """The range join for vectors of a length. One too rare for the layout rows has a single cell in each block."""
        if length not in joins:
            joins[length] = RangeJoin.laid_out(np.ones((1, length)), 1, threshold)
        return joins[length]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows_of_length, values in matrices(batch["embedding"]):
                length = values.shape[1]
                join = join_of(length)
                turned = join.rotated(values)
                for number, (block, cells) in enumerate(zip(join.blocks, join.cells, strict=True)):
                    point, cell, home = cells.visits(turned[:, block], join.budgets[number])
                    part = batch.take(pa.array(rows_of_length[point]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(point), length, np.int32)), pa.array(np.full(len(point), number, np.int32)),
                         pa.array(cell.astype(np.int32)), pa.array(home), part["node"], part["copies"], part["embedding"]],
                        ["length", "block", "cell", "home", "node", "copies", "embedding"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    dealt = distinct.select("node", "copies", "embedding").mapInArrow(
        visits, f"length int, block int, cell int, home boolean, node long, copies long, embedding {kind}")
    # A full cell is cut into parts. Every part of its own rows meets itself, the later ones and all visitors.
    place = ["length", "block", "cell"]
    seen = distinct.select("node", "copies", "embedding").mapInArrow(
        lambda batches: (b.select(place) for b in visits(batches)), "length int, block int, cell int")
    sizes = seen.groupBy(place).agg(F.ceil(F.count("*") / (2 * ROWS_PER_CELL)).cast("int").alias("parts"))
    # There are few full cells, whatever the number of vectors: the layout rows bound them.
    placed = dealt.join(F.broadcast(sizes.where("parts > 1")), place, "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    met = F.when(F.col("home"), F.sequence(F.lit(0), F.col("part"))).otherwise(others)
    as_visitor = F.transform(met, lambda i: F.struct(i.alias("a"), F.col("part").alias("b")))
    as_owner = F.when(F.col("home"), F.transform(others, lambda j: F.struct(F.col("part").alias("a"), j.alias("b"))))
    tiles = placed.withColumn("tile", F.explode(F.array_union(as_visitor, F.coalesce(as_owner, F.array().cast(
        "array<struct<a:int,b:int>>")))))

    def compare(tile: pa.Table) -> pa.Table:
        block, a, b = tile["block"][0].as_py(), tile["a"][0].as_py(), tile["b"][0].as_py()
        node, copies, part = (tile[c].to_numpy() for c in ("node", "copies", "part"))
        home = tile["home"].to_numpy()
        owners = np.flatnonzero(home & (part == a))
        visitors = np.concatenate([np.flatnonzero(home & (part == b)), np.flatnonzero(~home & (part == b))])
        values = matrix(tile["embedding"])
        join = join_of(values.shape[1])
        links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        for i, j in join.linked(block, values[owners], values[visitors], starts_with_a=a == b):
            i, j = owners[i], visitors[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            labels = merge_labels(labels, i, j)
        # One link to the group's first row for each member keeps the group together.
        told = np.flatnonzero((links > 0) | (labels != np.arange(len(node))))
        return pa.table({"a": node[told], "b": node[labels[told]], "n_links": links[told]})

    found = stored(tiles.select(*place, "tile.a", "tile.b", "home", "part", "node", "copies", "embedding")
                   .groupBy(*place, "a", "b").applyInArrow(compare, "a long, b long, n_links long"), "links")
    counted = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("near"))
    reached = components(found.where("a <> b")).withColumnsRenamed({"id": "node", "component_id": "root"})
    grouped = distinct.join(counted, "node", "left").join(reached, "node", "left").select(
        "embedding", "first_id", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = grouped.join(named, "root").select("embedding", "n_links", "component_id")
    return rows.join(result, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias(
            "component_id"))
