"""Run a Python function over the whole texts of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Text bytes handled at once. A longer single text is handled alone and whole.
SLICE_BYTES = 1_000_000


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``limit`` bytes."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        size += len(value.as_buffer()) if value.is_valid else 0
        if size >= limit:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[str]], Sequence]], fields: list[StructField],
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, followed by columns computed from the whole texts.

    ``make()`` runs once per task and returns a function from a list of texts
    to one list or Arrow array per entry of ``fields``. A null text counts as
    empty. A kept column that has the name of a computed one is replaced by it.
    """
    new = {f.name for f in fields}
    kept = [name for name in keep if name not in new]
    schema = StructType([docs.schema[name] for name in kept] + fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                texts = [t or "" for t in part.column(text).to_pylist()]
                columns = [part.column(name) for name in kept] + list(compute(texts))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow, strict=True)], schema=arrow)
        # The worker lives on for other tasks, which may need the memory elsewhere.
        pa.default_memory_pool().release_unused()

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
