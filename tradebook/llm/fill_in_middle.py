"""Rearrange texts so that a model learns to fill in the middle of a document.

A text is cut twice, at places drawn from a hash of its id, and its three parts
are written in another order behind markers. Hash, cuts and order are Spark
expressions; the characters are moved batch by batch with ``pyarrow.compute``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradebook.llm.texts import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER_PATTERN = "<[PSM]>"
PREFIX_PART, MIDDLE_PART, SUFFIX_PART = 0, 1, 2


def drawn_numbers(salt: int) -> list[Column]:
    """Four numbers below 2^32 from the SHA-256 of the salt and the document's id; a null id counts as ''."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def characters(texts: pa.StringArray) -> pa.ListArray:
    """The characters of each text. Every UTF-8 byte but a continuation byte starts one."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    single = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, np.int32(len(data)))),
                                         pa.py_buffer(data))
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets - offsets[0]).astype(np.int32), single)


def parts(texts: pa.StringArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after ``first`` and ``second`` characters."""
    units = characters(texts)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinals = pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets, parents))
    role = pc.add(pc.greater_equal(ordinals, pc.take(first, parents)).cast(pa.int8()),
                  pc.greater_equal(ordinals, pc.take(second, parents)).cast(pa.int8()))
    lengths = {PREFIX_PART: first, MIDDLE_PART: pc.subtract(second, first),
               SUFFIX_PART: pc.subtract(pc.list_value_length(units), second)}
    found = []
    for part, length in lengths.items():
        offsets = np.append(0, np.cumsum(length.to_numpy(zero_copy_only=False))).astype(np.int32)
        found.append(pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(pc.equal(role, part))), ""))
    return found


def rearranged(batch: pa.RecordBatch, text: str, first: str, second: str, form: str) -> pa.Array:
    """The output text of every row of ``batch``, by its form."""
    texts = batch.column(text)
    prefix, middle, suffix = parts(texts, batch.column(first), batch.column(second))
    forms = batch.column(form)
    return pc.case_when(
        pc.make_struct(pc.equal(forms, "psm"), pc.equal(forms, "spm")),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        texts)


def fill_in_middle(docs: DataFrame, salt: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``: the text as it was. Plain are ``plain_percent`` of the texts, empty
    ones, and those that hold a marker already; their part lengths are null. Of the
    others, ``suffix_first_percent`` are ``spm``. ``n`` counts the characters (code
    points) of the whole text. A null text counts as empty. Rows with equal ids are
    cut by the same hash and each returned; an empty table gives an empty result;
    other columns are ignored.
    """
    h1, h2, h3, h4 = drawn_numbers(salt)
    n = F.length("text").cast("long")
    drawn = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "text", n.alias("n"), h1.alias("h1"), h2.alias("h2"), h3.alias("h3"), h4.alias("h4")))
    places = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | (F.col("h3") % 100 >= 100 - plain_percent) | marked
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = drawn.select("doc_id", "text", "n", F.least(*places).alias("first"), F.greatest(*places).alias("second"),
                       form.alias("form"))
    schema = StructType([docs.schema["doc_id"], StructField("n", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                         StructField("output", StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                first, second = rows.column("first"), rows.column("second")
                moved = pc.not_equal(rows.column("form"), "plain")
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("n"), rows.column("form"),
                     pc.if_else(moved, first, None), pc.if_else(moved, pc.subtract(second, first), None),
                     rearranged(rows, "text", "first", "second", "form")], schema=arrow)

    return cut.mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which :func:`fill_in_middle` made ``output``. Its parts hold no marker, so the markers divide it."""
    part = F.split(F.col(output), MARKER_PATTERN, -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
