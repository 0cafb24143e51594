"""CSV records with line breaks in quoted cells, read from files that are split over many tasks."""

from __future__ import annotations

import os
import random

import pytest
from tradebook.sources.quoted_csv import ends_quoted, read_records

# Made-up cells as they stand in a file: line breaks, doubled quotes, quotes within plain cells, commas.
CELLS = ["", "a", 'pipe 5" wide', '"b, c"', '"two\nlines"', '"\r\n\r\nthree"', '""', '"he said ""no"""', '"""\n"",\n"""', "é"]


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.mark.parametrize("line, outside, inside", [
    ("a,b", False, True),
    ('"', True, False),
    ('a,"b', True, False),
    ('a,"b",c', False, False),
    ('x""y', False, True),
    ('",', True, False),
    ('","', False, True),
    ('a"b,"c""', True, True),
])
def test_where_a_line_ends(line, outside, inside):
    assert (ends_quoted(line, False), ends_quoted(line, True)) == (outside, inside)


def test_only_lines_of_longer_records_are_joined(spark, scratch_dir, small_splits):
    write(scratch_dir, "trades_1.csv", 'a,b\n1,"x\ny"\n\n2,z')
    records = read_records(spark, scratch_dir, "*.csv").orderBy("_line").collect()
    assert [(r["_line"], r["record"]) for r in records] == [(1, "a,b"), (2, '1,"x\ny"'), (3, "2,z")]


def test_a_quote_that_is_never_closed_takes_no_other_line(spark, scratch_dir, small_splits):
    rest = "".join(f'{n},""\n\n' for n in range(200))
    write(scratch_dir, "trades_1.csv", 'a,b\n1,"x\ny"\n2,"open\n' + rest)
    records = read_records(spark, scratch_dir, "*.csv").orderBy("_line").collect()
    assert [(r["_line"], r["record"]) for r in records] == list(enumerate(
        ["a,b", '1,"x\ny"', '2,"open', *rest.split()], start=1))
