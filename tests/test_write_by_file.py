"""Tables kept by source file: replaced files, counts taken while writing, and how many jobs that takes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import bronze, row
from tradebook.plans.stages import RejectionGateError, RunLayout, silver_stage
from tradebook.sinks.files import read_by_file, write_by_file
from tradebook.sources.database import double_text


def jobs_of(spark, name: str, work) -> int:
    """How many Spark jobs ``work`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    work()
    found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    spark.sparkContext.setJobGroup("rest", "rest")
    return found


def test_replaced_files_without_rows_vanish_at_no_extra_cost(spark, scratch_dir):
    names = [f"trades_{i}.csv" for i in range(30)]
    rows = bronze(spark, [row(i, name) for i, name in enumerate(names)])
    first = rows.where(F.col("source_file") == names[0])

    def table(folder: str) -> set[str]:
        return {r.source_file for r in read_by_file(spark, f"{scratch_dir}/{folder}").collect()}

    for folder in ("few", "many"):
        write_by_file(rows, f"{scratch_dir}/{folder}", names)
    few = jobs_of(spark, "few", lambda: write_by_file(first, f"{scratch_dir}/few", names[:2]))
    many = jobs_of(spark, "many", lambda: write_by_file(first, f"{scratch_dir}/many", names))
    assert table("few") == {names[0], *names[2:]} and table("many") == {names[0]}
    assert few == many
    write_by_file(rows, f"{scratch_dir}/many", names[1:3])
    assert table("many") == set(names)  # rows of files that weren't listed are written all the same
    write_by_file(first, f"{scratch_dir}/many")
    assert table("many") == {names[0]}


def test_writing_lists_no_folders(spark, scratch_dir):
    def written(files: int) -> int:
        rows = bronze(spark, [row(i, f"trades_{i}.csv") for i in range(files)])
        return jobs_of(spark, f"write {files}", lambda: write_by_file(rows, f"{scratch_dir}/{files}"))

    # Spark lists more than 32 folders in a job of its own.
    assert written(2) == written(40)


def test_counts_of_no_rows(spark, scratch_dir):
    counted = {"rows": F.count(F.lit(1)), "least": F.min("row_no")}
    assert write_by_file(bronze(spark, [row(1)]).limit(0), f"{scratch_dir}/none", metrics=counted) == {"rows": 0, "least": 0}


def test_the_gate_validates_once(spark, scratch_dir):
    rows = bronze(spark, [row(i, trade_id=f"T{i}") for i in range(20)])

    def stage(folder: str, gate: bool):
        return lambda: silver_stage(spark, rows, RunLayout(f"{scratch_dir}/{folder}"), fail_on_validation_error=gate)

    # Adaptive execution may start a job more or less; validating again would take many more.
    assert abs(jobs_of(spark, "gate", stage("gated", True)) - jobs_of(spark, "open", stage("open", False))) <= 2
    with pytest.raises(RejectionGateError):
        silver_stage(spark, rows.withColumn("side", F.lit("Hold")), RunLayout(f"{scratch_dir}/gated"))
    assert read_by_file(spark, RunLayout(f"{scratch_dir}/gated").valid_trades).count() == 20


@pytest.mark.parametrize("value, text", [(1.2345678901234567e-4, "0.00012345678901234567"), (-1e-5, "-0.00001"), (310.0, "310.0"),
                                         (1.5e7, "15000000.0"), (-1.23456789e7, "-12345678.9"), (5e-324, None), (1e22, None)])
def test_doubles_read_back(spark, value, text):
    found = spark.createDataFrame([(value,)], "v double").select(double_text(F.col("v"))).first()[0]
    assert float(found) == value and "E" not in found and (text is None or found == text)
