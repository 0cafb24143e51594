"""Write intermediate tables where every machine of the cluster can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradebook.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the folder of ``spark.checkpoint.dir`` and read back, without its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
