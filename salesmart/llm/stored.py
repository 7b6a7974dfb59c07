"""Intermediate results kept as Parquet tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.sources.tables import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table and read back, which cuts its lineage.

    Like a checkpoint it survives lost executors. Its columns are compressed,
    and later steps read only those that they use.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
