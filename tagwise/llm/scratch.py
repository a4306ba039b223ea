"""Tables that an operator writes in the shared folder to cut lineage or to read twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagwise.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    The rows are computed once, survive the loss of executors, and later plans
    start from the files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
