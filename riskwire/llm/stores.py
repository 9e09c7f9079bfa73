"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskwire.session import new_work_dir, shared_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and read it back.

    Cuts the lineage: what follows survives lost executors without computing it again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder, for small tables of iterative jobs."""
    shared_root(df.sparkSession)
    return df.checkpoint()
