"""Versioned Parquet tables on any file system, without a table format.

A table is a folder of immutable snapshots plus an append-only log of committed
versions. A job never overwrites what it reads: it writes a new snapshot folder
and then appends one log record, so a crash between the two leaves the previous
version current. Readers take the highest committed version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.session import new_work_dir

# What Spark says when nothing has been written to a path yet.
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if nothing has been written there; other errors are raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in _NOTHING_THERE:
            return None
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table under the shared folder and read back.

    For rows that a job reads several times: nothing stays in the executors' memory, and a
    lost executor doesn't make the job compute them again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])


class SnapshotTable:
    """A versioned table rooted at ``root`` with a declared schema."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_versions"

    def _log(self) -> DataFrame | None:
        return if_written(lambda: self.spark.read.schema(_LOG_SCHEMA).json(self._log_path))

    def current(self) -> tuple[int, str] | None:
        """(version, path) of the newest committed snapshot, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()
        if row is None or row.v is None:
            return None
        return row.v.version, row.v.path

    def read(self) -> DataFrame:
        """The current snapshot (an empty table before the first commit)."""
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(cur[1])

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back from storage."""
        cur = self.current()
        version = 0 if cur is None else cur[0] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(path)
        stamp = datetime.now(timezone.utc).isoformat()
        (self.spark.createDataFrame([(version, path, stamp)], _LOG_SCHEMA)
         .coalesce(1).write.mode("append").json(self._log_path))
        return self.spark.read.schema(self.schema).parquet(path)
