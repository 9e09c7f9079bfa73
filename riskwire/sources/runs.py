"""Run log: one record per training run, appended; the newest run is read back."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.sources.tables import if_written

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("finished_at", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("artifacts", T.MapType(T.StringType(), T.StringType())),
])


def record_run(spark: SparkSession, log_path: str, model_path: str | None, metrics: dict,
               artifacts: dict, status: str = "ok", run_id: str | None = None) -> str:
    """Append one run record to the log at ``log_path``; returns its run id (a new one by default)."""
    run_id = run_id or uuid.uuid4().hex
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    row = (run_id, stamp, model_path, status, {k: float(v) for k, v in metrics.items() if v is not None},
           {k: str(v) for k, v in artifacts.items()})
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").json(log_path)
    return run_id


def read_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """All run records of the log."""
    return spark.read.schema(RUN_SCHEMA).json(log_path)


def find_run(spark: SparkSession, log_path: str, run_id: str) -> DataFrame | None:
    """The record of one run, or None if the log doesn't have it."""
    log = if_written(lambda: read_runs(spark, log_path))
    found = None if log is None else log.where(F.col("run_id") == run_id)
    return None if found is None or found.isEmpty() else found


def latest_run(spark: SparkSession, log_path: str, with_artifact: str | None = None, job: str | None = None) -> DataFrame:
    """The newest run record (by finish time, then id) as a one-row table; on request
    the newest that has a certain artifact, or whose id begins with the name of a job."""
    found = read_runs(spark, log_path)
    if job:
        found = found.where(F.col("run_id").startswith(f"{job}-"))
    if with_artifact:
        found = found.where(F.col("artifacts")[with_artifact].isNotNull())
    return found.agg(F.max_by(F.struct(*RUN_SCHEMA.fieldNames()),
                              F.struct("finished_at", "run_id")).alias("r")).select("r.*")
