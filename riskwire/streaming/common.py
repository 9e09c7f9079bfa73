"""Shared pieces of the streaming jobs: file sources and trigger options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file source over ``folder`` with a declared schema; ``pattern`` picks the
    files (for example one table's file among others)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One Parquet table of the input folder as a stream: a single file, or a folder in which files land."""
    # A pattern that fits this one path: a stream takes a single file only through a pattern.
    return file_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema)


def start(writer, trigger: dict | None):
    """Start a stream writer with ``trigger`` (default: drain what is there, then stop)."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()
