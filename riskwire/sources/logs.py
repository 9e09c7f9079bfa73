"""Append-only log tables (Parquet) and CSV files, and parameterised log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.functions.dates import iso_local_timestamp
from riskwire.session import shared_root

CSV_OPTIONS = {"header": True, "escape": '"', "quote": '"', "multiLine": True,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# On read, a quoted empty field ("") is empty text and an unquoted empty field is NULL:
# the NULL marker is set to a character that never occurs in the data.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet log table."""
    df.write.mode("append").parquet(path)


def append_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Append rows to a CSV folder with a header in every file, quoting text that
    holds commas, quotes or line breaks (quotes doubled).

    For a ``single_file`` the rows are first computed, and sorted, in many tasks and kept in
    the shared folder; one task then only copies them to the file, in their order.
    """
    if single_file:
        shared_root(df.sparkSession)
        df = df.checkpoint().coalesce(1)
    df.write.mode("append").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``append_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def log_query(spark: SparkSession, query: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL over log tables passed as ``{name}`` DataFrames, with named parameters.

    A text result column named ``timestamp`` is coerced from ISO text to a timestamp;
    text that does not parse becomes NULL.
    """
    df = spark.sql(query, args=args, **tables)
    if "timestamp" in df.columns and isinstance(df.schema["timestamp"].dataType, T.StringType):
        cols = [iso_local_timestamp("timestamp").alias("timestamp") if c == "timestamp" else F.col(c)
                for c in df.columns]
        df = df.select(*cols)
    return df
