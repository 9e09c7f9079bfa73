"""Macro indicator files: a CSV with a header holding date, gdp, unemployment and cpi."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwire.functions.dates import strict_date
from riskwire.schemas import MACRO

COLUMNS = ("date", "gdp", "unemployment", "cpi")


def read_macro_csv(spark: SparkSession, path: str) -> DataFrame:
    """The four macro columns selected by name, the date parsed as yyyy-MM-dd and the
    indicators read leniently (bad text as NULL). A missing file, or one without the
    four columns, gives an empty table with the same schema."""
    empty = spark.createDataFrame([], MACRO)
    try:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    except Exception:
        return empty
    if not set(COLUMNS) <= set(raw.columns):
        return empty
    return raw.select(strict_date("date").alias("date"), *[F.col(c).try_cast("double").alias(c) for c in COLUMNS[1:]])
