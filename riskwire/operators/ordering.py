"""Global row order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task. Here rows are
range-partitioned by the order column, numbered inside each partition, and offset
by the prefix sum of the partition sizes (a table with one row per partition), so
every step stays distributed. The numbered rows are checkpointed once so that the
partition sizes and the rows come from the same materialisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.session import shared_root, ship_with_tasks

ship_with_tasks()

_LOW_BITS = (1 << 33) - 1


def sorted_ranges(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """``df`` in partitions that are ranges of ``order_col`` and sorted by it, checkpointed,
    with the number of the partition (_p) and of the row within it (_local)."""
    shared_root(df.sparkSession)
    return (df.repartitionByRange(*([partitions] if partitions else []), order_col)
            .sortWithinPartitions(order_col)
            .withColumn("_m", F.monotonically_increasing_id())
            .withColumn("_p", F.shiftright("_m", 33))
            .withColumn("_local", F.col("_m").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("_m").checkpoint(eager=True))


def dense_row_numbers(df: DataFrame, order_col: str, out: str = "_rn",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 0-based position in ``order_col`` order (ties by arrival)."""
    ranged = sorted_ranges(df, order_col, partitions)
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_p")
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_p", "_local", "_off"))


def rolling_mean(df: DataFrame, order_col: str, value_col: str, frame: int = 20,
                 out: str = "rolling", partitions: int | None = None) -> DataFrame:
    """Mean of ``value_col`` over each row and the ``frame - 1`` rows before it in
    ``order_col`` order. NULLs take a slot but no share of the mean.

    The rows are shuffled once, into sorted ranges. Of each range only the last
    ``frame - 1`` values go to the ranges behind it, so what comes to the driver are as
    many numbers for each partition; the means are then taken within the ranges.
    """
    ranged = sorted_ranges(df.withColumn("_v", F.col(value_col).cast("double")), order_col, partitions)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows = [*rows, *batch.slice(max(0, len(batch) - frame + 1)).to_pylist()][1 - frame:]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    before, last = {}, []
    found = ranged.select("_p", "_local", "_v").mapInArrow(ends, "_p long, _local long, _v double").collect() if frame > 1 else []
    for p, own in groupby(sorted(found, key=lambda r: r[:2]), key=lambda r: r[0]):
        before[p] = last
        last = (last + [r[2] for r in own])[1 - frame:]
    columns = df.columns

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = known = None
        for batch in batches:
            if not len(batch):
                continue
            new, p = batch.column(len(columns)), batch.column(len(columns) + 1)[0].as_py()
            if values is None:  # the frame of a range's first row begins in the ranges before it
                start = [None] * (frame - 1) + before.get(p, [])
                start = start[len(start) - frame + 1:]
                values, known = np.array([v or 0.0 for v in start], dtype=np.float64), np.array([v is not None for v in start], dtype=bool)
            values = np.concatenate([values, new.fill_null(0.0).to_numpy(zero_copy_only=False)])
            known = np.concatenate([known, new.is_valid().to_numpy(zero_copy_only=False)])
            n, total = (np.lib.stride_tricks.sliding_window_view(x, frame).sum(1) for x in (known, values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], pa.array(total / np.maximum(n, 1), mask=n == 0)], [*columns, out])
            values, known = values[len(values) - frame + 1:], known[len(known) - frame + 1:]

    schema = T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())])
    return ranged.select(*columns, "_v", "_p").mapInArrow(roll, schema)


def ids_after(df: DataFrame, order_col: str, start_after: int, out: str = "id") -> DataFrame:
    """Distinct increasing ids greater than ``start_after``, following ``order_col``."""
    numbered = dense_row_numbers(df, order_col)
    return numbered.withColumn(out, F.lit(start_after) + 1 + F.col("_rn")).drop("_rn")
