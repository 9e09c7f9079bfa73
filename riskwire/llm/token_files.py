"""Token counts of documents in flat token files, which hold nothing but identifiers.

Documents end with a separator identifier. The files are read in blocks by many tasks,
which look for the separator in a whole block at once. Where a document began in an
earlier block is filled in afterwards, by a scan over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwire.llm.stores import written

BLOCK_BYTES = 8 << 20


def _open(uri: str):
    """A file of any store that pyarrow knows, by the URI that Spark gives it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + uri.removeprefix("file:").lstrip("/"))
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def separators(data: bytes, separator: int, width: int) -> np.ndarray:
    """Positions of the separator among little-endian identifiers of ``width`` bytes."""
    return np.flatnonzero(np.frombuffer(data, dtype=f"<u{width}") == separator)


def document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document of the token files in ``folder``.

    Returns file, document (its number in the file, from 0), start (its first identifier in
    the file), n_tokens (without the separator) and ended (false for identifiers behind a
    file's last separator, which make a last document). Empty files have no documents; a
    file whose size is no multiple of ``width`` is an error.
    """
    if block_bytes % width:
        raise ValueError("blocks must hold whole identifiers")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.expr(f"(length - 1) div {block_bytes}"))).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if length % width:
                    raise ValueError(f"{path} has {length} bytes, no multiple of {width}")
                with _open(path) as file:
                    file.seek(block * block_bytes)
                    data = file.read(min(block_bytes, length - block * block_bytes))
                ends = separators(data, separator, width) + block * block_bytes // width
                n = length // width
                ended = True
                if (block + 1) * block_bytes >= length and (not len(ends) or ends[-1] != n - 1):
                    ends, ended = np.append(ends, n), False
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ended]), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ended", "ends"])

    n = spark.sparkContext.defaultParallelism
    found = written(blocks.repartition(4 * n).mapInArrow(run, "path string, block long, ended boolean, ends array<long>"), "separators").where(F.size("ends") > 0)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.element_at("ends", -1).alias("last"), F.size("ends").alias("n")).select(
        F.col("path"), F.col("block"), (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("first"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    starts = F.concat(F.array("first"), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda x: x + 1))
    documents = found.join(carried, ["path", "block"]).select("path", "ended", "before", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("at", "span"))
    return documents.select(F.col("path").alias("file"), (F.col("before") + F.col("at")).alias("document"), F.col("span.start").alias("start"),
                            (F.col("span.end") - F.col("span.start")).alias("n_tokens"), (F.col("ended") | (F.col("at") < F.col("n") - 1)).alias("ended"))
