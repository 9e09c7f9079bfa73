"""Session-level helpers: shared work folders, input spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder (tests and
    laptops); on a cluster the setting is required, since a machine-local folder is
    not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="riskwire-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            # DataFrame.checkpoint() writes under the context's folder: the same one.
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique (not yet existing) path under the shared root for one run of
    one job; the writer that uses it creates it."""
    return f"{shared_root(spark)}/riskwire/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that landed in too few partitions over the cluster's cores.

    Large inputs already arrive in many splits and pass through untouched, so the
    round-robin shuffle only ever runs on small, under-split inputs.
    """
    spark = df.sparkSession
    try:
        want = min_partitions or spark.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        return df
    if have >= want:
        return df
    return df.repartition(want)


def ship_with_tasks() -> None:
    """Pickle this package's functions by value so that Python tasks (pandas UDFs,
    ``mapInPandas``, ``applyInPandas``) run on executors without it installed."""
    from pyspark import cloudpickle

    import riskwire
    cloudpickle.register_pickle_by_value(riskwire)
