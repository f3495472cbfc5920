"""Writing intermediate and result tables to shared, durable storage.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir``. A written table cuts the lineage: a lost executor
re-reads files instead of recomputing every upstream stage.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfold.session import work_dir


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local master without one, a fresh local folder is set (tests and
    single-machine runs); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="footfold-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_table_path(spark: SparkSession, name: str) -> str:
    checkpoint_root(spark)
    return work_dir(spark, name)


def write_partitioned(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return the table read back."""
    target = path or new_table_path(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never executor-local)."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a written table that lasts as long as the block: its folder, new for this call, goes afterwards."""
    path = new_table_path(spark, name)
    try:
        yield write_partitioned(spark, df, name, path=path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
