"""Session settings and materialisation helpers.

Runs re-use a few intermediate relations (the failures of all rules, a
de-duplicated source) across several actions.  They are materialised once as
Parquet tables in the cluster's shared checkpoint folder, so that a lost
executor costs a re-read of that folder rather than a re-run of every check.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a run relies on; callers that build their own session can apply
# them with ``tune``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split hot join keys (one account may hold a third of the rows).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is needed for run outputs")
    return f"{base.rstrip('/')}/dqsieve/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table in a fresh folder under the
    session's shared checkpoint folder (columnar and compressed, readable by
    every executor, so a lost executor costs a re-read, not a recomputation)
    and read back.  ``release`` removes such a folder when the caller is done.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    out._written_folder = path  # kept on the DataFrame, so no other one can free it
    return out


def materialized_path(df: DataFrame) -> str | None:
    """Folder written by ``materialize`` for ``df``, if it made one."""
    return vars(df).get("_written_folder")


def release(df: DataFrame) -> None:
    """Remove the folder ``materialize`` wrote for ``df`` in this run."""
    path = vars(df).pop("_written_folder", None)
    if path is None:
        return
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


@contextmanager
def sized_shuffles(df: DataFrame, target_bytes: int = 128 * 1024 * 1024):
    """Within the block, shuffles of ``df`` get partitions of about ``target_bytes``.

    Pass only the columns that are shuffled.  The size is Catalyst's estimate
    for the plan (file sizes for file sources; no job runs).  Adaptive execution
    coalesces partitions that turn out small, but cannot split all large ones, so
    ``spark.sql.shuffle.partitions`` is only raised; it is restored afterwards.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    # Sources that cannot tell their size report a huge one.
    wanted = -(-size // target_bytes) if size < 2 ** 62 else 0
    conf.set("spark.sql.shuffle.partitions", str(max(int(before), wanted)))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", before)
