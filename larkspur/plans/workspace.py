"""Checkpoints and scratch storage for intermediate results, in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from larkspur.session import configured

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="larkspur-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/larkspur/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    if rows not in _materialized:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to compressed Parquet and read it back.

    Prefer this to `materialize` for large data, since downstream steps scan only what they need. Spark cleans up
    the upstream shuffle files as soon as the write completes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
