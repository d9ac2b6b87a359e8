"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results kept there survive the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.files import resolve_hadoop_path, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, and use it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for example for a job with no output directory."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def stored_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary Parquet directory that is deleted when the context exits.

    For wide rows this is smaller than a checkpoint, and it supports column pruning.
    """
    scratch_path = new_scratch_path(spark, "copy")
    try:
        rows.write.parquet(scratch_path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(scratch_path)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
