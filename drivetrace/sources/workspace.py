"""Shared directory for checkpoints and default job outputs. Data stored there survives executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from drivetrace.session import configured
from drivetrace.sources.files import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="drivetrace-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared directory."""
    return output_dir or f"{shared_dir(spark)}/output-{uuid.uuid4().hex}"


def scratch_dir(
    spark: SparkSession, until_exit: bool = False
) -> AbstractContextManager[str]:
    """Provide a temporary path in the shared directory, deleted on block exit, or at application exit if `until_exit`."""
    return temporary_folder(spark, shared_dir(spark), until_exit)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory. Use this for results that are read more than once."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write compressed Parquet. Use this for large results that benefit from column pruning.

    Upstream shuffle files are cleaned up as soon as the table is written. The table itself is deleted at
    application exit.
    """
    spark = rows.sparkSession
    with scratch_dir(spark, until_exit=True) as path, configured(
        spark, _SHUFFLE_CLEANUP_CONFIG
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
