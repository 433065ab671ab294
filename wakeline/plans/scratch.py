"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.folder import Folder, RemovableFolder

_checkpoint_dir_lock = threading.Lock()
_temp_folders: ContextVar[list[RemovableFolder]] = ContextVar("temporary_spools")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where nothing names one, a local session gets a temporary folder that lasts as long as the
    process. A cluster gets an error, because its executors could not read such a folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors reach."
                )
            checkpoint_dir = _get_process_temp_dir()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path under the checkpoint directory."""
    return _new_scratch_folder(spark, label).uri


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new path, deleted when ``temporary_spools`` exits or otherwise at process exit."""
    folder = _new_scratch_folder(spark, label)
    if (tracked_folders := _temp_folders.get(None)) is None:
        folder.discard_on_exit()
    else:
        tracked_folders.append(folder)
    return folder.uri


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new expression IDs, so joining the result to its own inputs is unambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table and read it back.

    This has more startup overhead than a checkpoint, but allows column pruning and gives the planner
    the true size. A checkpoint inherits its plan's size estimate, which compounds in a loop.
    """
    path = new_temp_path(rows.sparkSession, "spools")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_spools() -> Iterator[None]:
    """Delete this context's spools on exit. Checkpoint any result that must outlive it."""
    tracked_folders: list[RemovableFolder] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def _new_scratch_folder(spark: SparkSession, label: str) -> RemovableFolder:
    return RemovableFolder(Folder(spark, get_checkpoint_dir(spark)), label)


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wakeline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
