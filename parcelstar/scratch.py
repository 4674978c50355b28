"""Scratch storage for intermediate results that must survive executor loss.

All results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from parcelstar.filesystem import FileSystem
from parcelstar.session import is_local

_SETUP_LOCK = threading.Lock()
_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder.

    If none is configured, only a local session falls back to a temporary folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _create_local_folder(spark)
            )
    return sc.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    path = tempfile.mkdtemp(prefix="parcelstar-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is removed when the enclosing ``removing_scratch_tables`` exits, or else at Python exit."""
    path = new_scratch_path(spark, prefix)
    fs = FileSystem(spark, path)

    def remove() -> None:
        # Cleanup is best effort: an error, such as the JVM having already stopped, must not fail a completed job.
        with suppress(Py4JError, ConnectionError):
            fs.remove_folder(path)

    cleanup_stack = _CLEANUP.get()
    (cleanup_stack.callback if cleanup_stack else atexit.register)(remove)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation in plans that read it in full several times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream reads column pruning and accurate size statistics."""
    spark = df.sparkSession
    path = new_temporary_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def removing_scratch_tables() -> Iterator[None]:
    """On exit, remove the scratch tables written within this context. Checkpoint cleanup is left to Spark."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP.reset, _CLEANUP.set(cleanup_stack))
        yield
