"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimiser an accurate size,
which the broadcast decisions in :mod:`shelfgraph.plans.joins` depend on. Its upstream shuffle files
are cleaned up as soon as it is written.
"""

import tempfile
import threading
import uuid
from collections import deque
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.session import eager_shuffle_cleanup
from shelfgraph.sources.files import resolve_hadoop_path

_PROCESS_FOLDER = f"shelfgraph-{uuid.uuid4().hex}"
_INTERMEDIATE = "intermediate"

_checkpoint_root_lock = threading.Lock()
_workspace: ContextVar[str] = ContextVar("workspace", default=_INTERMEDIATE)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfgraph-"))
        return sc.getCheckpointDir()


def _get_process_folder(spark: SparkSession, label: str) -> str:
    return f"{_get_checkpoint_root(spark)}/{_PROCESS_FOLDER}/{label}"


def scratch_folder(spark: SparkSession, label: str | None = None) -> str:
    """Return a new, unique path under the shared checkpoint folder.

    Without a ``label``, the path is cleaned up along with the intermediate tables.
    """
    return f"{_get_process_folder(spark, label or _workspace.get())}/{uuid.uuid4().hex}"


def _store(frame: DataFrame, folder: str) -> DataFrame:
    with eager_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _remove(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch folder and read it back, so it is computed only once."""
    return _store(frame, scratch_folder(frame.sparkSession))


def discard_intermediates(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Call only after all results have been consumed."""
    _remove(spark, _get_process_folder(spark, _INTERMEDIATE))


class Workspace:
    """Context manager that, on exit, deletes the intermediate tables created inside it."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._outer = _workspace.get()
        self._label = f"{_INTERMEDIATE}/{uuid.uuid4().hex}"

    def __enter__(self) -> "Workspace":
        _workspace.set(self._label)
        return self

    def __exit__(self, *exc_info) -> None:
        _workspace.set(self._outer)
        _remove(self._spark, _get_process_folder(self._spark, self._label))

    def keep(self, frame: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but write to the enclosing workspace so the result outlives this one."""
        return _store(frame, scratch_folder(self._spark, self._outer))


class IterationCheckpoints:
    """Checkpoints for an iterative computation; only the latest ``keep`` are retained on disk."""

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._written: deque[str] = deque()

    def save(self, frame: DataFrame) -> DataFrame:
        """Like :func:`materialize`; DataFrames saved more than ``keep`` calls ago become invalid."""
        self._written.append(scratch_folder(frame.sparkSession))
        checkpoint_df = _store(frame, self._written[-1])
        if len(self._written) > self._keep:
            _remove(frame.sparkSession, self._written.popleft())
        return checkpoint_df
