"""Utilities for Spark sessions, shared scratch storage and concurrent job execution."""

import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tokentide import filesystem

_MAX_PARALLEL_JOBS = 8

# The JVM does not JIT-compile methods over this size, and validating about 40 columns at once can exceed it.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Events are about 10x larger in memory than on disk; small splits let each task sort without spilling.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

# When each task writes to only a few partitions, use concurrent file writers to avoid a sort.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Upstream shuffle files are no longer needed once a result is materialized to shared storage.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **WIDE_ROW_SETTINGS,
}

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_tuning_lock = Lock()
_tuning_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on its settings."""
    builder = SparkSession.builder.appName("tokentide").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. Reference counted for use across threads."""
    with _tuning_lock:
        ref_counts = _tuning_ref_counts.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _tuning_lock:
            ref_counts.subtract(applied_keys)
            for key in applied_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to PYTHONPATH so workers sharing this filesystem can import it without installing it."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which survives executor loss, and set it on the context if needed.

    Uses ``spark.checkpoint.dir``, or else the context's current directory. Only a local session
    may have neither; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tokentide-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when the current ``workspace`` or else the application exits."""
    scratch_dir = f"{_workspace.get() or get_checkpoint_dir(spark).rstrip('/')}/tokentide-{uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that deletes everything written by ``stored`` within it on exit.

    Yields a function for materializing results that must outlive the block.
    """
    results_dir = create_scratch_dir(spark)
    with filesystem.draft_folder(spark, results_dir) as workspace_dir:
        token = _workspace.set(workspace_dir)
        try:
            yield lambda rows: materialize_parquet(rows, f"{results_dir}/{uuid4().hex}")
        finally:
            _workspace.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and truncate the lineage.

    Also used on a per-key aggregate before joining it to data with skewed keys.
    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle,
    which is not the case for an aggregate on the join key.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch storage, truncating the lineage like ``checkpoint``.

    Later reads benefit from column pruning and accurate size statistics: in a join, Spark broadcasts
    the table if it is under the session's broadcast threshold and shuffles it otherwise.
    """
    return materialize_parquet(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table, clean up the shuffle files, and read the table back."""
    spark = rows.sparkSession
    with tuned(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across outputs and unpersist on exit; lost blocks are recomputed."""
    try:
        with tuned(rows.sparkSession, WIDE_ROW_SETTINGS | SMALL_SPLIT_SETTINGS):
            rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
