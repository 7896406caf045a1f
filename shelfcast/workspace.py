"""Utilities for storing intermediate results and running independent Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import SettingsError
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Location, input_paths

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_roots: dict[tuple[str, str], Folder] = {}
_scratch_lock = threading.Lock()
_materialized: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if _is_local(spark):
        return tempfile.gettempdir()
    raise SettingsError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    root_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_lock:
        if root_key not in _scratch_roots:
            _scratch_roots[root_key] = Folder(spark, checkpoint_dir).temporary_child(
                "shelfcast"
            )
    return (_scratch_roots[root_key] / f"{name}-{uuid.uuid4().hex[:12]}").path


def ensure_checkpointing(spark: SparkSession) -> None:
    """Set a reliable checkpoint directory, if none is set, so MLlib can truncate the lineage of long fits."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))


def core_count(spark: SparkSession) -> int:
    """Return the current number of executor cores, or ``spark.default.parallelism`` if set."""
    return spark.sparkContext.defaultParallelism


def heap_per_task_mb(spark: SparkSession) -> int:
    """Return the JVM heap size per concurrent task, in MB."""
    sc = spark.sparkContext
    if _is_local(spark):
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory() >> 20
        ) // sc.defaultParallelism
    return sc._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "4")
    )


def resolve_output_folder(
    spark: SparkSession, data: Location, output: str | None, name: str
) -> Folder:
    """Return the ``output`` folder, which must not overlap the input tables, or a scratch folder if unset."""
    if not output:
        return scratch_folder(spark, name)
    output_folder = Folder(spark, output)
    for table in input_paths(spark, data):
        if output_folder.overlaps(table):
            raise SettingsError(f"the output {output} overlaps the input {table.path}")
    return output_folder


def scratch_folder(spark: SparkSession, name: str) -> Folder:
    return Folder(spark, scratch_path(spark, name))


def materialize(
    frame: DataFrame, name: str, view: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Write ``frame`` to Parquet in the shared scratch folder and read it back, applying ``view`` if given.

    The table survives executor loss and truncates the lineage. It also gives Spark size statistics,
    so a later join can broadcast a small table without first shuffling the other side.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    if view:
        materialized_df = view(materialized_df)
    _materialized[materialized_df] = Folder(spark, path)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read again."""
    for table in tables:
        _materialized.pop(table).discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block that reads it repeatedly.

    Caching is eager, so query plans in the block know its size. Lost partitions are recomputed.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_most: int = 16,
) -> list[Result]:
    """Apply ``action`` to each item, submitting the Spark jobs concurrently, and return results in input order."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
