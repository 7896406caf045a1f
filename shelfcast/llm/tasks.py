"""Helpers for running this package's vectorized code in Spark tasks on size-bounded batch slices."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib.resources import files
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.workspace import scratch_path

Helper = TypeVar("Helper")
Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

SLICE_BYTES = 1 << 18
BATCH_BYTES = 5 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_sessions: set[str] = set()
_shipping_lock = threading.Lock()
_worker_cache: dict[str, object] = {}


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless it is already configured.

    Spark's default batches hold 64 MB of text, and the executor and its Python worker each keep two copies.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_sessions:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            pending = [("shelfcast", files("shelfcast"))]
            for name, entry in pending:
                if entry.is_dir():
                    pending += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        target = Folder(spark, f"{scratch_path(spark, 'shelfcast')}.zip")
        target.write_file(zip_buffer.getvalue())
        sc.addPyFile(target.path)
        _shipped_sessions.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, converting the column dicts it yields to batches of ``schema``."""
    prepare_session(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices holding about ``slice_bytes`` of ``column``. Rows are never split."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, column, slice_bytes)),
        schema,
    )


def slice_batches(
    batches: Batches, column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries so that working memory scales with slice size, not batch size."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most ``max_size``. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, end)`` into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


@dataclass(frozen=True)
class WorkerLocal(Generic[Helper]):
    """A lazily built object, such as a tokenizer, shared by one operator's tasks within a Python worker.

    Each worker caches one object at a time, and a new worker builds its own instance.
    """

    build: Callable[[], Helper]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def get(self) -> Helper:
        if self.key not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[self.key] = self.build()
        return _worker_cache[self.key]
