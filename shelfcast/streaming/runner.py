"""Runner for streaming queries that write to output tables through ``foreachBatch``."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import MISSING_COLUMN_MESSAGE

# Without a watermark, state grows unbounded. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing writes only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger settings for a file stream.

    By default the query processes all available files and terminates. With an ``interval`` such as
    ``"5 minutes"`` it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def checkpoint_folder(output_dir: Folder) -> Folder:
    return output_dir / "checkpoint"


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: Folder,
    options: StreamOptions,
) -> None:
    """Run the stream, calling ``process_batch`` with each micro-batch's new or updated rows and its batch id.

    Spark replays an unfinished batch on restart, so ``process_batch`` must be idempotent.
    Upserting running totals is idempotent because they are absolute values, not increments.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_folder(output_dir).path)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if error_match := re.search(
            rf"{MISSING_COLUMN_MESSAGE} \w+: \w\S*", str(error)
        ):
            raise InputError(error_match[0]) from error
        raise
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
