"""Streaming jobs over each store-product pair's weekly (Monday to Sunday) time series.

The only state is a table of weekly totals. Results that depend on a full series are recomputed
for just the pairs in each micro-batch, so a late-arriving sale line also corrects the results
for all later weeks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY
from shelfcast.errors import StoredDataError
from shelfcast.functions.dates import week_start
from shelfcast.operators.history import find_spikes, compute_latest_history_features
from shelfcast.operators.panel import drop_null_keys, sum_units
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Location, stream_sale_lines
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.runner import StreamOptions, checkpoint_folder, run_stream
from shelfcast.workspace import cached, resolve_output_folder

_WEEK_KEY = (*PAIR_KEY, "week_start")
_WEEK_SCHEMA = "pdv string, produto string, week_start date, quantidade double"
# A series spans all weeks, so these tables are partitioned by store, which is how sales arrive.
_STORE_BUCKET = "pmod(xxhash64(pdv), 32)"


def stream_pair_history(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each pair's latest lag and moving average features for scoring the next week."""
    folder = resolve_output_folder(spark, data, output, "pair-history-stream")
    schema = (
        "pdv string, produto string, last_week_start date, lag_1 double, lag_2 double, "
        "lag_3 double, lag_4 double, ma_2 double, ma_4 double, ma_8 double"
    )
    features = KeyedTable(folder / "features", schema, PAIR_KEY, _STORE_BUCKET)
    _run_series_stream(
        folder,
        data,
        pace,
        lambda series, _: features.upsert(compute_latest_history_features(series)),
    )
    return features.read()


def stream_demand_spikes(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain an alert for each week whose sales exceed three times the pair's trailing average.

    Late-arriving sale lines can create or retract an alert.
    """
    folder = resolve_output_folder(spark, data, output, "demand-spikes-stream")
    alerts = KeyedTable(
        folder / "alerts", f"{_WEEK_SCHEMA}, usual_qty double", _WEEK_KEY, _STORE_BUCKET
    )

    def update_alerts(series: DataFrame, batch_totals: DataFrame) -> None:
        spikes = find_spikes(series)
        existing_alerts = alerts.read(touched_by=batch_totals).join(
            batch_totals, list(PAIR_KEY), "left_semi"
        )
        alerts.upsert(
            spikes, withdrawn=existing_alerts.join(spikes, list(_WEEK_KEY), "left_anti")
        )

    _run_series_stream(folder, data, pace, update_alerts)
    return alerts.read()


def _run_series_stream(
    folder: Folder,
    data: Location,
    pace: StreamOptions,
    update_output: Callable[[DataFrame, DataFrame], object],
) -> None:
    """Call ``update_output`` per micro-batch with the affected pairs' full series and the batch's weekly totals."""
    state_table = KeyedTable(folder / "weeks", _WEEK_SCHEMA, _WEEK_KEY, _STORE_BUCKET)
    if state_table.exists() and not checkpoint_folder(folder).exists():
        raise StoredDataError(
            f"{folder.path} has lost its checkpoint, so every line would count twice"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adding to the totals is the only non-idempotent step, so it runs last and is
        # committed together with the batch ID.
        if state_table.last_batch() == batch_id:
            return
        with cached(sum_units(batch_df, _WEEK_KEY)) as batch_totals:
            stored_totals = state_table.read(touched_by=batch_totals).join(
                batch_totals, list(PAIR_KEY), "left_semi"
            )
            with cached(_merge_weekly_totals(stored_totals, batch_totals)) as series:
                update_output(series, batch_totals)
                state_table.upsert(series.filter("changed"), batch=batch_id)

    lines = stream_sale_lines(folder.spark, data, pace.files_per_batch)
    valid_lines = drop_null_keys(lines, [*PAIR_KEY, "transaction_date"])
    run_stream(
        valid_lines.withColumn("week_start", week_start("transaction_date")),
        process_batch,
        folder,
        pace,
    )


def _merge_weekly_totals(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Sum the stored and incoming weekly totals, partitioned by pair for downstream window functions."""
    combined = stored_df.withColumn("changed", F.lit(False)).unionByName(
        batch_df.withColumn("changed", F.lit(True))
    )
    by_week = combined.repartition(*PAIR_KEY).groupBy(*_WEEK_KEY)
    return by_week.agg(F.sum(LABEL).alias(LABEL), F.bool_or("changed").alias("changed"))
