"""Idempotent ingestion and upsert jobs. Each can be interrupted at any point and safely rerun."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PANEL_COLUMNS, PANEL_KEY
from shelfcast.config import Season
from shelfcast.functions.dates import midnight
from shelfcast.operators.feed import ACCEPTED, validate_feed
from shelfcast.operators.forecasts import recent_mean_forecast
from shelfcast.operators.merging import (
    build_initial_panel_rows,
    build_forecast_updates,
    build_panel_updates,
    recompute_affected_feed_totals,
)
from shelfcast.operators.quality import summarize_lines_by_day
from shelfcast.plans.common import read_panel
from shelfcast.sources.feed_store import FeedStore
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import (
    Location,
    read_feed,
    read_dimensions,
    read_sale_lines,
    table_path,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.raw_export import read_export
from shelfcast.sources.schemas import PANEL_KEY_SCHEMA
from shelfcast.sources.tables import write_table
from shelfcast.workspace import cached, materialize, resolve_output_folder, release


def raw_export_ingest(
    spark: SparkSession, data: Location, output: str | None = None
) -> DataFrame:
    """Ingest a raw export into the three input tables and return a daily summary of the sale lines.

    ``data`` is the export folder, or a mapping with its path under ``export``. The ``output`` folder
    can then be passed as ``data`` to other jobs.
    """
    export_location = {
        "export": table_path(data, "export") if isinstance(data, Mapping) else data
    }
    folder = resolve_output_folder(spark, export_location, output, "inputs")
    tables = read_export(Folder(spark, export_location["export"]))
    for name in tables:
        (folder / f"{name}.parquet").require_replaceable()
    for name, df in tables.items():
        write_table(df, folder / f"{name}.parquet")
    sale_lines = read_sale_lines(spark, folder.path, "reference_date")
    return summarize_lines_by_day(sale_lines, read_dimensions(spark, folder.path))


def ingest_feed(feed_store: FeedStore, feed: DataFrame) -> None:
    """Validate feed lines and append those not already in the feed store."""
    with cached(validate_feed(feed)) as validated_df:
        feed_store.add(validated_df)


def feed_ingest(
    spark: SparkSession, data: Location, output: str | None = None
) -> DataFrame:
    """Load the text feed into typed and quarantine tables, and return each line with its status."""
    feed_store = FeedStore(resolve_output_folder(spark, data, output, "feed"))
    ingest_feed(feed_store, read_feed(spark, data))
    return feed_store.all_lines().drop("sent_at")


def panel_table(folder: Folder) -> KeyedTable:
    """Return the stored panel table. ``booked_qty`` is the quantity that did not come from the feed."""
    value_schema = (
        "quantidade double, booked_qty double, feed_lines bigint, change string"
    )
    return KeyedTable(
        folder, f"{PANEL_KEY_SCHEMA}, {value_schema}", PANEL_KEY, partition_by="week"
    )


def upsert_feed_batch(
    table: KeyedTable, feed_store: FeedStore, batch_df: DataFrame, season: Season
) -> None:
    """Upsert a batch of feed lines into the panel table, reading only the affected week partitions."""
    with cached(validate_feed(batch_df)) as validated_df:
        feed_store.add(validated_df)
        accepted_df = validated_df.filter(F.col("status") == ACCEPTED)
        totals = materialize(
            recompute_affected_feed_totals(accepted_df, feed_store.accepted(), season),
            "feed-totals",
        )
    table.upsert(build_panel_updates(table.read(touched_by=totals), totals))
    release(totals)


def weekly_sales_upsert(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    closing_weeks: int = 2,
) -> DataFrame:
    """Incrementally upsert late-arriving sales into the panel table without double counting.

    The first batch contains lines sent before the accounting cutoff, ``closing_weeks`` into the
    new year. The second batch contains all remaining lines.
    """
    folder = resolve_output_folder(spark, data, output, "weekly-sales")
    table = panel_table(folder / "panel")
    feed_store = FeedStore(folder / "feed")
    if not table.exists():
        table.upsert(build_initial_panel_rows(read_panel(spark, data, season)))

    feed = read_feed(spark, data)
    cutoff = midnight(season.horizon_days[0] + timedelta(weeks=closing_weeks))
    is_before_cutoff = F.coalesce(F.col("sent_at") < cutoff, F.lit(False))
    for batch_df in (feed.filter(is_before_cutoff), feed.filter(~is_before_cutoff)):
        upsert_feed_batch(table, feed_store, batch_df, season)
    return table.read().select(*PANEL_COLUMNS, "feed_lines", "change")


def forecast_table(folder: Folder) -> KeyedTable:
    """Return the table of latest and previous published forecasts per week and store-product pair."""
    value_schema = "quantidade bigint, origin_week int, previous_quantidade bigint"
    return KeyedTable(
        folder, f"{PANEL_KEY_SCHEMA}, {value_schema}", PANEL_KEY, partition_by="week"
    )


def publish_forecast(table: KeyedTable, forecast: DataFrame, origin_week: int) -> None:
    """Upsert a forecast, leaving rows from the same or a later origin week unchanged."""
    with cached(forecast) as cached_forecast:
        table.upsert(
            build_forecast_updates(
                table.read(touched_by=cached_forecast), cached_forecast, origin_week
            )
        )


def forecast_table_upsert(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    origins: Sequence[int] = (46, 47),
) -> DataFrame:
    """Upsert the forecast for each origin week in ``origins`` into a single forecast table."""
    table = forecast_table(
        resolve_output_folder(spark, data, output, "standing-forecast")
    )
    sale_lines = read_sale_lines(spark, data)
    for origin_week in origins:
        publish_forecast(
            table, recent_mean_forecast(sale_lines, season, origin_week), origin_week
        )
    return table.read()
