"""Streaming sales aggregations and continuous ingestion of the raw transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PANEL_KEY, PRODUCT, STORE
from shelfcast.functions.numbers import sum_money, total
from shelfcast.operators.feed import summarize_daily_ingest
from shelfcast.operators.joins import join_stream_to_lookup
from shelfcast.operators.panel import (
    drop_null_keys,
    sum_units,
    with_calendar,
    with_string_ids,
)
from shelfcast.plans.loading import ingest_feed
from shelfcast.sources.feed_store import FeedStore
from shelfcast.sources.inputs import (
    Location,
    read_dimension,
    stream_sale_lines,
    stream_table,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.runner import StreamOptions, run_stream
from shelfcast.workspace import resolve_output_folder

# Spark's windows are aligned to 1970-01-01, which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def stream_weekly_sales(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update the weekly sales panel for all years as sale lines arrive."""
    output_dir = resolve_output_folder(spark, data, output, "weekly-sales-stream")
    keys = ("year", *PANEL_KEY)
    schema = "year int, week int, pdv string, produto string, line_count bigint, quantidade double"
    panel_table = KeyedTable(
        output_dir / "panel", schema, keys, partition_by="100 * year + week"
    )

    lines_df = drop_null_keys(
        stream_sale_lines(spark, data, pace.files_per_batch), ["transaction_date"]
    )
    totals_df = sum_units(
        with_calendar(lines_df), keys, F.count("*").alias("line_count")
    )
    run_stream(
        totals_df, lambda batch_df, _: panel_table.upsert(batch_df), output_dir, pace
    )
    return panel_table.read()


def stream_category_sales(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate sales by store category and product category over four-week sliding windows starting each Monday."""
    output_dir = resolve_output_folder(spark, data, output, "category-sales-stream")
    category_columns = {STORE: "categoria_pdv", PRODUCT: "categoria"}
    schema = (
        "period_start date, categoria_pdv string, categoria string, "
        "line_count bigint, quantity double, revenue double"
    )
    keys = ("period_start", *category_columns.values())
    periods_table = KeyedTable(
        output_dir / "periods", schema, keys, partition_by="year(period_start)"
    )

    lines_df = with_string_ids(
        stream_sale_lines(spark, data, pace.files_per_batch, "revenue")
    )
    for entity, category_column in category_columns.items():
        dimension_df = read_dimension(spark, data, entity).select(
            entity.key, category_column
        )
        lines_df = join_stream_to_lookup(lines_df, dimension_df, entity.key)
    sliding_window = F.window(
        "transaction_date", "28 days", "7 days", _MONDAY_WINDOW_OFFSET
    )
    totals_df = lines_df.groupBy(sliding_window, *category_columns.values()).agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        sum_money("revenue").alias("revenue"),
    )
    period_totals_df = totals_df.withColumn(
        "period_start", F.col("window.start").cast("date")
    )
    run_stream(
        period_totals_df,
        lambda batch_df, _: periods_table.upsert(batch_df),
        output_dir,
        pace,
    )
    return periods_table.read()


def stream_feed_ingest(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Route incoming feed lines to the accepted or quarantine table, and return daily counts.

    Resent lines are deduplicated against the stored tables, so the stream itself is stateless.
    """
    output_dir = resolve_output_folder(spark, data, output, "feed-stream")
    feed_store = FeedStore(output_dir)
    feed_df = stream_table(spark, data, "transaction_feed", pace.files_per_batch)
    run_stream(
        feed_df, lambda batch_df, _: ingest_feed(feed_store, batch_df), output_dir, pace
    )
    return summarize_daily_ingest(feed_store.all_lines())
