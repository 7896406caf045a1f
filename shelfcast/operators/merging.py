"""Build the rows to upsert into stored tables. Computing and applying them is idempotent."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PANEL_KEY
from shelfcast.config import Season
from shelfcast.functions.dates import in_date_range
from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.feed import to_sale_lines
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.panel import history_lines, sum_units


def build_initial_panel_rows(panel: DataFrame) -> DataFrame:
    """Convert the weekly panel to the stored table's initial rows, before any feed is merged."""
    return panel.withColumns(
        {
            "booked_qty": F.col(LABEL),
            "feed_lines": F.lit(0),
            "change": F.lit("unchanged"),
        }
    )


def recompute_affected_feed_totals(
    batch: DataFrame, accepted: DataFrame, season: Season
) -> DataFrame:
    """Sum units and count lines over all ``accepted`` feed lines for the panel keys in ``batch``.

    Totals are recomputed rather than incremented to avoid double counting. Only lines from the
    batch's weeks are read.
    """
    affected_keys = (
        history_lines(to_sale_lines(batch), season).select(*PANEL_KEY).distinct()
    )
    weeks = {row.week for row in affected_keys.select("week").distinct().collect()}
    date_filters = [
        in_date_range("transaction_date", date_range)
        for date_range in season.days_of_weeks(weeks)
    ]
    candidate_lines = to_sale_lines(accepted).filter(
        reduce(or_, date_filters, F.lit(False))
    )
    lines = join_lookup(
        history_lines(candidate_lines, season), affected_keys, PANEL_KEY, "left_semi"
    )
    return sum_units(lines, PANEL_KEY, F.count("*").alias("feed_lines"))


def build_panel_updates(existing: DataFrame, feed_totals: DataFrame) -> DataFrame:
    """Build the panel rows to upsert for the keys in ``feed_totals``: booked units plus feed units."""
    keys = list(PANEL_KEY)
    # Semi-join down to the affected rows first, so a small batch never shuffles the whole table.
    booked = existing.join(feed_totals, keys, "left_semi").select(*keys, "booked_qty")
    return feed_totals.join(booked, keys, "left").withColumns(
        {
            LABEL: null_to_zero("booked_qty") + F.col(LABEL),
            "change": F.when(F.isnull("booked_qty"), "inserted").otherwise("updated"),
        }
    )


def build_forecast_updates(
    existing: DataFrame, forecast: DataFrame, origin_week: int
) -> DataFrame:
    """Return the ``forecast`` rows that are new or supersede an earlier origin, with the previous quantity."""
    previous = existing.select(
        *PANEL_KEY,
        F.col(LABEL).alias(f"previous_{LABEL}"),
        F.col("origin_week").alias("made_in"),
    )
    joined = join_lookup(forecast, previous, PANEL_KEY, match_nulls=True)
    updates = joined.filter(F.isnull("made_in") | (F.col("made_in") < origin_week))
    return updates.drop("made_in").withColumn("origin_week", F.lit(origin_week))
