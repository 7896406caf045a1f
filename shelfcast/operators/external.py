"""External demand drivers: promotions, holidays and weather.

In this module, week ``w`` is the seven days starting ``7 * (w - 1)`` days after the season's first Monday.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PANEL_KEY
from shelfcast.config import Season
from shelfcast.functions.dates import days_since, explode_weeks, week_index
from shelfcast.functions.numbers import snap_to_zero, null_to_zero, total
from shelfcast.functions.series import bit_range_mask, has_bit, collect_weekly_map
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.panel import history_lines, drop_null_keys, sum_units
from shelfcast.sources.tables import records_to_dataframe

PROMOTION_FEATURES = ("promo_days", "promo_count", "max_discount_pct")
WEATHER_FEATURES = ("temp_c", "rain_mm", "filled_temp_c")


def with_promotions(df: DataFrame, promotions: DataFrame, season: Season) -> DataFrame:
    """Add promotion days, promotion count and maximum discount for each week and store-product pair."""
    date_range = (
        season.first_monday,
        season.first_monday + timedelta(weeks=season.last_week),
    )
    weekly = (
        _explode_promotion_weeks(promotions.distinct(), date_range)
        .groupBy(*PANEL_KEY)
        .agg(
            F.bit_count(F.bit_or("day_bits")).alias("promo_days"),
            F.count("*").cast("int").alias("promo_count"),
            F.max("discount_pct").alias("max_discount_pct"),
        )
    )
    return df.join(weekly, list(PANEL_KEY), "left").fillna(
        0, subset=list(PROMOTION_FEATURES)
    )


def measure_uplift(
    lines: DataFrame, promotions: DataFrame, season: Season
) -> DataFrame:
    """Compute each product's promotion uplift as the ratio of promoted units to baseline units.

    The baseline is the expected quantity for the same number of non-promoted lines in the same stores.
    """
    sales = drop_null_keys(history_lines(lines, season)).filter(F.col("quantity") > 0)
    sales_with_day = sales.withColumn(
        "day", days_since("transaction_date", season.history_days[0])
    )
    daily = sum_units(sales_with_day, [*PAIR_KEY, "day"], F.count("*").alias("lines"))
    promo_calendars = (
        _explode_promotion_weeks(promotions, season.history_days)
        .groupBy(*PANEL_KEY)
        .agg(F.bit_or("day_bits").alias("day_bits"))
        .groupBy(*PAIR_KEY)
        .agg(collect_weekly_map("day_bits").alias("calendar"))
    )
    day = F.col("day")
    is_promoted = has_bit(
        null_to_zero(F.try_element_at("calendar", week_index(day))), day % 7
    )
    flagged = daily.join(promo_calendars, list(PAIR_KEY)).withColumn(
        "promoted", is_promoted
    )

    promoted = F.col("promoted")
    pairs = flagged.groupBy(*PAIR_KEY).agg(
        total(F.when(promoted, F.col("lines"))).alias("promo_lines"),
        total(F.when(promoted, F.col(LABEL))).alias("promo_qty"),
        total(F.when(~promoted, F.col("lines"))).alias("plain_lines"),
        total(F.when(~promoted, F.col(LABEL))).alias("plain_qty"),
    )
    comparable_pairs = pairs.filter(
        (F.col("promo_lines") > 0) & (F.col("plain_lines") > 0)
    )
    expected_qty = F.col("promo_lines") * (F.col("plain_qty") / F.col("plain_lines"))
    return comparable_pairs.groupBy("produto").agg(
        F.count("*").alias("store_count"),
        F.sum("promo_lines").alias("promo_lines"),
        F.sum("promo_qty").alias("promo_qty"),
        F.sum(expected_qty).alias("expected_qty"),
        (F.sum("promo_qty") / F.sum(expected_qty)).alias("uplift"),
    )


@dataclass(frozen=True)
class HolidayWeek:
    week: int
    holiday_days: int
    days_to_holiday: int | None


def build_holiday_calendar(
    holidays: DataFrame, first_monday: date, num_weeks: int
) -> list[HolidayWeek]:
    """Return the number of holiday days and the days until the next holiday for weeks 1 to ``num_weeks``."""
    day = days_since("holiday_date", first_monday)
    # Later holidays are bucketed into one extra week, so at most ``num_weeks + 1`` rows are collected.
    holiday_rows = (
        holidays.filter(day >= 0)
        .groupBy(F.least(week_index(day), F.lit(num_weeks + 1)).alias("week"))
        .agg(F.count_distinct(day).alias("days"), F.min(day).alias("first_day"))
        .collect()
    )
    counts_by_week = {row.week: row.days for row in holiday_rows}

    def days_to_next_holiday(week: int) -> int | None:
        return min(
            (
                row.first_day - 7 * (week - 1)
                for row in holiday_rows
                if row.week >= week
            ),
            default=None,
        )

    return [
        HolidayWeek(w, counts_by_week.get(w, 0), days_to_next_holiday(w))
        for w in range(1, num_weeks + 1)
    ]


def aggregate_weekly_weather(readings: DataFrame, season: Season) -> DataFrame:
    """Aggregate temperature and rainfall by locality and week, and add a forward-filled temperature.

    Readings are averaged per day first, so each day has equal weight regardless of its reading count.
    """
    day = days_since("reading_date", season.first_monday)
    valid_readings = readings.filter(
        F.col("locality").isNotNull() & day.between(0, 7 * season.last_week - 1)
    )
    daily = valid_readings.groupBy("locality", day.alias("day")).agg(
        F.avg("temp_c").alias("temp_c"), F.avg("rain_mm").alias("rain_mm")
    )
    weekly_reading = F.struct(
        snap_to_zero(F.avg("temp_c")).alias("temp_c"),
        snap_to_zero(F.sum("rain_mm")).alias("rain_mm"),
    )
    dense_weekly = (
        daily.groupBy("locality", week_index(F.col("day")).alias("week"))
        .agg(weekly_reading.alias("reading"))
        .groupBy("locality")
        .agg(collect_weekly_map("reading").alias("readings"))
        .withColumn("week", explode_weeks(1, season.last_week))
        .withColumn("reading", F.try_element_at("readings", "week"))
        .select("locality", "week", "reading.*")
    )
    fill_window = Window.partitionBy("locality").orderBy("week")
    return dense_weekly.withColumn(
        "filled_temp_c", F.last("temp_c", ignorenulls=True).over(fill_window)
    )


def build_holiday_weather_features(
    stores: DataFrame, holidays: DataFrame, readings: DataFrame, season: Season
) -> DataFrame:
    """Build holiday and weather features for every store in ``stores`` and every week of the history."""
    calendar = records_to_dataframe(
        stores.sparkSession,
        map(
            asdict,
            build_holiday_calendar(holidays, season.first_monday, season.last_week),
        ),
        "week int, holiday_days int, days_to_holiday int",
    )
    by_locality = aggregate_weekly_weather(readings, season).groupBy("locality")
    weather_maps = by_locality.agg(
        collect_weekly_map(F.struct(*WEATHER_FEATURES)).alias("weather")
    )
    # Join stores to full-year weather maps before exploding, so the store-week rows are never shuffled.
    store_weeks = (
        join_lookup(stores.select("pdv", "locality"), weather_maps, ["locality"])
        .withColumn("week", explode_weeks(1, season.last_week))
        .withColumn("weather", F.try_element_at("weather", "week"))
    )
    with_holidays = store_weeks.join(
        F.broadcast(calendar), "week"
    )  # Safe to broadcast: one row per week of a year
    return with_holidays.select(
        "pdv", "week", "holiday_days", "days_to_holiday", "weather.*"
    )


def _explode_promotion_weeks(
    promotions: DataFrame, date_range: tuple[date, date]
) -> DataFrame:
    """Explode each promotion into one row per week it overlaps in ``date_range``, with a bitmask of active days.

    Bitmasks let a simple aggregation merge overlapping promotions, and avoid a range join.
    """
    origin, end_exclusive = date_range
    final_day = F.lit((end_exclusive - origin).days - 1)
    clipped = drop_null_keys(promotions, [*PAIR_KEY, "start_date"]).withColumns(
        {
            "first": F.greatest(days_since("start_date", origin), F.lit(0)),
            # ``least`` skips nulls, so a promotion with no end date runs to the final day.
            "last": F.least(days_since("end_date", origin), final_day),
        }
    )
    start_day, end_day = F.col("first"), F.col("last")
    promo_weeks = clipped.filter(start_day <= end_day).withColumn(
        "week", explode_weeks(week_index(start_day), week_index(end_day))
    )
    week_start = 7 * (F.col("week") - 1)
    day_mask = bit_range_mask(
        F.greatest(start_day - week_start, F.lit(0)),
        F.least(end_day - week_start, F.lit(6)),
    )
    return promo_weeks.select(*PANEL_KEY, "discount_pct", day_mask.alias("day_bits"))
