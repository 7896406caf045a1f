"""Jobs that use promotion, holiday and weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import STORE
from shelfcast.config import Season
from shelfcast.operators.external import (
    measure_uplift,
    build_holiday_weather_features,
    with_promotions,
)
from shelfcast.plans.common import read_series
from shelfcast.sources.inputs import (
    Location,
    read_pair_table,
    read_dimension,
    read_sale_lines,
    read_table,
)


def promotion_features(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Add promotion duration and discount features to the panel by store, product and week."""
    promotions = read_pair_table(spark, data, "promotions")
    return with_promotions(read_series(spark, data, season), promotions, season)


def holiday_weather_features(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Build weekly holiday and weather features for each store in the dimension, forward-filling temperature."""
    return build_holiday_weather_features(
        read_dimension(spark, data, STORE, "locality"),
        read_table(spark, data, "holidays", ["holiday_date"]),
        read_table(spark, data, "weather_readings"),
        season,
    )


def promotion_uplift(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Measure uplift per product by comparing promoted and non-promoted sale quantities within each store."""
    promotions = read_pair_table(spark, data, "promotions")
    return measure_uplift(read_sale_lines(spark, data), promotions, season)
