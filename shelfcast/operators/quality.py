"""Data quality checks for bad sale lines that the forecasts would otherwise silently include or drop."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PRODUCT, STORE, Entity
from shelfcast.config import Season
from shelfcast.functions.dates import in_date_range
from shelfcast.functions.numbers import snap_to_zero, null_to_zero, total
from shelfcast.operators.grouping import sum_small_groups
from shelfcast.operators.joins import join_dimension_attributes, join_dimension
from shelfcast.operators.panel import drop_null_keys, sum_units, with_string_ids

DRIFT_BIN_EDGES = (float("-inf"), 0, 1, 2, 4, 8, 16, 32, 64, float("inf"))
_PSEUDOCOUNT = 0.5


def build_line_checks(season: Season) -> dict[str, Column]:
    """Return a mapping from each check's name to its failure condition."""
    quantity = F.col("quantity")
    return {
        "null_store": F.isnull("pdv"),
        "null_product": F.isnull("produto"),
        "unlisted_store": F.isnotnull("pdv") & ~F.col(STORE.listed),
        "unlisted_product": F.isnotnull("produto") & ~F.col(PRODUCT.listed),
        "null_date": F.isnull("transaction_date"),
        "outside_year": ~in_date_range("transaction_date", season.history_days),
        "booked_before_sale": _booking_delay() < 0,
        "missing_quantity": quantity.isNull(),
        "missing_revenue": F.isnull("revenue"),
        "negative_quantity": quantity < 0,
        "fractional_quantity": quantity != F.rint(quantity),
    }


def failing_lines(
    lines: DataFrame, dimensions: Mapping[Entity, DataFrame], season: Season
) -> DataFrame:
    """Return the lines that fail any check, with the names of those checks in ``failed_checks``."""
    flagged = with_string_ids(lines)
    for entity, dimension in dimensions.items():
        flagged = join_dimension(flagged, dimension.select(entity.key), entity)
    checks = build_line_checks(season)
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return flagged.filter(reduce(or_, checks.values())).select(
        *lines.columns, failed_checks.alias("failed_checks")
    )


def count_failures(
    failed_lines: DataFrame, line_count: int, season: Season
) -> DataFrame:
    """Return the number of failed lines per check and their share of the total ``line_count``."""
    checks = list(build_line_checks(season))
    counts = failed_lines.agg(
        *[F.count_if(F.array_contains("failed_checks", c)).alias(c) for c in checks]
    )
    per_check = counts.unpivot([], checks, "check_name", "failed_lines")
    return per_check.withColumn(
        "failed_share", F.try_divide("failed_lines", F.lit(line_count))
    )


def summarize_lines_by_day(
    lines: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Aggregate line counts, units, time bounds and dimension matches by sale date, including null dates."""
    flagged = with_string_ids(lines)
    for entity, dimension in dimensions.items():
        flagged = join_dimension(
            flagged, dimension.select(entity.key).distinct(), entity
        )
    return flagged.groupBy(
        F.col("transaction_date").cast("date").alias("sale_day")
    ).agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.max("reference_date").alias("last_booked"),
        F.count_if(F.col(STORE.listed) & F.col(PRODUCT.listed)).alias("listed_lines"),
    )


def find_duplicates(lines: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicates, with the surplus quantity from the extra copies."""
    duplicates = sum_small_groups(lines, lines.columns, {"copies": F.lit(1)}).filter(
        F.col("copies") > 1
    )
    surplus = null_to_zero("quantity") * (F.col("copies") - 1)
    return with_string_ids(duplicates).withColumn("surplus_quantity", surplus)


def find_unmatched_keys(
    lines: DataFrame, dimension: DataFrame, entity: Entity
) -> DataFrame:
    """Return keys found only in the sale lines (``unlisted``) or only in the dimension table (``never_sold``)."""
    sales = sum_units(
        drop_null_keys(lines, [entity.key]), [entity.key], F.count("*").alias("lines")
    )
    joined = sales.join(
        dimension.select(entity.key, F.lit(True).alias("listed")), entity.key, "full"
    )
    issue = F.when(F.isnull("listed"), "unlisted").when(F.isnull("lines"), "never_sold")
    return joined.filter(issue.isNotNull()).select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("id"),
        issue.alias("issue"),
        null_to_zero("lines").alias("line_count"),
        null_to_zero(LABEL).alias("quantity"),
    )


def summarize_late_bookings(lines: DataFrame, grace_days: int = 7) -> DataFrame:
    """Return weekly counts of the lines, units and pairs booked more than ``grace_days`` after the sale."""
    is_late = _booking_delay() > grace_days
    return lines.groupBy("week").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_late).alias("late_lines"),
        F.count_if(F.isnull("reference_date")).alias("unbooked_lines"),
        total(F.when(is_late, F.col("quantity"))).alias("late_quantity"),
        F.count_distinct(F.when(is_late, F.struct(*PAIR_KEY))).alias("revised_pairs"),
        F.max(_booking_delay()).alias("max_delay_days"),
    )


def measure_drift(panel: DataFrame, products: DataFrame, split_week: int) -> DataFrame:
    """Compute the population stability index (PSI) of weekly units across the split, per product category.

    A pseudocount of 0.5 is added to every bin so that an empty bin does not make the PSI infinite.
    """
    bins = [
        (F.col(LABEL) > low) & (F.col(LABEL) <= high)
        for low, high in pairwise(DRIFT_BIN_EDGES)
    ]
    periods = {
        "train": F.col("week") <= split_week,
        "recent": F.col("week") > split_week,
    }
    counts = (
        join_dimension_attributes(panel, products, PRODUCT, "categoria")
        .groupBy("categoria")
        .agg(
            *[
                F.count_if(in_period).alias(f"{name}_rows")
                for name, in_period in periods.items()
            ],
            *[
                F.array(*[F.count_if(in_period & in_bin) for in_bin in bins]).alias(
                    name
                )
                for name, in_period in periods.items()
            ],
        )
    )

    def compute_bin_proportions(period: str) -> list[Column]:
        smoothed_total = F.col(f"{period}_rows") + _PSEUDOCOUNT * len(bins)
        return [
            (F.col(period)[i] + _PSEUDOCOUNT) / smoothed_total for i in range(len(bins))
        ]

    psi = sum(
        (recent - train) * F.ln(recent / train)
        for train, recent in zip(*map(compute_bin_proportions, periods))
    )
    has_both_periods = F.least("train_rows", "recent_rows") > 0
    return counts.withColumn("index", F.when(has_both_periods, psi)).select(
        "categoria",
        "train_rows",
        "recent_rows",
        snap_to_zero(F.col("index")).alias("stability_index"),
    )


def _booking_delay() -> Column:
    return F.datediff(
        F.col("reference_date").cast("date"), F.col("transaction_date").cast("date")
    )
