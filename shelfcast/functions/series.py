"""Expressions for one year of a weekly time series stored in a single column value.

A year has at most 53 week numbers, so these values stay small regardless of the number of sales
rows. A set of weeks fits in an integer bitmask, and a series fits in a short array or map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.functions.numbers import null_to_zero


def bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def bit_range_mask(first: Column, last: Column) -> Column:
    """Return a bitmask with bits ``first`` through ``last`` set, inclusive."""
    return bit_mask(last + 1) - bit_mask(first)


def has_bit(bitmask: Column | str, position: Column | str) -> Column:
    return F.getbit(bitmask, position) == 1


def week_bitmask(week: Column) -> Column:
    """Aggregate: return a bitmask of the non-null week numbers.

    Unlike a distinct count, this uses map-side partial aggregation and needs no extra shuffle.
    """
    return null_to_zero(F.bit_or(bit_mask(week)))


def collect_weekly_points() -> Column:
    """Aggregate: collect ``(week, quantidade)`` structs sorted by week. Expects one row per week."""
    return F.sort_array(F.collect_list(F.struct("week", LABEL)))


def collect_weekly_map(value: Column | str = LABEL) -> Column:
    """Aggregate: collect a map from week number to ``value``. Expects one row per week."""
    return F.map_from_entries(F.collect_list(F.struct("week", value)))


def units_in_week(weekly_map: Column | str, week: Column | str) -> Column:
    """Look up a week's units in a ``collect_weekly_map`` result, defaulting to 0 for missing weeks."""
    return null_to_zero(F.try_element_at(weekly_map, week))


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def drop_first(values: Column | str) -> Column:
    return F.slice(values, 2, F.size(values))


def tail(values: Column | str, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - length + 1, F.lit(1)), length)


def tail_mean(values: Column | str, length: int) -> Column:
    return F.try_divide(
        array_sum(tail(values, length)), F.least(F.size(values), F.lit(length))
    )
