"""Strict parsers for the text feed's fields. Each returns null for malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field formats from the producer's data contract, excluding leading and trailing spaces.
_ID_PATTERN = r"[0-9]{1,18}"
_SALE_TIME_PATTERN = (
    r"(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
_QUANTITY_PATTERN = r"-?[0-9]{1,9}(\.[0-9]{1,9})?"


def _null_unless_matches(field: str, pattern: str) -> Column:
    text = F.trim(field)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_id(field: str) -> Column:
    """Parse an id into a decimal string without leading zeros."""
    return _null_unless_matches(field, _ID_PATTERN).try_cast("bigint").cast("string")


def parse_sale_time(field: str) -> Column:
    """Parse the sale timestamp. Date-only values default to midnight."""
    return _null_unless_matches(field, _SALE_TIME_PATTERN).try_cast("timestamp_ntz")


def parse_quantity(field: str) -> Column:
    return _null_unless_matches(field, _QUANTITY_PATTERN).try_cast("double")
