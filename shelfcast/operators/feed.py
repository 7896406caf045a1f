"""Validation of the text feed of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.feed_fields import parse_id, parse_quantity, parse_sale_time

ACCEPTED = "accepted"

# Rejection status per parsed column. The first invalid column determines a line's status.
_REJECTION_REASONS = {
    "pdv": "bad_store",
    "produto": "bad_product",
    "sold_at": "bad_date",
    "quantity": "bad_quantity",
}


def validate_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed into typed columns, add a validation ``status`` and deduplicate by ``line_id``.

    Rejected lines keep their original fields in ``raw``. For accepted lines ``raw`` is set to null
    first, which keeps those fields, including free text, out of the deduplication shuffle.
    """
    parsed = feed.select(
        "line_id",
        "sent_at",
        parse_id("internal_store_id").alias("pdv"),
        parse_id("internal_product_id").alias("produto"),
        parse_sale_time("transaction_date").alias("sold_at"),
        parse_quantity("quantity").alias("quantity"),
        F.struct(
            *[name for name in feed.columns if name not in ("line_id", "sent_at")]
        ).alias("raw"),
    )
    rejection_reason = F.coalesce(
        *[F.when(F.isnull(name), reason) for name, reason in _REJECTION_REASONS.items()]
    )
    validated = parsed.withColumns(
        {
            "status": F.coalesce(rejection_reason, F.lit(ACCEPTED)),
            "raw": F.when(rejection_reason.isNotNull(), F.col("raw")),
        }
    )
    return validated.dropDuplicates(["line_id"])


def to_sale_lines(accepted: DataFrame) -> DataFrame:
    """Convert accepted feed lines to the schema of booked sale lines."""
    return accepted.select(
        "pdv", "produto", F.col("sold_at").alias("transaction_date"), "quantity"
    )


def summarize_daily_ingest(lines: DataFrame) -> DataFrame:
    """Count lines and sum accepted units per send date and status."""
    return lines.groupBy(F.col("sent_at").cast("date").alias("sent_day"), "status").agg(
        F.count("*").alias("line_count"),
        F.sum(F.when(F.col("status") == ACCEPTED, F.col("quantity"))).alias("quantity"),
    )
