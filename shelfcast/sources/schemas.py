"""Declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

TABLES: dict[str, dict[str, str]] = {
    "store_transactions": {
        "internal_store_id": "bigint",
        "internal_product_id": "bigint",
        "transaction_date": "timestamp_ntz",
        "reference_date": "timestamp_ntz",
        "quantity": "double",
        "revenue": "double",
    },
    "stores": {
        "pdv": "bigint",
        "premise": "string",
        "categoria_pdv": "string",
        "locality": "string",
    },
    "products": {
        "produto": "bigint",
        "categoria": "string",
        "description": "string",
        "brand": "string",
        "pack_size": "int",
    },
    "transaction_feed": {
        "line_id": "bigint",
        "sent_at": "timestamp_ntz",
        "internal_store_id": "string",
        "internal_product_id": "string",
        "transaction_date": "string",
        "quantity": "string",
        "revenue": "string",
        "remark": "string",
    },
    "promotions": {
        "promotion_id": "bigint",
        "pdv": "bigint",
        "produto": "bigint",
        "start_date": "date",
        "end_date": "date",
        "discount_pct": "int",
    },
    "stock_counts": {
        "pdv": "bigint",
        "produto": "bigint",
        "counted_at": "timestamp_ntz",
        "on_hand": "double",
    },
    "weather_readings": {
        "locality": "string",
        "reading_date": "date",
        "temp_c": "double",
        "rain_mm": "double",
    },
    "holidays": {
        "holiday_date": "date",
        "holiday_name": "string",
        "holiday_kind": "string",
    },
}

PANEL_KEY_SCHEMA = "week int, pdv string, produto string"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
