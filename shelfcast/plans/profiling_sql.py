"""DuckDB reference queries for the exact profiles in ``profiling``."""

from shelfcast.sources.inputs import FORECAST_INPUTS
from shelfcast.sources.schemas import TABLES

# Maps each stored type to its data kind and a SQL template for its numeric value.
_MEASURES = {
    "bigint": ("integer", "{}::DOUBLE"),
    "int": ("integer", "{}::DOUBLE"),
    "double": ("float", "if(isnan({0}), NULL, {0})"),
    "timestamp_ntz": ("timestamp", "epoch_us({}) / 1e6"),
    "string": ("text", "NULL::DOUBLE"),
}


def _build_column_profile_sql(table: str, position: int, column: str) -> str:
    stored_type = TABLES[table][column]
    kind, numeric_template = _MEASURES[stored_type]
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
               '{kind}' AS data_kind, '{stored_type}' AS stored_type, count(*) AS row_count,
               {len(TABLES[table])} AS column_count,
               count(*) - count({column if kind == "text" else "x"}) AS null_count,
               avg(x) AS mean, if('{kind}' = 'timestamp', NULL, stddev_samp(x)) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
               true AS readable, NULL::VARCHAR AS error
        FROM (SELECT {column}, {numeric_template.format(column)} AS x FROM {table})
    """


def _build_text_profile_sql(table: str, column: str) -> str:
    frequency_sql = f"FROM {table} WHERE {column} NOTNULL GROUP BY {column} ORDER BY count(*) DESC, {column}"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS value_count,
               count(DISTINCT {column}) AS distinct_count,
               (SELECT {column} {frequency_sql} LIMIT 1) AS top_value,
               (SELECT count(*) {frequency_sql} LIMIT 1) AS top_count
        FROM {table}
    """


PROFILE_TABLES = "UNION ALL".join(
    _build_column_profile_sql(table, position, column)
    for table in FORECAST_INPUTS
    for position, column in enumerate(TABLES[table], start=1)
)

PROFILE_TEXT_COLUMNS = "UNION ALL".join(
    _build_text_profile_sql(table, column)
    for table in ("stores", "products", "transaction_feed")
    for column, stored_type in TABLES[table].items()
    if stored_type == "string"
)
