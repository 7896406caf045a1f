"""Exact column profiling for arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions.dates import epoch_seconds, parse_timestamp_ntz
from shelfcast.functions.numbers import nan_to_null, sample_stddev, total
from shelfcast.operators.ranking import exact_percentiles
from shelfcast.sources.tables import records_to_dataframe

CELL_SCHEMA = (
    "row_no int, column_name string, position int, "
    "integer_value bigint, float_value double, text_value string, timestamp_value timestamp_ntz"
)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_KINDS = {
    "integer": IntegralType,
    "float": FractionalType,
    "timestamp": (TimestampNTZType, TimestampType, DateType),
    "text": StringType,
    "boolean": BooleanType,
}


def data_kind(data_type: DataType) -> str:
    return next(
        (kind for kind, types in _KINDS.items() if isinstance(data_type, types)),
        "other",
    )


def describe_schema(table: DataFrame) -> list[dict]:
    """Return each column's name, 1-based position, data kind and Spark data type."""
    return [
        {
            "column_name": field.name,
            "position": position,
            "data_kind": data_kind(field.dataType),
            "stored_type": field.dataType.simpleString(),
        }
        for position, field in enumerate(table.schema, start=1)
    ]


def compute_column_statistics(table: DataFrame) -> DataFrame:
    """Return each column's schema entry, null count, mean, standard deviation, min and max in one scan.

    NaN counts as null. Timestamps are converted to epoch seconds and have a null standard deviation.
    Columns that are neither numeric nor timestamps have null numeric statistics.
    """
    safe_df = _sanitize_column_names(table)

    def build_stats(entry: dict, field: StructField) -> Column:
        number = _as_number(field)
        stddev = (
            F.lit(None) if entry["data_kind"] == "timestamp" else sample_stddev(number)
        )
        return F.struct(
            *[F.lit(value).alias(name) for name, value in entry.items()],
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            _count_missing(field).alias("null_count"),
            F.avg(number).alias("mean"),
            stddev.cast("double").alias("std"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )

    column_stats = F.array(*map(build_stats, describe_schema(table), safe_df.schema))
    return safe_df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def null_counts(table: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    safe_df = _sanitize_column_names(table)
    counts = F.array(*map(_count_missing, safe_df.schema))
    by_name = safe_df.agg(
        F.map_from_arrays(F.lit(table.columns), counts).alias("counts")
    )
    return by_name.select(F.explode("counts").alias("column_name", "null_count"))


def with_quartiles(column_stats: DataFrame, table: DataFrame) -> DataFrame:
    """Add exact quartiles to the output of ``compute_column_statistics``, with one extra scan for all columns."""
    safe_df = _sanitize_column_names(table)
    exploded = safe_df.select(F.posexplode(F.array(*map(_as_number, safe_df.schema))))
    values = exploded.select(
        (F.col("pos") + 1).alias("position"), F.col("col").alias("value")
    )
    quartiles = exact_percentiles(values, ["position"], "value", QUARTILES)
    return column_stats.join(
        quartiles.select("position", *QUARTILES), "position", "left"
    )


def describe_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each text column's non-null count, distinct count and mode. Ties go to the smallest value."""
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, column_name string, value string"
    placeholders, value_dfs = [], []
    for table_name, table in tables.items():
        safe_df = _sanitize_column_names(table)
        text_columns = {
            original_name: F.col(field.name)
            for original_name, field in zip(table.columns, safe_df.schema)
            if data_kind(field.dataType) == "text"
        }
        placeholders += [
            {"table_name": table_name, "column_name": name} for name in text_columns
        ]
        if text_columns:
            structs = [
                F.struct(F.lit(table_name), F.lit(n), v.alias("value"))
                for n, v in text_columns.items()
            ]
            value_dfs.append(safe_df.select(F.inline(F.array(*structs))))

    # One null placeholder row per column keeps columns with no values in the result.
    unioned = reduce(
        DataFrame.union, value_dfs, records_to_dataframe(spark, placeholders, schema)
    )
    frequencies = unioned.groupBy("table_name", "column_name", "value").agg(
        F.count("value").alias("n")
    )
    mode = F.min(
        F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("negated"), "value"))
    )
    return frequencies.groupBy("table_name", "column_name").agg(
        total("n").alias("value_count"),
        F.count("value").alias("distinct_count"),
        mode["value"].alias("top_value"),
        (-mode["negated"]).alias("top_count"),
    )


def get_first_stored_rows(table: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of a file-backed table, ordered by file path and row index."""
    return _head_with_position(table, limit).select("row.*").toDF(*table.columns)


def to_typed_cells(table: DataFrame, limit: int = 5) -> DataFrame:
    """Unpivot the first ``limit`` rows to ``CELL_SCHEMA``. Kinds without their own value column are cast to text."""

    def build_cell(entry: dict, field: StructField) -> Column:
        kind = entry["data_kind"]
        name = f"row.{field.name}"
        values = dict.fromkeys(("integer", "float", "text", "timestamp"), F.lit(None))
        if kind == "timestamp":
            values[kind] = parse_timestamp_ntz(name, field.dataType)
        elif kind == "float":
            values[kind] = nan_to_null(F.col(name).cast("double"))
        else:
            values[kind if kind in values else "text"] = F.col(name)
        parts = (
            F.col("pos") + 1,
            F.lit(entry["column_name"]),
            F.lit(entry["position"]),
            *values.values(),
        )
        return F.struct(*parts).cast(f"struct<{CELL_SCHEMA}>")

    cells = map(
        build_cell, describe_schema(table), _sanitize_column_names(table).schema
    )
    return _head_with_position(table, limit).select(F.inline(F.array(*cells)))


def _head_with_position(table: DataFrame, limit: int) -> DataFrame:
    safe_df = _sanitize_column_names(table)
    metadata = table.metadataColumn("_metadata")
    indexed = safe_df.select(
        metadata["file_path"], metadata["row_index"], F.struct("*")
    ).toDF("file", "index", "row")
    # Find the first non-empty files without reading any data columns, then scan only those files.
    files = [
        row.file
        for row in indexed.select("file").distinct().orderBy("file").take(limit)
    ]
    head = (
        indexed.filter(F.col("file").isin(files) & (F.col("index") < limit))
        .orderBy("file", "index")
        .limit(limit)
    )

    def compare_positions(left: Column, right: Column) -> Column:
        return F.when(left.dropFields("row") < right.dropFields("row"), -1).otherwise(1)

    sorted_rows = head.agg(
        F.array_sort(F.collect_list(F.struct("*")), compare_positions).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows.row").alias("pos", "row"))


def _sanitize_column_names(table: DataFrame) -> DataFrame:
    """Rename columns by position, since external tables may have dots or backticks in their column names."""
    return table.toDF(*[f"column_{position}" for position in range(len(table.columns))])


def _count_missing(field: StructField) -> Column:
    return F.count_if(
        F.isnull(
            _as_number(field) if data_kind(field.dataType) == "float" else field.name
        )
    )


def _as_number(field: StructField) -> Column:
    kind = data_kind(field.dataType)
    if kind == "timestamp":
        return epoch_seconds(parse_timestamp_ntz(field.name, field.dataType))
    if kind in ("integer", "float"):
        return nan_to_null(F.col(field.name).cast("double"))
    return F.lit(None).cast("double")
