"""Readers for the input tables. They validate required columns and cast types, but never drop rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StructType

from shelfcast.columns import ENTITIES, PAIR_KEY, Entity
from shelfcast.errors import InputError
from shelfcast.functions.dates import parse_timestamp_ntz
from shelfcast.functions.numbers import nan_to_null
from shelfcast.sources.folders import Folder
from shelfcast.sources.parquet import (
    convert_nanosecond_columns,
    read_parquet,
    read_stored_schema,
)
from shelfcast.sources.schemas import TABLES, to_ddl

# A folder with one ``<table>.parquet`` per table, or a mapping from table name to path.
Location = str | Mapping[str, str]

_SALE_IDS = {"internal_store_id": "pdv", "internal_product_id": "produto"}
_SALE_COLUMNS = (*_SALE_IDS, "transaction_date", "quantity")

FORECAST_COLUMNS = {"store_transactions": _SALE_COLUMNS} | {
    e.table: (e.key, *e.attributes) for e in ENTITIES
}
FORECAST_INPUTS = tuple(FORECAST_COLUMNS)

MISSING_COLUMN_MESSAGE = "an arriving file lacks column"
# Spark ignores files this much older than the newest one. Set high so that backfilled files are not skipped.
_MAX_FILE_AGE = "365000d"
# Sentinels that a stream reads instead of null when a file lacks a column. They never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "double": "-1.7976931348623157E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '1111-11-11 11:11:11.111111'",
    "string": "'(shelfcast: no such column)'",
}


def table_path(data: Location, table: str) -> str:
    if not isinstance(data, Mapping):
        return f"{str(data).rstrip('/')}/{table}.parquet"
    if table not in data:
        raise InputError(f"no path was given for table {table}")
    return str(data[table])


def input_paths(spark: SparkSession, data: Location) -> list[Folder]:
    """Return the paths of the input tables that exist at ``data``."""
    paths = (
        Folder(spark, table_path(data, name))
        for name in (data if isinstance(data, Mapping) else TABLES)
    )
    return [path for path in paths if path.exists()]


def read_raw_table(spark: SparkSession, data: Location, table: str) -> DataFrame:
    path = table_path(data, table)
    try:
        return read_parquet(spark, path)
    except AnalysisException as error:
        raise InputError(
            f"cannot read table {table} at {path}: {error.getMessage()}"
        ) from error


def read_table(
    spark: SparkSession,
    data: Location,
    table: str,
    required_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table and conform it to its declared schema. By default, all declared columns are required."""
    raw_df = read_raw_table(spark, data, table)
    path = table_path(data, table)
    missing_columns = [
        name for name in required_columns or TABLES[table] if name not in raw_df.columns
    ]
    if missing_columns:
        raise InputError(
            f"table {table} at {path} lacks column(s) {', '.join(missing_columns)}"
        )
    return _conform_to_schema(raw_df, table)


def get_input_sizes(spark: SparkSession, data: Location) -> dict[str, dict[str, int]]:
    """Return the row and column counts of each raw forecast input, without reading any column data."""
    tables = {name: read_raw_table(spark, data, name) for name in FORECAST_INPUTS}
    return {
        name: {"rows": df.count(), "columns": len(df.columns)}
        for name, df in tables.items()
    }


def read_sale_lines(
    spark: SparkSession, data: Location, *extra_columns: str
) -> DataFrame:
    """Read sale lines as ``pdv, produto, transaction_date, quantity`` plus any ``extra_columns``.

    Ids keep their source type here, because numbers are cheaper to shuffle than strings.
    Downstream aggregates use string ids.
    """
    columns = [
        name
        for name in TABLES["store_transactions"]
        if name in (*_SALE_COLUMNS, *extra_columns)
    ]
    lines_df = read_table(spark, data, "store_transactions", columns)
    return lines_df.select(*columns).withColumnsRenamed(_SALE_IDS)


def read_dimension(
    spark: SparkSession, data: Location, entity: Entity, *extra_columns: str
) -> DataFrame:
    """Read all columns of the store or product dimension, with its key cast to string."""
    dimension_df = read_table(
        spark, data, entity.table, (entity.key, *entity.attributes, *extra_columns)
    )
    return dimension_df.withColumn(entity.key, F.col(entity.key).cast("string"))


def read_dimensions(spark: SparkSession, data: Location) -> dict[Entity, DataFrame]:
    return {entity: read_dimension(spark, data, entity) for entity in ENTITIES}


def read_pair_table(spark: SparkSession, data: Location, table: str) -> DataFrame:
    """Read promotions or stock counts, with the store and product ids cast to string."""
    df = read_table(spark, data, table)
    return df.withColumns({key: F.col(key).cast("string") for key in PAIR_KEY})


def read_feed(spark: SparkSession, data: Location) -> DataFrame:
    """Read the declared columns of the raw transaction feed."""
    return read_table(spark, data, "transaction_feed").select(
        *TABLES["transaction_feed"]
    )


def stream_table(
    spark: SparkSession,
    data: Location,
    table: str,
    files_per_batch: int | None = None,
    required_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Stream a table's ``required_columns`` from a single file or a folder that receives new files.

    Files are processed regardless of age. A file with a missing column fails the stream. Nanosecond
    timestamps are supported if all files use them and at least one file exists at startup.
    """
    source = Folder(spark, table_path(data, table))
    declared_types = {
        name: TABLES[table][name] for name in required_columns or TABLES[table]
    }
    nanos_columns = []
    if not source.exists() or source.has_data_files():
        read_table(spark, data, table, declared_types)
        nanos_columns = [
            name
            for name in read_stored_schema(spark, source.path)[1]
            if name in declared_types
        ]
    source_types = declared_types | dict.fromkeys(nanos_columns, "bigint")
    schema = StructType.fromDDL(to_ddl(source_types))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[source_types[field.name]]
        }

    def require_column(name: str) -> Column:
        error_message = F.concat(
            F.lit(f"{MISSING_COLUMN_MESSAGE} {name}: "), F.col("_metadata.file_path")
        )
        is_missing = F.col(name) == F.expr(
            _MISSING_COLUMN_SENTINELS[source_types[name]]
        )
        return F.when(is_missing, F.raise_error(error_message)).otherwise(F.col(name))

    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    path = f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    stream_df = reader.parquet(path).select(
        *[require_column(name).alias(name) for name in source_types]
    )
    return _conform_to_schema(
        convert_nanosecond_columns(stream_df, nanos_columns), table
    )


def stream_sale_lines(
    spark: SparkSession,
    data: Location,
    files_per_batch: int | None = None,
    *extra_columns: str,
) -> DataFrame:
    lines_df = stream_table(
        spark,
        data,
        "store_transactions",
        files_per_batch,
        (*_SALE_COLUMNS, *extra_columns),
    )
    return lines_df.withColumnsRenamed(_SALE_IDS)


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    declared_types = TABLES[table]
    return df.withColumns(
        {
            field.name: _cast_to_declared_type(
                field.name, field.dataType, declared_types[field.name]
            )
            for field in df.schema
            if field.name in declared_types
        }
    )


def _cast_to_declared_type(
    name: str, source_type: DataType, declared_type: str
) -> Column:
    column = F.col(name)
    if declared_type in ("timestamp_ntz", "date"):
        return parse_timestamp_ntz(name, source_type).cast(declared_type)
    if declared_type == "double":
        return nan_to_null(column.cast("double"))
    if declared_type == "bigint":
        # Ids may be stored as strings. Tools without nullable integers store them as floats.
        return (
            column.cast("decimal(38,0)")
            if isinstance(source_type, FractionalType)
            else column
        )
    return column.cast(declared_type)
