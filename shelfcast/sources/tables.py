"""Helpers for creating, writing and reading plain output tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import StoredDataError
from shelfcast.sources.folders import Folder


def write_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the stored table."""
    folder.require_replaceable()
    df.write.mode("overwrite").parquet(folder.path)
    folder.mark_as_output()
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def read_output_table(folder: Folder) -> DataFrame:
    if not folder.exists():
        raise StoredDataError(f"the stored table {folder.path} is missing")
    return folder.spark.read.parquet(folder.path)


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as scores or a calendar. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(record) for record in records], to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(arrow_table, struct_type)
