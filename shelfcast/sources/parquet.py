"""Readers for Parquet written by other tools, including files with nanosecond timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing, suppress
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import midnight


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, rounding nanosecond timestamps (which Spark rejects) down to microseconds."""
    with suppress(AnalysisException):
        return spark.read.parquet(*paths)
    schema, nanos_columns = read_stored_schema(spark, *paths)
    return convert_nanosecond_columns(
        spark.read.schema(schema).parquet(*paths), nanos_columns
    )


def read_stored_schema(
    spark: SparkSession, *paths: str
) -> tuple[StructType, list[str]]:
    """Return the files' schema with nanosecond timestamps typed as bigint, and the names of those columns."""
    try:
        return spark.read.parquet(*paths).schema, []
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    # Merge schemas so that files with conflicting timestamp units fail instead of being misread.
    merged_df = isolated_session.read.parquet(*paths, mergeSchema=True)
    column_types = read_footer_types(spark, min(merged_df.inputFiles()))
    return merged_df.schema, [
        name for name, dtype in column_types.items() if "TIMESTAMP(NANOS" in dtype
    ]


def read_footer_types(spark: SparkSession, uri: str) -> dict[str, str]:
    """Read a file's footer and map each column name to its Parquet type declaration."""
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return {
            field.getName(): str(field)
            for field in reader.getFileMetaData().getSchema().getFields()
        }


def convert_nanosecond_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def nanos_to_timestamp(name: str) -> Column:
        nanos = F.col("`" + name.replace("`", "``") + "`")
        micros = F.call_function("div", nanos, F.lit(1000)) - (nanos % 1000 < 0).cast(
            "int"
        )
        return F.timestamp_add("MICROSECOND", micros, midnight(date(1970, 1, 1)))

    return df.withColumns({name: nanos_to_timestamp(name) for name in columns})
