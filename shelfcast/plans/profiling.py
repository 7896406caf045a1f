"""Exact profiling of the input tables, plus cheaper approximations for very large datasets."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import Season
from shelfcast.operators.panel import drop_null_keys
from shelfcast.operators.profiling import (
    CELL_SCHEMA,
    compute_column_statistics,
    describe_text,
    get_first_stored_rows,
    to_typed_cells,
    with_quartiles,
)
from shelfcast.operators.sketches import (
    estimate_active_counts,
    approximate_profile,
    estimate_product_quantiles,
    weekly_sketches,
)
from shelfcast.plans.common import read_history_lines, read_series
from shelfcast.plans.reports import store_report
from shelfcast.sources.inputs import (
    FORECAST_INPUTS,
    Location,
    read_raw_table,
    read_sale_lines,
    table_path,
)
from shelfcast.sources.parquet import read_parquet
from shelfcast.sources.tables import records_to_dataframe, write_table
from shelfcast.workspace import map_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

# Spark error conditions for an input that is missing, corrupt or uses an unsupported type.
_UNREADABLE_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|PARQUET_TYPE_).*"
)
_PROFILE_SCHEMA = (
    "table_name string, column_name string, position int, data_kind string, stored_type string, "
    "row_count bigint, column_count int, null_count bigint, mean double, std double, "
    "min_value double, q1 double, median double, q3 double, max_value double, "
    "readable boolean, error string"
)


@dataclass(frozen=True)
class TableProfile:
    """Column statistics and preview rows for an input table, or the error if it is unreadable."""

    name: str
    columns: list[Row] = field(default_factory=list)
    preview: list[Row] = field(default_factory=list)
    error: str | None = None

    def records(self) -> list[dict]:
        table_metadata = {
            "table_name": self.name,
            "readable": self.error is None,
            "error": self.error,
        }
        return [table_metadata | column.asDict() for column in self.columns] or [
            table_metadata
        ]

    def overview(self) -> dict:
        return {
            "table_name": self.name,
            "error": self.error,
            "stored_types": {
                column.column_name: column.stored_type for column in self.columns
            },
            "preview": [
                [None if value is None else str(value) for value in row]
                for row in self.preview
            ],
        }

    def __str__(self) -> str:
        if self.error:
            return f"{self.name} is unreadable: {self.error}"
        schema = ", ".join(
            f"{column.column_name} {column.stored_type}" for column in self.columns
        )
        return "\n  ".join(
            [f"{self.name} ({schema})", *[str(tuple(row)) for row in self.preview]]
        )


def profile_file(spark: SparkSession, name: str, path: str) -> TableProfile:
    """Profile one Parquet input, starting with a full scan to detect corruption anywhere in the data."""
    try:
        df = read_parquet(spark, path)
        stats = compute_column_statistics(df)
        collected_stats = records_to_dataframe(
            spark, map(Row.asDict, stats.collect()), stats.schema.toDDL()
        )
    except (PySparkException, Py4JJavaError) as error:
        profile = TableProfile(name, error=_get_unreadable_reason(error))
    else:
        columns = sorted(
            with_quartiles(collected_stats, df).collect(),
            key=lambda column: column.position,
        )
        profile = TableProfile(name, columns, get_first_stored_rows(df).collect())
    log.log(logging.WARNING if profile.error else logging.INFO, "%s", profile)
    return profile


def profile_files(
    spark: SparkSession, paths: Sequence[str | tuple[str, str]]
) -> list[TableProfile]:
    """Profile Parquet inputs concurrently, continuing past any that are unreadable.

    Each entry is a ``(name, path)`` tuple or a path, in which case the file stem is used as the name.
    """
    return map_concurrently(
        spark, lambda entry: profile_file(spark, *entry), _to_named_paths(paths)
    )


def preview_files(
    spark: SparkSession, paths: Sequence[str | tuple[str, str]]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the first rows of each Parquet input as typed cells, plus the error for each unreadable input."""
    previews = [records_to_dataframe(spark, [], f"table_name string, {CELL_SCHEMA}")]
    read_errors = {}
    for name, path in _to_named_paths(paths):
        try:
            cells = to_typed_cells(read_parquet(spark, path)).select(
                F.lit(name).alias("table_name"), "*"
            )
            previews.append(spark.createDataFrame(cells.toArrow(), cells.schema))
        except (PySparkException, Py4JJavaError) as error:
            read_errors[name] = _get_unreadable_reason(error)
            log.warning("%s is unreadable: %s", name, read_errors[name])
    return reduce(DataFrame.union, previews), read_errors


def tabulate_profiles(
    spark: SparkSession, profiles: Sequence[TableProfile]
) -> DataFrame:
    """Return one row per column of each readable input and one row per unreadable input."""
    return records_to_dataframe(
        spark, [row for p in profiles for row in p.records()], _PROFILE_SCHEMA
    )


def profile_tables(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    extra_paths: Sequence[str] = (),
) -> DataFrame:
    """Profile the shape, schema, null counts and statistics of the forecast inputs and ``extra_paths``.

    Each input's stored types and five-row preview are written to ``<output>/previews.json``.
    """
    named_paths = [(table, table_path(data, table)) for table in FORECAST_INPUTS]
    profiles = profile_files(spark, [*named_paths, *extra_paths])
    previews = [profile.overview() for profile in profiles]
    (
        resolve_output_folder(spark, data, output, "profile") / "previews.json"
    ).replace_json(previews)
    return tabulate_profiles(spark, profiles)


def input_previews(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    extra_paths: Sequence[str] = (),
) -> DataFrame:
    """Return the first five stored rows of the forecast inputs and ``extra_paths`` as typed cells.

    Inputs that cannot be read are listed in ``<output>/report.json``.
    """
    folder = resolve_output_folder(spark, data, output, "previews")
    cells, read_errors = preview_files(
        spark, [*((t, table_path(data, t)) for t in FORECAST_INPUTS), *extra_paths]
    )
    store_report(folder, unreadable=read_errors)
    return cells


def profile_text_columns(
    spark: SparkSession,
    data: Location,
    tables: Sequence[str] = ("stores", "products", "transaction_feed"),
) -> DataFrame:
    """Compute the non-null count, distinct count and most frequent value of each string column."""
    return describe_text(
        {table: read_raw_table(spark, data, table) for table in tables}
    )


def approx_input_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Profile quantity and revenue in one scan, using approximate percentiles and distinct counts."""
    return approximate_profile(
        read_sale_lines(spark, data, "revenue"), ["quantity", "revenue"]
    )


def approx_active_counts(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
) -> DataFrame:
    """Write compact weekly sketches and estimate weekly and cumulative counts of active stores and pairs."""
    sketches = weekly_sketches(drop_null_keys(read_history_lines(spark, data, season)))
    stored_sketches = write_table(
        sketches, resolve_output_folder(spark, data, output, "weekly-sketches")
    )
    return estimate_active_counts(stored_sketches, season.last_week)


def approx_product_quantiles(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Estimate quantiles of each product's weekly per-store demand for use as stock targets."""
    return estimate_product_quantiles(read_series(spark, data, season))


def _to_named_paths(paths: Sequence[str | tuple[str, str]]) -> list[tuple[str, str]]:
    return [
        (PurePosixPath(path).stem, path) if isinstance(path, str) else path
        for path in paths
    ]


def _get_unreadable_reason(error: Exception) -> str:
    """Return the error message for an unreadable input. Re-raise other errors, such as cluster failures."""
    if error_match := _UNREADABLE_ERROR_PATTERN.search(str(error)):
        return error_match[0]
    raise error
