"""Reader for a raw export: a folder of Parquet files whose names do not identify their tables."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from shelfcast.errors import InputError
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import FORECAST_COLUMNS
from shelfcast.sources.parquet import read_footer_types, read_parquet
from shelfcast.workspace import map_concurrently


def read_export(export_dir: Folder) -> dict[str, DataFrame]:
    """Match files to the forecast's input tables by schema and return the full tables. Only footers are read here."""
    if not export_dir.exists():
        raise InputError(f"the export {export_dir.path} does not exist")

    def read_footer(uri: str) -> dict[str, str]:
        try:
            return read_footer_types(export_dir.spark, uri)
        except Py4JJavaError as error:
            raise InputError(
                f"cannot read {uri} as Parquet: {error.java_exception.getMessage()}"
            ) from error

    files = sorted(export_dir.data_files())
    table_files = {table: defaultdict(list) for table in FORECAST_COLUMNS}
    for uri, column_types in zip(
        files, map_concurrently(export_dir.spark, read_footer, files)
    ):
        matches = [
            table
            for table, required in FORECAST_COLUMNS.items()
            if column_types.keys() >= set(required)
        ]
        if len(matches) != 1:
            raise InputError(
                f"the columns of {uri} do not fit exactly one table: {', '.join(column_types)}"
            )
        table_files[matches[0]][tuple(column_types.values())].append(unquote(uri))
    if missing_tables := [
        table for table, paths_by_schema in table_files.items() if not paths_by_schema
    ]:
        raise InputError(
            f"the export {export_dir.path} has no file of table(s) {', '.join(missing_tables)}"
        )

    def read_and_union(paths_by_schema: dict[tuple, list[str]]) -> DataFrame:
        dfs = (
            read_parquet(export_dir.spark, *paths) for paths in paths_by_schema.values()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    return {
        table: read_and_union(paths_by_schema)
        for table, paths_by_schema in table_files.items()
    }
