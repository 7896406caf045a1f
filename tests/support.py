"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfcast.plans.common_sql import build_query
from shelfcast.sources.schemas import TABLES

NAN = math.nan

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates may be ISO strings; short rows are null-padded."""
    rows = list(rows)
    columns = {}
    for index, (name, dtype) in enumerate(TABLES[table_name].items()):
        values = [row[index] if index < len(row) else None for row in rows]
        if dtype in ("date", "timestamp_ntz"):
            iso_strings = pa.array(
                [value and str(value) for value in values], pa.string()
            )
            columns[name] = iso_strings.cast(_ARROW_TYPES[dtype])
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            build_arrow_table(table_name, rows.pop(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the tables in ``data_dir``, each a Parquet file or directory."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    """Run a query over the shared relations, such as ``panel``, and return a pandas DataFrame."""
    return run_sql(build_query(query), data_dir).to_pandas()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in expected.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if name in double_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            rows = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in rows if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as row tuples, sorted ascending with nulls first."""
    selected = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


@contextmanager
def fail_once(
    monkeypatch: pytest.MonkeyPatch, owner: object, name: str, on_call: int = 1
) -> Iterator[None]:
    """Inject a failure into call number ``on_call`` of ``owner.name`` and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == on_call:
            raise RuntimeError("planted failure")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planted failure"
    ):
        patch.setattr(owner, name, call_or_fail)
        yield


def spearman_correlation(x: pd.Series, y: pd.Series) -> float:
    return x.rank().corr(y.rank())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
