from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.errors import InputError, SettingsError
from shelfcast.plans.loading import raw_export_ingest
from shelfcast.sources.inputs import FORECAST_INPUTS
from tests.support import assert_tables_equal, collect_sorted_rows


def write_raw_export(source_dir: str, export_dir, tables=FORECAST_INPUTS) -> str:
    """Split each table into two generically named files, the second with nanosecond timestamps."""
    export_dir.mkdir()
    for index, name in enumerate(tables):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        ns_schema = pa.schema(
            f.with_type(pa.timestamp("ns")) if pa.types.is_timestamp(f.type) else f
            for f in table.schema
        )
        pq.write_table(table.slice(0, 2), export_dir / f"file {index}")
        pq.write_table(
            table.slice(2).cast(ns_schema), export_dir / f"part-{index}.snappy.parquet"
        )
    return str(export_dir)


def test_ingest_loads_all_rows_and_columns_idempotently(
    spark, worked, tmp_path, folder
):
    export_dir = write_raw_export(worked, tmp_path / "export")
    raw_export_ingest(spark, export_dir, folder.path)
    daily_summary = collect_sorted_rows(
        raw_export_ingest(spark, {"export": export_dir}, folder.path)
    )
    for name in FORECAST_INPUTS:
        assert_tables_equal(
            *(
                spark.read.parquet(f"{base_dir}/{name}.parquet")
                for base_dir in (folder.path, worked)
            )
        )
    monday = datetime(2022, 1, 3)
    assert daily_summary[0] == (None, 1, 99, None, None, None, 1)
    assert daily_summary[3] == (date(2022, 1, 3), 4, 10, monday, monday, None, 3)


def test_ingest_rejects_missing_table_unrecognized_file_and_overlapping_output(
    spark, worked, tmp_path
):
    export_dir = write_raw_export(worked, tmp_path / "export", FORECAST_INPUTS[:2])
    with pytest.raises(InputError, match="no file of table.* products"):
        raw_export_ingest(spark, export_dir)
    pq.write_table(pa.table({"pdv": [1]}), f"{export_dir}/stray")
    with pytest.raises(InputError, match="stray do not fit"):
        raw_export_ingest(spark, export_dir)
    with pytest.raises(SettingsError, match="overlaps"):
        raw_export_ingest(spark, export_dir, f"{export_dir}/tables")
