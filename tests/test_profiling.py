from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast import workspace
from shelfcast.errors import InputError
from shelfcast.plans import steps
from shelfcast.plans.profiling import (
    input_previews,
    profile_files,
    profile_tables,
    tabulate_profiles,
)
from tests.support import NAN, get_executed_plan, collect_sorted_rows


def test_reports_unreadable_inputs_and_profiles_readable_ones(spark, worked, tmp_path):
    # Create two corrupt files: one is not Parquet, and the other has its pages zeroed out.
    (tmp_path / "text.parquet").write_text("not parquet")
    pq.write_table(pa.table({"n": range(1000)}), tmp_path / "zeroed.parquet")
    valid_bytes = (tmp_path / "zeroed.parquet").read_bytes()
    (tmp_path / "zeroed.parquet").write_bytes(
        valid_bytes[:4] + bytes(500) + valid_bytes[504:]
    )

    unreadable_paths = [
        str(tmp_path / f"{name}.parquet") for name in ("absent", "text", "zeroed")
    ]
    profiles = profile_files(
        spark, [*unreadable_paths, f"{worked}/store_transactions.parquet"]
    )
    assert [bool(profile.error) for profile in profiles] == [True, True, True, False]
    assert len(profiles[-1].preview) == 5

    profiles_df = tabulate_profiles(spark, profiles)
    assert profiles_df.filter("readable").count() == 6
    unreadable_rows = collect_sorted_rows(
        profiles_df.filter("NOT readable"), "table_name", "column_name", "row_count"
    )
    assert unreadable_rows == [
        ("absent", None, None),
        ("text", None, None),
        ("zeroed", None, None),
    ]


def test_profiles_mixed_types_and_special_column_names(spark, tmp_path):
    columns = {
        "unit.price": [Decimal(1), Decimal(2), Decimal(3), Decimal(10)],
        "`day`": [date(1970, 1, 2), None, None, None],
        "nothing": pa.array([NAN, None, NAN, None], pa.float32()),
        "flag": [True, None, False, True],
        "tags": [["a"], [], None, ["b"]],
        "text": ["", None, "nan", "x"],
    }
    pq.write_table(pa.table(columns), tmp_path / "mixed.parquet")
    (profile,) = profile_files(spark, [("any name", str(tmp_path / "mixed.parquet"))])
    assert [
        (c.column_name, c.data_kind, c.null_count, c.q1, c.median, c.q3)
        for c in profile.columns
    ] == [
        ("unit.price", "float", 0, 1.75, 2.5, 4.75),
        ("`day`", "timestamp", 3, 86400, 86400, 86400),
        ("nothing", "float", 4, None, None, None),
        ("flag", "boolean", 1, None, None, None),
        ("tags", "other", 1, None, None, None),
        ("text", "text", 1, None, None, None),
    ]


def test_profiles_nanosecond_timestamps_floored_to_microseconds(spark, tmp_path):
    pq.write_table(
        pa.table({"at": pa.array([-1, 1_999, None], pa.timestamp("ns"))}),
        tmp_path / "a b%.parquet",
    )
    (profile,) = profile_files(spark, [str(tmp_path / "a b%.parquet")])
    assert [(c.data_kind, c.min_value, c.max_value) for c in profile.columns] == [
        ("timestamp", -1e-6, 1e-6)
    ]


def test_scratch_dir_failure_is_not_reported_as_unreadable_input(
    spark, worked, tmp_path, monkeypatch
):
    (tmp_path / "file").touch()
    monkeypatch.setattr(
        workspace, "scratch_path", lambda *_: str(tmp_path / "file" / "scratch")
    )
    with pytest.raises(Exception, match="scratch|not a directory"):
        profile_tables(spark, worked, str(tmp_path / "output"))


def test_input_statistics_raises_on_missing_table(spark, worked, tmp_path):
    data = {name: f"{worked}/{name}.parquet" for name in ("stores", "products")}
    with pytest.raises(InputError, match="store_transactions"):
        steps.input_statistics(
            spark, data | {"store_transactions": str(tmp_path / "absent")}
        )


@pytest.mark.parametrize("job", [steps.input_shapes, steps.input_schemas])
def test_shape_and_schema_jobs_prune_all_columns(spark, worked, job):
    assert set(
        re.findall(r"ReadSchema: (\S+)", get_executed_plan(job(spark, worked)))
    ) == {"struct<>"}


def test_previews_preserve_file_and_row_order(spark, empty, tmp_path, folder, settings):
    settings({"spark.sql.files.maxPartitionBytes": 512})
    (tmp_path / "odd").mkdir()
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 1)
    for name, ids in (("b", range(2**53 + 1, 2**53 + 50)), ("a", [9, 9, None])):
        columns = {
            "the.id": list(ids),
            "x": [NAN] * len(ids),
            "text": [""] * len(ids),
            "at": [timestamp] * len(ids),
        }
        pq.write_table(pa.table(columns), tmp_path / "odd" / name, row_group_size=1)
    cells_df = input_previews(
        spark, empty, folder.path, [str(tmp_path / "odd"), str(tmp_path / "absent")]
    )
    assert collect_sorted_rows(
        cells_df.filter("position = 1"), "row_no", "integer_value"
    ) == list(enumerate([9, 9, None, 2**53 + 1, 2**53 + 2], start=1))
    assert [
        tuple(row.values())
        for row in cells_df.filter("row_no = 3")
        .orderBy("position")
        .toArrow()
        .to_pylist()
    ] == [
        ("odd", 3, "the.id", 1, None, None, None, None),
        ("odd", 3, "x", 2, None, None, None, None),
        ("odd", 3, "text", 3, None, None, "", None),
        ("odd", 3, "at", 4, None, None, None, timestamp),
    ]
    assert cells_df.count() == 20 and list(
        json.loads((folder / "report.json").read_bytes())["unreadable"]
    ) == ["absent"]
