from __future__ import annotations

import csv
from pathlib import Path

import pytest
from shelfcast.plans.baselines import (
    baseline_forecast_export,
    forecast_summary,
    january_forecast_accuracy,
)
from shelfcast.plans.baselines_sql import FORECAST_SUMMARY, JANUARY_FORECAST_ACCURACY
from tests.support import assert_tables_equal, run_sql, collect_sorted_rows

SCHEMA = "week int, pdv string, produto string, quantidade bigint"
ROWS = [
    (2, "1", "a;b", 5),
    (1, None, " x ", 4),
    (1, "2", None, 3),
    (1, "2", 'q"é', 2),
    (1, "10", "7", 1),
]
EXPECTED_CSV = 'week;pdv;produto;quantidade\n1;10;7;1\n1;2;"q""é";2\n1;2;;3\n1;; x ;4\n2;1;"a;b";5\n'


def test_line_numbers_follow_part_file_order(
    spark, small, folder, as_if_large, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 2048})
    baseline_forecast_export(spark, small, folder.path)
    numbered_rows = collect_sorted_rows(
        baseline_forecast_export(spark, small, folder.path)
    )

    lines = []
    part_files = sorted(Path(folder.path).glob("part-*"))
    for part_file in part_files:
        header, *rows = csv.reader(
            part_file.read_text("utf-8").splitlines(), delimiter=";"
        )
        assert header == ["week", "pdv", "produto", "quantidade"]
        lines += [
            (int(week), pdv or None, produto or None, int(units))
            for week, pdv, produto, units in rows
        ]
    assert len(part_files) > 1
    assert numbered_rows == [
        (line_number, *line) for line_number, line in enumerate(lines, start=1)
    ]
    assert lines == sorted(
        lines, key=lambda line: [(value is None, value) for value in line[:3]]
    )


def test_exported_forecast_summary_and_accuracy_match_sql(spark, awkward, folder):
    baseline_forecast_export(spark, awkward, folder.path)
    assert_tables_equal(
        forecast_summary(spark, {}, delivery=folder.path),
        run_sql(FORECAST_SUMMARY, awkward),
    )
    accuracy_df = january_forecast_accuracy(spark, awkward, delivery=folder.path)
    assert_tables_equal(accuracy_df, run_sql(JANUARY_FORECAST_ACCURACY, awkward))
