from __future__ import annotations

import re
from pathlib import Path

from shelfcast.catalog import get_all_jobs
from shelfcast.cli import build_parser, main
from tests.support import collect_sorted_rows


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )


def test_options_are_passed_to_job(spark, worked, tmp_path):
    output_path = tmp_path / "forecast.csv"
    options = [
        "--output",
        str(output_path),
        "--single-file",
        "--year",
        "2023",
        "--horizon",
        "2",
    ]
    assert main(["baseline_forecast_export", "--data", worked, *options], spark) == 0
    assert (
        output_path.read_text()
        == "week;pdv;produto;quantidade\n1;2;100;99\n2;2;100;99\n"
    )


def test_accepts_per_table_paths_and_saves_result(spark, worked, tmp_path):
    table_args = [
        "--table",
        "store_transactions",
        f"{worked}/store_transactions.parquet",
    ]
    options = [
        "--origins",
        "1",
        "4",
        "--horizon",
        "1",
        "--save",
        str(tmp_path / "result"),
    ]
    assert main(["baseline_rolling_backtest", *table_args, *options], spark) == 0
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(saved_df, "origin_week", "pair_count") == [
        (1, 4),
        (4, 5),
    ]


def test_user_error_prints_message_without_traceback(spark, capsys):
    assert main(["store_stats"], spark) == 1
    assert (
        capsys.readouterr().err
        == "error: no path was given for table store_transactions\n"
    )
