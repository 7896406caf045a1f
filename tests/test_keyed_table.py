from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import records_to_dataframe
from tests.support import fail_once, collect_sorted_rows

SCHEMA = "key string, value int"


def rows(spark, values: dict):
    return records_to_dataframe(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def test_upserts_and_deletes_match_dict_across_compactions(spark, folder):
    rng = random.Random(1)
    table = KeyedTable(
        folder, SCHEMA, ("key",), "length(key)", compact_every=2, keep_versions=2
    )
    expected = {}
    assert not table.exists() and table.read().count() == 0
    for step in range(8):
        *upserted_keys, deleted_key = rng.sample([None, "", "a", "b", "c"], 3)
        table.upsert(
            rows(spark, dict.fromkeys(upserted_keys, step)),
            withdrawn=rows(spark, {deleted_key: 0}),
        )
        expected |= dict.fromkeys(upserted_keys, step)
        expected.pop(deleted_key, None)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            rows(spark, expected)
        )
    assert table.superseded()
    table.expire()
    assert not table.superseded() and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(rows(spark, expected))


def test_versions_from_previous_run_are_listed_but_not_deleted(spark, folder):
    for value in range(2):
        table = KeyedTable(folder, SCHEMA, ("key",), compact_every=1, keep_versions=0)
        table.upsert(rows(spark, {"a": value}))
    assert table.superseded() == [f"{folder.path}/0000000001"]


def test_upsert_writes_only_changed_rows(spark, folder):
    table = KeyedTable(folder, SCHEMA, ("key",))
    table.upsert(rows(spark, {str(i): i for i in range(100)}))
    table.upsert(rows(spark, {"5": -1}))
    assert spark.read.parquet(str(sorted(Path(folder.path).iterdir())[-1])).count() == 1


def test_failed_upsert_leaves_table_unchanged(spark, folder, monkeypatch):
    table = KeyedTable(folder, SCHEMA, ("key",))
    table.upsert(rows(spark, {"a": 1}))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            rows(spark, {"a": 2}).withColumn("value", F.raise_error("lost").cast("int"))
        )
    with fail_once(monkeypatch, Folder, "seal"):
        table.upsert(rows(spark, {"a": 3, "b": 3}))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(rows(spark, {"c": 4}))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 4)]
