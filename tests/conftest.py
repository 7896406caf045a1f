from __future__ import annotations

import os
import threading
from dataclasses import replace
from pathlib import Path

import pytest

from shelfcast.config import QUICK, ForestSettings
from shelfcast.session import build_session
from shelfcast.sources.folders import Folder
from tests import samples
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with daylight saving to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def lose_executors_before(spark, monkeypatch):
    """Drop all cached blocks and shuffle output before each call to a method, and count the evicted RDDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    lock = threading.Lock()

    def evict_rdd(rdd_id: int) -> bool:
        block_manager = spark_env.blockManager()
        first_block = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        was_cached = block_manager.getStatus(first_block).isDefined()
        block_manager.removeRdd(rdd_id)
        return was_cached

    def patch_method(target_class: type, method_name: str) -> list[int]:
        original = getattr(target_class, method_name)
        eviction_counts = []

        def call_after_executor_loss(*args, **kwargs):
            with lock:
                eviction_counts.append(
                    sum(map(evict_rdd, spark.sparkContext._jsc.getPersistentRDDs()))
                )
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                return original(*args, **kwargs)

        monkeypatch.setattr(target_class, method_name, call_after_executor_loss)
        return eviction_counts

    return patch_method


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


def sample_folder(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir) / name)


@pytest.fixture(scope="session")
def small():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def worked(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **samples.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"), **samples.generate_known_signal_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_preset():
    """Return a preset with a minimal forest, for tests that do not depend on model size."""
    return replace(QUICK, forest=ForestSettings(trees=3, max_depth=5), validate=True)
