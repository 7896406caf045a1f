from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from shelfcast.errors import StoredDataError
from shelfcast.llm import jobs
from shelfcast.llm.exact_dedup import DigestIndex, find_exact_duplicates
from shelfcast.llm.jobs_sql import EXACT_DUPLICATES
from shelfcast.llm.perfect_hash import PerfectHash
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import assert_tables_equal, collect_sorted_rows

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_deduplicate(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(
            re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
        ).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return sort_rows(
        (member[2], min(members)[2], len(members), rank == 0, digest)
        for digest, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    digests[:, :3] = 7
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 3.5 * count + 128


def test_handles_edge_case_rows_ties_and_skew(spark, as_if_large):
    ties = [
        (20, "a b"),
        (21, "a\tb "),
        (22, " ab\n"),
        (None, "a  b"),
        (23, "a b"),
        (24, "A b"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *ties,
        *((100 + i, "hot" + " " * (i % 7)) for i in range(300)),
    ]
    actual = find_exact_duplicates(documents(spark, rows), slots_per_shard=4)
    assert collect_sorted_rows(actual, *COLUMNS) == brute_force_deduplicate(rows)


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_deduplicates_against_history_and_within_batch(spark, folder):
    first_index = folder / "first"
    second_index = folder / "second"
    find_exact_duplicates(
        documents(spark, [(i, f"old {i}") for i in range(200)]), output=first_index.path
    )
    # Most of the many unseen texts hash to an occupied slot, so only their digests distinguish them.
    new_rows = [(1_000, "old     7"), (1_001, "old7"), (1_002, "new"), (1_003, "n e w")]
    new_rows += [(2_000 + i, f"stranger {i}") for i in range(200)]
    actual = collect_sorted_rows(
        find_exact_duplicates(
            documents(spark, new_rows), first_index.path, second_index.path
        ),
        *COLUMNS[:4],
    )
    assert actual[:4] == [
        (1_000, 7, 3, False),
        (1_001, 7, 3, False),
        (1_002, 1_003, 2, False),
        (1_003, 1_003, 2, True),
    ]
    assert actual[4:] == [(2_000 + i, 2_000 + i, 1, True) for i in range(200)]
    assert [
        DigestIndex.open(index).slot_count() for index in (first_index, second_index)
    ] == [200, 401]


def test_rejects_incomplete_index(spark, folder):
    with pytest.raises(StoredDataError, match="not a complete"):
        find_exact_duplicates(documents(spark, []), history=folder.path)


def test_job_matches_reference_query(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        assert_tables_equal(
            jobs.exact_duplicates(spark, medium),
            connection.sql(EXACT_DUPLICATES).to_arrow_table(),
        )
