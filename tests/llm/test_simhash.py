from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.bk_tree import BKTree
from shelfcast.llm.components import EDGE_SCHEMA, connected_components
from shelfcast.llm.simhash import (
    SimHashSettings,
    _route_to_shards,
    _expand_mask,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import get_executed_plan, collect_sorted_rows

COLUMNS = ("doc_id", "fingerprint", "component_id")


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_cluster(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct, find_near_duplicate_pairs(distinct, 2)
    )
    return sort_rows(
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    i
                    for i, v in fingerprints
                    if v in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = np.array(generate_clustered_fingerprints(400)).view(np.uint64)
    tree = BKTree.from_bytes(BKTree.build(fingerprints[::2]).to_bytes())
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints[::2]
        if int(a ^ b).bit_count() <= radius
    ]
    assert sorted(zip(*tree.search(fingerprints, radius))) == sorted(expected)


@pytest.mark.parametrize("keys_needed", [0, 10**9])
def test_any_two_bit_flips_leave_at_least_one_mask_unaffected(keys_needed):
    masks = [mask % 2**64 for mask in _expand_mask(0, 2, keys_needed)]
    assert all(2 ** mask.bit_count() > keys_needed for mask in masks)
    assert all(
        any(not mask & (1 << a | 1 << b) for mask in masks)
        for a, b in combinations(range(64), 2)
    )


@pytest.mark.parametrize(("radius", "broadcast_bytes"), [(2, 1 << 20), (3, 0)])
def test_oversized_shards_preserve_connectivity(
    spark, as_if_large, radius, broadcast_bytes
):
    fingerprints = generate_clustered_fingerprints(500)
    settings = SimHashSettings(
        max_distance=radius, tree_size=8, broadcast_bytes=broadcast_bytes
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "node long"),
        settings,
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges)
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )
    assert ("BroadcastHashJoin" in get_executed_plan(edges)) == bool(broadcast_bytes)


def test_skewed_bucket_is_split(spark):
    shared_bits = F.when(F.col("id") % 3 == 0, _expand_mask(0, 2, 0)[0]).otherwise(0)
    nodes = spark.range(30_000).select(
        F.xxhash64("id").bitwiseOR(shared_bits).alias("node")
    )
    shard_sizes = (
        _route_to_shards(nodes, SimHashSettings(tree_size=100)).groupBy("shard").count()
    )
    max_shard_size, total_entries = shard_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_shard_size < 100 and total_entries < 4 * 30_000


def test_finds_connected_components_spanning_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, 400 + i) for i in range(30)),
        (7_000, 7_000),
        (401, 500),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA).repartition(4), links_per_task=20
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_clusters_edge_case_rows_and_incrementally_edited_text(spark):
    words = generate_text(5, 1_500).split()
    edited_rows = []
    for step in range(25):
        words[50 * step] = "CHANGED"
        edited_rows.append((200 - step, " ".join(words)))
    rows = [*EDGE_CASE_ROWS, *edited_rows, (30, "two\nwords"), (31, "école")]
    expected = brute_force_cluster(rows)
    assert (
        collect_sorted_rows(find_near_duplicates(documents(spark, rows)), *COLUMNS)
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small):
    expected = brute_force_cluster(
        collect_sorted_rows(jobs.read(spark, small), "doc_id", "text")
    )
    assert collect_sorted_rows(jobs.near_duplicates(spark, small)) == [
        (*row, row[0] == row[2]) for row in expected
    ]
