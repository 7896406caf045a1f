"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.errors import SettingsError
from shelfcast.functions.numbers import total
from shelfcast.llm.bk_tree import BKTree
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_local_edges,
)
from shelfcast.llm.corpus import (
    get_shuffle_partitions,
    salt_shards,
    text_hash,
    select_texts,
)
from shelfcast.llm.tasks import Batches, Columns, map_batches, map_texts
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import materialize, release

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_SEARCH = 256
_HOT_SHARD_TREES = 4
# At distance 2, the fourth level's masks leave 13 bits free, so at most 8,192 fingerprints share a key.
_ROUTING_LEVELS = 4


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``max_distance`` determine the result; the other settings only tune execution."""

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 2_048
    broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise SettingsError(
                "shingles need a word at least, and the distance must be from 0 to 15"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id, kept, text_hash`` for each row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is marked ``kept``.
    It is null only if all ids in the component are null. Texts without words have fingerprint zero and are
    matched like any other. Identical fingerprints are deduplicated before the search.
    """
    doc_nodes = materialize(fingerprints(docs, settings.shingle_words), "fingerprints")
    distinct_nodes = materialize(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    node_roots = connected_components(
        find_near_duplicate_edges(distinct_nodes.select("node"), settings)
    )
    with_roots = join_lookup(distinct_nodes, node_roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    min_ids = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(
        join_lookup(with_roots, min_ids, ["root"]).select("node", "component_id"),
        "components",
    )
    release(distinct_nodes, node_roots)
    return join_lookup(doc_nodes, components, ["node"]).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_hash",
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id, text_hash, node`` for each row, where ``node`` is the SimHash as a signed 64-bit integer."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "node": np.frombuffer(packed, "<i8"),
        }

    return map_texts(
        select_texts(docs, text_hash()),
        hash_batch,
        "doc_id long, text_hash long, node long",
    )


def find_near_duplicate_edges(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges over the distinct fingerprints in ``nodes`` with the same connectivity as all near-duplicate pairs.

    Each fingerprint is routed to a few shards that together contain all its neighbours. A shard has one BK-tree,
    or is salted into several if it is large. Each tree is probed locally with its own fingerprints. For searches
    across a shard's trees, the target trees are broadcast if their total size fits in ``broadcast_bytes``, and
    shuffled otherwise. Each search emits only a spanning forest of its matches.
    """
    salted, salt_counts = salt_shards(
        _route_to_shards(nodes, settings), settings.tree_size, ["node"]
    )
    tree_nodes = salted.groupBy("shard", "lane").agg(
        F.collect_set("node").alias("nodes")
    )
    trees = materialize(
        map_batches(tree_nodes, _build_trees, "shard long, lane int, tree binary"),
        "trees",
    )

    target_trees = trees.join(salt_counts.filter("lanes > 1"), "shard").filter(
        "lane < lanes - 1"
    )
    target_bytes = target_trees.agg(total(F.length("tree"))).first()[0]
    searches = trees.select("tree", F.col("tree").alias("probes"))
    if target_bytes:
        lower_salts = F.explode(F.sequence(F.lit(0), F.col("lane") - 1)).alias("lane")
        probes = trees.filter("lane > 0").select(
            "shard", lower_salts, F.col("tree").alias("probes")
        )
        hinted = target_trees.hint(
            "broadcast" if target_bytes <= settings.broadcast_bytes else "merge"
        )
        tree_pairs = probes.repartition(
            get_shuffle_partitions(nodes), "shard", "lane"
        ).join(hinted, ["shard", "lane"])
        searches = searches.union(tree_pairs.select("tree", "probes"))
    return map_batches(
        searches, partial(_search_trees, radius=settings.max_distance), EDGE_SCHEMA
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes. A bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _route_to_shards(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``node, shard`` assignments in which every pair of near-duplicate fingerprints shares a shard.

    Near-duplicates match under at least one of a few bitmasks, so the masked bits are the shard key.
    Hot shards are split again with wider masks to avoid an all-pairs search within them.
    """
    num_rows = nodes.count()
    radius = settings.max_distance
    pending, masks, assigned = nodes.withColumn("mask", F.lit(0).cast("long")), [0], []
    for level in range(_ROUTING_LEVELS):
        min_keys = 4 * num_rows // settings.tree_size
        expanded = {
            mask: _expand_mask(mask, radius, 0 if level else min_keys) for mask in masks
        }
        masks = sorted({mask for new_masks in expanded.values() for mask in new_masks})
        num_shards = max(
            min_keys * max(map(len, expanded.values())), get_shuffle_partitions(nodes)
        )
        new_masks = F.from_json(
            F.lit(json.dumps(expanded)), "map<string, array<long>>"
        )[F.col("mask").cast("string")]
        shard_key = F.xxhash64(F.col("node").bitwiseAND(F.col("mask")), "mask")
        shard = F.pmod(shard_key, F.lit(num_shards)) * _ROUTING_LEVELS + level
        routed = pending.select("node", F.explode(new_masks).alias("mask")).withColumn(
            "shard", shard
        )
        shard_sizes = routed.groupBy("shard").count()
        hot_shards = materialize(
            shard_sizes.filter(F.col("count") > _HOT_SHARD_TREES * settings.tree_size),
            "crowded",
        )
        num_rows = hot_shards.agg(total("count")).first()[0]
        if not num_rows or level == _ROUTING_LEVELS - 1:
            return reduce(DataFrame.union, assigned, routed).drop("mask")
        assigned.append(join_lookup(routed, hot_shards, ["shard"], "left_anti"))
        pending = join_lookup(routed, hot_shards, ["shard"], "left_semi")


def _expand_mask(mask: int, radius: int, min_keys: int) -> list[int]:
    """Return wider masks such that near-duplicates matching on ``mask`` match on at least one (Manku et al., 2007).

    The remaining bits are assigned round-robin to blocks, and each mask omits ``radius`` blocks. More blocks
    produce more masks, but provide enough key bits for a larger corpus.
    """
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    key_bits = math.log2(min_keys + 1)
    num_blocks = next(
        n
        for n in range(radius + 1, 65)
        if len(free_bits) * (n - radius) / n >= key_bits
    )
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    masks = [
        mask % 2**64 + sum(selected)
        for selected in combinations(blocks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        trees = [
            BKTree.build(nodes.values.to_numpy().view(np.uint64)).to_bytes()
            for nodes in batch["nodes"]
        ]
        yield {"shard": batch["shard"], "lane": batch["lane"], "tree": trees}


def _search_trees(batches: Batches, radius: int) -> Iterator[Columns]:
    for batch in batches:
        for tree_bytes, probe_bytes in zip(batch["tree"], batch["probes"]):
            tree = BKTree.from_bytes(tree_bytes.as_py())
            probes = BKTree.from_bytes(probe_bytes.as_py()).values
            edges = np.zeros((2, 0), np.uint64)
            for offset in range(0, len(probes), _PROBES_PER_SEARCH):
                pairs = np.stack(
                    tree.search(probes[offset : offset + _PROBES_PER_SEARCH], radius)
                )
                if (is_distinct := pairs[0] != pairs[1]).any():
                    edges = np.stack(
                        contract_local_edges(*np.hstack([edges, pairs[:, is_distinct]]))
                    )
            if edges.size:
                yield dict(zip(("node", "root"), edges.view(np.int64)))
