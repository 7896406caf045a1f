"""Exact deduplication against an index of every text seen so far."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import StoredDataError
from shelfcast.llm.corpus import (
    get_shuffle_partitions,
    salt_shards,
    text_hash,
    select_texts,
)
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.llm.tasks import Columns, ddl_to_arrow_schema, prepare_session
from shelfcast.llm.words import to_raw_bytes
from shelfcast.sources.folders import Folder
from shelfcast.workspace import materialize, scratch_path

# A slot takes 48 bytes, so a shard is about 5 MB.
SLOTS_PER_SHARD = 100_000

_SHARD_SCHEMA = "shard int, levels array<binary>, digests array<binary>, winners array<long>, sizes array<long>"
_SLOT_COLUMNS = ("digest", "keep_id", "group_size")
_DIGEST_COLUMNS = ("doc_id", "text_hash", "digest", "length")
_PROBE_RESULT_SCHEMA = "doc_id long, text_hash long, digest binary, length int, keep_id long, group_size long, kept boolean"


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index of a corpus's distinct digests, with a minimal perfect hash per shard.

    Each slot stores a full digest, the ``doc_id`` of its canonical document, and the number of
    documents with that digest. The index is immutable; each incremental load writes a new one.
    """

    folder: Folder
    shards: int

    @classmethod
    def open(cls, folder: Folder) -> DigestIndex:
        if not folder.is_sealed():
            raise StoredDataError(f"{folder.path} is not a complete digest index")
        return cls(folder, folder.record()["shards"])

    @classmethod
    def build(cls, groups: DataFrame, num_shards: int, folder: Folder) -> DigestIndex:
        """Build an index from ``groups``, which has one ``digest, keep_id, group_size`` row per distinct digest."""
        schema = ddl_to_arrow_schema(_SHARD_SCHEMA)

        def build_shard(group: pa.Table) -> pa.Table:
            digests = _digests_to_uint64(group["digest"].combine_chunks())
            perfect_hash = PerfectHash.build(digests)
            order = np.argsort(perfect_hash.slots(digests))
            slot_columns = (
                group[name].take(order).to_pylist() for name in _SLOT_COLUMNS
            )
            values = (group["shard"][0].as_py(), perfect_hash.levels, *slot_columns)
            return pa.Table.from_pylist([dict(zip(schema.names, values))], schema)

        sharded = groups.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
        # Rows are large, so the Parquet writer must check the page size after every row.
        writer = sharded.applyInArrow(build_shard, _SHARD_SCHEMA).write.option(
            "parquet.page.size.row.check.min", 1
        )
        writer.parquet(folder.path)
        folder.seal({"shards": num_shards})
        return cls(folder, num_shards)

    def slot_count(self) -> int:
        return self._read().agg(F.sum(F.size("sizes"))).first()[0] or 0

    def groups(self) -> DataFrame:
        """Return one ``digest, keep_id, group_size`` row per slot."""
        return (
            self._read()
            .select(F.inline(F.arrays_zip("digests", "winners", "sizes")))
            .toDF(*_SLOT_COLUMNS)
        )

    def look_up(self, df: DataFrame, rows_per_salt: int) -> DataFrame:
        """Look up each row's ``keep_id`` and ``group_size`` by digest. Both are null if it is not indexed.

        To handle skew, rows for a hot shard are salted and the shard is replicated for each salt (``lane``).
        """
        schema = ddl_to_arrow_schema(_PROBE_RESULT_SCHEMA)

        def probe(queries: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_pydict(_probe_shard(queries, shard), schema)

        sharded = df.withColumn("shard", _shard_id(self.shards))
        salted, salt_counts = salt_shards(sharded, rows_per_salt, ["doc_id", "digest"])
        salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        replicas = self._read().join(salt_counts, "shard").withColumn("lane", salts)
        cogrouped = salted.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe, _PROBE_RESULT_SCHEMA)

    def _read(self) -> DataFrame:
        return self.folder.spark.read.schema(_SHARD_SCHEMA).parquet(self.folder.path)


def find_exact_duplicates(
    docs: DataFrame,
    history: str | None = None,
    output: str | None = None,
    slots_per_shard: int = SLOTS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each row.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    ``history`` is the path to the index of previous loads. For a text already in that index, the
    earlier document remains canonical and ``group_size`` includes the earlier copies. New texts are
    deduplicated within ``docs``, keeping the row with the most code points, then the smallest id
    (nulls last). If rows still tie, exactly one is marked ``kept``.

    The combined index of ``history`` and ``docs`` is written to the new folder ``output``. Only
    digests are shuffled, never texts.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    digest = F.unhex(F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""), 256))
    hashed = select_texts(docs, text_hash()).select(
        "doc_id", "text_hash", digest, F.length("text")
    )
    doc_digests = materialize(hashed.toDF(*_DIGEST_COLUMNS), "digests")
    num_rows = doc_digests.count()
    num_partitions = get_shuffle_partitions(doc_digests)
    rows_per_salt = 2 * min(slots_per_shard, num_rows // num_partitions + 1)

    if history:
        history_index = DigestIndex.open(Folder(spark, history))
        probed = materialize(
            history_index.look_up(doc_digests, rows_per_salt), "probed"
        )
        in_history = F.col("group_size").isNotNull()
        duplicates = probed.filter(in_history).select("digest", "keep_id", F.lit(1))
        history_groups = (
            history_index.groups()
            .union(duplicates)
            .groupBy("digest", "keep_id")
            .sum("group_size")
        )
        groups = _group_by_digest(probed.filter(~in_history)).union(history_groups)
        num_rows += history_index.slot_count()
    else:
        groups = _group_by_digest(doc_digests)

    num_shards = max(math.ceil(num_rows / slots_per_shard), num_partitions)
    index = DigestIndex.build(
        groups, num_shards, Folder(spark, output or scratch_path(spark, "digest-index"))
    )
    return index.look_up(doc_digests, rows_per_salt).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def _group_by_digest(df: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("length"), F.isnull("doc_id"), F.col("doc_id"))
    keep_id = F.min_by("doc_id", sort_key).alias("keep_id")
    return df.groupBy("digest").agg(keep_id, F.count("*").alias("group_size"))


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards)).cast("int")


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(to_raw_bytes(digests)[0].tobytes(), "<u8").reshape(-1, 4)


def _probe_shard(queries: pa.Table, shard: pa.Table) -> Columns:
    """Look up rows in one shard. ``shard`` is empty if no indexed digest maps to it."""
    columns = {name: queries[name] for name in _DIGEST_COLUMNS}
    keep_mask = np.zeros(len(queries), bool)
    if not len(shard) or not len(queries):
        return (
            columns
            | dict.fromkeys(("keep_id", "group_size"), pa.nulls(len(queries)))
            | {"kept": keep_mask}
        )
    digests = _digests_to_uint64(queries["digest"].combine_chunks())
    slots = PerfectHash(shard["levels"][0].as_py()).slots(digests)
    # A perfect hash can also map unknown keys to a slot, so compare the full digest to confirm membership.
    in_index = (slots >= 0) & (
        _digests_to_uint64(shard["digests"][0].values)[slots] == digests
    ).all(axis=1)
    matched_slots = pa.array(slots, mask=~in_index)
    keep_ids, group_sizes = (
        shard[name][0].values.take(matched_slots) for name in ("winners", "sizes")
    )
    doc_ids = queries["doc_id"].combine_chunks()
    is_keep_id = pc.coalesce(
        pc.equal(doc_ids, keep_ids), pc.and_(doc_ids.is_null(), keep_ids.is_null())
    )
    matches = np.flatnonzero(in_index & is_keep_id.to_numpy(zero_copy_only=False))
    matches = matches[
        np.lexsort(
            (
                queries["text_hash"].to_numpy()[matches],
                -queries["length"].to_numpy()[matches],
            )
        )
    ]
    keep_mask[matches[np.unique(slots[matches], return_index=True)[1]]] = True
    return columns | {"keep_id": keep_ids, "group_size": group_sizes, "kept": keep_mask}
