"""A compressed store of token ids with random access by document.

Short documents compress poorly on their own, so all documents share one trained zstandard dictionary.
A store is a folder containing:

- ``dictionary.zstd``, the compression dictionary;
- ``blocks``, Parquet files range-partitioned and sorted by ``doc_id``. Each row holds the concatenated
  zstandard frames of consecutive documents and their index: ids, byte offsets and token offsets.
  Each frame holds one document's token ids as little-endian unsigned integers;
- the commit marker, written last, with the integer width, the dictionary hash and each shard's token offset.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.errors import StoredDataError
from shelfcast.llm.corpus import text_hash, select_texts
from shelfcast.llm.id_encoder import IdEncoder, id_type
from shelfcast.llm.tasks import (
    Batches,
    Columns,
    WorkerLocal,
    map_batches,
    map_texts,
    sizes_to_offsets,
    chunk_by_size,
    slice_batches,
)
from shelfcast.llm.words import CACHE_SLICE_BYTES
from shelfcast.sources.folders import Folder

_BLOCK_SCHEMA = (
    "shard int, first_id long, last_id long, "
    "doc_ids array<long>, offsets array<long>, starts array<long>, frames binary"
)
_BLOCK_BYTES = 1 << 18
# Small row groups let readers skip to a document using the ``first_id`` and ``last_id`` column statistics.
_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class StoreSettings:
    """Encoding and compression settings for a token store.

    The dictionary is trained on a sample of about ``sample_documents`` documents, excluding any longer
    than ``sample_length`` characters.
    """

    end_id: int = 2
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_documents: int = 2_000
    sample_length: int = 8_192


@dataclass(frozen=True)
class TokenStore:
    folder: Folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        folder: Folder,
        settings: StoreSettings = StoreSettings(),
    ) -> TokenStore:
        """Tokenize each row, append ``end_id``, and write the result to ``folder``, which must be empty.

        Rows are sorted by ascending ``doc_id``, with nulls first and ties broken by text hash.
        A null or empty text is stored as just ``end_id``. Empty input produces a valid, empty store.
        """
        if folder.names():
            raise StoredDataError(
                f"{folder.path} is not empty; a token store needs a new folder"
            )
        tokenizer_bytes = Folder(folder.spark, tokenizer_path).read_bytes()
        tokenizer_bc = folder.spark.sparkContext.broadcast(tokenizer_bytes)
        encoder = WorkerLocal(lambda: IdEncoder(tokenizer_bc.value, settings.end_id))
        dictionary = _train_dictionary(docs, encoder, settings)
        (folder / "dictionary.zstd").write_file(dictionary)

        sort_keys = ("doc_id", "text_hash")
        sorted_docs = (
            select_texts(docs, text_hash())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        pack = partial(
            _pack, encoder=encoder, dictionary=dictionary, level=settings.level
        )
        map_batches(sorted_docs, pack, _BLOCK_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet((folder / "blocks").path)

        store = cls(folder)
        totals = dict(
            store._blocks()
            .groupBy("shard")
            .agg(F.max(F.element_at("starts", -1)))
            .collect()
        )
        shard_tokens = [
            totals.get(shard, 0) for shard in range(max(totals, default=-1) + 1)
        ]
        metadata = {
            "id_type": id_type(
                Tokenizer.from_buffer(tokenizer_bytes), settings.end_id
            ).str,
            "end_id": settings.end_id,
            "tokenizer_sha256": hashlib.sha256(tokenizer_bytes).hexdigest(),
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "shard_starts": sizes_to_offsets(shard_tokens).tolist(),
        }
        folder.seal(metadata)
        return store

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for all documents, or only those in ``doc_ids``.

        ``start`` is the global token offset: the total token count of all preceding documents.
        """
        return self._unpack(
            doc_ids, "ids", "array<long>", lambda ids: ids.astype(np.int64)
        )

    def checksums(self) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as 32-bit integers."""
        return self._unpack(
            None, "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4"))
        )

    def _unpack(
        self,
        doc_ids: Sequence[int] | None,
        column: str,
        data_type: str,
        transform: Callable[[np.ndarray], object],
    ) -> DataFrame:
        if not self.folder.is_sealed():
            raise StoredDataError(f"{self.folder.path} is not a complete token store")
        metadata = self.folder.record()
        dictionary = (self.folder / "dictionary.zstd").read_bytes()
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise StoredDataError(
                f"{self.folder.path} does not hold the dictionary that it was written with"
            )
        blocks = self._blocks()
        id_filter = None if doc_ids is None else set(doc_ids)
        if id_filter is not None:
            predicates = [
                f"{int(doc_id)} BETWEEN first_id AND last_id"
                for doc_id in sorted(id_filter)
            ]
            blocks = blocks.filter(" OR ".join(predicates) or "false")

        def unpack_blocks(batches: Batches) -> Iterator[Columns]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            for batch in batches:
                for row_index in range(len(batch)):
                    (block,) = batch.slice(row_index, 1).to_pylist()
                    indices = [
                        i
                        for i, doc_id in enumerate(block["doc_ids"])
                        if not id_filter or doc_id in id_filter
                    ]
                    frames = (
                        block["frames"][block["offsets"][i] : block["offsets"][i + 1]]
                        for i in indices
                    )
                    id_arrays = [
                        np.frombuffer(decompress(frame), metadata["id_type"])
                        for frame in frames
                    ]
                    yield {
                        "doc_id": [block["doc_ids"][i] for i in indices],
                        "start": [
                            metadata["shard_starts"][block["shard"]]
                            + block["starts"][i]
                            for i in indices
                        ],
                        "n_tokens": [len(ids) for ids in id_arrays],
                        column: [transform(ids) for ids in id_arrays],
                    }

        return map_batches(
            blocks,
            unpack_blocks,
            f"doc_id long, start long, n_tokens long, {column} {data_type}",
        )

    def _blocks(self) -> DataFrame:
        return self.folder.spark.read.schema(_BLOCK_SCHEMA).parquet(
            (self.folder / "blocks").path
        )


def _train_dictionary(
    docs: DataFrame, encoder: WorkerLocal[IdEncoder], settings: StoreSettings
) -> bytes:
    """Train a compression dictionary on a sample of short documents. Return ``b""`` if there are too few."""
    stride = docs.count() // settings.sample_documents + 1
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0
    sampled_docs = select_texts(docs).filter(
        is_sampled & (F.length("text") <= settings.sample_length)
    )

    def serialize(batch: pa.RecordBatch) -> Columns:
        return {"ids": encoder.get().serialize(batch["text"])}

    serialized = map_texts(
        sampled_docs.limit(2 * settings.sample_documents), serialize, "ids binary"
    )
    samples = sorted({bytes(row.ids) for row in serialized.collect()})
    try:
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=256, d=6, level=settings.level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _pack(
    batches: Batches, encoder: WorkerLocal[IdEncoder], dictionary: bytes, level: int
) -> Iterator[Columns]:
    """Tokenize and compress one partition's documents into blocks, with partition-relative token offsets."""
    compress = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    token_offset = 0
    for batch in slice_batches(batches, slice_bytes=CACHE_SLICE_BYTES):
        serialized, doc_ids = (
            encoder.get().serialize(batch["text"]),
            batch["doc_id"].to_pylist(),
        )
        frames = [compress(ids) for ids in serialized]
        frame_sizes = np.array([len(frame) for frame in frames])
        starts = (
            token_offset
            + sizes_to_offsets([len(ids) for ids in serialized])
            // encoder.get().id_type.itemsize
        )
        token_offset = starts[-1]
        for start, end in chunk_by_size(frame_sizes, _BLOCK_BYTES):
            yield {
                "shard": [TaskContext.get().partitionId()],
                "first_id": [
                    next(
                        (doc_id for doc_id in doc_ids[start:end] if doc_id is not None),
                        None,
                    )
                ],
                "last_id": [doc_ids[end - 1]],
                "doc_ids": [doc_ids[start:end]],
                "offsets": [sizes_to_offsets(frame_sizes[start:end])],
                "starts": [starts[start : end + 1]],
                "frames": [b"".join(frames[start:end])],
            }
