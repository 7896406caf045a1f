"""SentencePiece encoding and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import select_texts
from shelfcast.llm.lattice import ID_TYPE, SPACE_MARKER, INITIAL_STATE, Lattice
from shelfcast.llm.tasks import (
    Batches,
    Columns,
    WorkerLocal,
    map_batches,
    map_texts,
    sizes_to_offsets,
    chunk_by_size,
)
from shelfcast.llm.words import (
    CACHE_SLICE_BYTES,
    WordCache,
    from_raw_bytes,
    to_raw_bytes,
)
from shelfcast.sources.folders import Folder

_IDS_PER_SLICE = 1 << 16


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's text as token ids and return ``doc_id, ids, n_tokens, round_trip``.

    No BOS or EOS id is added, so null and empty texts have no ids. ``round_trip`` says whether the ids
    decode to the original text. It is false only where the model itself is lossy, such as when it reads
    a literal U+2581 as a space. Each worker encodes a distinct word once, and no shuffle is needed.
    """
    codec = WorkerLocal(
        partial(PieceCodec, Folder(docs.sparkSession, model_path).read_bytes())
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.get().encode(batch["text"])
        round_trip = pc.equal(codec.get().decode(ids), batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": round_trip,
        }

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_texts(
        select_texts(docs), encode_batch, schema, slice_bytes=CACHE_SLICE_BYTES
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id, ids`` into ``doc_id, text``.

    Null lists and control pieces produce no text. Null or out-of-vocabulary ids decode as the
    unknown piece, and byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    codec = WorkerLocal(
        partial(PieceCodec, Folder(encoded.sparkSession, model_path).read_bytes())
    )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array()).alias("ids")
    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id long, text string",
    )


class PieceCodec:
    """Encodes and decodes batches of texts with a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._lattice = Lattice(model)
        self._model = self._lattice.model
        self._memo = WordCache(self._walk, budget_bytes=24 << 20)
        self._surfaces = pa.array(
            map(self._surface, range(len(self._model))), pa.large_binary()
        )
        self._prefix = (
            b" " if self._model.normalize("a").startswith(SPACE_MARKER) else b""
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._lattice.marked_words(texts)
        packed_ids, byte_offsets = to_raw_bytes(self._memo.look_up(words))
        return pa.ListArray.from_arrays(
            byte_offsets[word_offsets] // ID_TYPE.itemsize, packed_ids.view(ID_TYPE)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        chunks = chunk_by_size(ids.value_lengths().to_numpy(), _IDS_PER_SLICE)
        return pa.array(
            [text for start, end in chunks for text in self._spell_out(ids[start:end])],
            pa.string(),
        )

    def _spell_out(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._model)),
            flat_ids,
            self._model.unk_id(),
        )
        data, offsets = to_raw_bytes(self._surfaces.take(flat_ids))
        raw_texts = from_raw_bytes(
            data,
            offsets[sizes_to_offsets(ids.value_lengths().to_numpy())],
            pa.large_binary(),
        )
        return [
            text.removeprefix(self._prefix).decode(errors="replace")
            for text in raw_texts.to_pylist()
        ]

    def _walk(self, words: list[str]) -> pa.Array:
        """Encode distinct words with a depth-first traversal of their implicit trie.

        Sorted order visits the trie's terminal nodes from left to right. ``path`` holds the states from
        the root to the current node, and the next word reuses the states of the common prefix.
        """
        advance, encoded = self._lattice.advance, {}
        path, prev_word = [INITIAL_STATE], ""
        for word in sorted(words):
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for _ in range(prefix_len, len(word)):
                path.append(advance(word, path))
            encoded[word], prev_word = self._lattice.trace_back(path), word
        return pa.array([encoded[word] for word in words], pa.large_binary())

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()
