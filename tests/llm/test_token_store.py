from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from shelfcast.errors import StoredDataError
from shelfcast.llm import jobs
from shelfcast.llm.token_store import StoreSettings, TokenStore
from shelfcast.sources.folders import Folder
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import fail_once, collect_sorted_rows


def encode_rows(
    rows, tokenizer_name: str = jobs.WORD_TOKENIZER, end_id: int = 2
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(tokenizer_name).removeprefix("file://")
    )
    return sort_rows(
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for i, text in rows
    )


@pytest.fixture(scope="module")
def stored(spark, medium, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("tokens")))
    checksums = collect_sorted_rows(jobs.stored_token_ids(spark, medium, folder.path))
    return (
        TokenStore(folder),
        checksums,
        encode_rows(collect_sorted_rows(jobs.read(spark, medium), "doc_id", "text")),
    )


def test_job_returns_start_offsets_and_checksums(stored):
    _, checksums, expected = stored
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert checksums == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]


def test_reads_documents_by_id(stored):
    store, _, expected = stored
    assert collect_sorted_rows(store.read([999, 5, 10**9]), "doc_id", "ids") == [
        expected[5],
        expected[999],
    ]
    assert store.read([]).count() == 0


def test_frame_decompresses_independently_and_dictionary_improves_compression(stored):
    store, _, expected = stored
    block = pq.read_table(
        min(Path(store.folder.path).glob("blocks/part-*"))
    ).to_pylist()[0]
    dictionary = zstandard.ZstdCompressionDict(
        Path(store.folder.path, "dictionary.zstd").read_bytes()
    )
    uncompressed = [
        struct.pack(f"<{len(ids)}H", *ids)
        for _, ids in expected[: len(block["doc_ids"])]
    ]
    frame = block["frames"][block["offsets"][1] : block["offsets"][2]]
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == uncompressed[1]
    assert len(block["frames"]) < 0.9 * sum(
        len(zstandard.compress(ids)) for ids in uncompressed
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(jobs.WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip(spark, folder, as_if_large, name, end_id):
    store = TokenStore.write(
        documents(spark, EDGE_CASE_ROWS),
        jobs.resolve_tokenizer_path(name),
        folder,
        StoreSettings(end_id),
    )
    rows = collect_sorted_rows(store.read(), "start", "n_tokens", "doc_id", "ids")
    assert sort_rows(row[2:] for row in rows) == encode_rows(
        EDGE_CASE_ROWS, name, end_id
    )
    assert [row[2:3] for row in rows] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert [row[0] for row in rows] == list(
        accumulate((row[1] for row in rows[:-1]), initial=0)
    )


def test_empty_store_is_valid_and_rejects_overwrite_and_dictionary_mismatch(
    spark, folder
):
    write_args = (
        documents(spark, []),
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER),
        folder,
    )
    assert TokenStore.write(*write_args).checksums().count() == 0
    with pytest.raises(StoredDataError, match="not empty"):
        TokenStore.write(*write_args)
    (folder / "dictionary.zstd").write_file(b"another")
    with pytest.raises(StoredDataError, match="dictionary"):
        TokenStore(folder).read()


def test_read_fails_after_interrupted_write(spark, folder, monkeypatch):
    with fail_once(monkeypatch, Folder, "seal"):
        TokenStore.write(
            documents(spark, [(1, "a")]),
            jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER),
            folder,
        )
    with pytest.raises(StoredDataError, match="not a complete"):
        TokenStore(folder).read()
