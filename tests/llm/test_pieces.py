"""Tests for token counting and SentencePiece encoding against the sentencepiece library and brute force."""

from __future__ import annotations

import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import jobs
from shelfcast.llm.lattice import Lattice
from shelfcast.llm.piece_coding import PieceCodec, decode_pieces, encode_pieces
from shelfcast.llm.token_counts import ScoredTrie, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import get_executed_plan, collect_sorted_rows

# Synthetic unigram vocabulary in which the longest match does not always score highest.
UNIGRAM = {
    "▁": -2.1,
    "a": -2.3,
    "b": -2.9,
    "▁a": -3.7,
    "ab": -3.11,
    "ba": -4.03,
    "▁ab": -8.5,
    "bab": -4.57,
}


def model_path() -> str:
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


@cache
def bpe() -> tuple[PieceCodec, SentencePieceProcessor]:
    model = Path(model_path().removeprefix("file://")).read_bytes()
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized unigram model. Each piece has a text, score and type (1 = normal, 2 = unknown)."""
    entries = [
        ("<unk>".encode(), 0.0, 2),
        *((piece.encode(), score, 1) for piece, score in scores.items()),
    ]
    pieces = [
        b"\x0a%c%b\x15%b\x18%c" % (len(text), text, struct.pack("<f", s), piece_type)
        for text, s, piece_type in entries
    ]
    return b"".join(b"\x0a%c%b" % (len(piece), piece) for piece in pieces)


def best_segmentation_score(word: str) -> float:
    scores = (
        score + best_segmentation_score(word[len(piece) :])
        for piece, score in UNIGRAM.items()
        if word.startswith(piece)
    )
    return max(scores) if word else 0.0


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ethainsr  \n-=.")
        | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    )
)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(texts):
    codec, reference = bpe()
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=12))
def test_unigram_model_finds_optimal_segmentation(words):
    model = build_unigram_model(UNIGRAM)
    trie = ScoredTrie(Lattice(model))
    pieces = ["<unk>", *UNIGRAM]
    for word, ids in zip(words, PieceCodec(model).encode(pa.array(words)).to_pylist()):
        assert sum(UNIGRAM[pieces[piece_id]] for piece_id in ids) == approx(
            best_segmentation_score(f"▁{word}")
        )
        assert trie.insert(f" {word}") == (
            approx(best_segmentation_score(f"▁{word}")),
            len(ids),
        )


def test_shared_prefix_is_scored_once(monkeypatch):
    prefixes, advance = [], Lattice.advance
    monkeypatch.setattr(
        Lattice,
        "advance",
        lambda *args: prefixes.append(args[1][: len(args[2])]) or advance(*args),
    )
    PieceCodec(build_unigram_model(UNIGRAM)).encode(pa.array(["abab ab aba", "abab b"]))
    trie = ScoredTrie(Lattice(build_unigram_model(UNIGRAM)))
    for word in (" abab", " ab", " aba", " abab", "b"):
        trie.insert(word)
    assert sorted(prefixes) == sorted(2 * [" ", " a", " ab", " aba", " abab", "b"])


def test_piece_can_span_word_boundaries():
    codec = PieceCodec(build_unigram_model(UNIGRAM | {"▁a▁b": -1.5}))
    assert codec.encode(pa.array(["a b"])).to_pylist() == [[len(UNIGRAM) + 1]]


def test_counts_encodes_and_decodes_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    reference = bpe()[1]
    expected = [
        (doc_id, reference.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    encoded = encode_pieces(docs, model_path())
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    assert collect_sorted_rows(decode_pieces(encoded, model_path())) == sort_rows(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )
    counts = count_tokens(docs, model_path())
    assert collect_sorted_rows(counts, "doc_id", "n_tokens") == sort_rows(
        (doc_id, len(ids)) for doc_id, ids in expected
    )
    assert collect_sorted_rows(counts.filter("doc_id IN (0, 1)")) == [
        (0, 0, 0, 0.0),
        (1, 0, 0, 0.0),
    ]


def test_literal_whitespace_marker_is_reported_as_failed_round_trip(spark):
    assert collect_sorted_rows(
        encode_pieces(documents(spark, [(1, "a▁b")]), model_path()), "round_trip"
    ) == [(False,)]


def test_decodes_edge_case_ids(spark):
    # Synthetic id lists: null, control pieces, invalid ids, and an incomplete UTF-8 byte sequence.
    rows = [(1, None), (2, [1, 272, 2]), (3, [272, None, -1, 2**40]), (4, [3 + 0xC3])]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), model_path()
    )
    assert collect_sorted_rows(decoded) == [
        (1, ""),
        (2, "the"),
        (3, "the" + 3 * " ⁇ "),
        (4, "�"),
    ]


def test_empty_input(spark):
    encoded = encode_pieces(documents(spark, []), model_path())
    assert (
        decode_pieces(encoded, model_path()).count()
        == count_tokens(documents(spark, []), model_path()).count()
        == 0
    )


def test_jobs_match_sentencepiece_without_shuffling(spark, small):
    expected = [
        (i, bpe()[1].encode(text))
        for i, text in collect_sorted_rows(jobs.read(spark, small), "doc_id", "text")
    ]
    encoded = jobs.piece_encodings(spark, small)
    counts = jobs.token_counts(spark, small)
    assert collect_sorted_rows(encoded, "doc_id", "ids") == expected
    assert collect_sorted_rows(counts, "doc_id", "n_tokens") == [
        (doc_id, len(ids)) for doc_id, ids in expected
    ]
    assert "Exchange" not in get_executed_plan(encoded) + get_executed_plan(counts)
