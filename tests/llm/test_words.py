from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.corpus import join_on_row_key, salt_shards, text_hash, select_texts
from shelfcast.llm.tasks import chunk_by_size
from shelfcast.llm.words import WordCache, HashedWords
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_tables_equal, get_executed_plan, collect_sorted_rows


def hashes(*texts: str) -> list[list[int]]:
    words = HashedWords.of(pa.array(texts, pa.string()))
    return [
        word_hashes.tolist()
        for word_hashes in np.split(words.hashes, words.offsets[1:-1])
    ]


def test_word_hashes_ignore_case_and_punctuation():
    plain, punctuated, empty, different = hashes(
        "été it s 42", "“ÉTÉ”—It's\n42.", " ?! ", "ete it s 24"
    )
    assert plain == punctuated and empty == []
    assert [a == b for a, b in zip(plain, different)] == [False, True, True, False]


def test_unspaced_scripts_are_tokenized_per_character():
    assert hashes("abc日本語def") == hashes("abc 日 本 語 def")


def test_stem_hash_matches_truncated_word_hash():
    ((positions, stems),) = HashedWords.of(
        pa.array(["a Cloddish", "", "clod ÉTÉS-étésiens"]), [4]
    ).stems
    assert positions.tolist() == [1, 4] and [stems.tolist()] == hashes("clod étés")


def test_ngrams_do_not_cross_document_boundaries():
    starts, ngrams = HashedWords.of(pa.array(["a b c", "", "d", "a x c d"])).grams(2)
    assert starts.tolist() == [0, 4, 5] and ngrams[0] == ngrams[1] != ngrams[2]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("abcé", max_size=4), max_size=30), max_size=8))
def test_cache_eviction_does_not_change_lookup_results(batches):
    cache = WordCache(
        lambda words: pa.array([word.upper().encode() for word in words]),
        budget_bytes=200,
    )
    for words in batches:
        assert cache.look_up(pa.array(words, pa.string())).to_pylist() == [
            w.upper().encode() for w in words
        ]


def test_chunks_fit_size_limit_or_contain_single_item():
    assert list(chunk_by_size(np.array([3, 2, 9, 0, 1, 5]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert collect_sorted_rows(select_texts(malformed_docs)) == [(0, "a�b")]


def test_row_keys_are_broadcast_only_within_threshold(spark, as_if_large):
    docs = documents(spark, EDGE_CASE_ROWS)
    row_keys = docs.filter("doc_id IS NULL OR doc_id < 2").select("doc_id", text_hash())
    broadcast, shuffled = (
        join_on_row_key(docs, row_keys, "left_anti", threshold) for threshold in (5, 4)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast
    ) and "Broadcast" not in get_executed_plan(shuffled)
    for actual in (broadcast, shuffled):
        assert_tables_equal(actual, docs.filter("doc_id >= 2"))


def test_salting_splits_skewed_shard(spark):
    df = spark.range(6_000).withColumn(
        "shard", F.when(F.col("id") < 2_000, 0).otherwise(F.col("id") % 50)
    )
    salted, _ = salt_shards(df, 200, ["id"])
    sizes = [
        size
        for size, in collect_sorted_rows(
            salted.groupBy("shard", "lane").count(), "count"
        )
    ]
    assert sum(sizes) == 6_000 and max(sizes) < 260
