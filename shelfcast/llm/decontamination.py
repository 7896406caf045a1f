"""Benchmark decontamination: detect exact and edited copies of benchmark items in training documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.alignment import (
    EDIT_PENALTY,
    MATCH_SCORE,
    Spans,
    align,
    max_subarray_sums,
)
from shelfcast.llm.corpus import ROW_KEY, text_hash, select_texts, sanitize_text
from shelfcast.llm.tasks import (
    Columns,
    map_texts,
    sizes_to_offsets,
    expand_ranges,
    chunk_by_size,
)
from shelfcast.llm.words import HashIndex, HashedWords
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import materialize

_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, copies long, similarity double, end_word long"
_PAIRS_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and search parameters for seed-and-extend leak detection.

    Alignment scores are measured in words: +1 per matching word and -0.5 per edit. An alignment is a
    leak if its score reaches ``min_similarity`` times the item's length. This threshold is clamped
    between ``min_words`` and ``enough_words``, and never exceeds the item's length. A contiguous exact
    match of ``quote_words`` words, excluding short template text, is always a leak.

    Seeds are an item's n-grams of ``seed_words`` words. A seed is rare if it occurs in at most ``rarity``
    times as many items as the item's median seed. A leak with at least one intact rare seed is detected
    regardless of its frequency in the corpus or the corpus's other contents. The remaining seeds form the
    item's template, and are only used if the template is long enough to be a leak by itself.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 50
    quote_words: int = 13
    seed_words: int = 3
    rarity: int = 8
    block_words: int = 1_000_000


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best match's ``item_id`` and ``similarity`` for each row.

    Ties are broken by the smallest ``item_id``. Clean rows get a null ``item_id``, and 0 for both metrics.
    """
    best_item = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
        "item_id"
    )
    leaks = find_leaks(docs, benchmark, settings).distinct().groupBy(*ROW_KEY)
    summary = leaks.agg(
        F.sum("copies").alias("n_items"),
        best_item,
        F.max("similarity").alias("similarity"),
    )
    joined = join_lookup(
        select_texts(docs, text_hash()).drop("text"), summary, ROW_KEY, match_nulls=True
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    flagged = joined.select("doc_id", contaminated, "n_items", "item_id", "similarity")
    return flagged.fillna(0, ["n_items", "similarity"])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id, text``).

    Columns: ``doc_id, text_hash, item_id, copies, similarity``, and ``end_word``, the exclusive word
    offset of the match's end in the document. Case and punctuation are ignored. Items with identical
    words are deduplicated to their smallest id and counted in ``copies``. Null texts, empty texts and
    items shorter than a seed never match.

    The benchmark is broadcast in blocks of about ``block_words`` words. The corpus is scanned once per
    block to join on seeds and align around the hits. No text is shuffled.
    """
    items = materialize(_deduplicate_items(benchmark, settings), "items")
    total_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    num_blocks = max(math.ceil(total_words / settings.block_words), 1)
    block_filters = [
        F.pmod("item", F.lit(num_blocks)) == block_id for block_id in range(num_blocks)
    ]
    texts = select_texts(docs, text_hash())
    seeds = materialize(_extract_seeds(items, settings), "seeds")
    leaks = (
        _find_block_leaks(texts, items.filter(cond), seeds.filter(cond), settings)
        for cond in block_filters
    )
    return reduce(DataFrame.union, leaks)


def _deduplicate_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = HashedWords.of(batch["text"])
        starts, seeds = words.grams(*range(1, settings.seed_words))
        return {
            "item_id": batch["item_id"],
            "words": pa.ListArray.from_arrays(
                words.offsets, words.hashes.view(np.int64)
            ),
            "seeds": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.offsets), seeds.view(np.int64)
            ),
        }

    texts = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    items = map_texts(
        texts, tokenize_batch, "item_id long, words array<long>, seeds array<long>"
    )
    grouped = items.filter(F.size("seeds") > 0).groupBy("words", "seeds")
    deduplicated = grouped.agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("copies")
    )
    return deduplicated.withColumn("item", F.xxhash64("words"))


def _extract_seeds(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return ``item, position, seed, rare``. A seed is rare unless it is far more common than its item's median."""
    seeds = items.select("item", F.posexplode("seeds").alias("position", "seed"))
    frequencies = seeds.groupBy("seed").agg(F.count_distinct("item").alias("sharers"))
    is_rare = F.col("sharers") <= settings.rarity * (
        F.median("sharers").over(Window.partitionBy("item")) + 1
    )
    return join_lookup(seeds, frequencies, ["seed"]).select(
        "item", "position", "seed", is_rare.alias("rare")
    )


def _find_block_leaks(
    texts: DataFrame, items: DataFrame, seeds: DataFrame, settings: LeakSettings
) -> DataFrame:
    block = _BenchmarkBlock(items.drop("seeds").toArrow(), seeds.toArrow(), settings)
    broadcast = texts.sparkSession.sparkContext.broadcast(block)
    leaks = materialize(
        map_texts(texts, lambda batch: broadcast.value.leaks_in(batch), _LEAK_SCHEMA),
        "leaks",
    )
    broadcast.destroy()
    return leaks


class _BenchmarkBlock:
    """A block of benchmark items and their seeds, used as the build side of the join with corpus passages."""

    def __init__(
        self, items: pa.Table, seeds: pa.Table, settings: LeakSettings
    ) -> None:
        items = items.sort_by("item")
        words = items["words"].combine_chunks()
        self._settings = settings
        self._names = items.select(["item_id", "copies"])
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._lengths = words.value_lengths().to_numpy()
        self._offsets = sizes_to_offsets(self._lengths)
        thresholds = np.clip(
            settings.min_similarity * self._lengths,
            settings.min_words,
            settings.enough_words,
        )
        self._needed = MATCH_SCORE * np.minimum(thresholds, self._lengths)
        self._salts = items["item"].to_numpy().view(np.uint64)
        self._vocabulary = HashIndex(
            np.unique(self._words ^ np.repeat(self._salts, self._lengths))
        )

        keys, positions, is_rare = (
            seeds[name].to_numpy() for name in ("seed", "position", "rare")
        )
        keys = keys.view(np.uint64)
        item_idx = np.searchsorted(items["item"].to_numpy(), seeds["item"].to_numpy())
        in_template = np.zeros(len(self._words), bool)
        in_template[
            (self._offsets[item_idx] + positions)[~is_rare, None]
            + np.arange(settings.seed_words)
        ] = True
        self._quotable = ~in_template | self._in_long_run(in_template)
        has_long_template = (
            MATCH_SCORE * np.diff(sizes_to_offsets(in_template)[self._offsets])
            >= self._needed
        )
        used = np.flatnonzero(is_rare | has_long_template[item_idx])
        used = used[np.argsort(keys[used])]
        self._seeds = HashIndex(keys[used])
        self._seed_items = item_idx[used]
        self._seed_positions = positions[used]

    def leaks_in(self, batch: pa.RecordBatch) -> Columns:
        words = HashedWords.of(batch["text"])
        rows, items, starts, ends, is_quote = self._candidates(words)
        lengths = self._lengths[items]
        doc_starts = words.offsets[rows]
        item_spans = Spans(self._words, self._offsets[items], self._offsets[items + 1])
        scores, match_ends = align(item_spans, Spans(words.hashes, starts, ends))

        leaks = np.flatnonzero(is_quote | (scores >= self._needed[items]))
        leaks = leaks[np.argsort(-scores[leaks], kind="stable")]
        best = leaks[
            np.unique(
                rows[leaks] * len(self._lengths) + items[leaks], return_index=True
            )[1]
        ]
        matched_items = self._names.take(items[best])
        return {
            **{key: batch[key].take(rows[best]) for key in ROW_KEY},
            **{
                name: matched_items[name].combine_chunks()
                for name in matched_items.column_names
            },
            "similarity": scores[best] / (MATCH_SCORE * lengths[best]),
            "end_word": (match_ends - doc_starts)[best],
        }

    def _in_long_run(self, mask: np.ndarray) -> np.ndarray:
        """Restrict ``mask`` to contiguous runs of item words that are long enough to be a leak."""
        boundaries = ~mask
        boundaries[self._offsets[:-1]] = True
        run_ids = np.cumsum(boundaries)
        return mask & (
            MATCH_SCORE * np.bincount(run_ids, mask)[run_ids]
            >= np.repeat(self._needed, self._lengths)
        )

    def _candidates(self, words: HashedWords) -> np.ndarray:
        """Return the row index, item index, start, end and quote flag of each candidate passage around a seed hit."""
        starts, ngrams = words.grams(*range(1, self._settings.seed_words))
        hits, seed_starts = self._seeds.find(ngrams)
        seed_ends = np.searchsorted(self._seeds.keys, ngrams[hits], "right")
        candidates = np.zeros((5, 0), np.int64)
        for begin, end in chunk_by_size(seed_ends - seed_starts, _PAIRS_PER_BATCH):
            hit_idx, seed_idx = expand_ranges(
                seed_starts[begin:end], seed_ends[begin:end]
            )
            positions = starts[hits[begin + hit_idx]]
            items = self._seed_items[seed_idx]
            rows = words.owners[positions]
            origins = positions - words.offsets[rows] - self._seed_positions[seed_idx]
            passages = self._passages(words, rows, items, origins)
            is_candidate = (passages[4] > 0) | self._could_leak(words, *passages[1:4])
            candidates = np.unique(
                np.hstack([candidates, passages[:, is_candidate]]), axis=1
            )
        return candidates

    def _passages(
        self,
        words: HashedWords,
        rows: np.ndarray,
        items: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Return distinct passages. Item start offsets are rounded down so nearby seed hits share a passage."""
        rows, items, origins = np.unique([rows, items, origins], axis=1)
        lengths = self._lengths[items]
        doc_starts = words.offsets[rows]
        doc_ends = words.offsets[rows + 1]
        rounded = doc_starts + origins - origins % lengths
        # Pad the passage to allow for insertions of up to the item's length.
        starts, ends = (
            (rounded + lengths * factor).clip(doc_starts, doc_ends)
            for factor in (-1, 3)
        )
        return np.unique(
            [
                rows,
                items,
                starts,
                ends,
                self._quoted(words, rows, items, doc_starts + origins),
            ],
            axis=1,
        )

    def _quoted(
        self,
        words: HashedWords,
        rows: np.ndarray,
        items: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Check whether each item, aligned at ``origins``, has enough quotable words in a contiguous exact match."""
        starts = np.maximum(origins, words.offsets[rows])
        ends = np.minimum(origins + self._lengths[items], words.offsets[rows + 1])
        shifts = self._offsets[items] - origins
        threshold = self._settings.quote_words
        longest = np.zeros(len(items), np.int64)
        for begin, end in chunk_by_size(ends - starts, _WORDS_PER_BATCH):
            passage, doc_pos = expand_ranges(starts[begin:end], ends[begin:end])
            item_pos = doc_pos + shifts[begin + passage]
            scores = np.where(
                words.hashes[doc_pos] == self._words[item_pos],
                self._quotable[item_pos],
                -threshold,
            )
            longest[begin:end] = max_subarray_sums(scores, passage)
        return longest >= threshold

    def _could_leak(
        self,
        words: HashedWords,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Check whether each passage reaches the threshold when every word it shares with its item is a match.

        This is an upper bound on the alignment score, so it prunes chance hits on common seeds without false negatives.
        """
        upper_bounds = np.zeros(len(items), np.int64)
        for begin, end in chunk_by_size(ends - starts, _WORDS_PER_BATCH):
            passage, doc_pos = expand_ranges(starts[begin:end], ends[begin:end])
            scores = np.full(len(doc_pos), -EDIT_PENALTY)
            scores[
                self._vocabulary.find(
                    words.hashes[doc_pos] ^ self._salts[items[begin + passage]]
                )[0]
            ] = MATCH_SCORE
            upper_bounds[begin:end] = max_subarray_sums(scores, passage)
        return upper_bounds >= self._needed[items]
