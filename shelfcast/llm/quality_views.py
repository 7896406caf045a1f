"""Feature extraction for the quality classifier's content and metadata views."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import text_hash, select_texts
from shelfcast.llm.tasks import Columns, map_texts
from shelfcast.llm.words import HashedWords, to_raw_bytes

VIEWS = ("content", "metadata")

# Number of hash buckets for each categorical metadata column.
_ATTRIBUTES = {"source": 32, "lang": 8}
_LOG_LENGTH_THRESHOLDS = np.log([50, 200, 800, 3_200])
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)


def describe(docs: DataFrame) -> DataFrame:
    """Extract features from each row, returning ``doc_id, text_hash`` and an array for each of the ``VIEWS``.

    ``content`` covers character class frequencies and word repetition. ``metadata`` covers what a
    crawl record would hold apart from the text: source, language, size, compressed size and layout.
    A null or missing ``source`` or ``lang`` is hashed like any other value.
    """
    bucket_cols = [
        F.pmod(
            F.xxhash64(
                F.col(name).cast("string") if name in docs.columns else F.lit(None)
            ),
            F.lit(num_buckets),
        ).alias(name)
        for name, num_buckets in _ATTRIBUTES.items()
    ]

    def extract_features(batch: pa.RecordBatch) -> Columns:
        views = zip(VIEWS, (_extract_content_features(batch["text"]), _metadata(batch)))
        arrays = {
            name: _to_list_array(features.astype(np.float32))
            for name, features in views
        }
        return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **arrays}

    schema = "doc_id long, text_hash long, content array<float>, metadata array<float>"
    return map_texts(
        select_texts(docs, text_hash(), *bucket_cols), extract_features, schema
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_raw_bytes(texts)
    sizes, num_docs = np.diff(offsets), len(texts)
    hist = np.bincount(
        np.repeat(256 * np.arange(num_docs), sizes) + data, minlength=256 * num_docs
    ).reshape(-1, 256)
    class_counts = [
        hist[:, list(char_class.encode())].sum(axis=1)
        for char_class in _CHARACTER_CLASSES
    ]
    char_features = np.sqrt(
        np.array([*class_counts, hist[:, 128:].sum(axis=1)]) / sizes.clip(1)
    )

    words = HashedWords.of(texts)
    word_counts = np.diff(words.offsets).clip(1)
    repetition = []
    for ngram_offsets in ((), (1, 2)):
        starts, hashes = words.grams(*ngram_offsets)
        ngrams, counts = np.unique(
            words.owners[starts] << 40 | (hashes >> 24).astype(np.int64),
            return_counts=True,
        )
        repeats, concentration = (
            np.bincount(ngrams >> 40, weight, num_docs)
            for weight in (counts - 1, counts**2)
        )
        repetition += [repeats / word_counts, np.sqrt(concentration) / word_counts]
    return np.vstack(
        [char_features, repetition, np.square(repetition), np.log(word_counts)]
    ).T


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    compress = zstandard.ZstdCompressor(1).compress
    stats = [
        (len(text), len(compress(text)), text.count(b"\n"), text.count(b" "))
        for text in texts
    ]
    log_size, log_compressed, log_lines, log_spaces = np.log1p(stats).T
    log_len = np.log1p(pc.utf8_length(batch["text"]).to_numpy())
    ratios = np.column_stack(
        [
            log_compressed - log_size,
            log_len - log_lines,
            log_len - log_spaces,
            log_size - log_len,
        ]
    )
    length_hinges = (log_len[:, None] - _LOG_LENGTH_THRESHOLDS).clip(0)
    one_hot = [
        np.eye(num_buckets)[batch[name].to_numpy()]
        for name, num_buckets in _ATTRIBUTES.items()
    ]
    return np.column_stack([log_len, length_hinges, ratios, ratios**2, *one_hot])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
