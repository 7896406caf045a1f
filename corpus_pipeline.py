"""Convert raw documents to token ids, removing toxic, duplicate, near-duplicate and contaminated texts.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Filter stages preserve all input columns. Null texts are treated as empty, so at most one of them
is retained. Rows with the same id and text are deduplicated; rows that share only an id, or have a
null id, are evaluated by their own text. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.corpus import filter_kept_docs, read, exclude_rows
from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from shelfcast.llm.piece_coding import encode_pieces
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.workspace import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled subset of ``docs``."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Keep the longest, breaking ties by smallest id."""
    return filter_kept_docs(docs, find_exact_duplicates(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return filter_kept_docs(docs, find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return exclude_rows(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id, ids, n_tokens, round_trip``."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs, materialized = read(spark, sf_dir), []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*materialized)
        materialized = [docs]
    return docs
