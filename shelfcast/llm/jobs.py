"""Jobs that run the corpus operators on entire stored tables with default settings.

``data`` contains ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``) and ``pages`` (``page_id, url, html``). Unless a path is given, tokenizer
files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import SettingsError
from shelfcast.llm.corpus import read
from shelfcast.llm.decontamination import flag_contamination
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.html_text import extract_main_text
from shelfcast.llm.piece_coding import encode_pieces
from shelfcast.llm.quality import score_quality
from shelfcast.llm.secret_scan import scan_secrets
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.toxicity import score_toxicity
from shelfcast.sources.inputs import Location
from shelfcast.workspace import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``, which is treated as a local directory unless it is a URL."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder of {name}"
        )
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def exact_duplicates(
    spark: SparkSession,
    data: Location,
    history: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read(spark, data), history, output).drop("text_hash")


def token_counts(
    spark: SparkSession, data: Location, model: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(read(spark, data), model or resolve_tokenizer_path(PIECE_MODEL))


def quality_scores(spark: SparkSession, data: Location) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return score_quality(read(spark, data), read(spark, data, "labels"))


def near_duplicates(spark: SparkSession, data: Location) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read(spark, data)).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data: Location) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the best match."""
    return flag_contamination(read(spark, data), read(spark, data, "benchmark"))


def page_texts(spark: SparkSession, data: Location) -> DataFrame:
    """Extract each web page's main content as plain text."""
    return extract_main_text(read(spark, data, "pages"))


def toxicity_scores(spark: SparkSession, data: Location) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return score_toxicity(read(spark, data), read(spark, data, "labels"))


def secret_findings(
    spark: SparkSession, data: Location, ledger: str | None = None
) -> DataFrame:
    """Return the count and locations of the secrets in each document."""
    return scan_secrets(read(spark, data), ledger)


def piece_encodings(
    spark: SparkSession, data: Location, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by a round-trip decode."""
    return encode_pieces(
        read(spark, data), model or resolve_tokenizer_path(PIECE_MODEL)
    )


def stored_token_ids(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each document's location and checksum."""
    folder = resolve_output_folder(spark, data, output, "token-store")
    return TokenStore.write(
        read(spark, data), tokenizer or resolve_tokenizer_path(WORD_TOKENIZER), folder
    ).checksums()
