"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "digest shard lane node root kept keep_id score label text_hash blob due spans ids n_tokens turn "
    "item_id length row content component_id held_out predicted _marked_doc_id"
).split()


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two  Words",
    "  leading and trailing   \n\n",
    "It's 3.14, isn't it?! <|endoftext|> <s> </s> <0x41>",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ſ K  nbsp  ́mark",
    "日本語のテキスト 🍺👩‍👩‍👧 \U00020000 \x00 nul\r\n",
    " " * 37 + "x" * 3_000 + "-" * 99,
    generate_text(0, 120_000),
]
# Every edge-case text, followed by a duplicate row, a duplicate ID, null IDs and the minimum int64 ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "a"),
    (4, generate_text(1)),
    (None, generate_text(2)),
    (None, None),
    (-(2**63), generate_text(3)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, with null metadata and extra columns to expose name collisions."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {
        name: F.lit(None).cast("string") for name in ("lang", "source")
    } | dict.fromkeys(_CONFLICTING_COLUMN_NAMES, F.lit("x"))
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def labels(spark: SparkSession, column: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id long, {column} int")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
