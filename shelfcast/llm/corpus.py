"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_lookup
from shelfcast.sources.inputs import Location, read_raw_table
from shelfcast.workspace import materialize

# Composite key that distinguishes rows even when doc_id is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")
# Broadcast tables have at most three numeric columns, so this caps a broadcast at about 120 MB.
MAX_BROADCAST_ROWS = 1_000_000
NUM_FOLDS = 5


def read(spark: SparkSession, data: Location, table: str = "documents") -> DataFrame:
    return read_raw_table(spark, data, table)


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null texts become empty; invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def sanitize_text(text_col: str = "text") -> Column:
    return F.make_valid_utf8(text_or_empty(text_col))


def text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def fold() -> Column:
    """Assign a deterministic fold from 0 to 4 by hashing ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS


def held_out() -> Column:
    """Flag documents in the holdout set (fold 0), whose labels must not be used for training."""
    return fold().eqNullSafe(0).alias("held_out")


def label_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_rows`` labelled ``docs`` outside the holdout set.

    Sampling is based on a hash of the id, so it is independent of partitioning and row order. Labels
    other than 0 and 1 are ignored, and 1 takes precedence if a document has both.
    """
    train_labels = labels.filter(
        F.col(label_col).cast("int").isin(0, 1) & (fold() != 0)
    )
    doc_labels = train_labels.groupBy(F.col("doc_id").cast("long")).agg(
        F.max(label_col).cast("int").alias("label")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows),
        "label-sample",
    )


def join_on_row_key(
    docs: DataFrame,
    lookup: DataFrame,
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join documents to a materialized numeric lookup table on ``ROW_KEY``.

    The lookup table is counted first. If it is small enough, it is broadcast to avoid shuffling the
    documents; otherwise a shuffle hash join shuffles them once, without sorting.
    """
    key_aliases = {key: f"_marked_{key}" for key in ROW_KEY}
    right = lookup.withColumnsRenamed(key_aliases)
    right = right.hint(
        "broadcast" if lookup.count() <= max_broadcast_rows else "shuffle_hash"
    )
    doc_hash = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    conditions = [
        key.eqNullSafe(right[name])
        for key, name in zip((docs["doc_id"], doc_hash), key_aliases.values())
    ]
    joined = docs.join(right, conditions, how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*(right[n] for n in key_aliases.values()))
    )


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``ROW_KEY``, preserving all document columns."""
    return join_on_row_key(
        docs, materialize(rejected.select(*ROW_KEY).distinct(), "rejected"), "left_anti"
    )


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, deduplicated by id and text."""
    key_stats = decisions.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_keys = materialize(
        key_stats.filter(~F.col("kept") | (F.col("copies") > 1)), "dropped"
    )
    unaffected_docs = join_on_row_key(docs, affected_keys.select(*ROW_KEY), "left_anti")
    duplicate_keys = affected_keys.filter("kept").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = join_on_row_key(docs, duplicate_keys, "left_semi")
    deduplicated_docs = duplicate_docs.groupBy("doc_id", text_hash()).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unaffected_docs.union(deduplicated_docs.select("row.*"))


def salt_shards(
    df: DataFrame, rows_per_bucket: int, hash_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``shard`` into a number of buckets proportional to its size to mitigate data skew.

    Returns the rows with their salt (``lane``) and each shard's bucket count (``lanes``).
    """
    num_buckets = F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("lanes")
    bucket_counts = materialize(df.groupBy("shard").agg(num_buckets), "lanes")
    salt = F.pmod(F.xxhash64(*hash_cols), F.col("lanes")).cast("int")
    return (
        join_lookup(df, bucket_counts, ["shard"], "inner")
        .withColumn("lane", salt)
        .drop("lanes"),
        bucket_counts,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
