"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import Entity
from shelfcast.errors import InputError
from shelfcast.functions.numbers import total

_STREAM_BROADCAST_BYTES = 64 << 20
_STREAM_SALTS = 32


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup``, which must have one row per key, onto ``rows``.

    No broadcast hint is set: AQE broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows`` across tasks. Skew join handling only applies when both
    sides come directly from a shuffle. The null-safe join condition guarantees this, because its
    partitioning never matches that of an aggregation before or after the join.
    """
    if not match_nulls:
        lookup = lookup.dropna(subset=list(join_keys))
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_dimension_attributes(
    rows: DataFrame, dimension: DataFrame, entity: Entity, *attributes: str
) -> DataFrame:
    """Left-join the given dimension attributes; they are null for a null or unmatched id."""
    return join_lookup(rows, dimension.select(entity.key, *attributes), [entity.key])


def join_dimension(rows: DataFrame, dimension: DataFrame, entity: Entity) -> DataFrame:
    """Left-join all columns of a dimension table and flag whether each id matched.

    Dimension columns with conflicting names get the suffix ``_store`` or ``_product``.
    """
    existing_names = {name.lower() for name in rows.columns} - {entity.key}
    renames = {
        name: f"{name}_{entity.name}"
        for name in dimension.columns
        if name.lower() in existing_names
    }
    lookup = dimension.withColumnsRenamed(renames).withColumn(
        entity.listed, F.lit(True)
    )
    return join_lookup(rows, lookup, [entity.key]).fillna({entity.listed: False})


def join_stream_to_lookup(stream: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a static lookup onto a stream, where adaptive query execution does not apply.

    The lookup's size is measured first. If it is too large to broadcast, the join is salted: lookup
    rows are replicated for each salt so that the stream's hot keys are spread across tasks.
    """
    size_bytes = lookup.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if size_bytes <= _STREAM_BROADCAST_BYTES:
        return stream.join(F.broadcast(lookup), key, "left")
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.lit(list(range(_STREAM_SALTS))))
    )
    salted_stream = stream.withColumn("_salt", F.spark_partition_id() % _STREAM_SALTS)
    # Spark's size estimate ignores the replicated rows, so force a sort-merge join to prevent a broadcast.
    return salted_stream.join(salted_lookup.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def require_unique_keys(dimensions: Mapping[Entity, DataFrame]) -> None:
    """Raise ``InputError`` if a dimension table has a duplicate id, since joining it would duplicate sales."""
    id_dfs = [
        dimension.select(
            F.lit(entity.table).alias("table"), F.col(entity.key).alias("id")
        ).dropna()
        for entity, dimension in dimensions.items()
    ]
    counts = reduce(DataFrame.union, id_dfs).groupBy("table", "id").count()
    duplicate = counts.filter(F.col("count") > 1).orderBy("table", "id").first()
    if duplicate:
        raise InputError(
            f"table {duplicate.table} has {duplicate['count']} rows for id {duplicate.id}"
        )
