"""A Parquet table with upserts and deletes by key, for clusters without a table format that supports MERGE."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import records_to_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key. Key matching is null-safe.

    Rows are partitioned by ``partition_by``, a low-cardinality SQL expression over the keys. An upsert
    adds a delta layer to each affected partition, in a new version folder that is visible only once
    committed, so a failed write leaves the table unchanged. A partition with more than ``compact_every``
    layers is compacted into one. Superseded layers stay readable for ``keep_versions`` further commits.
    """

    folder: Folder
    schema: str
    keys: tuple[str, ...]
    partition_by: str = "0"
    compact_every: int = 10
    keep_versions: int = 20
    _written: set[str] = field(default_factory=set, compare=False)

    def exists(self) -> bool:
        return self._state()["version"] > 0

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the partitions that occur in ``touched_by``."""
        layers = self._state()["layers"]
        if touched_by is not None and layers:
            affected_partitions = {
                f"part={row[0]}"
                for row in touched_by.select(self._part).distinct().collect()
            }
            layers = {
                part: layers[part] for part in affected_partitions & layers.keys()
            }
        return self._merge(layers)

    def last_batch(self) -> int | None:
        """Return the ``batch`` id passed to the latest upsert."""
        return self._state()["batch"]

    def upsert(
        self,
        updates_df: DataFrame,
        withdrawn: DataFrame | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Atomically upsert ``updates_df`` and delete the keys in ``withdrawn``.

        Keys must be unique across both inputs. Returns the upserted rows read back from storage,
        so that downstream steps can use them without recomputation.
        """
        changes_df = updates_df.withColumn("_deleted", F.lit(False))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        committed_df = self._commit(changes_df, batch)
        to_compact = {
            part: paths
            for part, paths in self._state()["layers"].items()
            if len(paths) > self.compact_every
        }
        if to_compact:
            self._commit(
                self._merge(to_compact).withColumn("_deleted", F.lit(False)),
                batch,
                replacing=to_compact,
            )
            self.expire(self.keep_versions)
        return committed_df

    def superseded(self, keep_versions: int = 0) -> list[str]:
        """Return the paths of versions and layers unreferenced for at least ``keep_versions`` commits."""
        manifest, stale_paths = self._state(keep_versions), []
        live_layers = {
            layer for paths in manifest["layers"].values() for layer in paths
        }
        for name in self._version_names():
            if int(name) < manifest["version"]:
                layers = set(self._layers_in(name))
                stale_paths += (
                    sorted(layers - live_layers) if layers & live_layers else [name]
                )
        return [(self.folder / path).path for path in stale_paths]

    def expire(self, keep_versions: int = 0) -> None:
        """Delete superseded paths written by this instance. Paths from earlier runs are left to a retention policy."""
        for path in self._written.intersection(self.superseded(keep_versions)):
            Folder(self.folder.spark, path).discard()
            self._written.difference_update(
                [p for p in self._written if p == path or f"{path}/" in p]
            )

    def _commit(
        self, df: DataFrame, batch: int | None, replacing: Iterable[str] = ()
    ) -> DataFrame:
        version = max(map(int, self._version_names()), default=0) + 1
        version_dir = self.folder / f"{version:010d}"
        schema = self._stored_schema
        typed_df = (
            df.withColumn("_version", F.lit(version)).select(*schema.names).to(schema)
        )
        typed_df.withColumn("part", self._part).hint("rebalance", "part").write.parquet(
            version_dir.path, None, "part"
        )
        new_layers = self._layers_in(version_dir.name)
        layers = {
            part: paths
            for part, paths in self._state()["layers"].items()
            if part not in replacing
        }
        for layer in new_layers:
            layers.setdefault(layer.partition("/")[2], []).append(layer)
        version_dir.seal({"version": version, "batch": batch, "layers": layers})
        self._written.update(
            (self.folder / layer).path for layer in (version_dir.name, *new_layers)
        )
        return _drop_deleted_rows(self._scan(new_layers))

    def _merge(self, layers: dict[str, list[str]]) -> DataFrame:
        base_df = self._scan([paths[0] for paths in layers.values()])
        if not (
            delta_layers := [layer for paths in layers.values() for layer in paths[1:]]
        ):
            return _drop_deleted_rows(base_df)
        latest_row = F.max_by(F.struct(*self._stored_schema.names), "_version").alias(
            "row"
        )
        changes_df = (
            self._scan(delta_layers).groupBy(*self.keys).agg(latest_row).select("row.*")
        )
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return _drop_deleted_rows(
            base_df.join(changes_df, join_condition, "left_anti").unionByName(
                changes_df
            )
        )

    def _state(self, commits_ago: int = 0) -> dict:
        """Return a commit's manifest, which lists each partition's layers from oldest to newest."""
        version_dirs = [self.folder / name for name in reversed(self._version_names())][
            commits_ago:
        ]
        manifests = (
            version_dir.record()
            for version_dir in version_dirs
            if version_dir.is_sealed()
        )
        return next(manifests, {"version": 0, "batch": None, "layers": {}})

    def _version_names(self) -> list[str]:
        return [name for name in self.folder.names() if name.isdigit()]

    def _layers_in(self, version: str) -> list[str]:
        return [
            f"{version}/{name}"
            for name in (self.folder / version).names()
            if name.startswith("part=")
        ]

    def _scan(self, layers: list[str]) -> DataFrame:
        spark = self.folder.spark
        schema = self._stored_schema
        if not layers:
            return records_to_dataframe(spark, [], schema.toDDL())
        return spark.read.schema(schema).parquet(
            *[(self.folder / layer).path for layer in layers]
        )

    @property
    def _part(self):
        return F.coalesce(F.expr(self.partition_by).cast("string"), F.lit("null"))

    @property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, _deleted boolean, _version bigint")


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_deleted")).drop("_deleted", "_version")
