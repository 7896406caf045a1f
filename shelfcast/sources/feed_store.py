"""Storage for ingested feed lines: a typed table for accepted rows and a quarantine table for rejected rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import TABLES, to_ddl
from shelfcast.sources.tables import records_to_dataframe

_RAW_FIELDS = {
    name: dtype
    for name, dtype in TABLES["transaction_feed"].items()
    if dtype == "string"
}
_TYPED = {
    "line_id": "bigint",
    "sent_at": "timestamp_ntz",
    "pdv": "string",
    "produto": "string",
    "sold_at": "timestamp_ntz",
    "quantity": "double",
    "status": "string",
}
_SCHEMAS = {
    "accepted": _TYPED,
    "quarantine": {**_TYPED, "raw": f"struct<{to_ddl(_RAW_FIELDS)}>"},
}


@dataclass(frozen=True)
class FeedStore:
    """Two append-only Parquet tables, partitioned by ``sent_day`` and deduplicated on ``line_id``."""

    folder: Folder

    def add(self, validated_df: DataFrame) -> None:
        """Append the validated lines that are not stored yet.

        Each table is deduplicated against its own ids, so a load is safe to retry after a failure
        at any point, and resent lines are detected however late they arrive. A resent line keeps its
        original ``sent_at``, so only the date partitions present in the batch are read.
        """
        dated_df = validated_df.withColumn("sent_day", F.col("sent_at").cast("date"))
        sent_days = [
            row.sent_day for row in dated_df.select("sent_day").distinct().collect()
        ]
        partition_filter = F.col("sent_day").isin(sent_days) | (
            F.isnull("sent_day") & F.lit(None in sent_days)
        )
        is_rejected = F.col("raw").isNotNull()
        for table, condition in (
            ("accepted", ~is_rejected),
            ("quarantine", is_rejected),
        ):
            new_df = dated_df.filter(condition).join(
                self._read(table, partition_filter), "line_id", "left_anti"
            )
            # Rebalance so that frequent small loads do not write one file per shuffle partition.
            rebalanced_df = new_df.select(*_SCHEMAS[table], "sent_day").hint(
                "rebalance", "sent_day"
            )
            sorted_df = rebalanced_df.sortWithinPartitions("sent_day", "sold_at")
            sorted_df.write.mode("append").partitionBy("sent_day").parquet(
                (self.folder / table).path
            )

    def accepted(self) -> DataFrame:
        """Return the accepted lines. Files are sorted by ``sold_at`` to enable data skipping on that column."""
        return self._read("accepted")

    def quarantined(self) -> DataFrame:
        return self._read("quarantine")

    def all_lines(self) -> DataFrame:
        return self.accepted().unionByName(self.quarantined().drop("raw"))

    def _read(self, table: str, partition_filter: Column | str = "true") -> DataFrame:
        spark = self.folder.spark
        table_dir = self.folder / table
        schema = to_ddl(_SCHEMAS[table])
        if not table_dir.exists():
            return records_to_dataframe(spark, [], schema)
        lines_df = spark.read.schema(f"{schema}, sent_day date").parquet(table_dir.path)
        return lines_df.filter(partition_filter).drop("sent_day")
