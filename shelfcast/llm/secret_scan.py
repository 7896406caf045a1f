"""Incremental secret scanning across all document versions, deduplicated by content hash."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.llm.corpus import ROW_KEY, join_on_row_key, text_hash, select_texts
from shelfcast.llm.secret_rules import BASE_RULES, FORMAT_RULES, Rule
from shelfcast.llm.tasks import Columns, map_texts
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import records_to_dataframe
from shelfcast.workspace import materialize, release, scratch_path

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_MAX_RULES = 63
# Use large slices: patterns are recompiled for each slice, and matching needs no working memory.
_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class BlobLedger:
    """Tracks the rule versions applied to each *blob* (a text identified by its SHA-256) and their findings.

    Only offsets are stored, never the secrets themselves. Each scan appends one folder, which is ignored
    until it is committed with ``seal``, so an interrupted scan leaves the ledger unchanged.
    """

    folder: Folder

    def entries(self) -> DataFrame:
        scan_dirs = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith("scan-")
        ]
        paths = [scan_dir.path for scan_dir in scan_dirs if scan_dir.is_sealed()]
        spark = self.folder.spark
        return (
            spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)
            if paths
            else records_to_dataframe(spark, [], _LEDGER_SCHEMA)
        )

    def per_blob(self, column: str) -> DataFrame:
        """Return each blob's distinct ``rules`` or ``findings`` across all scans, omitting blobs with none."""
        merged = F.array_distinct(F.flatten(F.collect_set(column))).alias(column)
        return self.entries().filter(F.size(column) > 0).groupBy("blob").agg(merged)

    def catch_up(
        self, docs: DataFrame, versions: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Scan one representative row per blob in ``versions`` with the rules not yet applied to that blob."""
        representatives = versions.groupBy("blob").agg(
            F.min(F.struct(*ROW_KEY)).alias("carrier")
        )
        history = representatives.join(self.per_blob("rules"), "blob", "left")
        pending_mask = sum(
            F.when(F.array_contains("rules", rule.version), 0)
            .otherwise(1 << bit)
            .cast("long")
            for bit, rule in enumerate(rules)
        )
        pending = materialize(
            history.select("carrier.*", pending_mask.alias("due")).filter("due > 0"),
            "unseen-blobs",
        )
        if not pending.isEmpty():
            texts = select_texts(
                join_on_row_key(docs.select("doc_id", "text"), pending, "inner"), "due"
            )
            blobs = texts.select(_address(), "text", "due")
            scan_dir = self.folder / f"scan-{uuid.uuid4().hex}"
            entries = map_texts(
                blobs,
                partial(_scan, rules=rules),
                _LEDGER_SCHEMA,
                slice_bytes=_SLICE_BYTES,
            )
            entries.write.parquet(scan_dir.path)
            scan_dir.seal({"rules": [rule.version for rule in rules]})
        release(pending)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    extra_rules: Sequence[Rule] = FORMAT_RULES,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Scan each row and return ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``, then ``passthrough_cols``.

    Each row is one version of a document; ``passthrough_cols`` can retain columns such as its path or revision.
    Content already recorded at ``ledger_path`` by earlier runs is scanned only with new or changed rules.

    ``spans`` lists each secret as ``kind:start:end``, using zero-based, end-exclusive code point offsets, sorted
    by start and then by rule. An assignment spans from its keyword to the end of its value. ``base_sha256`` is
    the digest of the same list restricted to the base rules. Null and empty texts have no spans.
    """
    rules = (*BASE_RULES, *extra_rules)
    if len({rule.kind for rule in rules}) < len(rules) or len(rules) > _MAX_RULES:
        raise SettingsError(
            f"a scan takes up to {_MAX_RULES} rules, each of a kind of its own"
        )
    spark = docs.sparkSession
    ledger = BlobLedger(
        Folder(spark, ledger_path or scratch_path(spark, "blob-ledger"))
    )
    aliased_cols = [
        F.col(name).alias(f"_carried_{idx}")
        for idx, name in enumerate(passthrough_cols)
    ]
    hashed_docs = select_texts(docs, text_hash(), *aliased_cols).withColumn(
        "blob", _address()
    )
    versions = materialize(hashed_docs.drop("text"), "versions")
    ledger.catch_up(docs, versions, rules)

    findings_df = join_lookup(versions, ledger.per_blob("findings"), ["blob"])
    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span["rule"] <= len(BASE_RULES))
    return findings_df.withColumn("spans", _current_spans(rules)).select(
        "doc_id",
        *[
            _count(spans, rule_idx).alias(f"n_{rule.kind}")
            for rule_idx, rule in enumerate(BASE_RULES, 1)
        ],
        F.sha2(_listed(base_spans, rules), 256).alias("base_sha256"),
        _listed(spans, rules).alias("spans"),
        *[
            F.col(f"_carried_{idx}").alias(name)
            for idx, name in enumerate(passthrough_cols)
        ],
    )


def _address() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("blob")


def _scan(batch: pa.RecordBatch, rules: Sequence[Rule]) -> Columns:
    pending_masks = batch["due"].to_numpy()
    findings = [[] for _ in range(len(batch))]
    for bit, rule in enumerate(rules):
        indices = np.flatnonzero(pending_masks >> bit & 1)
        texts = batch["text"].take(indices)
        matches = pc.match_substring_regex(texts, rule.pattern)
        for idx, text in zip(
            indices[matches.to_numpy(zero_copy_only=False)],
            texts.filter(matches).to_pylist(),
        ):
            findings[idx] += [(rule.version, *span) for span in rule.spans(text)]
    unique_masks, mask_indices = np.unique(pending_masks, return_inverse=True)
    applied_rules = [
        [rule.version for bit, rule in enumerate(rules) if mask >> bit & 1]
        for mask in unique_masks
    ]
    return {
        "blob": batch["blob"],
        "rules": pa.array(applied_rules).take(mask_indices),
        "findings": findings,
    }


def _current_spans(rules: Sequence[Rule]) -> Column:
    """Return the sorted findings of the current rule versions, identifying each rule by its 1-based index."""
    versions = F.lit([rule.version for rule in rules])

    def to_span(finding: Column) -> Column:
        rule_idx = F.array_position(versions, finding["rule"]).cast("int")
        return F.struct(
            finding["start"].alias("start"),
            rule_idx.alias("rule"),
            finding["end"].alias("end"),
        )

    spans = F.transform(F.coalesce("findings", F.array()), to_span)
    return F.sort_array(F.filter(spans, lambda span: span["rule"] > 0))


def _count(spans: Column, rule_idx: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["rule"] == rule_idx)).cast("long")


def _listed(spans: Column, rules: Sequence[Rule]) -> Column:
    kinds = F.lit([rule.kind for rule in rules])
    formatted = F.transform(
        spans,
        lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["rule"]), s["start"], s["end"]
        ),
    )
    return F.array_join(formatted, ",")
