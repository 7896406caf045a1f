"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from shelfcast.llm import jobs
from shelfcast.llm.secret_scan import BlobLedger, scan_secrets
from shelfcast.sources.folders import Folder
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import fail_once, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "apikey",
    "ſecret",
    "toKen",
    "Passwd",
    "=",
    " : ",
    '"',
    "🍺",
    " ",
    "\n",
    "AKIA",
]
TEXT_FRAGMENTS += [
    "x1",
    "EXAMPLE1",
    "EXAMPLE1234",
    "0123456789abcdef",
    "0123456789abcde",
]


def brute_force_scan(doc_id: int | None, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
        for rule_index, (rule_name, pattern, group, min_length) in enumerate(
            SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    counts = [
        sum(matched_rule == rule_index for _, matched_rule, _ in findings)
        for rule_index in range(3)
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def count_scans_by_rule(folder: Folder) -> list[tuple]:
    """Return the number of scans recorded in the ledger for each rule type."""
    applied_rules = (
        BlobLedger(folder).entries().select(F.explode("rules").alias("rule"))
    )
    return collect_sorted_rows(
        applied_rules.groupBy(F.substring_index("rule", "@", 1)).count()
    )


def test_scan_matches_brute_force_on_edge_cases_and_near_misses(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for i in range(300)),
    ]
    rows += [
        (None, "token=EXAMPLE1"),
        (50, f"{generate_text(1, 200_000)} secret = '{'0f' * 20}'"),
    ] * 2
    expected = sort_rows(brute_force_scan(*row) for row in rows)
    assert collect_sorted_rows(scan_secrets(documents(spark, rows))) == expected
    assert all(
        sum(row[count_index] for row in expected) > 20 for count_index in (1, 2, 3)
    )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    spans = "assign:2:43,hex:11:43"
    findings = collect_sorted_rows(
        scan_secrets(
            documents(spark, [(1, f"🍺 Token = '{'0f' * 16}' password=EXAMPLE")])
        )
    )
    assert findings == [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]


def test_additional_formats_add_spans_without_changing_base_counts_or_digest(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    }
    texts = [
        *(f"é {secret}" for secret in secrets.values()),
        "postgres://me:madeup@example.com",
    ]
    spans = [
        *(f"{rule_name}:2:{2 + len(secret)}" for rule_name, secret in secrets.items()),
        "url_password:14:20",
    ]
    findings = collect_sorted_rows(scan_secrets(documents(spark, enumerate(texts))))
    assert findings == [
        (*brute_force_scan(doc_id, "")[:-1], span) for doc_id, span in enumerate(spans)
    ]


def test_interrupted_scan_leaves_ledger_unchanged(spark, folder, monkeypatch):
    docs = documents(spark, [(1, "token=EXAMPLE1")])
    with fail_once(monkeypatch, Folder, "seal"):
        scan_secrets(docs, folder.path)
    assert count_scans_by_rule(folder) == []
    assert collect_sorted_rows(scan_secrets(docs, folder.path), "n_assign") == [(1,)]


def test_job_matches_brute_force(spark, medium):
    expected = [
        brute_force_scan(*row)
        for row in collect_sorted_rows(jobs.read(spark, medium), "doc_id", "text")
    ]
    assert collect_sorted_rows(jobs.secret_findings(spark, medium)) == expected
