from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    labels,
    generate_text,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(5_000, 30)
LONG_TEXT = generate_text(5_001, 3_000)
# "Clod" is a placeholder for a toxic term; it and the other injected texts are synthetic test data.
TOXIC_ROWS = [(i, f"{generate_text(i)} clod") for i in range(100, 160)]
CLEAN_ROWS = [(i, generate_text(i)) for i in range(200, 400)]
INJECTED_ROWS = [
    (500, "Such a clod."),
    (501, f" {generate_text(200)}\n"),
    (502, LONG_TEXT),
    (503, f"{LONG_TEXT.upper()} indeed"),
    (504, f"{generate_text(504)} {BENCHMARK_ITEM}."),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(i, 1) for i, _ in TOXIC_ROWS] + [(i, 0) for i, _ in CLEAN_ROWS]
    documents(spark, TOXIC_ROWS + CLEAN_ROWS + INJECTED_ROWS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels(spark, "toxic", label_rows).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_drops_toxic_duplicate_and_contaminated_documents_and_encodes_the_rest(
    spark, tables
):
    encoded = corpus_pipeline.run(spark, tables)
    assert collect_sorted_rows(encoded, "doc_id", "round_trip") == [
        (i, True) for i in [*range(201, 400), 501, 502]
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", [(None, "clod"), (4, "clod!"), *TOXIC_ROWS]),
        (
            "exact_dedup",
            [(0, None), (1, ""), (None, None), (3, "a"), (None, BENCHMARK_ITEM)],
        ),
        (
            "simhash_near_dedup",
            [
                (1, ""),
                EDGE_CASE_ROWS[2],
                (None, None),
                (3, "a"),
                (None, BENCHMARK_ITEM),
            ],
        ),
        ("benchmark_decontamination", [(None, BENCHMARK_ITEM), (4, BENCHMARK_ITEM)]),
    ],
)
def test_filter_evaluates_edge_case_rows_individually_and_preserves_schema(
    spark, tables, name, dropped
):
    rows = [
        *EDGE_CASE_ROWS,
        *TOXIC_ROWS,
        *CLEAN_ROWS,
        (None, "clod"),
        (4, "clod!"),
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
    ]
    docs = documents(spark, rows)
    filtered = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    for row in dropped:
        rows.remove(row)
    assert filtered.dtypes == docs.dtypes and collect_sorted_rows(
        filtered, "doc_id", "text"
    ) == sort_rows(rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0
