"""Tests for benchmark decontamination. All benchmark items and their edited copies are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.alignment import Spans, align, max_subarray_sums
from shelfcast.llm.decontamination import LeakSettings, find_leaks, flag_contamination
from shelfcast.llm.tasks import sizes_to_offsets
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = {
    item_id: generate_text(900 + item_id, 40).split() for item_id in range(6)
}


def benchmark(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def surround_with_text(words: list[str], seed: int = 50) -> str:
    return f"{generate_text(seed)} {' '.join(words)} {generate_text(seed + 1)}"


def smith_waterman(item, passage) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*2 * [st.lists(st.integers(2, 5), min_size=1, max_size=20)]),
        min_size=1,
        max_size=6,
    )
)
def test_alignment_scores_match_smith_waterman(pairs):
    def to_spans(sequences) -> Spans:
        offsets = sizes_to_offsets(list(map(len, sequences)))
        return Spans(
            np.concatenate(sequences).astype(np.uint64), offsets[:-1], offsets[1:]
        )

    scores, _ = align(*map(to_spans, zip(*pairs)))
    assert scores.tolist() == [smith_waterman(*pair) for pair in pairs]


@pytest.mark.parametrize("block_words", [1_000_000, 100])
def test_edited_copy_scores_match_full_text_alignment(spark, block_words):
    copies = [
        BENCHMARK_ITEMS[0],
        [
            "other" if pos % 4 == 3 else word
            for pos, word in enumerate(BENCHMARK_ITEMS[1])
        ],
        [word for pos, word in enumerate(BENCHMARK_ITEMS[2]) if pos % 7],
        [
            *BENCHMARK_ITEMS[3][:20],
            *generate_text(7, 15).split(),
            *BENCHMARK_ITEMS[3][20:],
        ],
        BENCHMARK_ITEMS[4][:24] + BENCHMARK_ITEMS[5][10:],
        BENCHMARK_ITEMS[0][:12],
        sorted(BENCHMARK_ITEMS[1]),
    ]
    rows = [
        (doc_id, surround_with_text(words, doc_id))
        for doc_id, words in enumerate(copies)
    ]
    scores = [
        (doc_id, item_id, smith_waterman(item, text.split()) / 80)
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS.items()
    ]
    items = benchmark(
        spark,
        [(item_id, " ".join(words)) for item_id, words in BENCHMARK_ITEMS.items()],
    )
    leaks = find_leaks(
        documents(spark, rows), items, LeakSettings(block_words=block_words)
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == [
        row for row in scores if row[2] >= 0.5
    ]
    assert collect_sorted_rows(leaks, "doc_id") == [(0,), (1,), (2,), (3,), (4,), (4,)]
    assert collect_sorted_rows(leaks.filter("doc_id = 0"), "end_word") == [(120,)]


def test_handles_edge_case_documents_and_items(spark):
    item = " ".join(BENCHMARK_ITEMS[0])
    short_item = "which river is longest"
    items = [
        (7, item),
        (3, item.upper()),
        (3, item),
        (None, short_item),
        (8, None),
        (9, ""),
        (10, "two words"),
    ]
    contaminated = [
        (40, f"{generate_text(9, 150_000)} {', '.join(BENCHMARK_ITEMS[0]).title()}"),
        (None, item),
        (41, item),
        (41, item),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *contaminated,
        (42, f"So: {short_item}?"),
        (43, "which river is widest"),
    ]
    expected = [
        (doc_id, False, 0, None, 0.0) for doc_id, _ in [*EDGE_CASE_ROWS, rows[-1]]
    ]
    expected += [(doc_id, True, 3, 3, 1.0) for doc_id, _ in contaminated] + [
        (42, True, 1, None, 1.0)
    ]
    assert collect_sorted_rows(
        flag_contamination(documents(spark, rows), benchmark(spark, items))
    ) == sort_rows(expected)


def test_detects_frequent_leak_and_ignores_shared_template(spark):
    template = "read the question and choose the best of the answers"
    items = [
        (item_id, f"{template} {generate_text(700 + item_id, 40)}")
        for item_id in range(30)
    ]
    edited = [
        "other" if pos % 6 == 5 else word
        for pos, word in enumerate(items[0][1].split())
    ]
    rows = [
        (i, surround_with_text(edited if i % 3 == 0 else template.split(), i))
        for i in range(300)
    ]
    flagged = flag_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).filter("contaminated")
    assert collect_sorted_rows(flagged, "doc_id", "n_items", "item_id") == [
        (i, 1, 0) for i in range(0, 300, 3)
    ]


@pytest.mark.parametrize(
    ("carriers", "verbatim"), [(9, False), (1_000, False), (1_000, True)]
)
def test_detects_edited_copies_regardless_of_frequency(spark, carriers, verbatim):
    def make_edited_copy(item_id: int, step: int) -> list[str]:
        return [
            "other" if pos % step == step - 1 else word
            for pos, word in enumerate(BENCHMARK_ITEMS[item_id])
        ]

    rows = [
        (i, surround_with_text(make_edited_copy(i % 2, 4 + i % 2), i + 2_000))
        for i in range(2 * carriers)
    ]
    # With one verbatim copy present, the rarest matching seeds are those missing from the edited copies.
    verbatim_rows = [
        (item_id - 2, surround_with_text(BENCHMARK_ITEMS[item_id]))
        for item_id in (0, 1)
        if verbatim
    ]
    items = benchmark(
        spark, [(item_id, " ".join(BENCHMARK_ITEMS[item_id])) for item_id in (0, 1)]
    )
    leaks = collect_sorted_rows(
        find_leaks(documents(spark, verbatim_rows + rows), items), "doc_id", "item_id"
    )
    assert len(leaks) == len(verbatim_rows + rows)
    assert leaks == [(i, i % 2) for i, _ in verbatim_rows + rows]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-13, 2), min_size=1, max_size=12), min_size=1, max_size=6
    )
)
def test_max_subarray_sums_match_brute_force(groups):
    group_ids = np.repeat(np.arange(len(groups)), list(map(len, groups)))
    expected = [
        max(sum(group[i:j]) for j in range(len(group) + 1) for i in range(j))
        for group in groups
    ]
    assert max_subarray_sums(np.concatenate(groups), group_ids).tolist() == expected


@pytest.mark.parametrize("sharers", [16, 17, 200])
def test_long_shared_context_matches_every_item_containing_it(spark, sharers):
    context = generate_text(600, 60).split()
    items = [
        (
            item_id,
            f"{' '.join(context)} own{item_id} {generate_text(700 + item_id, 79)}",
        )
        for item_id in range(sharers)
    ]
    edited = ["other" if pos % 20 == 9 else word for pos, word in enumerate(context)]
    docs = documents(
        spark, enumerate(map(" ".join, [context, edited, context[:49], context[:12]]))
    )
    flagged = collect_sorted_rows(
        flag_contamination(docs, benchmark(spark, items)),
        "doc_id",
        "n_items",
        "similarity",
    )
    assert flagged == [
        (0, sharers, 60 / 140),
        (1, sharers, 55.5 / 140),
        (2, sharers, 49 / 140),
        (3, 0, 0.0),
    ]


def test_detects_long_excerpt_despite_low_similarity(spark):
    item = generate_text(800, 600)
    docs = documents(spark, [(1, surround_with_text(item.split()[300:360]))])
    assert collect_sorted_rows(
        find_leaks(docs, benchmark(spark, [(1, item)])), "similarity"
    ) == [(0.1,)]


def test_detects_contiguous_quote_regardless_of_item_length(spark):
    short_item = generate_text(810, 59).split()
    long_item = generate_text(811, 120).split()
    quotes = [
        short_item[:29],
        long_item[30:79],
        long_item[-13:],
        long_item[:12],
        [*long_item[:12], "other", *long_item[13:25]],
    ]
    docs = documents(spark, enumerate(map(" ".join, quotes)))
    leaks = find_leaks(
        docs, benchmark(spark, enumerate(map(" ".join, [short_item, long_item])))
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == [
        (0, 0, 29 / 59),
        (1, 1, 49 / 120),
        (2, 1, 13 / 120),
    ]


@pytest.mark.parametrize("block_words", [1_000_000, 800])
def test_template_words_do_not_count_toward_or_interrupt_quote(spark, block_words):
    def make_item(item_id: int) -> list[str]:
        unique_words = [f"own{item_id}x{pos}" for pos in range(60)]
        return [
            *generate_text(820, 15).split(),
            *unique_words[:7],
            *"which of the following".split(),
            *unique_words[7:],
        ]

    items = benchmark(
        spark, [(item_id, " ".join(make_item(item_id))) for item_id in range(20)]
    )
    docs = documents(
        spark,
        [
            (length, surround_with_text(make_item(3)[:length]))
            for length in (15, 31, 32)
        ],
    )
    assert collect_sorted_rows(
        find_leaks(docs, items, LeakSettings(block_words=block_words)),
        "doc_id",
        "item_id",
    ) == [(32, 3)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, [(1, generate_text(1))])
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        flag_contamination(
            documents(spark, [(1, generate_text(1))]), benchmark(spark, [])
        ),
        "n_items",
    ) == [(0,)]


def test_job_flags_only_documents_containing_benchmark_items(spark, medium):
    def normalize(text: str) -> str:
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )

    items = [
        normalize(text)
        for text, in collect_sorted_rows(jobs.read(spark, medium, "benchmark"), "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in collect_sorted_rows(
            jobs.read(spark, medium), "doc_id", "text"
        )
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_sorted_rows(
            jobs.benchmark_contamination(spark, medium), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flag for _, flag in expected)
