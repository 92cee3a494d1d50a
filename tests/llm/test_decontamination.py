"""Tests that decontamination matches benchmark text despite ASCII case and punctuation, and preserves other text."""

import pytest

from riskloom.llm.decontamination import (
    remove_contaminated_words,
    drop_contaminated,
    report_contamination,
)
from riskloom.llm.tables import BENCHMARK_SCHEMA
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, to_row_multiset, documents

TWELVE_WORD_TEXT = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (9, TWELVE_WORD_TEXT),
    (10, TWELVE_WORD_TEXT),
    (10, TWELVE_WORD_TEXT),
    (2, "Short É item"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]
DOCUMENT_ROWS = [
    (1, "¿ Before: A, B; c-d e_f g\nh i J. After"),
    (2, "a b c d e f g h i x j k l"),
    (3, f"({TWELVE_WORD_TEXT}) short É ITEM"),
    (4, "short é item"),
    (None, "no ID at all"),
]


@pytest.fixture
def benchmark(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)


@pytest.mark.parametrize("shard_bytes", [10**6, 300])
def test_reports_matched_word_positions_and_benchmark_items(
    spark, benchmark, shard_bytes
):
    report_df = report_contamination(
        documents(spark, DOCUMENT_ROWS + DOCUMENT_ROWS[:1]),
        benchmark,
        shard_bytes=shard_bytes,
    )
    first_row = (1, 13, list(range(2, 12)), ["10", "9"])
    other_rows = [
        (2, 13, [], []),
        (3, 15, list(range(15)), ["10", "2", "9"]),
        (4, 3, [], []),
        (None, 4, [0, 1], []),
    ]
    assert to_row_multiset(report_df) == to_row_multiset(
        [first_row, first_row, *other_rows]
    )


def test_drops_only_contaminated_documents(spark, benchmark, no_broadcasts):
    docs_df = documents(spark, DOCUMENT_ROWS + EDGE_CASE_ROWS)
    filtered_df = drop_contaminated(docs_df, benchmark)
    assert filtered_df.columns == docs_df.columns
    assert to_row_multiset(filtered_df.select("doc_id", "text")) == to_row_multiset(
        [DOCUMENT_ROWS[1], DOCUMENT_ROWS[3], *EDGE_CASE_ROWS]
    )


def test_removes_only_contaminated_spans(spark, benchmark):
    docs_df = documents(spark, DOCUMENT_ROWS + EDGE_CASE_ROWS)
    cleaned_df = remove_contaminated_words(docs_df, benchmark)
    expected = [
        (1, "¿ Before: After"),
        DOCUMENT_ROWS[1],
        (3, "("),
        DOCUMENT_ROWS[3],
        (None, "at all"),
        *EDGE_CASE_ROWS,
    ]
    assert cleaned_df.columns == docs_df.columns
    assert to_row_multiset(cleaned_df.select("doc_id", "text")) == to_row_multiset(
        expected
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert drop_contaminated(
        documents(spark, DOCUMENT_ROWS), benchmark.limit(0)
    ).count() == len(DOCUMENT_ROWS)
