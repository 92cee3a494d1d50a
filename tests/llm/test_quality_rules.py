"""Tests that quality metrics are exact and that outlier thresholds adapt to each language and source."""

import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.quality_rules import (
    COUNT_COLUMNS,
    compute_outlier_fences,
    filter_by_rules,
    evaluate_quality_rules,
    compute_document_metrics,
    sketch_signals,
)
from riskloom.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    read_table_rows,
)


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, small_data):
    repeated_phrase = generate_text(1, 9)
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx\r\n",
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_phrase} {repeated_phrase}" * 400,
    ]
    texts += [
        f"{repeated_phrase} {generate_text(3, gap_length)} {repeated_phrase}"
        for gap_length in (41, 42)
    ]
    rows = [
        *read_table_rows(small_data, "documents", "doc_id", "text"),
        *enumerate(texts, 500),
        *EDGE_CASE_ROWS,
    ]
    result_df = evaluate_quality_rules(documents(spark, rows))
    assert to_row_multiset(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_row_multiset(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_outlier_thresholds_adapt_to_language_and_source(spark, no_broadcasts):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    rows = [(n, generate_text(n), "en", "news") for n in range(200)]
    rows += [(n, generate_tabular_text(n), "en", "tables") for n in range(200, 255)]
    rows += [(n, generate_tabular_text(n), "xx", f"small{n}") for n in range(255, 310)]
    rows += [(n, generate_text(n), None, None) for n in range(310, 500)]
    outliers = [
        (501, generate_tabular_text(1), "en", "news"),
        (502, generate_tabular_text(2), "en", "rare"),
        (503, generate_tabular_text(3), "zz", None),
    ]
    docs_df = documents(
        spark,
        rows
        + outliers
        + [(None, generate_text(4).upper(), None, None), (0, None, "en", "news")],
    )
    filtered_df = filter_by_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(500))


def test_sketches_are_mergeable_with_quartiles_within_one_percent(spark):
    lengths = range(3, 203)
    rows = [
        (length, " ".join(f"{n:0{length}}" for n in range(30)), "en", "web")
        for length in lengths
    ]
    metrics_df = materialize(
        compute_document_metrics(documents(spark, rows)), "signals"
    )
    partial_sketches_df = sketch_signals(metrics_df.filter("key.id < 70")).union(
        sketch_signals(metrics_df.filter("key.id >= 70"))
    )
    merged_fences = dict(
        compute_outlier_fences(partial_sketches_df, spreads=0).collect()
    )
    assert merged_fences == dict(
        compute_outlier_fences(sketch_signals(metrics_df), spreads=0).collect()
    )
    assert merged_fences['["en","web"]'].word_length == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), rel=0.01
    )


def test_rejects_low_quality_documents_and_keeps_clean_ones(spark, data):
    results_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, data).collect()
    }
    labels = read_table_rows(data, "labels", "doc_id", "quality")
    outcomes = [
        (quality, results_by_id[doc_id].kept)
        for doc_id, quality in labels
        if not results_by_id[doc_id].base_failed
    ]
    assert np.mean([is_kept for quality, is_kept in outcomes if quality]) > 0.99
    assert np.mean([is_kept for quality, is_kept in outcomes if not quality]) < 0.1
