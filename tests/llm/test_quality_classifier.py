"""Tests that the classifier is accurate on held-out documents and that site priors decide only ambiguous cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.quality_classifier import (
    classify,
    labels_to_faults,
    filter_by_classifier,
    site_by_source,
    site_by_url,
)
from riskloom.llm.tables import LABEL_SCHEMA, read_documents, read_labels
from riskloom.llm.text_model import TextModel, extract_text_features, fit_text_models
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text

KEYWORD_MODELS = {
    "poor": TextModel(
        10,
        0.5,
        0.0,
        np.zeros(len(extract_text_features("")[0])),
        {b"spam": 8.0, b"fine": -8.0},
    )
}


def test_accuracy_on_held_out_documents(spark, data):
    docs_df = read_documents(spark, data)
    faults_df = labels_to_faults(read_labels(spark, data))
    models = fit_text_models(docs_df, faults_df.filter("doc_id % 4 != 0"))
    predictions = (
        classify(docs_df, models, site_by_source())
        .join(faults_df.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert (
        np.mean([(row.poor_probability > 0.5) == row.poor for row in predictions])
        >= 0.97
    )
    assert (
        np.mean([(row.toxic_probability > 0.5) == row.toxic for row in predictions])
        >= 0.93
    )
    assert (
        np.mean([row.kept for row in predictions if not (row.poor or row.toxic)])
        >= 0.97
    )


def test_ambiguous_text_follows_site_prior(spark, no_broadcasts):
    spam_counts = {
        "bad.test/a": 28,
        "bad.test/b": 27,
        "worse.test/a": 30,
        "worse.test/b": 29,
        "mixed.test/shop": 27,
    }
    spam_counts |= {
        "good.test/a": 1,
        "good.test/b": 2,
        "best.test/a": 0,
        "best.test/b": 1,
        "mixed.test/news": 2,
    }
    rows = [
        (f"{prefix}/{n}", "spam" if n < spam_count else "fine")
        for prefix, spam_count in spam_counts.items()
        for n in range(30)
    ]
    ambiguous_prefixes = [
        "bad.test/a",
        "bad.test/new",
        "good.test/a",
        "good.test/new",
        "mixed.test/shop",
        "mixed.test/news",
    ]
    rows += [
        (f"{prefix}/x", "unclear")
        for prefix in (*ambiguous_prefixes, "tiny.test/a", "alone.test/a")
    ]
    rows += [("tiny.test/a/0", "spam")]
    docs_df = create_small_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, url string, text string",
    )
    predictions_df = classify(
        docs_df.withColumn("url", F.concat(F.lit("https://"), "url")),
        KEYWORD_MODELS,
        site_by_url(),
    )
    poor_probs = {
        rows[row.doc_id][0]: row.poor_probability for row in predictions_df.collect()
    }

    assert poor_probs["alone.test/a/x"] == pytest.approx(0.49, abs=0.02)
    assert (
        poor_probs["good.test/a/x"]
        < poor_probs["good.test/new/x"]
        < 0.2
        < 0.8
        < poor_probs["bad.test/new/x"]
        < poor_probs["bad.test/a/x"]
    )
    assert poor_probs["mixed.test/news/x"] < 0.2 < 0.8 < poor_probs["mixed.test/shop/x"]
    assert (
        poor_probs["alone.test/a/x"]
        < poor_probs["tiny.test/a/x"]
        < poor_probs["bad.test/new/x"]
    )
    assert poor_probs["bad.test/a/29"] < 0.05 and poor_probs["good.test/a/0"] > 0.9


def test_site_priors_ignore_sampling_noise(spark):
    rows = [
        (n, "spam" if n % 20 < 9 + n // 20 % 3 else "fine", "en", f"site{n // 20}")
        for n in range(240)
    ]
    priors = [
        row.poor_by_site
        for row in classify(
            documents(spark, rows), KEYWORD_MODELS, site_by_source()
        ).collect()
    ]
    assert priors == pytest.approx([0.5] * 240, abs=1e-3)


def test_single_class_model_drops_only_edge_case_rows_without_words(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = create_small_dataframe(
        spark,
        [(905, 1, None), (906, 1, 7), (906, None, None), (None, 0, 1), (5, 0, 1)],
        LABEL_SCHEMA,
    )
    filtered_df = filter_by_classifier(
        docs_df, fit_text_models(docs_df, labels_to_faults(labels_df)), site_by_source()
    )
    assert filtered_df.columns == docs_df.columns
    assert to_row_multiset(filtered_df.select("doc_id", "text")) == to_row_multiset(
        EDGE_CASE_ROWS[3:]
    )


def test_training_respects_max_rows_and_learns_cue_words(spark):
    # 'grr' is a placeholder for a toxic word.
    docs_df = documents(
        spark, [(n, generate_text(n) + " Grr!" * (n % 3 == 0)) for n in range(300)]
    )
    faults_df = create_small_dataframe(
        spark, [(n, n % 3 == 0) for n in range(300)], "doc_id long, rude boolean"
    )
    model = fit_text_models(docs_df, faults_df, max_rows=120)["rude"]
    assert (
        model.rows == 120
        and max(model.cue_weights, key=model.cue_weights.get) == b"grr"
    )
    assert (
        model.log_odds(*extract_text_features(generate_text(400)))
        < 0
        < model.log_odds(*extract_text_features(generate_text(400) + " Grr!"))
    )
