"""Logistic regression text classifiers for detecting issues such as low quality or abuse.

The features are 14 surface-form statistics, plus indicators for the cue words most associated with the positive label.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_rows, sanitize_text
from riskloom.workspace import materialize

MAX_TRAINING_ROWS = 20_000
MAX_CUE_WORDS = 256
# A cue word must pass a likelihood-ratio test (G-test) at about p = 0.0001 and meet the minimum odds ratio.
_MIN_G_STATISTIC = 15
_MIN_ODDS_RATIO = 20
_FORM_PENALTY, _CUE_PENALTY = 1.0, 0.1
_NEWTON_STEPS = 100
_BLOCK_ROWS = 1024

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_BYTE_CLASSES = np.array(
    [
        [byte in members for byte in range(256)]
        for members in (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b".,;:",
            b"!?",
            b"#*$%&<>{}[]=+~^\\",
            b"|",
            b"\n",
            range(128, 256),
        )
    ],
    float,
)


def extract_text_features(text: str) -> tuple[list[float], set[bytes]]:
    """Return a text's surface-form features and its distinct lowercase words."""
    text_bytes = text.encode()
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    distinct_words = set(words)
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    class_ratios = (
        _BYTE_CLASSES
        @ np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
        / max(len(text_bytes), 1)
    )
    form_features = [
        *np.sqrt(class_ratios).tolist(),
        math.log1p(len(words)),
        1 / math.sqrt(1 + len(words)),
        math.log((1 + len(text_bytes)) / (1 + len(words))),
        (1 + len(distinct_words)) / (1 + len(words)),
        (1 + len(set(lines))) / (1 + len(lines)),
        len(pa.compress(text_bytes, "lz4_raw")) / (1 + len(text_bytes)),
    ]
    return form_features, distinct_words


def _minimise_log_loss(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised log loss with Newton's method.

    Features are upcast to float64 one block at a time to avoid copying the full matrix.
    """
    blocks = [
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, len(features), _BLOCK_ROWS)
    ]

    def compute_loss(weights: np.ndarray) -> float:
        margins = np.concatenate([features[block] @ weights for block in blocks])
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradient = penalties * weights
        hessian = np.diag(penalties)
        for block in blocks:
            probability = (1 + np.tanh(features[block] @ weights / 2)) / 2
            gradient += (probability - labels[block]) @ features[block]
            scaled = features[block] * np.sqrt(probability * (1 - probability))[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class TextModel:
    """A binary classifier for one label. ``rows`` is the training row count and ``rate`` is the positive rate.

    Form features are clipped to the training range, ``form_range``, so that a small weight cannot flag an outlier,
    such as a text far longer than any training example.
    """

    rows: int
    rate: float
    intercept: float
    form_weights: np.ndarray
    cue_weights: Mapping[bytes, float]
    form_range: tuple = (-math.inf, math.inf)

    @classmethod
    def fit(
        cls,
        form_features: Sequence[Sequence[float]],
        cue_words: Sequence[Sequence[str]],
        labels: Sequence[bool],
    ) -> Self:
        """Fit on labelled examples. If either class is missing, return a constant model that predicts negative."""
        if len(set(labels)) < 2:
            rate = 1 / (len(labels) + 3)
            return cls(
                len(labels),
                rate,
                math.log(rate / (1 - rate)),
                np.zeros(len(extract_text_features("")[0])),
                {},
            )
        form_features = np.array(form_features)
        mean = form_features.mean(axis=0)
        scale = np.maximum(form_features.std(axis=0), 0.01)
        n_form_features = form_features.shape[1]
        cue_indices = {
            word: index
            for index, word in enumerate(
                sorted(set().union(*cue_words)), start=1 + n_form_features
            )
        }
        features = np.zeros(
            (len(form_features), 1 + n_form_features + len(cue_indices)), np.float32
        )
        features[:, 0], features[:, 1 : 1 + n_form_features] = (
            1,
            (form_features - mean) / scale,
        )
        for row, words in enumerate(cue_words):
            features[row, [cue_indices[word] for word in words]] = 1

        penalties = np.repeat(
            [1e-6, _FORM_PENALTY, _CUE_PENALTY], [1, n_form_features, len(cue_indices)]
        )
        weights = _minimise_log_loss(features, np.array(labels, float), penalties)
        form_weights = weights[1 : 1 + n_form_features] / scale
        cue_weights = {
            word.encode(): float(weights[index]) for word, index in cue_indices.items()
        }
        intercept = float(weights[0] - form_weights @ mean)
        form_range = form_features.min(axis=0), form_features.max(axis=0)
        return cls(
            len(labels),
            sum(labels) / len(labels),
            intercept,
            form_weights,
            cue_weights,
            form_range,
        )

    def log_odds(self, form_features: Sequence[float], words: set[bytes]) -> float:
        """Return the log odds of the positive class, assuming the same class prior as the training data."""
        cue_score = sum(
            weight for word, weight in self.cue_weights.items() if word in words
        )
        return (
            self.intercept
            + float(self.form_weights @ np.clip(form_features, *self.form_range))
            + cue_score
        )


def _select_cue_words(examples: DataFrame) -> list[str]:
    """Select the words most associated with the positive label, ranked by G-statistic over all examples."""
    n_examples, n_positive = examples.agg(F.count("*"), F.count_if("faulty")).first()
    if n_positive in (0, n_examples):
        return []
    counts = examples.select(F.explode("words").alias("word"), "faulty").groupBy("word")
    counts = counts.agg(
        F.count_if("faulty").alias("bad"), F.count_if(~F.col("faulty")).alias("good")
    )
    pos = F.col("bad")
    neg = F.col("good")
    total_pos = F.lit(n_positive)
    total_neg = F.lit(n_examples - n_positive)

    def log_likelihood(*cells: Column) -> Column:
        return sum(
            F.zeroifnull(cell * F.log(F.try_divide(cell, sum(cells)))) for cell in cells
        )

    g_statistic = 2 * (
        log_likelihood(pos, neg)
        + log_likelihood(total_pos - pos, total_neg - neg)
        - log_likelihood(total_pos, total_neg)
    )
    odds_ratio = (
        (pos + 0.5) * (total_neg - neg + 0.5) / ((neg + 0.5) * (total_pos - pos + 0.5))
    )
    significant_words = counts.filter(
        (g_statistic >= _MIN_G_STATISTIC) & (odds_ratio >= _MIN_ODDS_RATIO)
    )
    return [
        row.word
        for row in significant_words.orderBy(g_statistic.desc(), "word")
        .limit(MAX_CUE_WORDS)
        .collect()
    ]


def _fit_text_model(featurized: DataFrame, max_rows: int) -> TextModel:
    examples = featurized.filter("faulty IS NOT NULL")
    cue_words = F.array_intersect(
        "words", F.lit(_select_cue_words(examples)).cast("array<string>")
    )
    training_rows = (
        examples.select("content", "form", cue_words.alias("cues"), "faulty")
        .orderBy("content")
        .limit(max_rows)
    )
    return TextModel.fit(*training_rows.drop("content").toArrow().to_pydict().values())


def _featurize_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    for content_hash, text, *labels in rows:
        form_features, words = extract_text_features(text)
        yield content_hash, form_features, list(words), *labels


def fit_text_models(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> dict[str, TextModel]:
    """Fit one model per boolean column of ``labels``, which is keyed by ``doc_id``.

    Training uses at most ``max_rows`` labelled documents, sampled by id hash. Null labels are excluded per model,
    conflicting labels resolve to positive, and identical texts are deduplicated.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    doc_labels = (
        labels.dropna("all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.select(
        F.xxhash64("text").alias("content"), sanitize_text("text"), *label_cols
    )
    schema = ", ".join(
        [
            "content bigint, form array<double>, words array<string>",
            *(f"{n} boolean" for n in label_cols),
        ]
    )
    agg_exprs = (
        *(F.first(name).alias(name) for name in ("form", "words")),
        *(F.max(name).alias(name) for name in label_cols),
    )
    featurized = materialize(
        map_rows(texts, _featurize_examples, schema).groupBy("content").agg(*agg_exprs),
        "examples",
    )
    return {
        name: _fit_text_model(featurized.withColumn("faulty", F.col(name)), max_rows)
        for name in label_cols
    }
