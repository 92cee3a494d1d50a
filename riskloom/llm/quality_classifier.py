"""Classify documents from their text and site-level priors using hierarchical empirical Bayes.

A text model gives each document a likelihood ratio for a fault. The prior is the fault rate among the other
documents under the same path, shrunk toward the host rate, which is shrunk toward the corpus rate. Shrinkage at each
level is estimated from the variance between hosts and between paths. As a result, the site prior decides ambiguous
texts but not clear ones, and sites with few documents have little influence.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_rows, sanitize_text
from riskloom.llm.keys import left_join_skewed, row_key, anti_join
from riskloom.llm.text_model import TextModel, extract_text_features
from riskloom.llm.urls import url_host, url_path
from riskloom.workspace import materialize

REJECT_THRESHOLD = 0.5
# Bounds on a prior's weight, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9


class SiteColumns(NamedTuple):
    """Column expressions for a document's host and its path within that host."""

    host: Column
    path: Column


def site_by_url(url_col: str = "url") -> SiteColumns:
    """Derive the site from a URL column's host and top-level directory."""
    return SiteColumns(
        url_host(F.col(url_col)),
        F.regexp_extract(url_path(F.col(url_col)), "^/([^/]*)/", 1),
    )


def site_by_source() -> SiteColumns:
    """Use ``source`` as the host and ``lang`` as the path, for documents without a URL."""
    return SiteColumns(F.col("source"), F.col("lang"))


def labels_to_faults(labels: DataFrame) -> DataFrame:
    """Convert 0/1 ``quality`` and ``toxic`` labels to the faults ``poor`` and ``toxic``. Other values become null."""
    return labels.selectExpr(
        "doc_id",
        "CASE quality WHEN 0 THEN true WHEN 1 THEN false END AS poor",
        "CASE toxic WHEN 1 THEN true WHEN 0 THEN false END AS toxic",
    )


class Priors(NamedTuple):
    """A fault's corpus ``rate`` and the pseudo-counts that shrink host and path rates toward their parent level."""

    rate: float
    host_weight: float
    path_weight: float


def _estimate_priors(host_stats: DataFrame, fault: str, model: TextModel) -> Priors:
    """Fit beta priors to the between-host and between-path variance components of a nested ANOVA."""
    sum_exprs = {
        "documents": "documents",
        "hosts": "1",
        "paths": "paths",
        "faulty": f"{fault}_sum",
        "by_document": f"{fault}_squares",
        "by_path": f"{fault}_by_path",
        "by_host": f"pow({fault}_sum, 2) / documents",
        "path_sizes": "squared_sizes",
        "path_sizes_by_host": "squared_sizes / documents",
        "host_sizes": "pow(documents, 2)",
    }
    total = host_stats.selectExpr(
        *(f"zeroifnull(sum({expr})) AS {name}" for name, expr in sum_exprs.items())
    ).first()
    n_docs = max(total.documents, 1)
    rate = (total.faulty + model.rate * (model.rows + 1)) / (
        total.documents + model.rows + 1
    )

    def variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0) / dof if dof > 0.5 else 0.0

    def prior_weight(between_var: float) -> float:
        unbounded = (
            rate * (1 - rate) / between_var - 1 if between_var else _STRONGEST_PRIOR
        )
        return min(max(unbounded, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    # If no path has two documents, within-path variance cannot be estimated, so use the Bernoulli variance.
    has_replicates = total.documents > total.paths
    within_var = (
        variance(total.by_document - total.by_path, n_docs - total.paths)
        if has_replicates
        else rate * (1 - rate)
    )
    path_excess = (
        total.by_path - total.by_host - (total.paths - total.hosts) * within_var
    )
    between_path_var = variance(path_excess, n_docs - total.path_sizes_by_host)
    host_excess = (
        total.by_host - total.faulty**2 / n_docs - (total.hosts - 1) * within_var
    )
    host_excess -= (
        total.path_sizes_by_host - total.path_sizes / n_docs
    ) * between_path_var
    between_host_var = variance(host_excess, n_docs - total.host_sizes / n_docs)
    return Priors(rate, prior_weight(between_host_var), prior_weight(between_path_var))


def _score_texts(
    models: Mapping[str, TextModel], rows: Iterator[tuple]
) -> Iterator[tuple]:
    for key, host, path, text in rows:
        form_features, words = extract_text_features(text)
        yield key, host, path, bool(words), *(
            model.log_odds(form_features, words) for model in models.values()
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _document_key(site: SiteColumns) -> Column:
    return row_key(F.col("doc_id").cast("bigint"), "text", *site)


def _compute_verdicts(
    docs: DataFrame,
    models: Mapping[str, TextModel],
    site: SiteColumns,
    threshold: float,
) -> DataFrame:
    host, path = (column.cast("string") for column in site)
    site_keys = [
        F.to_json(F.array(host)).cast("binary"),
        F.to_json(F.array(host, path)).cast("binary"),
    ]
    texts = docs.select(_document_key(site), *site_keys, sanitize_text("text")).toDF(
        "key", "host", "path", "text"
    )
    schema = "key struct<id: bigint, content: bigint>, host binary, path binary, has_words boolean"
    schema = ", ".join([schema, *(f"{fault}_log_odds double" for fault in models)])
    scores = materialize(
        map_rows(texts, partial(_score_texts, models), schema), "text-evidence"
    )
    text_probs = {fault: _sigmoid(F.col(f"{fault}_log_odds")) for fault in models}

    path_stats = scores.groupBy("host", "path").agg(
        F.count("*").alias("documents"),
        *(F.sum(text_probs[fault]).alias(f"{fault}_sum") for fault in models),
        *(F.sum(text_probs[fault] ** 2).alias(f"{fault}_squares") for fault in models),
    )
    path_stats = materialize(path_stats, "path-evidence")
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.expr("sum(pow(documents, 2)) AS squared_sizes"),
        *(
            F.expr(f"sum(pow({fault}_sum, 2) / documents) AS {fault}_by_path")
            for fault in models
        ),
        *(F.sum(name).alias(name) for name in path_stats.columns[2:]),
    )
    host_stats = materialize(host_stats, "host-evidence")
    totals = F.struct("documents", *(f"{fault}_sum" for fault in models))
    for level, stats in (("host", host_stats), ("path", path_stats)):
        scores = left_join_skewed(
            scores, stats.select(level, totals.alias(f"{level}_totals")), level, "key"
        )

    def shrink_rate(level: str, fault: str, prior: Column, weight: float) -> Column:
        """Shrink a level's leave-one-out rate toward ``prior``. A document must not inform its own prior."""
        leave_one_out_sum = F.greatest(
            F.col(f"{level}_totals.{fault}_sum") - text_probs[fault], F.lit(0.0)
        )
        return (leave_one_out_sum + weight * prior) / (
            F.col(f"{level}_totals.documents") - 1 + weight
        )

    columns = {}
    for fault, model in models.items():
        priors = _estimate_priors(host_stats, fault, model)
        prior = shrink_rate(
            "path",
            fault,
            shrink_rate("host", fault, F.lit(priors.rate), priors.host_weight),
            priors.path_weight,
        )
        prior = F.least(F.greatest(prior, F.lit(1e-9)), F.lit(1 - 1e-9))
        log_likelihood_ratio = F.col(f"{fault}_log_odds") - math.log(
            model.rate / (1 - model.rate)
        )
        columns[f"{fault}_by_text"], columns[f"{fault}_by_site"] = (
            text_probs[fault],
            prior,
        )
        columns[f"{fault}_probability"] = _sigmoid(
            log_likelihood_ratio + F.log(prior) - F.log1p(-prior)
        )
    is_accepted = reduce(
        and_,
        (F.col(f"{fault}_probability") <= threshold for fault in models),
        F.col("has_words"),
    )
    return scores.withColumns(columns).select(
        "key", is_accepted.alias("kept"), *columns
    )


def classify(
    docs: DataFrame,
    models: Mapping[str, TextModel],
    site: SiteColumns,
    threshold: float = REJECT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``kept`` flag and three probabilities per fault.

    ``<fault>_by_text`` is the text model's prediction, ``<fault>_by_site`` the prior and ``<fault>_probability`` the
    posterior. A document is rejected if any posterior exceeds ``threshold`` or it has no words, including null text.
    A null host or path forms its own group. IDs may be null, and duplicate rows are counted separately.
    """
    return (
        _compute_verdicts(docs, models, site, threshold)
        .select(F.col("key.id").alias("doc_id"), "*")
        .drop("key")
    )


def filter_by_classifier(
    docs: DataFrame,
    models: Mapping[str, TextModel],
    site: SiteColumns,
    threshold: float = REJECT_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify`` marks as ``kept``."""
    return anti_join(
        docs,
        _document_key(site),
        _compute_verdicts(docs, models, site, threshold).filter("NOT kept"),
    )
