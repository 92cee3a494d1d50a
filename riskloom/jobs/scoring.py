"""Batch scoring of stored payments, and the end-to-end pipeline from CSV exports to an alert report."""

from pyspark.sql import DataFrame

from riskloom.functions.numbers import all_finite
from riskloom.jobs.behaviour import uses_window_features, with_behaviour_features
from riskloom.jobs.ingest import publish_exports
from riskloom.models.bundle import ModelBundle
from riskloom.operators.accounts import attach_profiles, profiles_from_totals
from riskloom.operators.cleaning import with_first_invalid_field
from riskloom.operators.reports import alerts_by_step, select_predictions
from riskloom.schema import HISTORY_KEY
from riskloom.sources.tables import UpsertTable
from riskloom.sources.topics import FileTopic, Topic
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    ALERTS,
    PREDICTIONS,
    REJECTS,
    get_output_table,
    run_scorer,
    build_table_routes,
)


def score_history(
    history: DataFrame, bundle: ModelBundle, output_dir: str
) -> DataFrame:
    """Return the scored payments. Upsert the ids of invalid ones, with the reason, to a table in ``output_dir``."""
    validated = with_first_invalid_field(history, bundle.model.required_fields)
    rejects = UpsertTable(history.sparkSession, f"{output_dir}/{REJECTS}", HISTORY_KEY)
    rejects.upsert(
        validated.filter("reason IS NOT NULL").select(
            *HISTORY_KEY, "reason", "bad_field"
        )
    )

    payments = (
        with_behaviour_features(history)
        if uses_window_features(bundle.model)
        else history
    )
    payments = payments.filter(all_finite(*bundle.model.required_fields))
    if bundle.account_totals is not None:
        payments = attach_profiles(
            payments, profiles_from_totals(bundle.account_totals), HISTORY_KEY
        )
    return bundle.model.transform(payments)


def upsert_scores(
    history: DataFrame, bundle: ModelBundle, output_dir: str
) -> UpsertTable:
    """Score payments and upsert them by ``txn_id`` into the predictions table in ``output_dir``."""
    predictions = UpsertTable(
        history.sparkSession, f"{output_dir}/{PREDICTIONS}", HISTORY_KEY
    )
    predictions.upsert(
        select_predictions(
            score_history(history, bundle, output_dir), HISTORY_KEY, "model_id"
        )
    )
    return predictions


def run_alert_pipeline(
    lines: DataFrame, bundle: ModelBundle, output_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish new exports, score the topic, and return a per-step report of all predictions and alerts.

    Rerunning with the same ``output_dir`` resumes unfinished work and ingests any new files.
    """
    spark = lines.sparkSession
    topic = topic or FileTopic(spark, f"{output_dir}/topic")
    publish_exports(lines, topic, f"{output_dir}/publisher")

    job = StreamJob(spark, f"{output_dir}/scorer")
    routes = build_table_routes(job, [PREDICTIONS, ALERTS, REJECTS])
    run_scorer(topic.stream(), bundle, job, routes, topic.name)
    return alerts_by_step(
        get_output_table(job, PREDICTIONS).read(), get_output_table(job, ALERTS).read()
    )
