"""Train fraud models on payments and save them."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.labels import is_fraud, is_legitimate
from riskloom.jobs.loads import BAD_LINES
from riskloom.models.bundle import store_account_totals
from riskloom.models.fitting import fit_logistic
from riskloom.models.logistic import SERVING_FEATURE_SET, LogisticModel
from riskloom.operators.accounts import (
    account_totals,
    attach_profiles,
    profiles_from_totals,
    with_account_features,
)
from riskloom.operators.cleaning import filter_labelled_scorable, filter_trainable
from riskloom.operators.csv_lines import (
    select_rejected_lines,
    empty_text_as_null,
    select_valid_lines,
    parse_lines,
)
from riskloom.operators.encoding import FeatureSet, LevelTable, Vocabulary
from riskloom.operators.evaluation import compute_confusion_metrics
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.sampling import (
    SAMPLE_SEED,
    balance_labels,
    require_both_labels,
    sample_fraction,
    with_split,
)
from riskloom.schema import (
    FRAUD,
    FULL_FEATURES,
    HISTORY_KEY,
    LABEL,
    LEGITIMATE,
    LINE_KEY,
)
from riskloom.sources.files import StoragePath
from riskloom.workspace import cached, materialize, materialize_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageSummary:
    """Row counts for one training stage, and the model's accuracy on those rows if measured."""

    rows: int
    frauds: int
    legitimate: int
    accuracy: float | None = None


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, the balanced rows with their split and scores, and a summary per stage."""

    model: LogisticModel
    scored: DataFrame
    summary: dict[str, StageSummary]


def build_full_feature_set(payments: DataFrame) -> FeatureSet:
    """Build a feature set of step, monetary and account features, plus an indicator per observed payment type."""
    return FeatureSet(FULL_FEATURES, Vocabulary.learn(payments))


def store_feature_table(history: DataFrame, path: str) -> DataFrame:
    """Write the features of trainable payments to ``rows``, and the position-to-name mapping to ``feature_names``."""
    type_table = LevelTable.learn(history, f"{path}/types")
    numeric_names = create_small_dataframe(
        history.sparkSession, enumerate(FULL_FEATURES), "position int, name string"
    )
    indicator_names = type_table.levels.selectExpr(
        f"type_index + {len(FULL_FEATURES)}", "'type_' || type"
    )
    numeric_names.coalesce(1).union(indicator_names).write.parquet(
        f"{path}/feature_names"
    )
    encoded = type_table.encode(
        with_account_features(filter_trainable(history), history, HISTORY_KEY),
        HISTORY_KEY,
    )
    return materialize_parquet(
        encoded.select(*HISTORY_KEY, *FULL_FEATURES, "type_flags", LABEL),
        f"{path}/rows",
    )


def balanced_split(history: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Return a materialized, class-balanced sample of trainable payments with account features and a ``split``."""
    balanced = balance_labels(filter_trainable(history), HISTORY_KEY, seed)
    return with_split(
        materialize(with_account_features(balanced, history, HISTORY_KEY), "balanced"),
        HISTORY_KEY,
    )


def train_serving_model(
    history: DataFrame, path: str, seed: int = SAMPLE_SEED
) -> LogisticModel:
    """Fit and save the serving model, which uses only per-message features: amount and the two balance changes."""
    model = fit_logistic(
        balance_labels(filter_labelled_scorable(history), HISTORY_KEY, seed),
        SERVING_FEATURE_SET,
    )
    model.save(history.sparkSession, path)
    return model


def _with_stored_profiles(
    payments: DataFrame, population: DataFrame, id_cols: Sequence[str], path: str
) -> DataFrame:
    """Save the account profiles of ``population`` in the model directory and join them to ``payments``."""
    totals = store_account_totals(account_totals(population), path)
    return attach_profiles(payments, profiles_from_totals(totals), id_cols)


def train_full_model(
    history: DataFrame, path: str, seed: int = SAMPLE_SEED
) -> LogisticModel:
    """Fit the full-feature model on a balanced sample and save it with account profiles from the full history.

    Classes are balanced before the joins, so only the small sample has to be joined.
    """
    balanced = materialize(
        balance_labels(filter_trainable(history), HISTORY_KEY, seed), "balanced"
    )
    model = fit_logistic(
        _with_stored_profiles(balanced, history, HISTORY_KEY, path),
        build_full_feature_set(history),
    )
    model.save(history.sparkSession, path)
    return model


def train_weighted_model(history: DataFrame, path: str) -> LogisticModel:
    """Fit and save the full-feature model on all trainable payments, using balanced class weights."""
    payments = filter_trainable(history)
    enriched = _with_stored_profiles(payments, history, HISTORY_KEY, path)
    model = fit_logistic(enriched, build_full_feature_set(payments), balanced=True)
    model.save(history.sparkSession, path)
    return model


def train_from_exports(
    lines: DataFrame, path: str, fraction: float = 1.0, seed: int = SAMPLE_SEED
) -> TrainingRun:
    """Train a full-feature model from CSV lines, evaluate it on a 20% holdout, and save it to a new path.

    The account profiles, rejected lines and summary (``training.json``) are saved with the model. A ``fraction``
    below 1 trains on a sample of the labelled lines for a quick run. Profiles and types still use all payments.
    """
    spark = lines.sparkSession
    StoragePath(spark, path).require_free()
    with cached(parse_lines(lines)) as parsed:
        payments = empty_text_as_null(select_valid_lines(parsed))
        counts = StageSummary(
            *payments.agg(
                F.count("*"), F.count_if(is_fraud()), F.count_if(is_legitimate())
            ).first()
        )
        require_both_labels({FRAUD: counts.frauds, LEGITIMATE: counts.legitimate})
        select_rejected_lines(parsed).write.parquet(f"{path}/{BAD_LINES}")
        features = build_full_feature_set(payments)
        balanced = balance_labels(
            sample_fraction(filter_trainable(payments), fraction, LINE_KEY, seed),
            LINE_KEY,
            seed,
        )
        balanced = materialize(
            _with_stored_profiles(balanced, payments, LINE_KEY, path), "training-set"
        )

    split_df = with_split(balanced, LINE_KEY)
    model = fit_logistic(split_df.filter("split = 'train'"), features)
    scored = model.transform(split_df)
    summary = {"input": counts, **_summarize_splits(scored)}
    for stage, stats in summary.items():
        log.info("%s: %s", stage, stats)

    (StoragePath(spark, path) / "training.json").write_json(
        {stage: asdict(stats) for stage, stats in summary.items()}
    )
    model.save(spark, path)
    return TrainingRun(model, scored, summary)


def _summarize_splits(scored: DataFrame) -> dict[str, StageSummary]:
    exploded = scored.selectExpr("*", "explode(array('balanced', split)) AS stage")
    metrics_by_stage = {
        row.stage: row
        for row in compute_confusion_metrics(exploded, ["stage"]).collect()
    }
    return {
        stage: StageSummary(
            row.tp + row.fn + row.fp + row.tn,
            row.tp + row.fn,
            row.fp + row.tn,
            row.accuracy,
        )
        for stage, row in sorted(metrics_by_stage.items())
    }
