"""Model selection experiments. Each model is fitted only on its own training rows to prevent data leakage."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import STEPS_PER_WEEK
from riskloom.models.fitting import Objective, fit_logistic, fit_many
from riskloom.models.logistic import (
    SERVING_FEATURE_SET,
    LogisticModel,
    score_with_margins,
    weighted_sum_sql,
    with_predictions,
)
from riskloom.models.registry import WEIGHT_COLUMNS
from riskloom.operators.encoding import FeatureSet
from riskloom.operators.evaluation import (
    accuracy_by_split,
    compute_confusion_metrics,
    log_loss,
)
from riskloom.operators.features import with_balance_changes
from riskloom.operators.frames import collect_bounded, create_small_dataframe
from riskloom.operators.sampling import SAMPLE_SEED, with_folds
from riskloom.schema import FRAUD, LABEL, LEGITIMATE

PENALTIES = (1, 100, 10_000, 1_000_000)
FOLDS = 3


def evaluate_feature_sets(
    dataset: DataFrame, feature_sets: Mapping[str, FeatureSet]
) -> DataFrame:
    """Return train and test accuracy of a logistic model for each feature set. Requires a ``split`` column."""
    objectives = [Objective(features) for features in feature_sets.values()]
    models = fit_many(dataset.filter("split = 'train'"), objectives)
    margins = {name: model.margin() for name, model in zip(feature_sets, models)}
    return accuracy_by_split(
        score_with_margins(dataset, margins, "feature_set"), ["feature_set"]
    )


def run_feature_ablation(dataset: DataFrame, features: FeatureSet) -> DataFrame:
    """Refit the model without each feature in turn and return the increase in test log loss.

    The categorical feature is dropped as a whole. The row with a null ``left_out`` is the full-feature baseline.
    """
    variants = {None: features}
    for name in features.numeric:
        variants[name] = replace(
            features,
            numeric=tuple(other for other in features.numeric if other != name),
        )
    if features.category:
        variants[features.category.column] = replace(features, category=None)

    models = fit_many(
        dataset.filter("split = 'train'"),
        [Objective(variant) for variant in variants.values()],
    )
    margins = {name: model.margin() for name, model in zip(variants, models)}
    losses = log_loss(
        score_with_margins(dataset.filter("split = 'test'"), margins, "left_out"),
        ["left_out"],
    )
    return losses.selectExpr(
        "*",
        "log_loss - max(if(left_out IS NULL, log_loss, NULL)) OVER () AS loss_increase",
    )


def recalibrate(model: LogisticModel, payments: DataFrame) -> LogisticModel:
    """Calibrate a model's probabilities with Platt scaling, using payments with the true class distribution.

    Scaling and shifting the margin corrects the overestimated risk of a model fitted on class-balanced data,
    while preserving the ranking of payments.
    """
    calibrator = fit_logistic(model.transform(payments), FeatureSet(("margin",)))
    (slope,) = calibrator.weights
    weights = tuple(slope * weight for weight in model.weights)
    return LogisticModel(
        model.features, calibrator.intercept + slope * model.intercept, weights
    )


def tune_penalty(
    dataset: DataFrame,
    features: FeatureSet,
    id_cols: Sequence[str],
    penalties: Sequence[int] = PENALTIES,
    n_folds: int = FOLDS,
) -> tuple[DataFrame, LogisticModel]:
    """Cross-validate penalties on the same stratified folds.

    Returns the held-out log loss and accuracy per penalty, and the best penalty's model fitted on all rows.
    """
    dataset_with_folds = with_folds(dataset, n_folds, id_cols)
    objectives = {
        (penalty, held_out_fold): Objective(
            features, penalty, groups=tuple(set(range(n_folds)) - {held_out_fold})
        )
        for penalty in penalties
        for held_out_fold in (*range(n_folds), None)
    }
    models = dict(
        zip(
            objectives,
            fit_many(dataset_with_folds, list(objectives.values()), group="fold"),
        )
    )

    def held_out_margin(penalty: int) -> Column:
        return F.get(
            F.array(*(models[penalty, fold].margin() for fold in range(n_folds))),
            "fold",
        )

    scored = score_with_margins(
        dataset_with_folds,
        {penalty: held_out_margin(penalty) for penalty in penalties},
        "penalty",
    )
    losses = log_loss(scored, ["penalty"])
    results = collect_bounded(losses, len(penalties), "penalties")
    best_penalty = min(
        results, key=lambda result: (result.log_loss, result.penalty)
    ).penalty
    cv_metrics = create_small_dataframe(
        dataset.sparkSession, results, losses.schema
    ).withColumn("is_best", F.col("penalty") == best_penalty)
    return cv_metrics, models[best_penalty, None]


def compare_model_types(
    dataset: DataFrame, features: FeatureSet, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return test-set confusion metrics for logistic regression, random forest and gradient-boosted trees."""
    featurized = dataset.withColumn("features", features.vector())
    train = featurized.filter("split = 'train'")
    test = featurized.filter("split = 'test'")
    # Fit logistic regression first: unlike the tree estimators, it fails fast if a class has no rows.
    models = {"logistic_regression": fit_logistic(train, features)}
    estimators = {
        "random_forest": RandomForestClassifier(
            labelCol=LABEL, numTrees=40, maxDepth=7, seed=seed
        ),
        "boosted_trees": GBTClassifier(
            labelCol=LABEL, maxIter=8, maxDepth=4, stepSize=0.3, seed=seed
        ),
    }
    # Tree training runs a series of short jobs that leave most executors idle, so fit the estimators concurrently.
    fit = inheritable_thread_target(dataset.sparkSession)(
        lambda estimator: estimator.fit(train)
    )
    with ThreadPoolExecutor(len(estimators)) as pool:
        models.update(zip(estimators, pool.map(fit, estimators.values())))

    predictions = (
        model.transform(test).select(F.lit(name).alias("model"), LABEL, "prediction")
        for name, model in models.items()
    )
    return compute_confusion_metrics(
        reduce(DataFrame.unionByName, predictions), ["model"]
    ).selectExpr(
        "model",
        f"{train.count()}L AS train_rows",
        "tp + fp + tn + fn AS test_rows",
        "tp",
        "fp",
        "tn",
        "fn",
        "accuracy",
    )


def backtest_by_week(payments: DataFrame) -> DataFrame:
    """Run a weekly expanding-window backtest of the serving model and return its weights and detection counts.

    Each week is scored by a model fitted on all earlier weeks with balanced class weights. Payments must be
    labelled and scorable. Weeks are numbered from step 1, and are skipped if their training data lacks either class.
    """
    weekly_payments = payments.filter("step >= 1").selectExpr(
        "*", f"int((step - 1) div {STEPS_PER_WEEK} + 1) AS week_no"
    )
    label_counts = defaultdict(dict)
    for week, label, count in (
        weekly_payments.groupBy("week_no", LABEL).count().collect()
    ):
        label_counts[week][label] = count

    train_sizes, cumulative_counts = {}, Counter()
    for week in sorted(label_counts):
        if cumulative_counts[FRAUD] and cumulative_counts[LEGITIMATE]:
            train_sizes[week] = cumulative_counts.total()
        cumulative_counts.update(label_counts[week])
    objectives = [
        Objective(SERVING_FEATURE_SET, balanced=True, groups=range(1, week))
        for week in train_sizes
    ]
    models = fit_many(weekly_payments, objectives, group="week_no")
    weights = create_small_dataframe(
        payments.sparkSession,
        (
            (*week_and_size, model.intercept, *model.weights)
            for week_and_size, model in zip(train_sizes.items(), models)
        ),
        "week_no int, train_rows bigint, intercept double, w_amount double, w_orig double, w_dest double",
    )

    max_abs_weight = max(
        (abs(weight) for model in models for weight in model.weights), default=0
    )
    margin_sql = f"intercept + {weighted_sum_sql(SERVING_FEATURE_SET.numeric, WEIGHT_COLUMNS, max_abs_weight)}"
    scored = (
        with_balance_changes(weekly_payments)
        .join(F.broadcast(weights), "week_no")
        .withColumn("margin", F.expr(margin_sql))
    )
    return compute_confusion_metrics(
        with_predictions(scored), weights.columns
    ).selectExpr(
        "week_no",
        "train_rows",
        "tp + fp + tn + fn AS test_rows",
        "tp + fn AS test_frauds",
        "intercept",
        "w_amount",
        "w_orig",
        "w_dest",
        "tp + fp AS alerts",
        "tp AS caught",
    )
