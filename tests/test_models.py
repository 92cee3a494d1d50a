"""Compare fitted models with a dense NumPy reference solver and Spark ML, and check their holdout accuracy."""

import json
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from riskloom.jobs.training import train_from_exports, train_full_model
from riskloom.models.bundle import ModelBundle
from riskloom.models.experiments import tune_penalty, recalibrate
from riskloom.models.fitting import Objective, fit_logistic, fit_many
from riskloom.models.logistic import SERVING_FEATURE_SET, LogisticModel
from riskloom.models.registry import get_current_model
from riskloom.operators.cleaning import filter_labelled_scorable
from riskloom.operators.encoding import FeatureSet, Vocabulary
from riskloom.operators.features import with_balance_changes
from riskloom.operators.sampling import MissingLabelError, with_folds
from riskloom.plans import exploration, features, scoring, training
from riskloom.plans.common_sql import (
    FINITE_MONEY,
    VALID_LINES,
    TRAINABLE_HISTORY,
    WELL_FORMED_MESSAGES,
    lookback_features,
)
from riskloom.plans.streams_sql import ENRICHED_MESSAGES
from riskloom.schema import (
    FULL_FEATURES,
    HISTORY_KEY,
    HISTORY_SCHEMA,
    LINE_KEY,
    LINE_SCHEMA,
    MESSAGE_KEY,
    ROLES,
)
from riskloom.sources.datasets import (
    read_csv_lines,
    read_history,
    read_registry,
    stream_records,
)
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    PREDICTIONS,
    get_output_table,
    run_scorer,
    build_table_routes,
)
from tests.support import (
    CSV_HEADER,
    make_csv_line,
    run_duckdb_query,
    export,
    make_df,
    make_payment,
    make_topic_record,
    make_registered_model,
    make_history_row,
    write_tables,
)

LABELLED_ROWS_SQL = (
    f"SELECT * FROM txn_history WHERE isFraud IN (0, 1) AND {FINITE_MONEY}"
)


class DenseLogisticProblem(NamedTuple):
    """Reference implementation of logistic regression using dense matrices."""

    inputs: np.ndarray
    labels: np.ndarray
    balanced: bool = False
    penalty: float = 1.0

    @property
    def row_weights(self):
        class_proportions = np.where(
            self.labels == 1, self.labels.mean(), 1 - self.labels.mean()
        )
        return 0.5 / class_proportions if self.balanced else np.ones(len(self.labels))

    def loss(self, weights):
        margins = self.inputs @ weights
        losses = np.logaddexp(0, np.where(self.labels == 1, -margins, margins))
        return self.row_weights @ losses + self.penalty / 2 * weights[1:] @ weights[1:]

    def minimum(self):
        weights = np.zeros(self.inputs.shape[1])
        ridge = self.penalty * np.diag([0.0] + [1.0] * (len(weights) - 1))
        for _ in range(60):
            probs = probability(self.inputs @ weights)
            gradient = (
                self.inputs.T @ (self.row_weights * (probs - self.labels))
                + ridge @ weights
            )
            hessian = (
                self.inputs.T * (self.row_weights * probs * (1 - probs)) @ self.inputs
                + ridge
            )
            step = np.linalg.solve(hessian, gradient)
            while self.loss(weights - step) > self.loss(weights) * (1 + 1e-12):
                step /= 2
            weights = weights - step
        return weights


def probability(margins):
    return np.exp(-np.logaddexp(0, -margins))


def build_serving_features(pdf, *extra_features):
    balance_changes = (
        pdf.newbalanceOrig - pdf.oldbalanceOrg,
        pdf.newbalanceDest - pdf.oldbalanceDest,
    )
    return np.column_stack(
        [np.ones(len(pdf)), pdf.amount, *balance_changes, *extra_features]
    ).astype(float)


def build_full_features(pdf, levels):
    indicators = [pdf.type == level for level in levels]
    return np.column_stack(
        [np.ones(len(pdf)), pdf[list(FULL_FEATURES)], *indicators]
    ).astype(float)


def get_coefficients(model):
    return np.array([model.intercept, *model.weights])


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(params=["data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scoring_handles_extreme_and_missing_amounts(spark):
    amounts = [100.0, 1e300, -1e300, math.nan, None]
    payments_df = make_df(
        spark,
        [make_history_row(n, amount=amount) for n, amount in enumerate(amounts)],
        HISTORY_SCHEMA,
    )
    scored_df = (
        LogisticModel(SERVING_FEATURE_SET, -12.5, (0.125, 0.0, 0.0))
        .transform(payments_df)
        .orderBy("txn_id")
    )
    scores = scored_df.select("probability", "prediction").collect()
    assert scores == [(0.5, 0), (1, 1), (0, 0), (None, None), (None, None)]


def test_overflowing_balance_changes_produce_valid_probabilities(spark):
    increasing = (-1e308, 1e308)
    decreasing = (1e308, -1e308)
    balances = [
        (*increasing, *increasing),
        (*decreasing, *decreasing),
        (*increasing, 0.0, 0.0),
    ]
    balance_cols = (
        "oldbalanceOrg",
        "newbalanceOrig",
        "oldbalanceDest",
        "newbalanceDest",
    )
    payments_df = make_df(
        spark,
        [
            make_history_row(n, **dict(zip(balance_cols, values)))
            for n, values in enumerate(balances)
        ],
        HISTORY_SCHEMA,
    )

    def predict_probabilities(*weights):
        return [
            row.probability
            for row in LogisticModel(SERVING_FEATURE_SET, 0.0, weights)
            .transform(payments_df)
            .collect()
        ]

    assert predict_probabilities(0.0, -3.0, 2.0) == [0, 1, 0]
    assert predict_probabilities(0.0, 1e300, -1e300) == [0.5, 0.5, 1]
    assert predict_probabilities(0.0, 0.0, 0.0) == [0.5] * 3


def test_exported_spark_ml_pipeline_matches_model_scores(spark, awkward_data, tmp_path):
    type_vocabulary = Vocabulary("type", ("PAYMENT", "__THIS__", "it's ${odd}\\"))
    model = LogisticModel(
        FeatureSet(SERVING_FEATURE_SET.numeric, type_vocabulary),
        -1.0,
        (0.01, -0.02, 0.03, 1.0, 2.0, 3.0),
    )
    model.export(spark, str(tmp_path))
    payments_df = read_history(spark, awkward_data)
    columns = ("txn_id", "probability", "prediction")
    spark_ml_scores_df = (
        PipelineModel.load(str(tmp_path / "spark_ml"))
        .transform(payments_df)
        .select(*columns)
    )
    assert (
        spark_ml_scores_df.collect()
        == model.transform(payments_df).select(*columns).collect()
    )


def test_fit_reports_convergence_status(spark, small_data, tmp_path):
    payments_df = filter_labelled_scorable(read_history(spark, small_data))
    fit_many(payments_df, [Objective(SERVING_FEATURE_SET)], max_iterations=2)[0].save(
        spark, str(tmp_path)
    )
    assert LogisticModel.load(spark, str(tmp_path)).converged is False
    assert fit_logistic(payments_df, SERVING_FEATURE_SET).converged is True


def test_encodes_and_fits_high_cardinality_type_column(spark, tmp_path):
    history = [
        make_history_row(n, type=f"T{n % 5000:04}", isFraud=n % 2)
        for n in range(10_000)
    ]
    data_dir = write_tables(
        tmp_path,
        txn_history=history,
        txn_messages=[make_topic_record(1, make_payment(type="T4999"))],
    )
    (encoded,) = features.one_hot_type(spark, data_dir).collect()
    assert (encoded.type_index, encoded.type_flags) == (4999, [0] * 4999 + [1])
    assert (
        features.full_feature_table(spark, data_dir)
        .where("txn_id = 1")
        .first()
        .type_flags
        == [0, 1] + [0] * 4998
    )
    assert exploration.sample_vs_population(spark, data_dir).count() == 2 * (
        5000 + len(FULL_FEATURES)
    )
    weights = dict(training.train_weighted_logistic(spark, data_dir).collect())
    # At the optimum, a type's weight equals the sum of the residuals (label - probability) of its two rows.
    assert weights["type_T0001"] == pytest.approx(
        2 * probability(-weights["type_T0001"]), rel=1e-4
    )


def test_registry_supports_more_than_ten_thousand_models(spark, tmp_path):
    models = [make_registered_model(n, intercept=n - 10_001.0) for n in range(10_001)]
    data_dir = write_tables(
        tmp_path, txn_history=[make_history_row(1, isFraud=1)], scoring_models=models
    )
    assert get_current_model(read_registry(spark, data_dir)).model_id == 10_000
    true_positives = {
        row.model_id: row.tp
        for row in scoring.model_accuracy(spark, data_dir).collect()
    }
    assert true_positives == {n: int(n == 10_000) for n in range(10_001)}


def test_training_on_sample_keeps_full_profiles_and_vocabulary(spark, tmp_path):
    lines = export(
        1,
        CSV_HEADER,
        *(
            make_csv_line(isFraud=n % 2, nameOrig=f"C{n}", type=f"T{n}")
            for n in range(200)
        ),
    )
    run = train_from_exports(
        make_df(spark, lines, LINE_SCHEMA), str(tmp_path / "model"), fraction=0.2
    )
    bundle = ModelBundle.load(spark, str(tmp_path / "model"))
    assert run.summary["balanced"].rows < 80
    assert (
        bundle.account_totals.count(),
        len(bundle.model.features.category.levels),
    ) == (201, 200)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = LogisticModel(
        FeatureSet(("amount",), Vocabulary("type", ("", "DÉBIT"))),
        0.1 + 0.2,
        (1e-300, -2.0, 3.5),
        7,
    )
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        LogisticModel(SERVING_FEATURE_SET, 0.0, (0.0, 0.0, 0.0)).save(
            spark, str(tmp_path)
        )
    assert LogisticModel.load(spark, str(tmp_path)) == model


def test_coefficients_and_scores_match_loaded_spark_ml_model(
    spark, small_data, tmp_path
):
    payments_df = filter_labelled_scorable(read_history(spark, small_data))
    features_df = with_balance_changes(payments_df).withColumn(
        "features", SERVING_FEATURE_SET.vector()
    )
    estimator = LogisticRegression(
        labelCol="isFraud",
        regParam=1 / payments_df.count(),
        standardization=False,
        tol=1e-12,
    )
    spark_ml_model = estimator.fit(features_df)
    spark_ml_model.save(str(tmp_path / "model"))

    loaded_model = LogisticModel.load(spark, str(tmp_path / "model"))
    assert get_coefficients(
        fit_logistic(payments_df, SERVING_FEATURE_SET)
    ) == pytest.approx(get_coefficients(loaded_model), rel=1e-4)
    expected = {
        row.txn_id: row.probability[1]
        for row in spark_ml_model.transform(features_df).collect()
    }
    assert {
        row.txn_id: row.probability
        for row in loaded_model.transform(payments_df).collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 0), (500.0, 1)],
        [(10.0, 0)] * 30 + [(10.0, 1)],
        [(float(n), int(n % 10 < n / 20)) for n in range(200)] + [(9e7, 1)],
        [(float(n), int(n % 10 < n / 20)) for n in range(200)] + [(1e13, 1)],
        [(float(n), int(n % 10 < n / 20)) for n in range(200)] + [(9e7, 0)],
    ],
    ids=["separable", "constant", "large fraud", "huge fraud", "large legitimate"],
)
def test_fit_converges_on_ill_conditioned_inputs(spark, rows):
    history = [
        make_history_row(n, amount=amount, isFraud=label)
        for n, (amount, label) in enumerate(rows)
    ]
    problem = DenseLogisticProblem(
        build_serving_features(pd.DataFrame(history)),
        np.array([label for _, label in rows]),
    )
    model = fit_logistic(make_df(spark, history, HISTORY_SCHEMA), SERVING_FEATURE_SET)
    assert problem.loss(get_coefficients(model)) == pytest.approx(
        problem.loss(problem.minimum()), rel=1e-7
    )


def test_balance_outliers_in_both_classes_do_not_cause_premature_convergence(spark):
    rng = np.random.default_rng(5)
    history = [
        make_history_row(
            n,
            isFraud=n % 2,
            amount=rng.lognormal(n % 2),
            oldbalanceOrg=rng.lognormal(),
            newbalanceOrig=0.0,
        )
        for n in range(40)
    ]
    for label, amount in ((0, 3e7), (1, 8e7)):
        history.append(
            make_history_row(
                50 + label,
                isFraud=label,
                amount=amount,
                oldbalanceOrg=amount,
                newbalanceOrig=0.0,
            )
        )
    pdf = pd.DataFrame(history)
    problem = DenseLogisticProblem(build_serving_features(pdf), pdf.isFraud.values)
    model = fit_logistic(make_df(spark, history, HISTORY_SCHEMA), SERVING_FEATURE_SET)
    assert problem.loss(get_coefficients(model)) == pytest.approx(
        problem.loss(problem.minimum()), rel=1e-6
    )


def test_unweighted_fit_matches_reference_coefficients(spark, data_dir):
    pdf = run_duckdb_query(LABELLED_ROWS_SQL, data_dir).to_pandas()
    expected = dict(
        zip(
            ("intercept", *SERVING_FEATURE_SET.names),
            DenseLogisticProblem(
                build_serving_features(pdf), pdf.isFraud.values
            ).minimum(),
        )
    )
    assert dict(training.train_logistic(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_weighted_fit_matches_reference_loss(spark, data_dir):
    pdf = run_duckdb_query(f"SELECT * FROM {TRAINABLE_HISTORY}", data_dir).to_pandas()
    levels = sorted(pdf.type.dropna().unique())
    problem = DenseLogisticProblem(
        build_full_features(pdf, levels), pdf.isFraud.values, balanced=True
    )
    coefficients = dict(training.train_weighted_logistic(spark, data_dir).collect())
    assert list(coefficients) == [
        "intercept",
        *FULL_FEATURES,
        *(f"type_{level}" for level in levels),
    ]
    assert problem.loss(np.array(list(coefficients.values()))) == pytest.approx(
        problem.loss(problem.minimum()), rel=1e-8
    )


def test_train_from_exports_fits_on_train_split_and_writes_report(
    spark, data, tmp_path
):
    model_path = tmp_path / "model"
    run = train_from_exports(read_csv_lines(spark, data), str(model_path))
    valid_pdf = (
        run_duckdb_query(f"SELECT * FROM {VALID_LINES}", data)
        .to_pandas()
        .replace({"": None})
    )
    for role in ROLES:
        amounts = valid_pdf.groupby(role.account).amount
        valid_pdf[role.freq], valid_pdf[role.mean] = amounts.transform("size").fillna(
            0
        ), amounts.transform("mean").fillna(0)
    balanced_pdf = valid_pdf.merge(
        to_pandas(run.scored.select(*LINE_KEY, "split", "probability"))
    )
    train_pdf = balanced_pdf[balanced_pdf.split == "train"]
    test_pdf = balanced_pdf[balanced_pdf.split == "test"]
    levels = sorted(valid_pdf.type.dropna().unique())

    assert (
        len(balanced_pdf)
        == 2 * valid_pdf.isFraud.eq(1).sum()
        == 2 * balanced_pdf.isFraud.sum()
    )
    assert len(test_pdf) == math.ceil(len(balanced_pdf) / 5)
    reference_weights = DenseLogisticProblem(
        build_full_features(train_pdf, levels), train_pdf.isFraud.values
    ).minimum()
    assert balanced_pdf.probability.values == pytest.approx(
        probability(build_full_features(balanced_pdf, levels) @ reference_weights),
        abs=1e-6,
    )

    report = json.loads((model_path / "training.json").read_text())
    stages = {
        "input": valid_pdf,
        "balanced": balanced_pdf,
        "train": train_pdf,
        "test": test_pdf,
    }
    assert {stage: metrics["rows"] for stage, metrics in report.items()} == {
        stage: len(pdf) for stage, pdf in stages.items()
    }
    assert (
        report["test"]["accuracy"]
        == ((test_pdf.probability > 0.5) == test_pdf.isFraud).mean()
        > 0.8
    )
    assert ModelBundle.load(spark, str(model_path)).model == run.model


def test_backtest_trains_only_on_earlier_weeks(spark, data_dir):
    pdf = run_duckdb_query(f"{LABELLED_ROWS_SQL} AND step >= 1", data_dir).to_pandas()
    week = np.ceil(pdf.step / 168)
    results = training.rolling_backtest(spark, data_dir).collect()
    assert sorted(result.week_no for result in results) == sorted(set(week))[1:]
    for result in results:
        train_pdf = pdf[week < result.week_no]
        test_pdf = pdf[week == result.week_no]
        weights = np.array(
            [result.intercept, result.w_amount, result.w_orig, result.w_dest]
        )
        problem = DenseLogisticProblem(
            build_serving_features(train_pdf), train_pdf.isFraud.values, balanced=True
        )
        alerts_pdf = test_pdf[build_serving_features(test_pdf) @ weights > 0]
        assert problem.loss(weights) == pytest.approx(
            problem.loss(problem.minimum()), rel=1e-8
        )
        assert (result.train_rows, result.test_rows) == (len(train_pdf), len(test_pdf))
        assert result.test_frauds == test_pdf.isFraud.sum()
        assert (result.alerts, result.caught) == (
            len(alerts_pdf),
            alerts_pdf.isFraud.sum(),
        )


def test_behaviour_model_out_of_time_scores_match_reference(spark, data_dir):
    sql = f"""
        SELECT payments.*, hour.freq AS last_hour, day.freq AS last_day
        FROM ({LABELLED_ROWS_SQL} AND event_time IS NOT NULL) payments
        JOIN {lookback_features("nameOrig", "event_time", 1)} hour USING (txn_id)
        JOIN {lookback_features("nameOrig", "event_time", 24)} day USING (txn_id)"""
    pdf = run_duckdb_query(sql, data_dir).to_pandas()
    hour_of_day = pdf.event_time.dt.tz_convert("UTC").dt.hour
    inputs = build_serving_features(
        pdf, pdf.last_hour, pdf.last_day, *(hour_of_day == hour for hour in range(24))
    )
    is_train = (pdf.event_time < training.BEHAVIOUR_TRAIN_UNTIL).values
    reference_weights = DenseLogisticProblem(
        inputs[is_train], pdf.isFraud.values[is_train], balanced=True
    ).minimum()

    actual = {
        row.txn_id: row.probability
        for row in training.train_behaviour_model(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        dict(
            zip(
                pdf.txn_id[~is_train],
                probability(inputs[~is_train] @ reference_weights),
            )
        ),
        abs=1e-6,
    )


def test_cross_validation_uses_out_of_fold_predictions(spark, small_data):
    payments_df = filter_labelled_scorable(read_history(spark, small_data))
    pdf = to_pandas(with_folds(payments_df, 3, HISTORY_KEY))
    inputs = build_serving_features(pdf)
    labels = pdf.isFraud.values
    expected_losses = {}
    for penalty in (1, 1_000_000):
        expected_losses[penalty] = 0
        for is_holdout in (pdf.fold.values == fold for fold in range(3)):
            weights = DenseLogisticProblem(
                inputs[~is_holdout], labels[~is_holdout], penalty=penalty
            ).minimum()
            expected_losses[penalty] += DenseLogisticProblem(
                inputs[is_holdout], labels[is_holdout], penalty=0
            ).loss(weights) / len(pdf)

    results_df, model = tune_penalty(
        payments_df, SERVING_FEATURE_SET, HISTORY_KEY, list(expected_losses)
    )
    best_penalty = min(expected_losses, key=expected_losses.get)
    assert {row.penalty: row.log_loss for row in results_df.collect()} == pytest.approx(
        expected_losses
    )
    assert [row.penalty for row in results_df.where("is_best").collect()] == [
        best_penalty
    ]
    assert get_coefficients(model) == pytest.approx(
        DenseLogisticProblem(inputs, labels, penalty=best_penalty).minimum(), rel=1e-5
    )


def test_ablating_only_informative_feature_increases_loss_most(spark, tmp_path):
    rng = np.random.default_rng(3)
    history = [
        make_history_row(
            n,
            isFraud=n % 2,
            amount=rng.uniform(1, 9),
            oldbalanceDest=rng.normal(4.0 * (n % 2)),
        )
        for n in range(400)
    ]
    history += [
        make_history_row(400, isFraud=1, amount=math.nan),
        make_history_row(401, isFraud=None),
    ]
    results = training.feature_ablation(
        spark, write_tables(tmp_path, txn_history=history)
    ).collect()
    loss_increases = {row.left_out: row.loss_increase for row in results}
    assert set(loss_increases) == {None, "type", *FULL_FEATURES} and {
        row.scored_rows for row in results
    } == {80}
    assert loss_increases.pop("oldbalanceDest") > 0.5
    assert loss_increases[None] == 0 and max(map(abs, loss_increases.values())) < 0.02


def test_recalibration_matches_observed_fraud_rate(spark, data):
    payments_df = filter_labelled_scorable(read_history(spark, data))
    scored_df = recalibrate(
        get_current_model(read_registry(spark, data)), payments_df
    ).transform(payments_df)
    predicted_rate, observed_rate = scored_df.selectExpr(
        "avg(probability)", "avg(isFraud)"
    ).first()
    assert predicted_rate == pytest.approx(observed_rate)
    holdout_losses = {
        row.model: row.log_loss
        for row in training.recalibrate_model(spark, data).collect()
    }
    assert holdout_losses["recalibrated"] < holdout_losses["current"] / 2


def test_experiments_on_balanced_history_meet_holdout_accuracy_threshold(spark, data):
    balanced_count = (
        2
        * run_duckdb_query(
            f"SELECT txn_id FROM {TRAINABLE_HISTORY} WHERE isFraud = 1", data
        ).num_rows
    )
    split_sizes = (
        balanced_count - math.ceil(balanced_count / 5),
        math.ceil(balanced_count / 5),
    )

    gap_results = training.train_test_gap(spark, data).collect()
    assert {
        row.feature_set: (row.train_rows, row.test_rows) for row in gap_results
    } == dict.fromkeys(("full", "no_means", "serving"), split_sizes)
    assert all(min(row.train_accuracy, row.test_accuracy) >= 0.8 for row in gap_results)

    classifier_results = training.compare_classifiers(spark, data).collect()
    assert {
        row.model: (row.train_rows, row.test_rows) for row in classifier_results
    } == dict.fromkeys(
        ("logistic_regression", "random_forest", "boosted_trees"), split_sizes
    )
    assert all(
        row.accuracy == (row.tp + row.tn) / row.test_rows >= 0.8
        for row in classifier_results
    )

    (best_result,) = (
        training.cross_validate_penalty(spark, data).where("is_best").collect()
    )
    assert best_result.scored_rows == balanced_count and best_result.accuracy >= 0.8


@pytest.mark.parametrize(
    ("query", "needs"),
    [
        (training.train_and_serve, "true"),
        (training.serve_full_model, "step IS NOT NULL"),
    ],
)
def test_served_model_detects_fraud_in_streamed_messages(spark, data, query, needs):
    messages_pdf = run_duckdb_query(
        f"SELECT * FROM {WELL_FORMED_MESSAGES} WHERE {FINITE_MONEY} AND {needs}", data
    ).to_pandas()
    predictions_pdf = to_pandas(query(spark, data))
    assert (
        len(predictions_pdf)
        == len(messages_pdf)
        == len(messages_pdf.merge(predictions_pdf, on=list(MESSAGE_KEY)))
    )
    assert (
        np.mean(
            [
                (
                    predictions_pdf.prediction[predictions_pdf.is_fraud == label]
                    == label
                ).mean()
                for label in (0, 1)
            ]
        )
        >= 0.8
    )


def test_stream_scoring_uses_saved_vocabulary_and_profiles(
    spark, awkward_data, tmp_path
):
    model = train_full_model(
        read_history(spark, awkward_data).where("type != 'debit'"),
        str(tmp_path / "model"),
    )
    job = StreamJob(spark, str(tmp_path / "scorer"))
    bundle = ModelBundle.load(spark, str(tmp_path / "model"))
    run_scorer(
        stream_records(spark, awkward_data),
        bundle,
        job,
        build_table_routes(job, [PREDICTIONS]),
    )

    sql = f"""
        WITH txn_history AS (SELECT * FROM main.txn_history WHERE type <> 'debit')
        SELECT * FROM {WELL_FORMED_MESSAGES} JOIN ({ENRICHED_MESSAGES}) USING (msg_partition, msg_offset)
        WHERE {FINITE_MONEY} AND step IS NOT NULL"""
    predictions_pdf = to_pandas(
        get_output_table(job, PREDICTIONS).read().select(*MESSAGE_KEY, "probability")
    )
    pdf = (
        run_duckdb_query(sql, awkward_data)
        .to_pandas()
        .merge(predictions_pdf, how="outer")
    )
    expected = probability(
        build_full_features(pdf, model.features.category.levels)
        @ get_coefficients(model)
    )
    assert pdf.probability.values == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [
        training.train_fraud_model,
        training.train_logistic,
        training.train_weighted_logistic,
        training.train_and_serve,
        training.serve_full_model,
        training.train_test_gap,
        training.cross_validate_penalty,
        training.compare_classifiers,
        training.train_behaviour_model,
    ],
)
@pytest.mark.parametrize(("only", "missing"), [(0, "fraud"), (1, "legitimate")])
def test_training_raises_when_class_has_no_rows(spark, tmp_path, query, only, missing):
    data_dir = write_tables(
        tmp_path,
        txn_history=[make_history_row(txn_id, isFraud=only) for txn_id in range(6)],
        txn_csv_lines=export(1, CSV_HEADER, *[make_csv_line(isFraud=only)] * 6),
    )
    with pytest.raises(MissingLabelError, match=f"no usable {missing} rows"):
        query(spark, data_dir)
