"""The logistic fraud model. Scoring is plain column arithmetic, the same for batches and streams."""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.constants import constant_array, constant_array_sql
from riskloom.functions.numbers import finite_sql
from riskloom.operators.encoding import FeatureSet
from riskloom.operators.features import with_balance_changes
from riskloom.operators.frames import create_small_dataframe
from riskloom.schema import (
    BALANCE_CHANGES,
    MONEY_FIELDS,
    OWN_FEATURES,
    SERVING_FEATURES,
)
from riskloom.sources.files import StoragePath

SERVING_FEATURE_SET = FeatureSet(SERVING_FEATURES)
SPARK_ML_FOLDER = "spark_ml"

_MODEL_FILE = "model.json"
_PREDICTION_EXPRS = {
    "probability": "1 / (1 + exp(-margin))",
    "prediction": "double(margin > 0)",
}


def weighted_sum_sql(
    features: Sequence[str], weights: Sequence[str], max_abs_weight: float
) -> str:
    """Build SQL for the weighted sum of features. It may be infinite, but is never NaN for finite monetary fields.

    If a balance change or a product overflows, the sum is recomputed from inputs scaled down enough to prevent
    overflow.
    """
    scale = f"{math.ldexp(1, -8 - max(0, math.frexp(max_abs_weight)[1]))!r}D"

    def scaled_feature_sql(name: str) -> str:
        return f"({' - '.join(f'`{column}` * {scale}' for column in BALANCE_CHANGES.get(name, [name]))})"

    def sum_sql(to_sql: Callable[[str], str]) -> str:
        return f"({' + '.join(['0D', *(f'{weight} * {to_sql(name)}' for name, weight in zip(features, weights))])})"

    unscaled_sum = sum_sql("`{}`".format)
    return f"if(abs({unscaled_sum}) < double('Infinity'), {unscaled_sum}, {sum_sql(scaled_feature_sql)} / {scale})"


@dataclass(frozen=True)
class LogisticModel:
    """Log odds of fraud as an intercept plus one weight per feature, in the order of ``features.names``.

    ``converged`` indicates whether the fit met the convergence criteria. It is None for externally trained models.
    """

    features: FeatureSet
    intercept: float
    weights: tuple[float, ...]
    model_id: int | None = None
    converged: bool | None = None

    def __post_init__(self) -> None:
        if len(self.weights) != len(self.features.names):
            raise ValueError(
                f"{len(self.weights)} weights do not fit the features {self.features.names}."
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, or a Spark ML ``LogisticRegressionModel`` over the three serving features."""
        model_dir = StoragePath(spark, path)
        if (model_dir / _MODEL_FILE).exists():
            model_data = (model_dir / _MODEL_FILE).read_json()
            features = FeatureSet.from_dict(model_data["features"])
            return cls(
                **model_data
                | {"features": features, "weights": tuple(model_data["weights"])}
            )
        if (model_dir / "metadata").exists():
            spark_model = LogisticRegressionModel.load(path)
            return cls(
                SERVING_FEATURE_SET,
                spark_model.intercept,
                tuple(spark_model.coefficients.toArray().tolist()),
            )
        raise FileNotFoundError(f"There is no model at {path}.")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights with their feature order and category levels. An existing model is never overwritten."""
        (StoragePath(spark, path) / _MODEL_FILE).write_json(asdict(self))

    @property
    def required_fields(self) -> tuple[str, ...]:
        """The fields that must be finite for a payment to be scored."""
        return OWN_FEATURES if "step" in self.features.numeric else MONEY_FIELDS

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return a row of ``term`` and ``weight`` for the intercept and for each feature."""
        rows = zip(("intercept", *self.features.names), (self.intercept, *self.weights))
        return create_small_dataframe(spark, rows, "term string, weight double")

    def _margin_sql(self) -> str:
        numeric = self.features.numeric
        weights = self.weights[: len(numeric)]
        level_weights = self.weights[len(numeric) :]
        weighted_sum = weighted_sum_sql(
            numeric, [f"{w!r}D" for w in weights], max(map(abs, weights), default=0)
        )
        margin = f"{self.intercept!r}D + {weighted_sum}"
        if not level_weights:
            return margin
        level_weight_sql = f"get({constant_array_sql(map(float, level_weights))}, {self.features.category.index_sql()})"
        return f"{margin} + zeroifnull({level_weight_sql})"

    def _margin_if_scorable_sql(self) -> str:
        return f"CASE WHEN {' AND '.join(map(finite_sql, self.required_fields))} THEN {self._margin_sql()} END"

    def margin(self) -> Column:
        """Return the log odds of fraud. Requires all feature columns; an unseen category level contributes 0."""
        return F.expr(self._margin_sql())

    def top_feature(self) -> Column:
        """Return the numeric feature that contributes most to the margin, breaking ties by feature order."""
        terms = (
            f"{weight!r}D * `{name}`"
            for name, weight in zip(self.features.numeric, self.weights)
        )
        contributions = f"array({', '.join(terms)})"
        position = F.expr(
            f"int(array_position({contributions}, array_max({contributions}))) - 1"
        )
        return F.get(constant_array(self.features.numeric), position)

    def transform(self, payments: DataFrame) -> DataFrame:
        """Add the balance changes, ``model_id``, ``margin``, ``probability`` and ``prediction``.

        A payment that cannot be scored gets null scores. It is never classified as legitimate.
        """
        columns = {
            "model_id": F.lit(self.model_id).cast("bigint"),
            "margin": F.expr(self._margin_if_scorable_sql()),
        }
        return with_predictions(with_balance_changes(payments).withColumns(columns))

    def as_pipeline(self) -> PipelineModel:
        """Convert the model to a Spark ML pipeline of one SQL stage, which loads and scores without this library."""
        changes = ", ".join(
            f"{new} - {old} AS {name}" for name, (new, old) in BALANCE_CHANGES.items()
        )
        margins = f"SELECT *, {self._margin_if_scorable_sql()} AS margin FROM (SELECT *, {changes} FROM __THIS__)"
        predictions = ", ".join(
            f"{sql} AS {name}" for name, sql in _PREDICTION_EXPRS.items()
        )
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {predictions} FROM ({margins})")]
        )

    def export(self, spark: SparkSession, path: str) -> None:
        """Atomically save ``as_pipeline`` to ``spark_ml`` under ``path``. Fails if it already exists."""
        model_dir = StoragePath(spark, path)
        self.as_pipeline().save(str(staging_dir := model_dir.attempt()))
        staging_dir.move_to(model_dir / SPARK_ML_FOLDER)


def with_predictions(df: DataFrame) -> DataFrame:
    """Add the fraud ``probability`` and the 0/1 ``prediction`` derived from ``margin``."""
    return df.withColumns(
        {name: F.expr(sql) for name, sql in _PREDICTION_EXPRS.items()}
    )


def score_with_margins(
    payments: DataFrame, margins: Mapping[Hashable, Column], key_col: str
) -> DataFrame:
    """Score scorable payments in one scan, returning a row per payment and margin with its key in ``key_col``."""
    variants = (
        F.struct(F.lit(key).alias(key_col), margin.alias("margin"))
        for key, margin in margins.items()
    )
    return with_predictions(
        with_balance_changes(payments).select("*", F.inline(F.array(*variants)))
    )
