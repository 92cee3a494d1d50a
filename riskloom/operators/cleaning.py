"""Validate and filter payments for scoring and training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.labels import is_labelled
from riskloom.functions.numbers import all_finite, finite_sql
from riskloom.schema import LABEL, MONEY_FIELDS, OWN_FEATURES


def with_first_invalid_field(payments: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the first null or non-finite field as ``bad_field``, and the ``reason``: 'missing' or 'not_finite'."""
    clauses = {name: f"WHEN ({finite_sql(name)}) IS NOT TRUE" for name in fields}
    reasons = " ".join(
        f"{when} THEN if({name} IS NULL, 'missing', 'not_finite')"
        for name, when in clauses.items()
    )
    names = " ".join(f"{when} THEN '{name}'" for name, when in clauses.items())
    return payments.selectExpr(
        "*", f"CASE {reasons} END AS reason", f"CASE {names} END AS bad_field"
    )


def with_training_rejection_reason(payments: DataFrame) -> DataFrame:
    """Add the ``reason`` and ``bad_field`` that exclude a payment from training. Both are null for valid rows."""
    has_invalid_label = ~is_labelled()
    return with_first_invalid_field(payments, (*OWN_FEATURES, LABEL)).withColumns(
        {
            "reason": F.coalesce("reason", F.when(has_invalid_label, "bad_label")),
            "bad_field": F.coalesce("bad_field", F.when(has_invalid_label, LABEL)),
        }
    )


def filter_scorable(payments: DataFrame) -> DataFrame:
    """Return payments whose amount and balances are all finite."""
    return payments.filter(all_finite(*MONEY_FIELDS))


def filter_labelled_scorable(payments: DataFrame) -> DataFrame:
    """Return scorable payments that are labelled as fraud or legitimate."""
    return filter_scorable(payments).filter(is_labelled())


def is_trainable() -> Column:
    """Check whether a payment is valid for training any feature set: labelled, scorable, and with a finite ``step``."""
    return all_finite(*OWN_FEATURES) & is_labelled()


def filter_trainable(payments: DataFrame) -> DataFrame:
    """Return payments that satisfy ``is_trainable``."""
    return payments.filter(is_trainable())
