"""Predicates and aggregates over the fraud label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import FRAUD, LABEL, LEGITIMATE


def is_fraud(label: str = LABEL) -> Column:
    """Return true for payments labelled as fraud."""
    return F.expr(f"`{label}` <=> {FRAUD}")


def is_legitimate(label: str = LABEL) -> Column:
    """Return true for payments labelled as legitimate."""
    return F.expr(f"`{label}` <=> {LEGITIMATE}")


def is_labelled(label: str = LABEL) -> Column:
    """Return true for valid labels, and false for null or invalid values such as -1 or 2."""
    return F.expr(f"`{label}` IS NOT NULL AND `{label}` IN ({LEGITIMATE}, {FRAUD})")


def is_alert() -> Column:
    """Return true for scored payments that the model predicts to be fraud."""
    return F.expr(f"prediction <=> {FRAUD}")


def confusion_counts(label: str = LABEL) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates for ``prediction``, excluding unlabelled rows."""
    outcomes = {
        "tp": (FRAUD, FRAUD),
        "fp": (FRAUD, LEGITIMATE),
        "tn": (LEGITIMATE, LEGITIMATE),
        "fn": (LEGITIMATE, FRAUD),
    }
    return [
        F.expr(f"count_if(prediction = {predicted} AND `{label}` = {actual}) AS {name}")
        for name, (predicted, actual) in outcomes.items()
    ]
