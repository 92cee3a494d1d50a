"""Reprocess quarantined messages from the raw payloads stored by the scorer."""

from pyspark.sql import functions as F

from riskloom.models.bundle import ModelBundle
from riskloom.operators.accounts import attach_profiles, profiles_from_totals
from riskloom.operators.messages import decode_with_quoted_numbers
from riskloom.schema import MESSAGE_KEY
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import PREDICTIONS, REJECTS, get_output_table, selection
from riskloom.workspace import cached


def recover_quoted_numbers(job: StreamJob, bundle: ModelBundle) -> None:
    """Score messages quarantined only because their numbers were quoted, and append the predictions.

    Appending the predictions is the only write, and it also releases the messages from quarantine. Recovery is
    therefore safe to interrupt or rerun at any point, and can run concurrently with the scorer.
    """
    quarantine = get_output_table(job, REJECTS)
    output_spec = selection(PREDICTIONS)
    payments = decode_with_quoted_numbers(
        quarantine.read().filter("reason = 'malformed'")
    )
    if bundle.account_totals is not None:
        payments = attach_profiles(
            payments, profiles_from_totals(bundle.account_totals), MESSAGE_KEY
        )
    with cached(
        bundle.model.transform(payments)
        .filter(output_spec.condition)
        .select(*output_spec.columns)
    ) as recovered:
        if not recovered.isEmpty():
            timestamped = recovered.withColumn(output_spec.stamp, F.current_timestamp())
            get_output_table(job, PREDICTIONS).write(
                timestamped, -1 - len(quarantine.repairs())
            )
