"""Live scoring: decode and score a stream of broker records once, then fan out to any number of tables."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models.bundle import ModelBundle
from riskloom.models.registry import ValidityInterval
from riskloom.operators.accounts import attach_profiles_to_batch, profiles_from_totals
from riskloom.operators.features import history_columns
from riskloom.operators.messages import validate_messages
from riskloom.operators.ordering import rank_rows
from riskloom.operators.reports import prediction_columns
from riskloom.schema import MESSAGE_KEY, PAYMENTS_TOPIC
from riskloom.session import run_concurrently
from riskloom.sources.sinks import Sink
from riskloom.sources.tables import BatchAppendTable
from riskloom.sources.topics import FileTopic
from riskloom.streaming.consumer import consume_deduplicated
from riskloom.streaming.runner import StreamJob
from riskloom.workspace import cached

ALERT_THRESHOLD = 0.5

RAW = "raw"
HISTORY = "history"
PREDICTIONS = "predictions"
ALERTS = "alerts"
REJECTS = "rejects"
OUTPUTS = (RAW, HISTORY, PREDICTIONS, ALERTS, REJECTS)


class OutputSpec(NamedTuple):
    """Definition of a scorer output: a SQL filter, the columns to select and an optional write-timestamp column."""

    condition: str
    columns: Sequence[Column | str]
    stamp: str | None = None


class Route(NamedTuple):
    """An output spec and the sink that its rows are written to."""

    selection: OutputSpec
    sink: Sink


def selection(output: str, threshold: float = ALERT_THRESHOLD) -> OutputSpec:
    """Return the spec for one of the ``OUTPUTS``. Only predictions and alerts require a model."""
    metadata_columns = (*MESSAGE_KEY, "msg_time")
    alert_columns = ("msg_time", "type", "nameOrig", "nameDest")
    return {
        RAW: OutputSpec("true", (*metadata_columns, "msg_value")),
        HISTORY: OutputSpec(
            "NOT malformed", (*metadata_columns, *history_columns()), "arrived_at"
        ),
        PREDICTIONS: OutputSpec(
            "prediction IS NOT NULL",
            prediction_columns(MESSAGE_KEY, "model_id"),
            "stored_at",
        ),
        ALERTS: OutputSpec(
            f"probability > {threshold!r}D",
            prediction_columns(MESSAGE_KEY, *alert_columns),
        ),
        REJECTS: OutputSpec(
            "reason IS NOT NULL",
            (*metadata_columns, "reason", "bad_field", "msg_value"),
            "stored_at",
        ),
    }[output]


class Quarantine(BatchAppendTable):
    """Dead-letter table of messages that could not be scored, excluding those that have since been recovered.

    Predictions for recovered messages are stored under negative batch ids, which the stream never uses.
    """

    def __init__(self, rejects: BatchAppendTable, predictions: BatchAppendTable):
        super().__init__(rejects.spark, str(rejects.path))
        self._predictions = predictions

    def repairs(self) -> list[int]:
        """Return the ids of the prediction batches that contain recovered messages."""
        return [batch_id for batch_id in self._predictions.batch_ids() if batch_id < 0]

    def read(self) -> DataFrame:
        """Read the rejected messages that still have no prediction."""
        if not (repair_batch_ids := self.repairs()):
            return super().read()
        return (
            super()
            .read()
            .join(
                self._predictions.read_batch(*repair_batch_ids),
                list(MESSAGE_KEY),
                "left_anti",
            )
        )


class TxnIdSink(NamedTuple):
    """Sink wrapper that assigns each message a ``txn_id``: -1, -2, ..., to avoid colliding with ids from CSV loads."""

    job: StreamJob
    sink: Sink

    def write(self, df: DataFrame, batch_id: int) -> None:
        counter = self.job.table("ids_taken")
        previous_batch_id = counter.previous(batch_id)
        id_offset = (
            0
            if previous_batch_id is None
            else counter.read_batch(previous_batch_id).first()[0]
        )
        ranked = rank_rows(df, [], MESSAGE_KEY, "txn_id")
        self.sink.write(
            ranked.withColumn("txn_id", -(F.col("txn_id") + id_offset)), batch_id
        )
        counter.write(df.agg((F.count("*") + id_offset).alias("taken")), batch_id)


def get_output_table(job: StreamJob, output: str) -> BatchAppendTable:
    """Return the job's table for one of the ``OUTPUTS``."""
    table = job.table(output, ["event_date"] if output == HISTORY else [])
    return Quarantine(table, job.table(PREDICTIONS)) if output == REJECTS else table


def build_table_routes(
    job: StreamJob, outputs: Sequence[str], threshold: float = ALERT_THRESHOLD
) -> list[Route]:
    """Build a route from each of the named ``OUTPUTS`` to its table in the job's directory."""

    def build_sink(output: str) -> Sink:
        return (
            TxnIdSink(job, get_output_table(job, output))
            if output == HISTORY
            else get_output_table(job, output)
        )

    return [
        Route(selection(output, threshold), build_sink(output)) for output in outputs
    ]


def _build_route_columns(routes: Sequence[Route]) -> list[Column]:
    """Build one struct column per route, null where a message does not match it. Only these columns are cached."""
    return [
        F.when(F.expr(spec.condition), F.struct(*spec.columns)).alias(f"route{index}")
        for index, (spec, _) in enumerate(routes)
    ]


def _iter_route_writers(
    routes: Sequence[Route], addressed: DataFrame, batch_id: int
) -> Iterator[Callable[[], None]]:
    for index, (spec, sink) in enumerate(routes):
        route_df = addressed.filter(f"route{index} IS NOT NULL").select(
            f"route{index}.*"
        )
        output_df = (
            route_df.withColumn(spec.stamp, F.current_timestamp())
            if spec.stamp
            else route_df
        )
        yield partial(sink.write, output_df, batch_id)


def _write_routes_concurrently(
    routes: Sequence[Route], addressed: DataFrame, batch_id: int
) -> None:
    """Write a cached batch to all routes concurrently, so that alerts are not blocked by a slower table."""
    run_concurrently(
        addressed.sparkSession, *_iter_route_writers(routes, addressed, batch_id)
    )


def write_batch_to_routes(
    messages: DataFrame, routes: Sequence[Route], batch_id: int
) -> None:
    """Compute a batch of messages once and write the matching rows to each route."""
    with cached(messages.select(*_build_route_columns(routes)), eager=True) as routed:
        _write_routes_concurrently(routes, routed, batch_id)


def run_archiver(
    records: DataFrame,
    job: StreamJob,
    routes: Sequence[Route],
    topic: str = PAYMENTS_TOPIC,
) -> None:
    """Write the outputs that do not require a model: raw messages, history and rejects."""
    consume_deduplicated(
        job,
        validate_messages(records, topic),
        _build_route_columns(routes),
        partial(_write_routes_concurrently, routes),
    )


def run_scorer(
    records: DataFrame,
    bundle: ModelBundle,
    job: StreamJob,
    routes: Sequence[Route],
    topic: str = PAYMENTS_TOPIC,
) -> None:
    """Score each message in a topic once and write the results to all routes."""
    model = bundle.model
    messages = validate_messages(records, topic, model.required_fields)
    if bundle.account_totals is None:
        consume_deduplicated(
            job,
            model.transform(messages),
            _build_route_columns(routes),
            partial(_write_routes_concurrently, routes),
        )
        return

    profiles = profiles_from_totals(bundle.account_totals)

    def enrich_and_score(batch: DataFrame, batch_id: int) -> None:
        write_batch_to_routes(
            model.transform(attach_profiles_to_batch(batch, profiles, MESSAGE_KEY)),
            routes,
            batch_id,
        )

    consume_deduplicated(job, messages, messages.columns, enrich_and_score)


def replay_with_deployed_models(
    records: DataFrame,
    intervals: Sequence[ValidityInterval],
    job: StreamJob,
    routes: Sequence[Route],
    topic: str = PAYMENTS_TOPIC,
) -> None:
    """Replay stored records, scoring each with the model that was deployed at its ``msg_time``.

    The scorer loads a model only at startup. For each validity interval, the records are published, the scorer
    processes them and stops, and it is then restarted from the same checkpoint with the next model.
    """
    topic_records = records.filter(F.col("topic") == topic)
    time_micros = F.unix_micros("msg_time")
    min_time, max_time = topic_records.agg(
        F.zeroifnull(F.min(time_micros)), F.zeroifnull(F.max(time_micros))
    ).first()
    inbox = BatchAppendTable(job.spark, f"{job.folder}/inbox")
    # On restart, skip earlier models so that they do not score records already published for a later one.
    resume_index = max(inbox.batch_ids(), default=0)
    for index, interval in enumerate(intervals):
        if (
            index >= resume_index
            and interval.start <= max_time
            and min_time < interval.end
        ):
            inbox.write(
                topic_records.filter(
                    (time_micros >= interval.start) & (time_micros < interval.end)
                ),
                index,
            )
            inbox_stream = FileTopic(job.spark, str(inbox.path)).stream()
            run_scorer(inbox_stream, ModelBundle(interval.model), job, routes, topic)
