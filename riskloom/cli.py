"""Command line: ``python -m riskloom <command>``, or ``spark-submit riskloom/__main__.py <command>``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import behaviour, ingest, profiles, promotion, training
from riskloom.jobs.history import PaymentHistory
from riskloom.jobs.recovery import recover_quoted_numbers
from riskloom.jobs.scoring import run_alert_pipeline, upsert_scores
from riskloom.models.bundle import ModelBundle
from riskloom.models.registry import get_current_model
from riskloom.operators.csv_lines import infer_schemas
from riskloom.operators.messages import decode_unique_payments
from riskloom.operators.sampling import SAMPLE_SEED
from riskloom.plans.catalog import QUERIES
from riskloom.schema import (
    HISTORY_KEY,
    LABEL_EVENT_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_KEY,
    PREDICTION_SCHEMA,
    REGISTRY_SCHEMA,
    SOURCED_HISTORY_SCHEMA,
)
from riskloom.session import build_session
from riskloom.sources.csv_files import list_csv_files, read_csv_files
from riskloom.sources.datasets import stream_parquet
from riskloom.sources.sinks import CassandraTable, ConsoleSink
from riskloom.sources.topics import open_topic
from riskloom.streaming import scoring
from riskloom.streaming.monitoring import (
    compute_latency_from_log,
    compute_scorer_latency,
)
from riskloom.streaming.outcomes import track_accuracy
from riskloom.streaming.runner import StreamJob
from riskloom.workspace import materialize_parquet

Arguments = argparse.Namespace


def inspect(spark: SparkSession, args: Arguments) -> None:
    """Show the columns of CSV exports with the types that their lines suggest."""
    schemas = _with_file_paths(infer_schemas(_read_export_lines(spark, args)), args)
    schemas.orderBy("file_id", "column_no").show(args.rows, truncate=False)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the good lines of new CSV exports as JSON messages."""
    ingest.publish_exports(
        _read_export_lines(spark, args), open_topic(spark, args.topic), args.output
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load new CSV exports into a history table by date."""
    _open_history(spark, args).load_exports(_read_export_lines(spark, args))


def archive(spark: SparkSession, args: Arguments) -> None:
    """Add the messages of a topic to a history, which may be one that CSV exports are loaded into."""
    topic = open_topic(spark, args.topic)
    _open_history(spark, args).load_messages(topic.stream(), topic.name, args.every)


def load_strictly(spark: SparkSession, args: Arguments) -> None:
    """Load only the CSV exports without a bad line, and show where the others fail."""
    report = _with_file_paths(
        ingest.load_valid_files(_read_export_lines(spark, args), args.output), args
    )
    _write_and_show_report(report, args, "status", "file_id")


def update_profiles(spark: SparkSession, args: Arguments) -> None:
    """Store the account profiles of a history once, and merge new CSV exports into them."""
    profiles.store_profiles(spark.read.parquet(args.history), args.output)
    profiles.upsert_profiles_from_exports(_read_export_lines(spark, args), args.output)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train the full-feature model from CSV exports, and print row counts and accuracy."""
    run = training.train_from_exports(
        _read_export_lines(spark, args), args.output, args.fraction, args.seed
    )
    stages = {stage: asdict(summary) for stage, summary in run.summary.items()}
    print(json.dumps({**stages, "converged": run.model.converged}, indent=2))


def train_from_history(spark: SparkSession, args: Arguments) -> None:
    """Train a model on a stored history."""
    history = spark.read.parquet(args.history)
    if args.kind == "weighted":
        model = training.train_weighted_model(history, args.output)
    elif args.kind == "behaviour":
        model = behaviour.train_behaviour(history, args.output)
    elif args.kind == "full":
        model = training.train_full_model(history, args.output, args.seed)
    else:
        model = training.train_serving_model(history, args.output, args.seed)
    model.terms(spark).show(len(model.weights) + 1, truncate=False)
    print("The fit has converged." if model.converged else "The fit has NOT converged.")


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Load new exports and messages into a history, fit a look-back model on all of it, and rescore it."""
    history = _open_history(spark, args)
    topic = open_topic(spark, args.topic)
    history.load_exports(_read_export_lines(spark, args))
    history.load_messages(topic.stream(), topic.name)
    _write_and_show_report(
        behaviour.retrain_and_rescore(history.read(), args.model), args, *HISTORY_KEY
    )


def promote(spark: SparkSession, args: Arguments) -> None:
    """Retrain with the verdicts on live payments, and write a registry that deploys the result if it is better."""
    topic = open_topic(spark, args.topic)
    comparison = promotion.retrain_and_promote(
        spark.read.parquet(args.history),
        decode_unique_payments(topic.read(), topic.name),
        spark.read.schema(LABEL_EVENT_SCHEMA).parquet(args.verdicts),
        _read_registry(spark, args),
        args.holdout if args.holdout.tzinfo else args.holdout.replace(tzinfo=UTC),
        args.output,
    )
    comparison.show()


def export(spark: SparkSession, args: Arguments) -> None:
    """Save a model as a Spark ML pipeline, which scores without this library."""
    _load_current_bundle(spark, args).model.export(spark, args.output)


def score(spark: SparkSession, args: Arguments) -> None:
    """Score a topic into tables, going on where the last run stopped."""
    topic = open_topic(spark, args.topic)
    job = StreamJob(spark, args.output, args.every)
    routes = scoring.build_table_routes(job, args.tables, args.threshold)
    scored = scoring.selection(scoring.PREDICTIONS)
    if args.cassandra:
        routes.append(scoring.Route(scored, CassandraTable(spark, *args.cassandra)))
    if args.console:
        routes.append(scoring.Route(scored, ConsoleSink()))
    bundle = _load_current_bundle(spark, args)
    if behaviour.uses_window_features(bundle.model):
        behaviour.run_behaviour_scorer(
            topic.stream(), bundle.model, job, routes, topic.name
        )
    else:
        scoring.run_scorer(topic.stream(), bundle, job, routes, topic.name)


def recover(spark: SparkSession, args: Arguments) -> None:
    """Score the messages in a scorer's quarantine whose numbers came as text."""
    recover_quoted_numbers(
        StreamJob(spark, args.scorer), _load_current_bundle(spark, args)
    )


def accuracy(spark: SparkSession, args: Arguments) -> None:
    """Keep a model's accuracy per day current from a topic and the verdicts that follow it."""
    topic = open_topic(spark, args.topic)
    job = StreamJob(spark, args.output, args.every)
    verdicts = stream_parquet(spark, args.verdicts, LABEL_EVENT_SCHEMA)
    table = track_accuracy(
        topic.stream(),
        verdicts,
        get_current_model(_read_registry(spark, args)),
        job,
        topic.name,
    )
    table.read().orderBy("msg_date").show(args.rows)


def rescore(spark: SparkSession, args: Arguments) -> None:
    """Score a stored history and upsert the scores into a predictions table."""
    upsert_scores(
        spark.read.parquet(args.history), _load_current_bundle(spark, args), args.output
    )


def alert_report(spark: SparkSession, args: Arguments) -> None:
    """Take new CSV exports through messages, scoring and alerts, and show the report per hour."""
    topic = open_topic(spark, args.topic) if args.topic else None
    report = run_alert_pipeline(
        _read_export_lines(spark, args),
        _load_current_bundle(spark, args),
        args.output,
        topic,
    )
    _write_and_show_report(report, args, "step")


def predictions(spark: SparkSession, args: Arguments) -> None:
    """Show what a scorer has stored."""
    if args.cassandra:
        CassandraTable(spark, *args.cassandra).read().show(args.rows)
    else:
        scoring.get_output_table(
            StreamJob(spark, args.scorer), scoring.PREDICTIONS
        ).read().show(args.rows)


def latency(spark: SparkSession, args: Arguments) -> None:
    """Show how long messages wait for a scorer, and its backlog per partition."""
    topic = open_topic(spark, args.topic)
    if args.log:
        report = compute_latency_from_log(
            topic.read(), spark.read.parquet(args.log), topic.name
        )
    else:
        report = compute_scorer_latency(
            topic.read(), StreamJob(spark, args.scorer), topic.name
        )
    _write_and_show_report(report, args, "msg_partition")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables, and show or store its result."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def cassandra_table(spark: SparkSession, args: Arguments) -> None:
    """Print the CQL that creates a Cassandra table for the scorer's predictions, or for a history."""
    layout = (
        (SOURCED_HISTORY_SCHEMA, HISTORY_KEY)
        if args.of == scoring.HISTORY
        else (PREDICTION_SCHEMA, MESSAGE_KEY)
    )
    print(CassandraTable(spark, *args.cassandra).create_statement(*layout))


def _write_and_show_report(report: DataFrame, args: Arguments, *order: str) -> None:
    whole = materialize_parquet(report, args.report) if args.report else report
    whole.orderBy(*order).show(args.rows, truncate=False)


def _open_history(spark: SparkSession, args: Arguments) -> PaymentHistory:
    return PaymentHistory(
        spark,
        args.output,
        CassandraTable(spark, *args.cassandra) if args.cassandra else None,
    )


def _read_registry(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        spark.read.schema(REGISTRY_SCHEMA)
        .parquet(args.registry)
        .select(*REGISTRY_SCHEMA.names)
    )


def _with_file_paths(files: DataFrame, args: Arguments) -> DataFrame:
    return (
        files.join(list_csv_files(files.sparkSession, args.csv), "file_id", "left")
        if args.csv
        else files
    )


def _read_export_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_csv_files(spark, args.csv)
        if args.csv
        else spark.read.schema(LINE_SCHEMA).parquet(args.lines)
    )


def _load_current_bundle(spark: SparkSession, args: Arguments) -> ModelBundle:
    if args.model:
        return ModelBundle.load(spark, args.model)
    return ModelBundle(get_current_model(_read_registry(spark, args)))


_OPTIONS = {
    "csv": {"help": "CSV file, folder or glob"},
    "lines": {"help": "Parquet table of CSV lines (file_id, line_no, line_text)"},
    "history": {"help": "Parquet table of typed payments with a txn_id"},
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "model": {"help": "folder of a saved model"},
    "registry": {
        "help": "Parquet table of deployed models, of which the current one is used"
    },
    "output": {"help": "folder for what the job stores"},
    "scorer": {"help": "output folder of a score command"},
    "cassandra": {
        "nargs": 2,
        "metavar": ("KEYSPACE", "TABLE"),
        "help": "Cassandra table of the rows concerned",
    },
    "of": {
        "choices": (scoring.PREDICTIONS, scoring.HISTORY),
        "help": "what the table is for (default: predictions)",
    },
    "verdicts": {"help": "Parquet table of verdicts on messages"},
    "holdout": {
        "type": datetime.fromisoformat,
        "help": "test on the messages from this time on, by default in UTC",
    },
    "log": {"help": "Parquet table of the attempts of a scorer that runs elsewhere"},
    "report": {"help": "new path at which to store the whole report as Parquet"},
    "tables": {
        "nargs": "*",
        "choices": scoring.OUTPUTS,
        "default": [scoring.PREDICTIONS, scoring.ALERTS, scoring.REJECTS],
        "help": "tables to keep in the output folder (default: %(default)s)",
    },
    "threshold": {
        "type": float,
        "default": scoring.ALERT_THRESHOLD,
        "help": "alert above this probability",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running with a batch every, say, '10 seconds'",
    },
    "console": {"action": "store_true", "help": "show each batch of predictions too"},
    "kind": {
        "choices": ("serving", "full", "weighted", "behaviour"),
        "default": "serving",
        "help": "default: serving",
    },
    "fraction": {
        "type": float,
        "default": 1.0,
        "help": "share of the labelled lines to fit on",
    },
    "seed": {"type": int, "default": SAMPLE_SEED, "help": "seed of the samples"},
    "name": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "data": {"help": "folder of Parquet tables such as txn_history and txn_messages"},
    "rows": {"type": int, "default": 50, "help": "rows to show"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Payment fraud scoring on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable,
        required: Sequence[str | tuple[str, ...]],
        optional: Sequence[str] = (),
    ) -> None:
        """Add a command. A tuple among the required options means exactly one of them."""
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in required:
            if isinstance(option, str):
                command.add_argument(f"--{option}", required=True, **_OPTIONS[option])
                continue
            choice = command.add_mutually_exclusive_group(required=True)
            for alternative in option:
                choice.add_argument(f"--{alternative}", **_OPTIONS[alternative])
        for option in optional:
            command.add_argument(f"--{option}", **_OPTIONS[option])

    exports = ("csv", "lines")
    model = ("model", "registry")
    add(inspect, [exports], ["rows"])
    add(publish, [exports, "topic", "output"])
    add(load, [exports, "output"], ["cassandra"])
    add(archive, ["topic", "output"], ["cassandra", "every"])
    add(load_strictly, [exports, "output"], ["report", "rows"])
    add(update_profiles, ["history", exports, "output"])
    add(train, [exports, "output"], ["fraction", "seed"])
    add(train_from_history, ["history", "output"], ["kind", "seed"])
    add(retrain, [exports, "topic", "model", "output"], ["cassandra", "report", "rows"])
    add(promote, ["history", "topic", "verdicts", "registry", "holdout", "output"])
    add(export, [model, "output"])
    add(
        score,
        ["topic", model, "output"],
        ["tables", "threshold", "cassandra", "console", "every"],
    )
    add(recover, ["scorer", model])
    add(accuracy, ["topic", "verdicts", "registry", "output"], ["every", "rows"])
    add(rescore, ["history", model, "output"])
    add(alert_report, [exports, model, "output"], ["topic", "report", "rows"])
    add(predictions, [("scorer", "cassandra")], ["rows"])
    add(latency, ["topic", ("scorer", "log")], ["report", "rows"])
    add(query, ["name", "data"], ["output", "rows"])
    add(cassandra_table, ["cassandra"], ["of"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.run(build_session(f"riskloom {args.run.__name__}"), args)
