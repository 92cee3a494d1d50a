"""Jobs that ingest CSV exports into a topic or a history table. Every job loads each file once."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.jobs.loads import load_new_files
from riskloom.operators.cleaning import with_training_rejection_reason
from riskloom.operators.csv_lines import (
    empty_text_as_null,
    select_valid_lines,
    join_files,
    count_lines_by_file,
    filter_lines_by_files,
)
from riskloom.operators.features import history_columns
from riskloom.operators.messages import encode_payments
from riskloom.operators.ordering import with_preceding_sums
from riskloom.schema import LINE_KEY
from riskloom.sources.files import StoragePath
from riskloom.sources.sinks import Sink
from riskloom.sources.tables import BatchAppendTable
from riskloom.sources.topics import Topic
from riskloom.workspace import materialize_parquet


def publish_exports(lines: DataFrame, topic: Topic, output_dir: str) -> None:
    """Publish one JSON message per valid line. Invalid lines are quarantined in ``output_dir``."""
    publisher_id = _get_or_create_folder_id(StoragePath(lines.sparkSession, output_dir))

    def publish_batch(parsed_df: DataFrame, load_id: int) -> None:
        topic.publish(
            encode_payments(select_valid_lines(parsed_df), *LINE_KEY),
            delivery=f"load {load_id} of {publisher_id}",
        )

    load_new_files(lines, output_dir, publish_batch)


def _get_or_create_folder_id(folder: StoragePath) -> str:
    """Return the folder's UUID, creating it if needed. It is stored inside the folder so that it survives moves."""
    id_file = folder / "_identity.json"
    if not id_file.exists():
        id_file.write_json(uuid.uuid4().hex)
    return id_file.read_json()


def load_history(lines: DataFrame, output_dir: str) -> BatchAppendTable:
    """Write valid lines as history rows with their file id and line number, partitioned by ``event_date``."""
    history = BatchAppendTable(
        lines.sparkSession, f"{output_dir}/history", partition_by=["event_date"]
    )
    load_with_txn_ids(lines, output_dir, history)
    return history


def load_with_txn_ids(lines: DataFrame, output_dir: str, history_sink: Sink) -> None:
    """Write the valid lines of new files as history rows, each with a stable ``txn_id``.

    Each file is allocated its own id range, and the line number determines the offset within it. Unlike a hash this
    cannot collide, and unlike a generated id it does not change when a task is retried.
    """
    id_ranges = BatchAppendTable(lines.sparkSession, f"{output_dir}/id_ranges")

    def load_batch(parsed_df: DataFrame, load_id: int) -> None:
        payments = empty_text_as_null(select_valid_lines(parsed_df))
        id_offset = (
            id_ranges.read().agg(F.zeroifnull(F.sum("ids"))).first()[0]
            if id_ranges.batch_ids()
            else 0
        )
        line_ranges = payments.groupBy("file_id").agg(
            F.min("line_no").alias("first_line"),
            F.expr("max(line_no) - min(line_no) + 1 AS ids"),
        )
        new_ranges = with_preceding_sums(line_ranges, [], ["file_id"], ["ids"])
        id_ranges.write(
            new_ranges.selectExpr(
                "* EXCEPT (ids_before)", f"{id_offset} + ids_before + 1 AS first_id"
            ),
            load_id,
        )

        history_df = join_files(payments, id_ranges.read_batch(load_id)).select(
            *LINE_KEY,
            F.expr("first_id + (line_no - first_line) AS txn_id"),
            *history_columns(),
        )
        history_sink.write(
            history_df.withColumn("arrived_at", F.current_timestamp()), load_id
        )

    load_new_files(lines, output_dir, load_batch)


def load_valid_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load only the files with no invalid lines, and return a report on every file based on the stored tables."""
    payments = BatchAppendTable(lines.sparkSession, f"{output_dir}/payments")
    file_checks = BatchAppendTable(lines.sparkSession, f"{output_dir}/file_checks")

    def load_batch(parsed_df: DataFrame, load_id: int) -> None:
        file_checks.write(count_lines_by_file(parsed_df), load_id)
        valid_files = file_checks.read_batch(load_id).filter("bad_lines = 0")
        payments.write(
            empty_text_as_null(
                filter_lines_by_files(select_valid_lines(parsed_df), valid_files)
            ),
            load_id,
        )

    files = load_new_files(lines, output_dir, load_batch)
    agg_exprs = F.count("*").alias("loaded_rows"), F.sum("amount").alias(
        "loaded_amount"
    )
    loaded_totals = payments.read().groupBy("file_id").agg(*agg_exprs)
    return (
        files.join(file_checks.read(), "file_id", "left")
        .join(loaded_totals, "file_id", "left")
        .fillna(0, ["data_lines", "bad_lines", "loaded_rows", "loaded_amount"])
        .selectExpr(
            "file_id",
            "if(bad_lines > 0, 'failed', 'loaded') AS status",
            "* EXCEPT (file_id)",
        )
    )


def quarantine_untrainable_payments(
    payments: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return two tables: payments valid for training, and rejected payments with their reason."""
    validated_df = with_training_rejection_reason(payments)
    valid_df = materialize_parquet(
        validated_df.filter("reason IS NULL").select(*payments.columns),
        f"{output_dir}/valid",
    )
    rejected_df = materialize_parquet(
        validated_df.filter("reason IS NOT NULL"), f"{output_dir}/rejected"
    )
    return valid_df, rejected_df
