"""Incremental, idempotent loading of CSV exports: each file is loaded once across reruns and restarts."""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.csv_lines import (
    select_rejected_lines,
    filter_lines_by_files,
    parse_lines,
)
from riskloom.operators.ordering import with_preceding_sums
from riskloom.session import planned_parallelism
from riskloom.sources.tables import BatchAppendTable
from riskloom.workspace import cached, materialize

log = logging.getLogger(__name__)

BAD_LINES = "bad_lines"
_LEDGER_TABLE = "loaded_files"
_DONE_MARKER = "_done.json"
_LOAD_BYTES_PER_TASK = 256 * 1024 * 1024


def load_new_files(
    lines: DataFrame,
    output_dir: str,
    load_batch: Callable[[DataFrame, int], None],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Parse unprocessed files, quarantine their invalid lines, and pass all parsed lines to ``load_batch``.

    Each load records its files in a ledger first and writes a completion marker last. An interrupted load is
    retried with the same files and load id, so ``load_batch`` should use the load id as its batch id.
    Files are batched into loads of about ``batch_bytes`` (by default, what the cluster can cache) to limit the
    work lost in a crash. A file that has changed since it was loaded fails the job before anything is written.
    Returns the ``file_id`` of every file recorded in the ledger so far.
    """
    ledger = BatchAppendTable(lines.sparkSession, f"{output_dir}/{_LEDGER_TABLE}")
    quarantine = BatchAppendTable(lines.sparkSession, f"{output_dir}/{BAD_LINES}")
    batch_bytes = batch_bytes or _LOAD_BYTES_PER_TASK * planned_parallelism(
        lines.sparkSession
    )
    for load_id, batch_lines in _iter_pending_loads(lines, ledger, batch_bytes):
        with cached(parse_lines(batch_lines)) as parsed_df:
            quarantine.write(select_rejected_lines(parsed_df), load_id)
            load_batch(parsed_df, load_id)
        (ledger.folder(load_id) / _DONE_MARKER).write_json(True)
        log.info("Load %d into %s is done.", load_id, output_dir)
    return ledger.read().select("file_id")


class ChangedFileError(ValueError):
    """Raised when a file's contents no longer match the fingerprint recorded for its id."""


def _find_new_files(files: DataFrame, ledger: BatchAppendTable) -> DataFrame:
    joined_df = files.join(
        ledger.read().selectExpr("file_id", "fingerprint AS loaded"), "file_id", "left"
    )
    if changed_file := joined_df.filter("fingerprint != loaded").first():
        raise ChangedFileError(
            f"The file with id {changed_file.file_id} has changed since it was noted in {ledger.path}. Loading it again "
            "would double its payments. Restore it, and deliver new lines under a new name."
        )
    return joined_df.filter("loaded IS NULL").drop("loaded")


def _iter_pending_loads(
    lines: DataFrame, ledger: BatchAppendTable, batch_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(load_id, lines)`` for the interrupted load, if any, and then for each batch of new files."""
    file_stats = lines.groupBy("file_id").agg(
        F.sum(F.octet_length("line_text") + 1).alias("bytes"),
        F.bit_xor(F.xxhash64("line_no", "line_text")).alias("fingerprint"),
    )
    files = materialize(file_stats, "files")
    next_load_id = ledger.next_batch_id()
    if next_load_id > 0:
        new_files = _find_new_files(files, ledger)
        if not (ledger.folder(next_load_id - 1) / _DONE_MARKER).exists():
            retry_files = ledger.read_batch(next_load_id - 1)
            if not retry_files.join(files, "file_id", "left_anti").isEmpty():
                raise ValueError(
                    f"The last load in {ledger.path} was cut short, and some of its files are missing."
                )
            yield next_load_id - 1, filter_lines_by_files(lines, retry_files)
        files = materialize(new_files, "new-files")

    new_bytes = files.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    if next_load_id == 0 and new_bytes <= batch_bytes:
        ledger.write(files, next_load_id)
        yield next_load_id, lines
    elif new_bytes:
        file_batches = with_preceding_sums(files, [], ["file_id"], ["bytes"]).groupBy(
            F.expr(f"bytes_before DIV {batch_bytes}")
        )
        file_id_ranges = file_batches.agg(F.min("file_id"), F.max("file_id")).collect()
        for load_id, (_, *bounds) in enumerate(
            sorted(file_id_ranges), start=next_load_id
        ):
            in_range = F.col("file_id").between(*bounds)
            ledger.write(files.filter(in_range), load_id)
            yield load_id, filter_lines_by_files(
                lines.filter(in_range), ledger.read_batch(load_id)
            )
