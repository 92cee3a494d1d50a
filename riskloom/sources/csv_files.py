"""Read CSV files as numbered lines of text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.workspace import materialize

_FILE_ID = "xxhash64(_metadata.file_path) AS file_id"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob as ``file_id``, ``line_no`` and ``line_text``.

    Spark's CSV reader applies the first header to all files and does not expose line numbers, so it would
    silently swap reordered columns and could not locate a bad line. Large files are still read in parallel
    here: each task numbers the lines in its block, and those numbers are then offset by the line counts of the
    preceding blocks. ``file_id`` is a hash of the file path.
    """
    text_df = spark.read.text(path).selectExpr(
        _FILE_ID,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    lines_df = materialize(text_df, "csv-lines")
    block_offsets_df = (
        lines_df.groupBy("file_id", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "last_line",
            F.sum("lines").over(Window.partitionBy("file_id").orderBy("block")),
        )
    )
    return lookup_join(
        lines_df, block_offsets_df, ["file_id", "block"], ["serial"]
    ).selectExpr(
        "file_id", "last_line - (last_serial - serial) AS line_no", "line_text"
    )


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Map each ``file_id`` to its ``file_path`` for tracing rejected lines. Does not read file contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(_FILE_ID, "_metadata.file_path")
    )
