"""Batch and streaming readers for the tables in a data directory. Each is a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.schema import (
    CONSUMER_LOG_SCHEMA,
    HISTORY_SCHEMA,
    LABEL_EVENT_SCHEMA,
    LINE_SCHEMA,
    RECORD_SCHEMA,
    REGISTRY_SCHEMA,
)
from riskloom.session import planned_parallelism

HISTORY = "txn_history.parquet"
CSV_LINES = "txn_csv_lines.parquet"
RECORDS = "txn_messages.parquet"
REGISTRY = "scoring_models.parquet"
LABEL_EVENTS = "label_events.parquet"
CONSUMER_LOG = "consumer_log.parquet"

_BATCH_BYTES_PER_TASK = 64 * 1024 * 1024
# By default Spark ignores new files that are over a week older than the latest, which could skip backfilled files.
_MAX_FILE_AGE = "36500000d"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, bounded: bool = True
) -> DataFrame:
    """Stream a Parquet file or directory. If ``bounded``, limit each micro-batch to fit in cluster memory."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", _MAX_FILE_AGE)
        .option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_TASK * planned_parallelism(spark) if bounded else 2**62,
        )
        .parquet(path)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payment history."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{data_dir}/{HISTORY}")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/{CSV_LINES}")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw broker records from all topics, including redeliveries."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{data_dir}/{RECORDS}")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model registry, which holds the weights of every deployed model."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{data_dir}/{REGISTRY}")


def read_label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label events, which arrive days after their messages and may supersede earlier labels."""
    return spark.read.schema(LABEL_EVENT_SCHEMA).parquet(f"{data_dir}/{LABEL_EVENTS}")


def read_consumer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live scorer's consumer log, one row per record delivery."""
    return spark.read.schema(CONSUMER_LOG_SCHEMA).parquet(f"{data_dir}/{CONSUMER_LOG}")


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment history, with no ordering guarantee."""
    return stream_parquet(spark, f"{data_dir}/{HISTORY}", HISTORY_SCHEMA)


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records, with no ordering guarantee."""
    return stream_parquet(spark, f"{data_dir}/{RECORDS}", RECORD_SCHEMA)


def stream_label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the label events, with no ordering guarantee."""
    return stream_parquet(spark, f"{data_dir}/{LABEL_EVENTS}", LABEL_EVENT_SCHEMA)
