"""Payment message topics, backed by Kafka or by a directory when no broker is available.

Both implementations publish ``msg_value`` rows and return records with the same five columns. Kafka also returns
``origin`` and ``line_no`` for messages produced from CSV lines.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import ORIGIN_KEY, PAYMENTS_TOPIC, RECORD_SCHEMA
from riskloom.sources.datasets import stream_parquet
from riskloom.sources.tables import BatchAppendTable

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Spark's Kafka writer has at-least-once semantics: a retried task or resumed load republishes its messages at new
    offsets. Each message therefore carries two headers identifying its source line, so consumers can deduplicate.
    """

    spark: SparkSession
    servers: str
    name: str = PAYMENTS_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Publish messages built from CSV lines. They have no key, so they are distributed across partitions."""
        header_values = (F.xxhash64(F.lit(delivery), "file_id"), F.col("line_no"))
        headers = (
            F.struct(
                F.lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in zip(ORIGIN_KEY, header_values, strict=True)
        )
        writer = (
            messages_df.select("msg_value", F.array(*headers))
            .toDF("value", "headers")
            .write.format("kafka")
        )
        writer.options(**self._options(topic=self.name)).mode("append").save()

    def read(self) -> DataFrame:
        """Read all records currently retained in the topic."""
        return self._records(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream records from the topic. A new query starts at the earliest offset unless ``startingOffsets`` is set."""
        return self._records(self.spark.readStream)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _records(self, reader) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders="true"
        )
        header_expr = "try_cast(string(get(filter(headers, header -> header.key = '{0}'), 0).value) AS bigint) AS {0}"
        source = reader.format("kafka").options(**options)
        return source.load().selectExpr(
            "topic",
            "bigint(`partition`) AS msg_partition",
            "`offset` AS msg_offset",
            "`timestamp` AS msg_time",
            "value AS msg_value",
            *map(header_expr.format, ORIGIN_KEY),
        )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet directory instead of a broker. Publishing is idempotent per delivery."""

    spark: SparkSession
    path: str
    name: str = PAYMENTS_TOPIC

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Publish messages. Each task writes one topic partition, and each delivery gets its own offset range."""
        row_index = F.monotonically_increasing_id().bitwiseAND(_OFFSETS_PER_BATCH - 1)

        def build_records(batch_id: int) -> DataFrame:
            return messages_df.select(
                F.lit(self.name).alias("topic"),
                F.spark_partition_id().cast("bigint").alias("msg_partition"),
                (row_index + batch_id * _OFFSETS_PER_BATCH).alias("msg_offset"),
                F.current_timestamp().alias("msg_time"),
                "msg_value",
            )

        BatchAppendTable(self.spark, self.path).write_delivery(build_records, delivery)

    def read(self) -> DataFrame:
        """Read all records in the directory."""
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream records as new files arrive."""
        return stream_parquet(self.spark, self.path, RECORD_SCHEMA)


Topic = KafkaTopic | FileTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a KafkaTopic for ``kafka://host:port[,host:port]/name[?option=value]``, or a FileTopic otherwise."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FileTopic(spark, location)
    return KafkaTopic(
        spark,
        url.netloc,
        url.path.strip("/") or PAYMENTS_TOPIC,
        dict(parse_qsl(url.query)),
    )
