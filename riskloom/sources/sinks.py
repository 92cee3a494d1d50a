"""The batch sink protocol, with console and Cassandra implementations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Spark types whose CQL name differs.
_CQL_TYPES = {"string": "text", "binary": "blob"}


class Sink(Protocol):
    """A destination for micro-batches. The last batch may be replayed after a restart."""

    def write(self, df: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the first rows of each batch."""

    rows_shown: int = 20

    def write(self, df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        df.show(self.rows_shown)


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table. Requires the Spark Cassandra connector and ``spark.cassandra.connection.host``.

    Cassandra writes are upserts, so replaying a batch is idempotent as long as the primary key identifies a row.
    """

    spark: SparkSession
    keyspace: str
    table: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.format(CASSANDRA_FORMAT).options(
            keyspace=self.keyspace, table=self.table
        ).mode("append").save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(CASSANDRA_FORMAT)
            .options(keyspace=self.keyspace, table=self.table)
            .load()
        )

    def create_statement(self, schema: StructType, key_cols: Sequence[str]) -> str:
        """Return the CREATE TABLE CQL. All key columns form the partition key, which keeps partitions small."""
        column_types = ((field.name, field.dataType.simpleString()) for field in schema)
        columns = ", ".join(
            f'"{name}" {_CQL_TYPES.get(spark_type, spark_type)}'
            for name, spark_type in column_types
        )
        partition_key = ", ".join(f'"{name}"' for name in key_cols)
        return f"CREATE TABLE IF NOT EXISTS {self.keyspace}.{self.table} ({columns}, PRIMARY KEY (({partition_key})));"
