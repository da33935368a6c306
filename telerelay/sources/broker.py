"""Broker topics as DataFrames: a live Kafka topic or a folder of captured records.

Both carry the broker record layout ``key BINARY, value BINARY, topic
STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType
INT``.  A captured folder (parquet files in that layout) stands in for a
topic wherever no broker is reachable; the same transforms run on either,
as a batch or as a stream.

Connection settings, including TLS store locations and passwords, are
reader options only: :class:`BrokerSettings` never prints its secrets.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telerelay.sources.folders import exists, is_file

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class BrokerSettings:
    """Where and how to reach a Kafka topic.

    TLS is used when any store location is given (JKS stores, as produced
    by the usual keytool setup).
    """

    bootstrap_servers: str
    group_id: str | None = None
    truststore_location: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    keystore_location: str | None = None
    keystore_password: str | None = field(default=None, repr=False)
    key_password: str | None = field(default=None, repr=False)
    store_type: str = "JKS"
    extra: dict = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Spark Kafka reader/writer options (``kafka.``-prefixed client settings)."""
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        if self.truststore_location or self.keystore_location:
            opts["kafka.security.protocol"] = "SSL"
        if self.truststore_location:
            opts["kafka.ssl.truststore.type"] = self.store_type
            opts["kafka.ssl.truststore.location"] = self.truststore_location
            if self.truststore_password is not None:
                opts["kafka.ssl.truststore.password"] = self.truststore_password
        if self.keystore_location:
            opts["kafka.ssl.keystore.type"] = self.store_type
            opts["kafka.ssl.keystore.location"] = self.keystore_location
            if self.keystore_password is not None:
                opts["kafka.ssl.keystore.password"] = self.keystore_password
            if self.key_password is not None:
                opts["kafka.ssl.key.password"] = self.key_password
        opts.update({k: str(v) for k, v in self.extra.items()})
        return opts

    def redacted(self) -> dict[str, str]:
        """The options with every password replaced, safe to log."""
        return {k: ("***" if "password" in k else v) for k, v in self.options().items()}


def _file_reader(spark: SparkSession, stream: bool):
    return spark.readStream if stream else spark.read


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    settings: BrokerSettings | None = None,
    path: str | None = None,
    stream: bool = False,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of ``topic`` in the broker layout, key and value as bytes.

    With ``settings`` the topic is read from Kafka starting at
    ``starting_offsets``: by default 'latest' for a stream, as for a live
    relay, and 'earliest' for a batch, which has no later records.  With
    ``path`` a folder (or single parquet file) of captured records is read
    whole and in its own order, on any file system that Spark can reach.
    """
    if (settings is None) == (path is None):
        raise ValueError("give exactly one of settings (a broker) or path (captured records)")
    reader = _file_reader(spark, stream)
    if settings is not None:
        reader = reader.format("kafka").options(**settings.options()).option("subscribe", topic)
        reader = reader.option("startingOffsets", starting_offsets or ("latest" if stream else "earliest"))
        if stream and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = reader.format("parquet").schema(RECORD_SCHEMA)
    if stream and is_file(spark, path):  # a stream watches a folder
        path, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path or ".").select(*[F.col(f.name) for f in RECORD_SCHEMA.fields])


def read_change_feed(spark: SparkSession, topic: str = "object-changes", **kwargs) -> DataFrame:
    """The change feed with key and value decoded from UTF-8 to text."""
    from telerelay.operators.records import decode_records

    return decode_records(read_topic(spark, topic, **kwargs))


def read_metric_stream(spark: SparkSession, topic: str = "velocity", **kwargs) -> DataFrame:
    """The metric topic with key and value kept as bytes."""
    return read_topic(spark, topic, **kwargs)


ROWS_PER_WRITE = 1 << 33  # the most rows of one task that Spark numbers apart


def to_record_layout(
    records: DataFrame,
    topic: str | Column,
    write_number: int = 0,
    partition: Column | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Key/value text rows as broker records bound for ``topic``.

    ``partition`` is the input's Spark partition unless given, and ``offset``
    grows with the row's position, after all rows of earlier writes (as a
    broker would assign them per partition); ``timestamp`` is the write time.
    Columns in ``also`` follow; readers of the topic do not see them.
    """
    row = F.monotonically_increasing_id()
    if partition is None:
        partition, row = F.spark_partition_id(), row % ROWS_PER_WRITE
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.lit(topic) if isinstance(topic, str) else topic).alias("topic"),
        partition.alias("partition"),
        (row + write_number * ROWS_PER_WRITE).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *also,
    )


def next_write_number(spark: SparkSession, path: str) -> int:
    """The number of the next write to a stand-in topic, from the offsets it holds."""
    if not exists(spark, path):
        return 0
    last = spark.read.schema(RECORD_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last // ROWS_PER_WRITE + 1


def spread_partition(partitions: int) -> Column:
    """One of ``partitions`` for each row by its source position, so a row sent again goes to the same."""
    return F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)).cast("int")


def write_topic(
    records: DataFrame,
    topic: str,
    *,
    settings: BrokerSettings | None = None,
    path: str | None = None,
    mode: str = "append",
    partition: Column | None = None,
    also: Sequence[Column] = (),
) -> None:
    """Write key/value text rows to ``topic`` (Kafka) or a stand-in folder.

    Records of one metric all have the same key, which Kafka would put into
    one partition; ``partition`` names another for each row (see
    :func:`spread_partition`).  A stand-in folder also keeps the columns in ``also``.

    Each row is written once per successful task; a retried task may write
    again (at-least-once), as with the Kafka producer.
    """
    if (settings is None) == (path is None):
        raise ValueError("give exactly one of settings (a broker) or path (a stand-in folder)")
    if settings is not None:
        columns = [F.col("key").cast("string"), F.col("value").cast("string")]
        if partition is not None:
            columns.append(partition.alias("partition"))
        (
            records.select(*columns)
            .write.format("kafka")
            .options(**settings.options())
            .option("topic", topic)
            .save()
        )
        return
    number = next_write_number(records.sparkSession, path)
    to_record_layout(records, topic, number, partition, also).write.mode(mode).parquet(path)
