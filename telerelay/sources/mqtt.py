"""Publishing result rows to an MQTT topic from the executors.

:class:`MqttPublisher` follows Spark's ``foreach`` writer protocol
(``open``/``process``/``close``): it connects once per partition and epoch,
publishes every non-null result as UTF-8 text, and disconnects when the
partition ends.  The client comes from a factory, so tests and dry runs need no
broker; the default factory uses the Paho client when it is installed.

There are three ways to use it: :func:`publish_results` sends a batch,
:func:`published` also returns what was sent, for a record that Spark writes,
and :class:`MqttSink` is the format ``mqtt`` of Spark's writers.
"""

from __future__ import annotations

import itertools
import logging
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

log = logging.getLogger(__name__)


def log_to_stderr() -> None:
    """Show published messages in the executor's log: Python workers configure no logging."""
    if not log.hasHandlers():
        log.addHandler(logging.StreamHandler())
    if log.level == logging.NOTSET:
        log.setLevel(logging.INFO)


DEFAULT_QOS = 1
DEFAULT_RETAINED = False
DEFAULT_BROKER = "tcp://localhost:1883"
SENT_SCHEMA = T.StructType().add("client", "string").add("seq", "long").add("qos", "integer").add("retained", "boolean")


class PahoClient:
    """Thin adapter over ``paho.mqtt.client`` with connect/publish/disconnect."""

    def __init__(self, broker_url: str):
        try:
            import paho.mqtt.client as mqtt
        except ImportError as exc:  # the package is optional
            raise RuntimeError("publishing to a live MQTT broker needs the paho-mqtt package") from exc
        scheme, _, rest = broker_url.partition("://")
        host, _, port = rest.partition(":")
        self._host, self._port = host, int(port or 1883)
        self._client = mqtt.Client()

    def connect(self):
        self._client.connect(self._host, self._port)
        self._client.loop_start()

    def publish(self, topic: str, payload: bytes, qos: int, retain: bool):
        info = self._client.publish(topic, payload, qos=qos, retain=retain)
        info.wait_for_publish()

    def disconnect(self):
        self._client.loop_stop()
        self._client.disconnect()


class PahoClientFactory:
    def __init__(self, broker_url: str = DEFAULT_BROKER):
        self.broker_url = broker_url

    def __call__(self):
        return PahoClient(self.broker_url)


class DryRunClient:
    """Stand-in client that accepts every call and sends nothing; see :func:`published`."""

    def connect(self):
        pass

    def publish(self, topic: str, payload: bytes, qos: int, retain: bool):
        pass

    def disconnect(self):
        pass


class MqttPublisher:
    """``foreach`` writer publishing each row's payload to its topic.

    Rows need ``topic`` and ``payload`` columns; a null payload is skipped.
    """

    def __init__(
        self,
        client_factory: Callable[[], object] | None = None,
        qos: int = DEFAULT_QOS,
        retain: bool = DEFAULT_RETAINED,
    ):
        self.client_factory = client_factory or PahoClientFactory()
        self.qos = qos
        self.retain = retain
        self._client = None

    def open(self, partition_id, epoch_id) -> bool:
        log_to_stderr()
        self._client = self.client_factory()
        self._client.connect()
        return True

    def process(self, row) -> None:
        if row["payload"] is None:
            return
        self._client.publish(row["topic"], row["payload"].encode("utf-8"), self.qos, self.retain)
        log.info("published %s : %s", row["topic"], row["payload"])

    def close(self, error) -> None:
        if self._client is not None:
            self._client.disconnect()
            self._client = None

    def publish_partition(self, rows) -> None:
        """Batch counterpart of the protocol, for ``DataFrame.foreachPartition``."""
        self.open(None, None)
        try:
            for row in rows:
                self.process(row)
        finally:
            self.close(None)


def publish_results(messages: DataFrame, publisher: MqttPublisher) -> None:
    """Publish a batch of ``topic, payload`` rows from the executors.

    Empty partitions do not connect.
    """

    def run(rows):
        first = next(rows, None)
        if first is None:
            return
        publisher.publish_partition(itertools.chain([first], rows))

    messages.select("topic", "payload").foreachPartition(run)


def published(messages: DataFrame, publisher: MqttPublisher) -> DataFrame:
    """``messages`` that have a payload, each published as it passes through.

    Adds how each was sent: ``client`` (one per partition), ``seq`` (its place
    among the client's messages), ``qos`` and ``retained``.  Write the result
    once: Spark then keeps the record wherever the session can write, and what
    is read again is not sent again.  A task that is repeated after a failure
    publishes its messages again.
    """
    sent = T.StructType(messages.schema.fields + SENT_SCHEMA.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, seq = uuid.uuid4().hex, 0
        try:
            for batch in batches:
                if batch.num_rows and not seq:
                    publisher.open(None, None)
                for row in batch.select(["topic", "payload"]).to_pylist():
                    publisher.process(row)
                n = batch.num_rows
                how = [pa.array([client] * n, pa.string()), pa.array(range(seq, seq + n), pa.int64()),
                       pa.array([publisher.qos] * n, pa.int32()), pa.array([publisher.retain] * n, pa.bool_())]
                seq += n
                yield pa.RecordBatch.from_arrays([*batch.columns, *how], sent.names)
        finally:
            publisher.close(None)

    return messages.where("payload is not null").mapInArrow(run, sent)


@dataclass
class Sent(WriterCommitMessage):
    """How many messages one task published."""

    messages: int


class MqttWriter(DataSourceStreamWriter, DataSourceWriter):
    """Publishes the rows of each task over one connection, in batches and streams alike."""

    def __init__(self, publisher: MqttPublisher):
        self.publisher = publisher

    def write(self, iterator: Iterator[Row]) -> Sent:
        first = next(iterator, None)
        if first is None:
            return Sent(0)
        count = 0

        def counted():
            nonlocal count
            for row in itertools.chain([first], iterator):
                count += row["payload"] is not None
                yield row

        self.publisher.publish_partition(counted())
        return Sent(count)

    def commit(self, messages: list[Sent | None], batch_id: int | None = None) -> None:
        log_to_stderr()
        log.info("published %s messages", sum(m.messages for m in messages if m))

    def abort(self, messages: list[Sent | None], batch_id: int | None = None) -> None:
        log_to_stderr()
        log.warning("a write was stopped after %s messages were published", sum(m.messages for m in messages if m))


class MqttSink(DataSource):
    """``df.write.format("mqtt")`` and ``df.writeStream.format("mqtt")`` for ``topic, payload`` rows.

    Options: ``url`` of the broker, ``qos`` (1) and ``retain`` (false).  A
    message cannot be taken back, so a repeated task sends its messages again.
    """

    client_factory: Callable[[], object] | None = None

    @classmethod
    def name(cls) -> str:
        return "mqtt"

    def writer(self, schema: T.StructType, overwrite: bool) -> MqttWriter:
        missing = {"topic", "payload"} - set(schema.names)
        if missing:
            raise ValueError(f"rows to publish lack the columns {sorted(missing)}")
        url = self.options.get("url", DEFAULT_BROKER)
        # A class attribute that is a function would become a method of the instance.
        factory = type(self).client_factory or PahoClientFactory(url)
        return MqttWriter(MqttPublisher(factory, int(self.options.get("qos", DEFAULT_QOS)), self.options.get("retain", "false").lower() == "true"))

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> MqttWriter:  # Spark's name
        return self.writer(schema, overwrite)


def register_mqtt_sink(spark: SparkSession, client_factory: Callable[[], object] | None = None) -> None:
    """Make the format ``mqtt`` known to ``spark``; ``client_factory`` replaces the Paho client."""
    spark.dataSource.register(type("MqttSink", (MqttSink,), {"client_factory": client_factory}))


# The writer runs in Python workers that may not have this package installed;
# ship this module's classes and functions with the tasks instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
