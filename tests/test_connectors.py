import os

from pyspark.sql import functions as F

from conftest import tables
from recorder import RecorderFactory, calls_of_clients
from telerelay import jobs
from telerelay.sources.broker import BrokerSettings, read_topic, write_topic
from telerelay.sources.folders import write_batch
from telerelay.sources.mqtt import MqttPublisher, publish_results, published, register_mqtt_sink


def test_broker_options_and_redaction():
    # Made-up connection settings.
    s = BrokerSettings(
        bootstrap_servers="broker-1:9093",
        group_id="relay",
        truststore_location="/certs/truststore.jks",
        truststore_password="trust-secret",
        keystore_location="/certs/keystore.jks",
        keystore_password="key-secret",
        key_password="pk-secret",
    )
    assert s.options() == {
        "kafka.bootstrap.servers": "broker-1:9093",
        "kafka.group.id": "relay",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "JKS",
        "kafka.ssl.truststore.location": "/certs/truststore.jks",
        "kafka.ssl.truststore.password": "trust-secret",
        "kafka.ssl.keystore.type": "JKS",
        "kafka.ssl.keystore.location": "/certs/keystore.jks",
        "kafka.ssl.keystore.password": "key-secret",
        "kafka.ssl.key.password": "pk-secret",
    }
    assert "secret" not in repr(s)
    assert "secret" not in str(s.redacted())


def test_captured_topic_reads_whole_table(spark):
    folder = tables("odd")
    raw = read_topic(spark, "object-changes", path=f"{folder}/change_feed.parquet")
    assert raw.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert raw.count() == spark.read.parquet(f"{folder}/change_feed.parquet").count()
    decoded = jobs.read_change_feed_job(spark, folder)
    assert dict(decoded.dtypes)["key"] == "string"
    assert decoded.filter(F.col("key").isNull()).count() == raw.filter(F.col("key").isNull()).count()


def test_stand_in_topic_round_trip(spark, scratch):
    # Made-up metric records, including a repeat and an empty value.
    rows = [("velocity", "12.500000"), ("velocity", "12.500000"), ("velocity", ""), ("Velocity", "-0.000000")]
    df = spark.createDataFrame(rows, "key string, value string").repartition(2)
    path = os.path.join(scratch, "topic")
    write_topic(df, "velocity", path=path)
    back = read_topic(spark, "velocity", path=path)
    got = sorted((r.topic, r.key.decode(), r.value.decode()) for r in back.collect())
    assert got == sorted(("velocity", k, v) for k, v in rows)


MESSAGES = [("velocity/avg", "15.000000"), ("velocity/avg", None), ("velocity/avg", "0.000000"), ("velocity/é", "1")]


def messages(spark):
    return spark.createDataFrame(MESSAGES, "topic string, payload string").repartition(3)


def check_calls(folder, qos=1, retained=False):
    """Each client connected once, published, and disconnected; and nothing was lost."""
    clients = calls_of_clients(folder)
    sent = []
    for first, *calls, last in clients:
        assert (first, last) == (("connect",), ("disconnect",))
        sent += calls
    assert sorted(sent) == sorted(("publish", *m, qos, retained) for m in MESSAGES if m[1] is not None)


def test_publisher_connects_per_partition(spark, scratch):
    publish_results(messages(spark), MqttPublisher(RecorderFactory(f"{scratch}/calls")))
    check_calls(f"{scratch}/calls")


def test_what_is_published_can_be_recorded(spark, scratch):
    published(messages(spark), MqttPublisher(RecorderFactory(f"{scratch}/calls"), qos=2, retain=True)).write.parquet(f"{scratch}/sent")
    check_calls(f"{scratch}/calls", 2, True)
    rows = spark.read.parquet(f"{scratch}/sent").collect()
    assert sorted((r.topic, r.payload, r.qos, r.retained) for r in rows) == sorted((*m, 2, True) for m in MESSAGES if m[1])
    assert len({(r.client, r.seq) for r in rows}) == 3
    none = published(messages(spark).limit(0), MqttPublisher(RecorderFactory(f"{scratch}/none")))
    assert none.collect() == [] and not os.path.exists(f"{scratch}/none")


def test_mqtt_as_a_format_of_batches_and_streams(spark, scratch):
    register_mqtt_sink(spark, RecorderFactory(f"{scratch}/batch"))
    messages(spark).write.format("mqtt").mode("append").options(qos=0, retain="true").save()
    check_calls(f"{scratch}/batch", 0, True)
    register_mqtt_sink(spark, RecorderFactory(f"{scratch}/stream"))
    messages(spark).write.parquet(f"{scratch}/source")
    stream = spark.readStream.schema("topic string, payload string").parquet(f"{scratch}/source")
    query = stream.writeStream.format("mqtt").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    check_calls(f"{scratch}/stream")


def test_publish_results_job(spark):
    (row,) = jobs.publish_results(spark, tables("sf0.01")).collect()
    (expected,) = jobs.encode_result_messages_job(spark, tables("sf0.01")).collect()
    assert (row.topic, row.payload, row.qos, row.retained) == (expected.topic, expected.payload, 1, False)


def test_write_metric_stream_job(spark):
    folder = tables("odd")
    got = sorted(tuple(r) for r in jobs.write_metric_stream(spark, folder).collect())
    want = sorted(("velocity", r.key, r.value) for r in jobs.bridge_job(spark, folder).collect())
    assert got == want


def test_batch_folders_are_written_once(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert write_batch(df, scratch, 0)
    assert not write_batch(df, scratch, 0)
    assert sorted(tuple(r) for r in spark.read.parquet(scratch).collect()) == [(1, 0), (2, 0)]


def test_a_topic_in_a_folder_reads_alike_by_path_and_by_uri(spark, scratch):
    rows = read_topic(spark, "t", path=f"{tables('odd')}/change_feed.parquet")
    folder = os.path.join(scratch, "change_feed.parquet")
    rows.repartition(3).write.parquet(folder)
    for path in (folder, f"file://{folder}"):
        assert read_topic(spark, "t", path=path).count() == rows.count()
        stream = read_topic(spark, "t", path=path, stream=True)
        name = "rows_" + str(path.startswith("file"))
        query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == rows.count()


def test_records_of_two_writes_have_ids_of_their_own(spark, scratch):
    folder = os.path.join(scratch, "topic")
    for part in ("a", "b"):
        write_topic(spark.createDataFrame([(part, str(i)) for i in range(5)], "key string, value string"), "t", path=folder)
    written = read_topic(spark, "t", path=folder)
    assert written.select("topic", "partition", "offset").distinct().count() == written.count() == 10


def test_without_readings_nothing_is_published(spark, scratch):
    # A made-up metric topic of zeros.
    write_topic(spark.createDataFrame([("velocity", "0.000000")] * 3, "key string, value string"), "velocity", path=f"{scratch}/metric_topic.parquet")
    assert jobs.average_job(spark, scratch).collect() == []
    assert jobs.publish_results(spark, scratch).collect() == []
