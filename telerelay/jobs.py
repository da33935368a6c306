"""Ready-to-run jobs over a folder of captured topics.

Each function takes a session and the folder holding the captured tables
(``change_feed``, ``metric_topic``, ``feed_commits``, ``watch_targets`` as
parquet) and returns a DataFrame; nothing is collected.  The captured topics
are read exactly as a broker hands them to a reader, so the same operators
run unchanged against live topics through :mod:`telerelay.sources.broker`.

Jobs that write (stand-in topics, streaming checkpoints, published
messages) do so in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telerelay.functions.binding import bind
from telerelay.functions.readings import float_reading
from telerelay.operators import delivery, feed, metrics, reports, targets, vehicles
from telerelay.operators.outliers import distorting_readings
from telerelay.operators.records import drop_null_records, filter_records, key_contains
from telerelay.plans.average import average_job_plan, feed_to_average
from telerelay.plans.bridge import relay, resume_and_commit
from telerelay.settings import (
    CHANGE_FEED_TOPIC,
    DEFAULT_BUCKET,
    DEFAULT_METRIC,
    DEFAULT_RESULT_TOPIC,
    METRIC_TOPIC,
    configure,
    new_run_dir,
)
from telerelay.sources.broker import read_change_feed, read_metric_stream, read_topic, spread_partition, write_topic
from telerelay.sources.folders import make_folder
from telerelay.sources.mqtt import DryRunClient, MqttPublisher
from telerelay.sources.mqtt import published as publish
from telerelay.streaming.average_stream import start_average
from telerelay.streaming.bridge_stream import BridgeSinks, start_bridge
from telerelay.streaming.objects_stream import current_objects as read_current_objects
from telerelay.streaming.objects_stream import object_history as read_object_history
from telerelay.streaming.objects_stream import start_current_objects, start_object_history


FILES_PER_TRIGGER = 64  # bounds what the relay caches and repeats of a batch
RESULT_SCHEMA = "topic string, avg_velocity double, readings long, payload string, batch_id int"


def _path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def change_feed(spark: SparkSession, tables_dir: str, stream: bool = False, **options) -> DataFrame:
    """The captured change feed, key and value decoded to text."""
    configure(spark)
    return read_change_feed(spark, CHANGE_FEED_TOPIC, path=_path(tables_dir, "change_feed"), stream=stream, **options)


def metric_topic(spark: SparkSession, tables_dir: str, stream: bool = False, **options) -> DataFrame:
    """The captured metric topic, key and value as bytes."""
    return read_metric_stream(spark, METRIC_TOPIC, path=_path(tables_dir, "metric_topic"), stream=stream, **options)


def _relayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relay(change_feed(spark, tables_dir))


# Sources and sinks


def read_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed as read: every record, key and value as text."""
    return change_feed(spark, tables_dir)


def read_metric_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric topic as read: every record, key and value as bytes."""
    return metric_topic(spark, tables_dir)


def write_metric_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the relay's output to a stand-in metric topic and read it back."""
    folder = new_run_dir(spark, "metric-topic")
    relayed = _relayed(spark, tables_dir).select("key", "value")
    write_topic(relayed, METRIC_TOPIC, path=folder)
    back = read_topic(spark, METRIC_TOPIC, path=folder)
    return back.select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def publish_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the average in a dry run that records what is sent; the last message."""
    folder = new_run_dir(spark, "mqtt-messages")
    messages = average_job_plan(metric_topic(spark, tables_dir))
    publish(messages, MqttPublisher(DryRunClient)).write.parquet(folder)
    sent = spark.read.parquet(folder)
    return sent.orderBy(F.col("client").desc(), F.col("seq").desc()).limit(1).select("topic", "payload", "qos", "retained")


# Delivery bookkeeping


def dedupe_feed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with replayed copies of a broker record removed."""
    raw = read_topic(spark, CHANGE_FEED_TOPIC, path=_path(tables_dir, "change_feed"))
    return delivery.dedupe_deliveries(raw)


def feed_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay's commit history on the change feed."""
    return spark.read.parquet(_path(tables_dir, "feed_commits"))


def feed_resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart position and pending records of every change-feed partition."""
    raw = read_topic(spark, CHANGE_FEED_TOPIC, path=_path(tables_dir, "change_feed"))
    return delivery.resume_positions(raw, feed_commits(spark, tables_dir))


def relay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values lost or repeated between the change feed and the metric topic."""
    relayed = feed.annotate_records(change_feed(spark, tables_dir)).filter(feed.is_relayed())
    topic = metric_topic(spark, tables_dir).filter((F.col("key") == F.lit(DEFAULT_METRIC).cast("binary")) & F.col("value").isNotNull())
    return delivery.relay_audit(
        relayed.select("topic", "partition", "offset", F.col("value_text").alias("value")),
        feed_commits(spark, tables_dir),
        topic.withColumn("value", F.col("value").cast("string")),
    )


def feed_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records and the largest create-time lag per change-feed partition."""
    raw = read_topic(spark, CHANGE_FEED_TOPIC, path=_path(tables_dir, "change_feed"))
    return delivery.event_lag(raw)


def bridge_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay only the records at or after each partition's committed stop position.

    The relayed rows are written first and a new commit after them, both in
    a fresh folder; the rows are returned with their source positions.
    """
    run = new_run_dir(spark, "bridge_resume")
    relayed = os.path.join(run, "relayed")
    resume_and_commit(
        change_feed(spark, tables_dir),
        feed_commits(spark, tables_dir),
        lambda rows: rows.select("partition", "offset", "key", "value").write.parquet(relayed),
        os.path.join(run, "feed_commits"),
    )
    return spark.read.parquet(relayed)


# The relay and the average


def bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming relay over the captured feed until drained; its output."""
    run = new_run_dir(spark, "bridge")
    sinks = BridgeSinks(
        metric_path=os.path.join(run, "metric_topic"),
        quarantine_path=os.path.join(run, "quarantine"),
        trace_path=os.path.join(run, "trace"),
    )
    query = start_bridge(
        change_feed(spark, tables_dir, stream=True, max_files_per_trigger=FILES_PER_TRIGGER),
        sinks,
        checkpoint=os.path.join(run, "checkpoint"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    out = read_topic(spark, METRIC_TOPIC, path=sinks.metric_path)
    return out.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def spread_metric_relay(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Relay to a stand-in metric topic of several partitions, evenly; where each record went."""
    folder = new_run_dir(spark, "spread-topic")
    source = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")]
    write_topic(
        _relayed(spark, tables_dir), METRIC_TOPIC, path=folder, partition=spread_partition(partitions), also=source
    )
    return spark.read.parquet(folder).select(
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("metric_partition"),
    )


def bridge_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay under the fail policy: evaluating it raises on a rejected record."""
    return relay(change_feed(spark, tables_dir), on_error="fail").select("key", "value")


def published_means(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming average over the captured metric topic; all results it published.

    Without any non-zero reading there is none.
    """
    run = new_run_dir(spark, "average")
    results = os.path.join(run, "results")
    make_folder(spark, results)
    query = start_average(
        metric_topic(spark, tables_dir, stream=True, max_files_per_trigger=files_per_trigger),
        checkpoint=os.path.join(run, "checkpoint"),
        publisher=MqttPublisher(DryRunClient),
        results_path=results,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.schema(RESULT_SCHEMA).parquet(results)


def average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last result that the streaming average publishes; no row if there is none."""
    published = published_means(spark, tables_dir)
    return published.orderBy(F.col("batch_id").desc()).limit(1).select("topic", "avg_velocity", "payload")


def feed_to_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published mean velocity of the target bucket, straight from the change feed."""
    return feed_to_average(change_feed(spark, tables_dir))


def average_per_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mean the averaging job publishes when each trigger reads one file of the topic."""
    return published_means(spark, tables_dir, files_per_trigger=1)


# Reports


def feed_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many change-feed records reach each relay stage and body status."""
    return reports.feed_stage_counts(change_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the relay rejects, with the reason."""
    return feed.quarantine(feed.annotate_records(change_feed(spark, tables_dir), with_text=False))


def trace_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'key : value' line per record the relay forwards."""
    return feed.trace_lines(_relayed(spark, tables_dir))


def bucket_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of each bucket's bodies with their counts and ranges, to choose one to watch."""
    return reports.bucket_field_profile(change_feed(spark, tables_dir))


def mean_distorting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric-topic readings that are not finite or lie far from the typical one."""
    topic = metric_topic(spark, tables_dir)
    keyed = topic.select("partition", "offset", F.col("key").cast("string").alias("key"), "value")
    readings = bind(keyed, velocity=float_reading(F.col("value").cast("string"))).drop("value")
    return distorting_readings(metrics.drop_zero_readings(readings))


# Vehicles


def object_velocity_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean velocity per object of the target bucket."""
    return vehicles.object_velocity_averages(change_feed(spark, tables_dir))


def velocity_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target bucket's mean velocity per hour, and of everything up to that hour."""
    return vehicles.velocity_chart(vehicles.velocity_readings(change_feed(spark, tables_dir)))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips, ended by half an hour without a non-zero velocity."""
    return vehicles.vehicle_trips(vehicles.velocity_readings(change_feed(spark, tables_dir)))


def velocity_and_engine_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every velocity report beside the vehicle's last engine speed."""
    return vehicles.velocity_and_engine_speed(change_feed(spark, tables_dir))


def _stream_objects(spark: SparkSession, tables_dir: str, start) -> str:
    """Stream the captured feed into a fresh table until drained; where the table is."""
    run = new_run_dir(spark, "objects")
    feed_stream = change_feed(spark, tables_dir, stream=True, max_files_per_trigger=FILES_PER_TRIGGER)
    start(feed_stream, os.path.join(run, "changes"), os.path.join(run, "checkpoint"), {"availableNow": True}).awaitTermination()
    return os.path.join(run, "changes")


def current_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket's current objects, from a table that the feed is streamed into."""
    return read_current_objects(spark, _stream_objects(spark, tables_dir, start_current_objects))


def object_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every object and when it was valid, from a table that the feed is streamed into."""
    return read_object_history(spark, _stream_objects(spark, tables_dir, start_object_history))


def feed_retry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records and producer retries per change-feed partition."""
    raw = read_topic(spark, CHANGE_FEED_TOPIC, path=_path(tables_dir, "change_feed"))
    return reports.feed_retry_counts(raw)


def metric_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric-topic records by how the averaging job treats their value."""
    return reports.metric_reading_counts(metric_topic(spark, tables_dir))


def bucket_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, objects and readable velocities per decoded bucket."""
    return reports.bucket_feed_counts(change_feed(spark, tables_dir))


def feed_record_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null change-feed record annotated by the relay's rules, nothing dropped."""
    return feed.record_status(feed.annotate_records(change_feed(spark, tables_dir)))


# Record-level operators


def drop_null_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed records with both key and value present."""
    return drop_null_records(change_feed(spark, tables_dir)).select("partition", "offset", "key", "value")


def filter_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written with write permission (``/buckets/rw:`` in the key)."""
    kept = filter_records(change_feed(spark, tables_dir), key_contains, "/buckets/rw:")
    return kept.select("partition", "offset", "key", "value")


def filter_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed records of the target bucket, bodies unexamined."""
    return feed.filter_bucket(change_feed(spark, tables_dir), DEFAULT_BUCKET)


def decode_object_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change-feed key decoded into bucket identity and object id."""
    return feed.decode_object_keys(change_feed(spark, tables_dir))


def decode_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The velocity status of every change-feed body."""
    return feed.decode_payloads(change_feed(spark, tables_dir))


def extract_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The velocity of every target-bucket body the relay forwards, as a double."""
    return feed.extract_metric(feed.filter_bucket(change_feed(spark, tables_dir)))


def encode_metric_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay's metric records with position: key and six-decimal text."""
    extracted = feed.extract_metric(feed.filter_bucket(change_feed(spark, tables_dir)))
    return feed.encode_metric_records(extracted)


def decode_metric_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric-topic value as a float32 reading widened to double."""
    return metrics.decode_metric_records(metric_topic(spark, tables_dir))


def drop_zero_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric-topic readings that are neither null nor zero."""
    return metrics.drop_zero_readings(metrics.decode_metric_records(metric_topic(spark, tables_dir)))


def running_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean and count of all non-zero metric-topic readings."""
    readings = metrics.drop_zero_readings(metrics.decode_metric_records(metric_topic(spark, tables_dir)))
    return metrics.running_average(readings)


def encode_result_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The averaging job's result message: topic and six-decimal payload."""
    readings = metrics.drop_zero_readings(metrics.decode_metric_records(metric_topic(spark, tables_dir)))
    return metrics.encode_result_messages(metrics.running_average(readings), DEFAULT_RESULT_TOPIC)


# Watch targets


def watch_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of buckets and fields to relay."""
    return spark.read.parquet(_path(tables_dir, "watch_targets"))


def watched_metric_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the relay rows of every enabled watch target to its stand-in topic; the rows written."""
    folder = new_run_dir(spark, "watched-topics")
    make_folder(spark, folder)  # stays empty if nothing is relayed
    relayed = targets.watched_relay(change_feed(spark, tables_dir), watch_targets(spark, tables_dir))
    targets.write_watched(relayed, path=folder)
    return targets.read_watched(spark, folder)


def watched_metric_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean and message of every enabled watch target."""
    return targets.watched_averages(change_feed(spark, tables_dir), watch_targets(spark, tables_dir))
