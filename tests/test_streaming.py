"""Streaming runs: per-trigger output, restart on a checkpoint, stream equals batch."""

import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import tables
from recorder import RecorderFactory, calls_of_clients
from telerelay.sources.broker import read_change_feed, read_topic
from telerelay.sources.mqtt import MqttPublisher
from telerelay.streaming.average_stream import start_average
from telerelay.streaming.bridge_stream import BridgeSinks, start_bridge


def _write_batch(spark, folder, i, values):
    """One captured file per batch, with increasing modification times."""
    rows = [(b"velocity", None if v is None else v.encode(), "velocity", 0, i * 100 + j, None, 0)
            for j, v in enumerate(values)]
    df = spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    path = os.path.join(folder, f"batch-{i}")
    df.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.replace(os.path.join(path, name), os.path.join(folder, f"part-{i:03d}.parquet"))
    t = time.time() - 1000 + i
    os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (t, t))


def _run_average(spark, source, checkpoint, calls, results):
    stream = read_topic(spark, "velocity", path=source, stream=True, max_files_per_trigger=1)
    q = start_average(stream, checkpoint, MqttPublisher(RecorderFactory(calls)), results,
                      trigger={"availableNow": True})
    q.awaitTermination()


def test_average_per_trigger_and_restart(spark, scratch):
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    batches = [["0.000000", "abc"], ["10.000000", "20.000000"], ["0.000000"], ["-6.000000"]]
    for i, b in enumerate(batches):
        _write_batch(spark, source, i, b)
    checkpoint, calls = os.path.join(scratch, "cp"), os.path.join(scratch, "calls")
    results = os.path.join(scratch, "results")
    _run_average(spark, source, checkpoint, calls, results)

    by_batch = {r.batch_id: r.payload for r in spark.read.parquet(results).collect()}
    assert by_batch == {1: "15.000000", 2: "15.000000", 3: "8.000000"}
    sent = sorted(calls_of_clients(calls))
    assert sent == [[("connect",), ("publish", "velocity/avg", mean, 1, False), ("disconnect",)] for mean in ("15.000000", "15.000000", "8.000000")]

    # Restart on the same checkpoint: the mean resumes instead of resetting.
    _write_batch(spark, source, 4, ["-24.000000"])
    _run_average(spark, source, checkpoint, calls, results)
    by_batch = {r.batch_id: r.payload for r in spark.read.parquet(results).collect()}
    assert by_batch[4] == "0.000000"


def test_fail_fast_stream_writes_nothing(spark, scratch):
    folder = tables("odd")
    run = os.path.join(scratch, "failing")
    sinks = BridgeSinks(metric_path=os.path.join(run, "out"))
    feed = read_change_feed(spark, path=f"{folder}/change_feed.parquet", stream=True)
    q = start_bridge(feed, sinks, os.path.join(run, "cp"), on_error="fail", trigger={"availableNow": True})
    with pytest.raises(Exception) as err:
        q.awaitTermination()
    assert "relay rejected record" in str(err.value)
    assert not os.path.exists(sinks.metric_path) or not any(
        n.endswith(".parquet") for _, _, files in os.walk(sinks.metric_path) for n in files
    )
