"""The relay as a Structured Streaming query.

Each micro-batch of the change feed is annotated once.  Its relayed and rejected
records are persisted for the duration of the batch and written to up to three sinks:

* the relayed metric records (a Kafka topic, or a stand-in folder in the
  broker layout);
* the quarantine, every rejected record with its reason;
* the trace, one ``key : value`` line per forwarded record.

Folder sinks get one folder per batch id, which appears whole or not at all:
a batch replayed after a failure does not write it again, so
together with the checkpointed source offsets a restart neither loses nor
repeats records.  Under the ``"fail"`` policy a batch holding a rejected record
raises before any sink commits, and the query stops.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telerelay.operators.feed import (
    annotate_records,
    fail_on_rejects,
    is_relayed,
    quarantine,
    rejection_reason,
    relayed_metrics,
    trace_lines,
)
from telerelay.settings import DEFAULT_BUCKET, DEFAULT_FIELD, DEFAULT_METRIC, METRIC_TOPIC, Bucket
from telerelay.sources.broker import BrokerSettings, to_record_layout, write_topic
from telerelay.sources.folders import write_batch

log = logging.getLogger(__name__)


@dataclass
class BridgeSinks:
    """Where the relay writes.  Give ``metric_settings`` or ``metric_path``."""

    metric_topic: str = METRIC_TOPIC
    metric_settings: BrokerSettings | None = None
    metric_path: str | None = None
    quarantine_path: str | None = None
    trace_path: str | None = None


def relay_batch(
    batch: DataFrame,
    batch_id: int,
    sinks: BridgeSinks,
    target: Bucket = DEFAULT_BUCKET,
    field: str = DEFAULT_FIELD,
    metric: str = DEFAULT_METRIC,
    on_error: str = "drop",
) -> int:
    """Relay one micro-batch to the sinks; returns the forwarded count."""
    annotated = annotate_records(batch, target, field)
    # Other records are written nowhere, and bodies only with rejected records.
    rejected = rejection_reason().isNotNull()
    annotated = annotated.filter(is_relayed() | rejected).withColumn("value", F.when(rejected, F.col("value"))).persist()
    try:
        if on_error == "fail":
            # Evaluate the check over the whole batch before any sink writes.
            fail_on_rejects(annotated).count()
        observation = Observation(f"relay-batch-{batch_id}")
        relayed = relayed_metrics(annotated, metric).observe(
            observation, F.count(F.lit(1)).alias("forwarded")
        )
        wrote = True
        if sinks.metric_path is not None:
            out = to_record_layout(relayed, sinks.metric_topic, write_number=batch_id)
            wrote = write_batch(out, sinks.metric_path, batch_id)
        else:
            write_topic(relayed, sinks.metric_topic, settings=sinks.metric_settings)
        if sinks.quarantine_path is not None:
            rejects = quarantine(annotated)
            write_batch(rejects, sinks.quarantine_path, batch_id)
        if sinks.trace_path is not None:
            lines = trace_lines(relayed_metrics(annotated, metric))
            write_batch(lines, sinks.trace_path, batch_id, "text")
        if not wrote:
            log.info("relay batch %s was already written", batch_id)
            return 0
        forwarded = observation.get["forwarded"]
        log.info("relay batch %s forwarded %s records", batch_id, forwarded)
        return forwarded
    finally:
        annotated.unpersist()


def start_bridge(
    feed: DataFrame,
    sinks: BridgeSinks,
    checkpoint: str,
    target: Bucket = DEFAULT_BUCKET,
    field: str = DEFAULT_FIELD,
    metric: str = DEFAULT_METRIC,
    on_error: str = "drop",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the relay over a streaming decoded change feed.

    ``trigger`` defaults to one-second micro-batches; pass
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("a streaming relay drops (and quarantines) or fails on rejects")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        relay_batch(batch, batch_id, sinks, target, field, metric, on_error)

    writer = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
