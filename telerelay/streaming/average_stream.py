"""The averaging job as a Structured Streaming query.

Readings from the metric topic feed one global aggregate (sum and count) in
complete output mode; its state lives in the checkpoint, so a restart on the
same checkpoint resumes the mean instead of resetting it.  After every
trigger the current mean, if not null, is published through an
:class:`~telerelay.sources.mqtt.MqttPublisher` (one client connection per
partition and epoch) and optionally recorded in a results folder.  A
trigger whose records hold no reading republishes the unchanged mean.  A
trigger that is repeated after a failure publishes again only if its result
was not recorded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telerelay.functions.binding import bind
from telerelay.functions.decimal_text import six_decimal_text
from telerelay.functions.readings import float_reading, is_nonzero
from telerelay.settings import DEFAULT_RESULT_TOPIC
from telerelay.sources.folders import write_batch
from telerelay.sources.mqtt import MqttPublisher, publish_results, published

log = logging.getLogger(__name__)


def streaming_mean(metric_records: DataFrame) -> DataFrame:
    """Running mean and count of the non-zero readings of a metric stream."""
    text = metric_records.select(F.col("value").cast("string").alias("value"))
    readings = bind(text, velocity=float_reading(F.col("value")))
    return readings.filter(is_nonzero(F.col("velocity"))).agg(
        F.avg("velocity").alias("avg_velocity"), F.count(F.lit(1)).alias("readings")
    )


def start_average(
    metric_records: DataFrame,
    checkpoint: str,
    publisher: MqttPublisher | None = None,
    results_path: str | None = None,
    topic: str = DEFAULT_RESULT_TOPIC,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the averaging job over a streaming metric topic.

    Without ``trigger`` Spark's default (next batch as soon as the last
    finishes) applies, as for the original job.
    """

    def per_batch(result: DataFrame, batch_id: int) -> None:
        messages = result.filter(F.col("avg_velocity").isNotNull()).select(
            F.lit(topic).alias("topic"),
            "avg_velocity",
            "readings",
            six_decimal_text(F.col("avg_velocity")).alias("payload"),
        )
        rows = messages.collect()  # complete mode: at most one row
        if not rows:
            return
        log.info("batch %s publishes %s : %s", batch_id, rows[0]["topic"], rows[0]["payload"])
        # From here on the row is at hand, and the mean is not computed again.
        mean = result.sparkSession.createDataFrame(rows, messages.schema).coalesce(1)
        if results_path is None:
            if publisher is not None:
                publish_results(mean, publisher)
        else:
            write_batch(mean if publisher is None else published(mean, publisher), results_path, batch_id)

    writer = (
        streaming_mean(metric_records)
        .writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
