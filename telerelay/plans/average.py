"""The averaging job's plan, and the relay and average fused into one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.functions.binding import bind
from telerelay.functions.decimal_text import six_decimal_text
from telerelay.functions.readings import relayed_text_reading
from telerelay.operators.metrics import (
    average_messages,
    drop_empty_results,
    drop_zero_readings,
    running_average,
)
from telerelay.plans.bridge import relay
from telerelay.settings import (
    DEFAULT_BUCKET,
    DEFAULT_FIELD,
    DEFAULT_METRIC,
    DEFAULT_RESULT_TOPIC,
    Bucket,
)


def average_job_plan(metric_records: DataFrame, topic: str = DEFAULT_RESULT_TOPIC) -> DataFrame:
    """Published mean of every non-zero reading on the metric topic.

    Every record counts whatever its key, repeats included.  Output: one
    row ``topic, avg_velocity, payload``, or none before any reading.
    """
    return average_messages(metric_records, topic)


def feed_to_average(
    records: DataFrame,
    target: Bucket = DEFAULT_BUCKET,
    field: str = DEFAULT_FIELD,
    metric: str = DEFAULT_METRIC,
    topic: str = DEFAULT_RESULT_TOPIC,
) -> DataFrame:
    """The relay followed by the average, without the broker hop.

    Each relayed six-decimal text is read back as a 32-bit float, exactly
    as the averaging job would read it from the metric topic, so rounding
    to six decimals happens before zero readings are dropped.  Bad records
    are dropped.  One scan, one narrow stage, and a global aggregate whose
    only shuffle carries one partial sum per task.
    """
    relayed = relay(records, target, field, metric, on_error="drop").select("value")
    readings = bind(relayed, velocity=relayed_text_reading(F.col("value")))
    mean = running_average(drop_zero_readings(readings))
    return drop_empty_results(mean).select(
        F.lit(topic).alias("topic"),
        "avg_velocity",
        six_decimal_text(F.col("avg_velocity")).alias("payload"),
    )
