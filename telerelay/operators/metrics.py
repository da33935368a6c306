"""Operators of the averaging side: readings, the running mean and its message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.functions.binding import bind
from telerelay.functions.decimal_text import six_decimal_text
from telerelay.functions.readings import float_reading, is_nonzero
from telerelay.settings import DEFAULT_RESULT_TOPIC


def decode_metric_records(records: DataFrame) -> DataFrame:
    """Each metric record's value as a 32-bit float reading widened to double.

    Works on raw broker records (binary value) and on text values alike;
    nothing is dropped, and text that is not a number gives null.
    """
    text = records.select("partition", "offset", F.col("value").cast("string").alias("value"))
    return bind(text, velocity=float_reading(F.col("value"))).drop("value")


def drop_zero_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that are neither null nor zero; negatives, NaN and infinities stay."""
    return readings.filter(is_nonzero(F.col("velocity")))


def running_average(readings: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the readings and their count.

    A global aggregate: each task sums and counts its rows, and only those
    partial results are merged, so it scales with the input and needs no
    shuffle of the readings themselves.  As a streaming aggregate in
    complete mode the same plan keeps the sum and count in the state store.
    """
    return readings.agg(
        F.avg("velocity").alias("avg_velocity"),
        F.count("velocity").alias("readings"),
    )


def drop_empty_results(results: DataFrame, column: str = "avg_velocity") -> DataFrame:
    """Suppress result rows whose mean is null; a mean of zero passes."""
    return results.filter(F.col(column).isNotNull())


def encode_result_messages(
    results: DataFrame, topic: str = DEFAULT_RESULT_TOPIC, column: str = "avg_velocity"
) -> DataFrame:
    """Address each non-null mean to ``topic`` as six-decimal text."""
    return drop_empty_results(results, column).select(
        F.lit(topic).alias("topic"), six_decimal_text(F.col(column)).alias("payload")
    )


def average_messages(
    metric_values: DataFrame, topic: str = DEFAULT_RESULT_TOPIC
) -> DataFrame:
    """From metric records to the published result row.

    ``metric_values`` needs a ``value`` column (bytes or text).  Output: one
    row ``topic, avg_velocity, payload`` when some reading is non-zero, else
    no row.
    """
    readings = bind(
        metric_values.select(F.col("value").cast("string").alias("value")),
        velocity=float_reading(F.col("value")),
    )
    mean = running_average(drop_zero_readings(readings))
    return drop_empty_results(mean).select(
        F.lit(topic).alias("topic"),
        "avg_velocity",
        six_decimal_text(F.col("avg_velocity")).alias("payload"),
    )
