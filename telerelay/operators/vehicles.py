"""Velocities of the target bucket over vehicles and time.

Means and trips start from the same readings as the published mean: each
relayed six-decimal text read back as a 32-bit float, zeros left out.  Readings are
reduced to one row per vehicle or interval before anything is put in order, so
a vehicle with a large share of the feed costs one row per task and interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telerelay.functions.binding import bind
from telerelay.functions.decimal_text import six_decimal_text
from telerelay.functions.payloads import with_body_status
from telerelay.functions.readings import is_nonzero, relayed_text_reading
from telerelay.operators.feed import annotate_records, drop_nulls, in_bucket, is_relayed, with_key_parts
from telerelay.settings import DEFAULT_BUCKET, DEFAULT_FIELD, ENGINE_BUCKET, ENGINE_FIELD, Bucket


def velocity_readings(records: DataFrame, target: Bucket = DEFAULT_BUCKET, field: str = DEFAULT_FIELD) -> DataFrame:
    """The decoded feed's records with a non-zero reading, as ``reading``, and their ``object_id``."""
    relayed = annotate_records(records, target, field).filter(is_relayed())
    readings = bind(relayed, reading=relayed_text_reading(F.col("value_text")))
    return readings.filter(is_nonzero(F.col("reading"))).select(*records.columns, "object_id", "reading")


def object_velocity_averages(
    records: DataFrame, target: Bucket = DEFAULT_BUCKET, field: str = DEFAULT_FIELD
) -> DataFrame:
    """Mean velocity per object of the target bucket; objects without a reading give no row."""
    means = velocity_readings(records, target, field).groupBy("object_id").agg(
        F.avg("reading").alias("avg_velocity"), F.count(F.lit(1)).alias("readings")
    )
    return means.select("object_id", "readings", "avg_velocity", six_decimal_text(F.col("avg_velocity")).alias("payload"))


def velocity_chart(readings: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Mean of each ``interval`` (UTC) that has readings, and of all readings up to its end.

    The running mean orders one row per interval, never readings.
    """
    start = F.window("timestamp", interval)["start"]
    per_interval = readings.groupBy(start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("total")
    )
    so_far = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_interval.select(
        "hour_start",
        "readings",
        (F.col("total") / F.col("readings")).alias("hour_mean"),
        (F.sum("total").over(so_far) / F.sum("readings").over(so_far)).alias("running_mean"),
    )


def vehicle_trips(readings: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Each vehicle's readings split where more than ``pause_seconds`` pass without one.

    Records with equal key, value and timestamp are one report sent again.
    Readings within one stretch of ``pause_seconds`` on the clock always
    belong to one trip, so each stretch is summed up first, and only stretches
    are put in order and joined to trips.
    """
    pause = pause_seconds * 1_000_000
    reports = readings.select("object_id", "key", F.sha2("value", 256), "timestamp", "reading").distinct()
    stretches = reports.groupBy("object_id", F.floor(F.unix_micros("timestamp") / pause).alias("stretch")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("reading").alias("total"),
        F.max("reading").alias("top_velocity"),
    )
    in_order = Window.partitionBy("object_id").orderBy("stretch")
    since_last = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    starts = stretches.withColumn("starts", F.coalesce(since_last > pause, F.lit(True)).cast("int"))
    trips = starts.withColumn("trip", F.sum("starts").over(in_order)).groupBy("object_id", "trip").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        (F.sum("total") / F.sum("readings")).alias("mean_velocity"),
        F.max("top_velocity").alias("top_velocity"),
    )
    return trips.drop("trip")


def numeric_reports(records: DataFrame, target: Bucket, field: str) -> DataFrame:
    """The decoded feed's records of ``target`` whose ``field`` is a number, as ``number``; zeros stay."""
    kept = with_key_parts(drop_nulls(records)).filter(in_bucket(target))
    return with_body_status(kept, field).filter("status = 'ok'").select("topic", "partition", "offset", "timestamp", "object_id", "number")


def velocity_and_engine_speed(
    records: DataFrame,
    target: Bucket = DEFAULT_BUCKET,
    field: str = DEFAULT_FIELD,
    engine: Bucket = ENGINE_BUCKET,
    engine_field: str = ENGINE_FIELD,
) -> DataFrame:
    """Each velocity report with the engine speed that its vehicle last reported until then.

    Both kinds of reports are put in order within an hour, and each hour takes
    over the last engine speed of the hours before it, so that a vehicle with
    a large share of the feed is spread over as many tasks as hours.
    """
    speed = F.struct(F.col("timestamp").alias("at"), "partition", "offset", "topic", F.col("number").alias("rpm"))
    velocities = numeric_reports(records, target, field).withColumns({"is_velocity": F.lit(True), "speed": F.lit(None)})
    rows = velocities.union(numeric_reports(records, engine, engine_field).withColumns({"is_velocity": F.lit(False), "speed": speed}))
    rows = rows.withColumn("hour", F.date_trunc("hour", "timestamp"))
    # An engine report at the time of a velocity report counts for it.
    so_far = Window.partitionBy("object_id", "hour").orderBy("timestamp", "is_velocity", "partition", "offset", "topic").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hours_before = Window.partitionBy("object_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("object_id", "hour").agg(F.max("speed").alias("last"))
    carried = hours.select("object_id", "hour", F.last("last", ignorenulls=True).over(hours_before).alias("carried"))
    latest = rows.withColumn("within", F.last("speed", ignorenulls=True).over(so_far)).filter("is_velocity").join(carried, ["object_id", "hour"])
    return latest.select(
        "partition", "offset", "object_id", F.col("timestamp").alias("reported_at"), F.col("number").alias("velocity"),
        F.coalesce("within", "carried")["at"].alias("engine_at"), F.coalesce("within", "carried")["rpm"].alias("rpm"),
    )
