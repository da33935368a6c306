"""Relaying and averaging for a table of watch targets.

A watch target names a bucket, a top-level field and the metric key to
relay it under.  The target table is configuration: it is joined to the feed
with a broadcast only after its row count is checked against a bound, and
with a shuffle join (whose skewed partitions adaptive execution splits)
beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telerelay.functions.decimal_text import six_decimal_text, with_six_decimal_text
from telerelay.functions.binding import bind
from telerelay.functions.payloads import RELAYED_STATUSES, with_body_status, wrapped_document
from telerelay.functions.readings import is_nonzero, relayed_text_reading
from telerelay.operators.feed import drop_nulls, with_key_parts
from telerelay.sources.broker import next_write_number, to_record_layout
from telerelay.settings import configure

BROADCAST_ROW_LIMIT = 100_000
MAX_FIELD_NAMES = 64


def within_bound(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows."""
    if within_bound(small, max_rows):
        return F.broadcast(small)
    return small


def enabled_targets(targets: DataFrame) -> DataFrame:
    return targets.filter(F.col("enabled")).select(
        "target_id",
        F.col("scope").alias("t_scope"),
        F.col("scope_id").alias("t_scope_id"),
        F.col("bucket_id").alias("t_bucket_id"),
        "field",
        "metric_key",
    )


BUCKET_FIELD = ["t_scope", "t_scope_id", "t_bucket_id", "field"]


def watched_fields(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Each record of a watched bucket with every field watched in it, rendered as ``text``.

    ``records`` is the decoded feed.  Each body is parsed once, and classified
    once per distinct field watched in its bucket, whatever the number of
    targets; :data:`BUCKET_FIELD` joins the result to them.
    """
    configure(records.sparkSession)
    watch_rows = enabled_targets(targets)
    # Both sets below are projections of the enabled targets, so one
    # row-count check bounds them.
    small = within_bound(watch_rows)

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    fields = [r.field for r in watch_rows.select("field").distinct().limit(MAX_FIELD_NAMES + 1).collect()]
    known = sorted(fields) if len(fields) <= MAX_FIELD_NAMES else None
    buckets = watch_rows.select("t_scope", "t_scope_id", "t_bucket_id").distinct()
    feed = with_key_parts(drop_nulls(records)).filter(F.col("valid_key"))
    same_bucket = (
        (F.col("scope") == F.col("t_scope"))
        & (F.col("scope_id") == F.col("t_scope_id"))
        & (F.col("bucket_id") == F.col("t_bucket_id"))
    )
    watched = feed.join(side(buckets), same_bucket, "left_semi")
    parsed = bind(watched, _wrapped=wrapped_document(F.col("value")))
    matched = parsed.join(side(watch_rows.select(*BUCKET_FIELD).distinct()), same_bucket, "inner")
    with_status = with_body_status(
        matched, F.col("field"), document="_wrapped", known_fields=known
    )
    relayed = with_status.filter(F.col("status").isin(*RELAYED_STATUSES))
    return with_six_decimal_text(relayed, "number", "text").select(*BUCKET_FIELD, "partition", "offset", "text")


def watched_relay(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Relay rows for every enabled target whose bucket a record belongs to.

    A record matching several targets gives one row per target.  Output:
    target_id, partition, offset, key (the target's metric key) and value
    (six-decimal text).
    """
    per_target = watched_fields(records, targets).join(bounded_broadcast(enabled_targets(targets)), BUCKET_FIELD)
    return per_target.select(
        "target_id",
        "partition",
        "offset",
        F.col("metric_key").alias("key"),
        F.col("text").alias("value"),
    )


def watched_averages(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Running mean per enabled target of its non-zero relayed readings, as a message.

    Targets without a remaining reading give no row.  Means are taken per
    bucket and field, one row of each per task, and only then given to the
    targets, so more targets on a bucket add no work on its records.
    """
    readings = bind(watched_fields(records, targets), reading=relayed_text_reading(F.col("text")))
    means = readings.filter(is_nonzero(F.col("reading"))).groupBy(*BUCKET_FIELD).agg(
        F.avg("reading").alias("avg_value"), F.count(F.lit(1)).alias("readings")
    )
    return means.join(bounded_broadcast(enabled_targets(targets)), BUCKET_FIELD).select(
        "target_id",
        "metric_key",
        "avg_value",
        "readings",
        F.concat(F.col("metric_key"), F.lit("/avg")).alias("topic"),
        six_decimal_text(F.col("avg_value")).alias("payload"),
    )


SOURCE_SCHEMA = "target_id bigint, source_partition int, source_offset bigint"


def write_watched(relayed: DataFrame, *, settings=None, path: str | None = None) -> None:
    """Write each target's relayed rows to the topic named by its metric key.

    With broker ``settings`` the Kafka sink routes every row by its
    ``topic`` column; with ``path`` each topic gets a stand-in folder
    ``topic=<metric key>`` in the broker record layout, which also keeps each
    row's target and source position (see :func:`read_watched`).
    """
    if (settings is None) == (path is None):
        raise ValueError("give exactly one of settings (a broker) or path (stand-in folders)")
    if settings is not None:
        (
            relayed.select(F.col("key").alias("topic"), F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .options(**settings.options())
            .save()
        )
        return
    number = next_write_number(relayed.sparkSession, path)
    source = ["target_id", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")]
    records = to_record_layout(relayed, F.col("key"), number, also=source)
    records.write.mode("append").partitionBy("topic").parquet(path)


def read_watched(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`write_watched` put into stand-in folders, as :func:`watched_relay` gave them."""
    written = spark.read.schema(f"key binary, value binary, {SOURCE_SCHEMA}").parquet(path)
    return written.select(
        "target_id",
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
