"""Data-quality reports over the change feed and the metric topic.

Each report is a single scan followed by one aggregate whose partial
(map-side) step shrinks every task's output to a handful of rows, so the
only shuffle carries per-task counts, never records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telerelay.functions.binding import bind
from telerelay.functions.payloads import STATUSES, is_number, with_body_status, wrapped_document
from telerelay.functions.readings import float_reading, relayed_text_reading
from telerelay.operators.feed import annotate_records, with_key_parts
from telerelay.settings import DEFAULT_BUCKET, DEFAULT_FIELD, Bucket

FEED_STAGES = (
    "records",
    "not_null",
    "valid_key",
    "in_bucket",
    "ok",
    "null_field",
    "null_body",
    "malformed",
    "not_object",
    "missing",
    "not_numeric",
    "metric_records",
    "nonzero_readings",
)

READING_CLASSES = ("null", "unparsed", "zero", "nonfinite", "counted")


def _unpivot(wide: DataFrame, names, label: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (`{label}`, `{value}`)")


def feed_stage_counts(
    records: DataFrame, target: Bucket = DEFAULT_BUCKET, field: str = DEFAULT_FIELD
) -> DataFrame:
    """How many records reach each relay stage and each target body status.

    ``records`` is the decoded feed (text key and value), all rows.
    """
    annotated = annotate_records(records, target, field, drop_null=False)
    not_null = F.col("key").isNotNull() & F.col("value").isNotNull()
    annotated = bind(annotated, relayed_reading=relayed_text_reading(F.col("value_text")))
    relayed_reading = F.col("relayed_reading")
    counts = {
        "records": F.count(F.lit(1)),
        "not_null": F.count_if(not_null),
        "valid_key": F.count_if(not_null & F.col("valid_key")),
        "in_bucket": F.count_if(F.col("in_target")),
        **{s: F.count_if(F.col("status") == F.lit(s)) for s in STATUSES},
        "metric_records": F.count_if(F.col("value_text").isNotNull()),
        "nonzero_readings": F.count_if(F.coalesce(relayed_reading != 0, F.lit(False))),
    }
    wide = annotated.agg(*[c.alias(n) for n, c in counts.items()])
    return _unpivot(wide, FEED_STAGES, "stage", "records")


def metric_reading_counts(records: DataFrame) -> DataFrame:
    """Metric records by how the averaging job treats their value.

    ``distinct_records`` counts distinct (partition, offset): copies of a
    broker record share its class, so rows are first collapsed per
    (class, partition, offset) with their multiplicity, which spreads the
    shuffle over offsets instead of the five classes.
    """
    spark = records.sparkSession
    records = bind(records, _reading=float_reading(F.col("value").cast("string")))
    reading = F.col("_reading")
    cls = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(reading.isNull(), F.lit("unparsed"))
        .when(reading == 0, F.lit("zero"))
        .when(F.isnan(reading) | (F.abs(reading) == F.lit(float("inf"))), F.lit("nonfinite"))
        .otherwise(F.lit("counted"))
    )
    per_record = (
        records.select(cls.alias("class"), "partition", "offset")
        .groupBy("class", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_class = per_record.groupBy("class").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    return _all_labels(spark, READING_CLASSES, "class").join(per_class, "class", "left").select(
        "class",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
    )


def _all_labels(spark: SparkSession, labels, name: str) -> DataFrame:
    return spark.createDataFrame([(x,) for x in labels], f"`{name}` string")


def bucket_feed_counts(records: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """Records, distinct objects and ``ok`` bodies per decoded bucket.

    Input: the decoded feed.  Only records with non-null key and value and a
    decodable key count.  The distinct-object count is planned by Spark as
    a partial aggregate on (bucket, object) first, so a hot object collapses
    to one row per task before the shuffle.
    """
    decoded = with_key_parts(
        records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    ).filter(F.col("valid_key"))
    ok = F.col("status") == F.lit("ok")
    return with_body_status(decoded, field, with_number=False).groupBy("scope", "scope_id", "bucket_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("object_id").alias("objects"),
        F.count_if(ok).alias("velocity_ok"),
    )


def bucket_field_profile(records: DataFrame) -> DataFrame:
    """How often each top-level field of a bucket's bodies occurs, and its range of numbers.

    Counts the decoded feed's records with a decodable key and a JSON object as
    body.  Each task first sums up its rows per bucket and field.
    """
    decoded = with_key_parts(records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    parsed = bind(decoded.filter(F.col("valid_key")), _document=wrapped_document(F.col("value")))
    # Any field's status tells whether the body is an object.
    objects = with_body_status(parsed, DEFAULT_FIELD, document="_document", with_number=False).filter(
        ~F.col("status").isin("null_body", "malformed", "not_object")
    )
    bucket = ["scope", "scope_id", "bucket_id"]
    members = F.try_variant_get("_document", "$.a", "map<string,variant>")
    fields = objects.select(*bucket, F.explode(members).alias("field", "member"))
    is_null = F.col("member").isNull() | F.is_variant_null("member")
    numeric = F.coalesce(is_number(F.col("member")), F.lit(False))
    typed = bind(
        fields,
        is_null=is_null,
        is_number=numeric,
        number=F.when(numeric, F.try_variant_get("member", "$", "double")),
    )
    return typed.groupBy(*bucket, "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_number").alias("numbers"),
        F.count_if("is_null").alias("nulls"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def feed_retry_counts(records: DataFrame) -> DataFrame:
    """Producer retries per partition of a captured topic.

    Replayed copies of one broker record (same topic, partition, offset)
    count once; a retry is then a record whose key, value and create time
    repeat those of an earlier offset in the same partition.  Output: topic,
    partition, records (distinct broker records) and retries.

    Copies and retries share a digest of key and value, so they meet by it:
    the digests cross the network once, bodies never, and both groupings below
    reuse that partitioning.  Only one row per partition and task crosses it again.
    """
    send = ["topic", "partition", "sent", "timestamp"]
    # Null and empty differ, and the key's length tells where the value begins.
    known = F.concat_ws(":", F.length("key").cast("string"), F.col("value").isNull().cast("string")).cast("binary")
    sent = F.sha2(F.concat(known, F.lit(b":"), F.coalesce("key", F.lit(b"")), F.coalesce("value", F.lit(b""))), 256)
    keyed = records.select("*", sent.alias("sent")).select(*send, "offset").repartition(*send)
    per_record = keyed.groupBy(*send, "offset").agg(F.count(F.lit(1)).alias("copies"))
    per_send = per_record.groupBy(*send).agg(F.count(F.lit(1)).alias("records"))
    return per_send.groupBy("topic", "partition").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum(F.col("records") - 1).cast("bigint").alias("retries"),
    )
