"""Operators on the decoded change feed (text ``key`` and ``value``).

The central operator is :func:`annotate_records`: one pass that decodes the
key, decides whether the record belongs to the target bucket, classifies the
body of target records only, and renders the relayed text.  The relay, its
quarantine, its fail-fast policy and the data-quality reports are all filters
or aggregates over that annotation, so they share one definition of every
rule and Catalyst sees a single narrow projection it can fuse into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telerelay.functions.binding import bind
from telerelay.functions.decimal_text import with_six_decimal_text
from telerelay.functions.keys import bucket_equals, decode_key, key_segments
from telerelay.functions.payloads import ERROR_STATUSES, RELAYED_STATUSES, with_body_status
from telerelay.settings import DEFAULT_BUCKET, DEFAULT_FIELD, DEFAULT_METRIC, Bucket

KEY_PARTS = ("scope", "scope_id", "bucket_id", "object_id")


def with_key_parts(records: DataFrame) -> DataFrame:
    """Add ``valid_key`` and the four decoded key parts."""
    staged = bind(records, _segments=key_segments(F.col("key")))
    k = decode_key(F.col("key"), F.col("_segments"))
    return staged.withColumns(
        {
            "valid_key": k["valid"],
            "scope": k["scope"],
            "scope_id": k["scope_id"],
            "bucket_id": k["bucket_id"],
            "object_id": k["object_id"],
        }
    ).drop("_segments")


def decode_object_keys(records: DataFrame) -> DataFrame:
    """One row per record with a key: position, key, ``valid`` and the parts."""
    return (
        with_key_parts(records.filter(F.col("key").isNotNull()))
        .select("partition", "offset", "key", F.col("valid_key").alias("valid"), *KEY_PARTS)
    )


def in_bucket(target: Bucket) -> Column:
    """Condition on decoded key columns: a record with a value is in ``target``."""
    return F.coalesce(
        F.col("value").isNotNull()
        & F.col("valid_key")
        & bucket_equals(F.col("scope"), F.col("scope_id"), F.col("bucket_id"), target),
        F.lit(False),
    )


def filter_bucket(records: DataFrame, target: Bucket = DEFAULT_BUCKET) -> DataFrame:
    """Records (non-null key and value) whose decoded bucket equals ``target``.

    Undecodable keys are dropped; the body is never examined.
    """
    decoded = with_key_parts(records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    return decoded.filter(in_bucket(target)).select("partition", "offset", "key", "value", "object_id")


def decode_payloads(records: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """Body status of every record with a value, for one top-level field."""
    with_status = with_body_status(records.filter(F.col("value").isNotNull()), field, with_number=False)
    return with_status.select("partition", "offset", "status")


def annotate_records(
    records: DataFrame,
    target: Bucket = DEFAULT_BUCKET,
    field: str = DEFAULT_FIELD,
    drop_null: bool = True,
    with_text: bool = True,
) -> DataFrame:
    """Annotate every record with non-null key and value; nothing else is dropped.

    Adds ``valid_key``, the key parts, ``in_target``, ``status`` (target
    records only; other bodies are never parsed), ``number`` (the field as a
    double for relayed statuses) and ``value_text`` (its six-decimal text).
    With ``drop_null=False`` records with a null key or value stay, never in
    the target.  With ``with_text=False`` only the statuses are added, for
    consumers such as the quarantine that never read the number.
    """
    kept = drop_nulls(records) if drop_null else records
    decoded = bind(with_key_parts(kept), in_target=in_bucket(target))
    annotated = with_body_status(decoded, field, when=F.col("in_target"), with_number=with_text)
    if not with_text:
        return annotated
    return with_six_decimal_text(annotated, "number", "value_text")


def drop_nulls(records: DataFrame) -> DataFrame:
    return records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def record_status(annotated: DataFrame) -> DataFrame:
    """The keep-policy view of :func:`annotate_records`."""
    return annotated.select(
        "partition",
        "offset",
        "valid_key",
        *KEY_PARTS,
        "in_target",
        "status",
        "value_text",
    )


def is_relayed() -> Column:
    return F.col("in_target") & F.col("status").isin(*RELAYED_STATUSES)


def rejection_reason() -> Column:
    """Why the relay rejects an annotated record, or null if it does not."""
    return (
        F.when(~F.col("valid_key"), F.lit("invalid_key"))
        .when(F.col("in_target") & F.col("status").isin(*ERROR_STATUSES), F.col("status"))
    )


def relayed_metrics(annotated: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """The relay's output rows: metric name and six-decimal text, with position."""
    return annotated.filter(is_relayed()).select(
        "partition",
        "offset",
        F.lit(metric).alias("key"),
        F.col("value_text").alias("value"),
    )


def quarantine(annotated: DataFrame) -> DataFrame:
    """Records the relay rejects, unchanged, with the reason."""
    return (
        annotated.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "key", "value", "reason")
    )


def fail_on_rejects(annotated: DataFrame) -> DataFrame:
    """Relayed rows only, raising on the first rejected record.

    The check sits inside the filter condition, so column pruning cannot
    drop it; the error names the record's partition, offset and reason.
    """
    reason = rejection_reason()
    message = F.format_string(
        "relay rejected record at partition %s offset %s: %s",
        F.col("partition").cast("string"),
        F.col("offset").cast("string"),
        reason,
    )
    keep = F.when(reason.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(is_relayed())
    return annotated.filter(keep)


def extract_metric(kept: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """The field as a double for records kept by :func:`filter_bucket`.

    Relayed statuses give one row (``null_field`` as 0.0); others none.
    """
    with_status = with_body_status(kept, field, number="velocity")
    return with_status.filter(F.col("status").isin(*RELAYED_STATUSES)).select(
        "partition", "offset", "velocity"
    )


def encode_metric_records(metrics: DataFrame, metric: str = DEFAULT_METRIC, value_col: str = "velocity") -> DataFrame:
    """Key each number by the metric name and render it as six-decimal text."""
    rendered = with_six_decimal_text(metrics, value_col, "_text")
    return rendered.select("partition", "offset", F.lit(metric).alias("key"), F.col("_text").alias("value"))


def trace_lines(metrics: DataFrame) -> DataFrame:
    """The ``key : value`` trace line of each forwarded record."""
    return metrics.select(F.format_string("%s : %s", F.col("key"), F.col("value")).alias("line"))
