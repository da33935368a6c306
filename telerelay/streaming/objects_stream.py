"""Tables of every bucket's objects, kept up to date from the change feed.

Each micro-batch adds its own changes, deletions included, to a table of
changes; :func:`current_objects` and :func:`object_history` read it.  A late
record thus never replaces a newer one nor revives a deleted object, and takes
its place in the history.  A replayed batch changes nothing, and a trigger
writes what changed instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telerelay.functions.payloads import is_null_text
from telerelay.operators.feed import KEY_PARTS, drop_nulls, with_key_parts
from telerelay.sources.changelog import read_changes, write_changes

CHANGE_SCHEMA = (
    "scope string, scope_id string, bucket_id string, object_id string,"
    " updated_at timestamp, partition int, offset bigint, topic string, body string"
)


def object_changes(records: DataFrame) -> DataFrame:
    """The decoded feed's records that name an object, as changes of it."""
    named = with_key_parts(drop_nulls(records)).filter(F.col("valid_key"))
    return named.select(
        *KEY_PARTS, F.col("timestamp").alias("updated_at"), "partition", "offset", "topic", F.col("value").alias("body")
    )


ORDER = ("updated_at", "partition", "offset", "topic")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of every object.  Each task first keeps one per object of its own."""
    change = F.struct(*[c for c in changes.columns if c not in KEY_PARTS])
    return changes.groupBy(*KEY_PARTS).agg(F.max_by(change, F.struct(*ORDER)).alias("last")).select(*KEY_PARTS, "last.*")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One change per object and moment: of several, that of the last partition, offset and topic."""
    change = F.struct(*[c for c in changes.columns if c not in (*KEY_PARTS, "updated_at")])
    last = F.max_by(change, F.struct(*ORDER[1:])).alias("last")
    return changes.groupBy(*KEY_PARTS, "updated_at").agg(last).select(*KEY_PARTS, "updated_at", "last.*")


def current_objects(spark: SparkSession, path: str) -> DataFrame:
    """The objects of the table at ``path`` that are not deleted, each with its latest body."""
    latest = latest_changes(read_changes(spark, path, CHANGE_SCHEMA))
    return latest.filter(~is_null_text(F.col("body"))).drop("topic")


def object_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of the objects of the history table at ``path``, with the time it was valid.

    ``valid_to`` is the time of the object's next change and null for its
    current version.  Changes are put in order within an hour, and hours among
    each other, so that an object with a large share of the feed is spread
    over as many tasks as hours.
    """
    changes = distinct_changes(read_changes(spark, path, CHANGE_SCHEMA)).withColumn("hour", F.date_trunc("hour", "updated_at"))
    hours = changes.groupBy(*KEY_PARTS, "hour").agg(F.min("updated_at").alias("first"))
    later = F.lead("first").over(Window.partitionBy(*KEY_PARTS).orderBy("hour"))
    following = F.lead("updated_at").over(Window.partitionBy(*KEY_PARTS, "hour").orderBy("updated_at"))
    versions = changes.withColumn("following", following).join(hours.select(*KEY_PARTS, "hour", later.alias("later")), [*KEY_PARTS, "hour"])
    return versions.filter(~is_null_text(F.col("body"))).select(
        *KEY_PARTS, F.col("updated_at").alias("valid_from"), F.coalesce("following", "later").alias("valid_to"), "partition", "offset", "body"
    )


def _start(feed: DataFrame, path: str, checkpoint: str, merged, trigger: dict | None) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(merged(object_changes(batch)), path, batch_id, merged)

    writer = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def start_current_objects(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of current objects at ``path`` up to date from a streaming decoded feed."""
    return _start(feed, path, checkpoint, latest_changes, trigger)


def start_object_history(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the history table at ``path`` up to date from a streaming decoded feed."""
    return _start(feed, path, checkpoint, distinct_changes, trigger)
