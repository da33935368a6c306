"""Delivery bookkeeping: replayed captures, commit positions and resumption.

Commit positions are one row per topic partition, so they are small next to
the feed.  They are counted, and broadcast up to ``BROADCAST_POSITIONS`` rows,
so that the feed stays where it is; more are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_POSITIONS = 200_000
RECORD_ID = ("topic", "partition", "offset")


def dedupe_deliveries(records: DataFrame) -> DataFrame:
    """One row per broker record (topic, partition, offset).

    Copies of a record are identical in every column, so any copy may stay.
    Producer retries have their own offsets and all stay.  Comparing whole
    rows lets Spark aggregate by hash, without sorting the bodies.
    """
    return records.distinct()


def commit_positions(commits: DataFrame) -> DataFrame:
    """Each partition's stop position: the next_offset of its latest commit.

    Ties on ``committed_at`` go to the larger ``next_offset``; repeated
    commit rows change nothing.  Output: topic, partition, next_offset.
    """
    latest = F.max_by(F.col("next_offset"), F.struct(F.col("committed_at"), F.col("next_offset")))
    return commits.groupBy("topic", "partition").agg(latest.alias("next_offset"))


def _joinable(positions: DataFrame) -> DataFrame:
    few = positions.limit(BROADCAST_POSITIONS + 1).count() <= BROADCAST_POSITIONS
    return F.broadcast(positions) if few else positions


def resume_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Restart position and pending input of every partition.

    One row per (topic, partition) seen in the feed or the commits:
    ``next_offset`` from the latest commit (``source`` = 'commit') or the
    feed's earliest offset (``source`` = 'earliest'), and ``pending``, the
    feed rows at or after it.  One scan of the feed's position columns and
    one aggregate, with partial counts per task.
    """
    positions = commit_positions(commits).withColumnRenamed("next_offset", "committed_offset")
    per_partition = (
        records.select(*RECORD_ID)
        .join(_joinable(positions), ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("earliest"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("offset") >= F.col("committed_offset")).alias("after_commit"),
        )
    )
    joined = per_partition.join(positions, ["topic", "partition"], "full_outer")
    has_commit = F.col("committed_offset").isNotNull()
    return joined.select(
        "topic",
        "partition",
        F.when(has_commit, F.col("committed_offset")).otherwise(F.col("earliest")).alias("next_offset"),
        F.when(has_commit, F.lit("commit")).otherwise(F.lit("earliest")).alias("source"),
        F.when(has_commit, F.coalesce(F.col("after_commit"), F.lit(0)))
        .otherwise(F.col("rows"))
        .cast("bigint")
        .alias("pending"),
    )


def pending_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Feed rows the relay still has to process after a stop.

    A row is pending if its partition's stop position is at or before its
    offset, or if its partition has no commit (it is read from its earliest
    record).  Rows before a stop position never appear.
    """
    positions = commit_positions(commits).withColumnRenamed("next_offset", "committed_offset")
    joined = records.join(_joinable(positions), ["topic", "partition"], "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.filter(keep).drop("committed_offset")


def relay_audit(relayed: DataFrame, commits: DataFrame, found: DataFrame) -> DataFrame:
    """Values that the metric topic holds too rarely or too often, given what the relay had to write.

    ``relayed`` and ``found`` are records with their ``value`` text; repeated
    captures of a record count once.  A record before its partition's stop
    position is due.  Others are pending: the relay may have written them
    since.  Only counts per value are compared, as a relayed record does not
    say where it came from.
    """
    positions = commit_positions(commits).withColumnRenamed("next_offset", "stop")
    wanted = relayed.select(*RECORD_ID, "value").distinct().join(_joinable(positions), ["topic", "partition"], "left")
    is_due = F.coalesce(F.col("offset") < F.col("stop"), F.lit(False))
    kinds = wanted.select("value", F.when(is_due, "due").otherwise("pending").alias("kind")).union(
        found.select(*RECORD_ID, "value").distinct().select("value", F.lit("found"))
    )
    number = lambda kind: F.count_if(F.col("kind") == kind).alias(kind)
    counts = kinds.groupBy("value").agg(number("due"), number("pending"), number("found"))
    short = F.greatest(F.col("due") - F.col("found"), F.lit(0)).alias("lost")
    beyond = F.greatest(F.col("found") - F.col("due") - F.col("pending"), F.lit(0)).alias("surplus")
    return counts.select("*", short, beyond).filter("lost > 0 or surplus > 0")


def records_before(records: DataFrame, ends: DataFrame) -> DataFrame:
    """Feed rows before the ``next_offset`` that ``ends`` holds for their partition."""
    joined = records.join(_joinable(ends.select("topic", "partition", "next_offset")), ["topic", "partition"])
    return joined.filter(F.col("offset") < F.col("next_offset")).drop("next_offset")


def next_commits(relayed_positions: DataFrame, committed_at=None) -> DataFrame:
    """Commit rows to record after a run: per partition, last offset + 1.

    ``relayed_positions`` holds the ``topic, partition, offset`` of every
    record the run consumed.
    """
    when = F.current_timestamp() if committed_at is None else F.lit(committed_at)
    return relayed_positions.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")
    ).withColumn("committed_at", when)


_LAG_BLOCK = 4096


def event_lag(records: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """How far create times run behind within each partition of a topic.

    A record's lag is the latest create time among records at lower offsets
    of its partition minus its own create time (0 when nothing earlier is
    later).  Output per (topic, partition): records (rows, repeats included),
    late_records (lag above ``late_after_seconds``) and max_lag_seconds.

    The running maximum is computed blockwise over offsets: per-block
    maxima, a window over those few block rows for everything before a
    block, and a window per block for the rows inside it, so no task holds a
    whole partition however large it is.
    """
    ts = F.col("timestamp")
    rows = records.select("topic", "partition", "offset", ts.alias("ts")).withColumn(
        "block", F.expr(f"`offset` div {_LAG_BLOCK}")
    )
    blocks = rows.groupBy("topic", "partition", "block").agg(F.max("ts").alias("block_max"))
    before_block = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = blocks.select(
        "topic", "partition", "block", F.max("block_max").over(before_block).alias("carried_max")
    )
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lagged = rows.withColumn("inside_max", F.max("ts").over(inside)).join(
        carried, ["topic", "partition", "block"]
    )
    latest_before = F.greatest(F.col("inside_max"), F.col("carried_max"))
    lag = F.greatest(
        F.coalesce(latest_before.cast("double") - F.col("ts").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    return lagged.withColumn("lag", lag).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("late_records"),
        F.max("lag").alias("max_lag_seconds"),
    )
