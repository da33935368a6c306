"""Tables that a stream adds to, read from a small number of folders however many batches there were.

Each batch of changes gets a folder of its own.  Whenever ``MERGE_EVERY``
folders of a level are complete, they are merged into one of the next level.
So a read opens fewer than ``MERGE_EVERY`` folders per level, and each change is
rewritten once per level.  Nothing is deleted: a merged folder only saves
readers from opening those that it covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telerelay.sources.folders import child_numbers, write_batch

MERGE_EVERY = 32


def write_changes(batch: DataFrame, table: str, batch_id: int, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Add the changes of one batch; ``merged`` unites the changes of several.

    A batch that is replayed after a failure finds what it has written before
    and goes on from there.
    """
    write_batch(batch, f"{table}/level=0", batch_id)
    level, count = 0, batch_id + 1
    while count % MERGE_EVERY == 0:
        span = MERGE_EVERY**level
        present = child_numbers(batch.sparkSession, f"{table}/level={level}", "batch_id")
        parts = [i for i in range(batch_id - (MERGE_EVERY - 1) * span, batch_id + 1, span) if i in present]
        changes = batch.sparkSession.read.schema(batch.schema).parquet(*[f"{table}/level={level}/batch_id={i}" for i in parts])
        level, count = level + 1, count // MERGE_EVERY
        write_batch(merged(changes), f"{table}/level={level}", batch_id)


def change_folders(spark: SparkSession, table: str) -> list[str]:
    """The fewest folders that hold all changes of ``table``."""
    levels = {k: child_numbers(spark, f"{table}/level={k}", "batch_id") for k in sorted(child_numbers(spark, table, "level"), reverse=True)}
    folders, at, last = [], 0, max(levels.get(0, ()), default=-1)
    while at <= last:
        for level, written in levels.items():
            end = at + MERGE_EVERY**level - 1
            if at % MERGE_EVERY**level == 0 and end in written:
                folders.append(f"{table}/level={level}/batch_id={end}")
                at = end
                break
        at += 1
    return folders


def read_changes(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All changes written to ``table``; those of merged batches as they were merged."""
    folders = change_folders(spark, table)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
