"""Folders of a file system that Spark can reach, and batches that appear in them whole."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it names it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def is_file(spark: SparkSession, path: str) -> bool:
    fs, at = _located(spark, path)
    return bool(fs.exists(at) and fs.getFileStatus(at).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _located(spark, path)
    return bool(fs.exists(at))


def child_numbers(spark: SparkSession, path: str, name: str) -> set[int]:
    """The numbers ``n`` of the folders ``name=n`` in ``path``; none if there is no such path."""
    fs, at = _located(spark, path)
    names = [child.getPath().getName().partition("=") for child in fs.listStatus(at)] if fs.exists(at) else []
    return {int(number) for key, _, number in names if key == name}


def make_folder(spark: SparkSession, path: str) -> None:
    fs, at = _located(spark, path)
    fs.mkdirs(at)


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, at = _located(spark, source)
    return bool(fs.rename(at, _located(spark, target)[1]))


def write_batch(batch: DataFrame, base: str, batch_id: int, form: str = "parquet") -> bool:
    """Place ``batch`` in its own folder under ``base``, all at once or not at all.

    The files are written to a folder that readers skip, which is then renamed.
    A batch that is replayed after a failure so either finds its folder
    complete, and is left out, or finds none.  Returns whether it was placed;
    raises ``OSError`` if it could not be, so that a stream stops and writes the
    batch after its restart.
    """
    spark = batch.sparkSession
    target = os.path.join(base, f"batch_id={batch_id}")
    if exists(spark, target):
        return False
    staging = os.path.join(base, f"_writing-{uuid.uuid4().hex}")
    batch.write.format(form).save(staging)
    if _rename(spark, staging, target):
        return True
    if exists(spark, target):  # written by another run of the same batch
        return False
    raise OSError(f"batch {batch_id} could not be moved from {staging} to {target}")
