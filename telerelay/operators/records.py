"""Record-level operators on broker records (``key``/``value`` plus position)."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROKER_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def decode_records(records: DataFrame) -> DataFrame:
    """Broker records with key and value decoded from UTF-8 bytes to text.

    Every row is kept; null stays null and empty bytes give empty text.  The
    position columns pass unchanged.
    """
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def drop_null_records(records: DataFrame) -> DataFrame:
    """Drop records whose key or value is null; empty text and ``null`` text pass."""
    return records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


Predicate = Callable[[Any, Column, Column], Column]


def filter_records(records: DataFrame, predicate: Predicate, param: Any) -> DataFrame:
    """Keep records for which ``predicate(param, key, value)`` holds.

    This is the relay's extension point.  The predicate returns a Column
    expression, so it runs inside the JVM with the rest of the plan; a
    Python function over rows is never needed.
    """
    return records.filter(predicate(param, F.col("key"), F.col("value")))


def key_contains(fragment: str, key: Column, value: Column) -> Column:
    """Predicate: the key contains ``fragment`` (the body is ignored)."""
    return F.contains(key, F.lit(fragment))


def value_contains(fragment: str, key: Column, value: Column) -> Column:
    """Predicate: the body text contains ``fragment``."""
    return F.contains(value, F.lit(fragment))
