"""Readings that distort the mean, by their distance from the median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITTERS = [i / 100 for i in range(1, 100)]


def _value_at(values: DataFrame, rank: int, most: int) -> float:
    below = 0
    while values.limit(most + 1).count() > most:
        splitters = values.agg(F.percentile_approx("value", SPLITTERS, 10_000)).first()[0]
        part = F.size(F.filter(F.lit(splitters), lambda s: s <= F.col("value")))
        for row in values.groupBy(part.alias("part")).agg(F.sum("records").alias("records")).orderBy("part").collect():
            if below + row.records >= rank:
                break
            below += row.records
        values = values.filter(part == row.part)
    for row in values.orderBy("value").collect():
        below += row.records
        if below >= rank:
            return row.value
    raise ValueError(f"there are only {below} records, none at rank {rank}")


def exact_median(values: DataFrame, most: int = 50_000) -> float | None:
    """Median of ``value``, each row counting ``records`` times; null without rows.

    Values must differ between rows.  While there are more than ``most``, they
    are split into about a hundred parts, and the part that holds the middle
    is kept; so no more than ``most`` reach the driver.
    """
    total = values.agg(F.sum("records")).first()[0]
    if not total:
        return None
    low = _value_at(values, (total + 1) // 2, most)
    return low if total % 2 else (low + _value_at(values, total // 2 + 1, most)) / 2


def distorting_readings(readings: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose ``velocity`` is not finite, or far from the typical reading.

    Far is more than ``factor`` times the median distance from the median.
    """
    velocity = F.col("velocity")
    finite = ~F.isnan(velocity) & (F.abs(velocity) != float("inf"))
    counted = readings.filter(finite).groupBy(velocity.alias("value")).agg(F.count(F.lit(1)).alias("records")).persist()
    try:
        middle = exact_median(counted)
        if middle is None:
            return readings.filter(~finite)
        distance = F.abs(F.col("value") - middle)
        spread = exact_median(counted.groupBy(distance.alias("value")).agg(F.sum("records").alias("records")))
    finally:
        counted.unpersist()
    return readings.filter(~finite | (F.abs(velocity - middle) > factor * spread))
