"""All pairs within groups of any size, spread over tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telerelay.llm.storage import write_shared

WHOLE, BLOCK, LEFT, RIGHT = 0, 1, 2, 3


def pair_parts(rows: DataFrame, group: str, member: str | Column, block_rows: int) -> DataFrame:
    """Add ``part`` and ``role`` so that all pairs of a ``group`` meet in some part, each exactly once.

    A group of up to ``block_rows`` rows is one part, and its rows have the
    role ``WHOLE``: they pair with each other.  A larger group is cut into
    blocks by ``member``.  Each block is a part, whose ``BLOCK`` rows pair with
    each other, and so is each pair of blocks, where a ``LEFT`` row pairs with
    the ``RIGHT`` ones only.  So a row is copied once per block of its group,
    and no part has many more than twice ``block_rows``.
    """
    # Read from files, so that Spark can split the join at a large group.
    counted = rows.groupBy(group).count().where(F.col("count") > block_rows)
    large = write_shared(counted.select(group, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")), "large_groups")
    own = F.pmod(F.xxhash64(member), F.coalesce("_blocks", F.lit(1))).cast("int")
    met = rows.join(large, group, "left").withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1))
    )
    role = F.when(F.col("_blocks").isNull(), WHOLE).when(F.col("_own") == F.col("_other"), BLOCK).when(F.col("_own") < F.col("_other"), LEFT).otherwise(RIGHT)
    part = F.when(F.col("_blocks").isNull(), F.col(group)).otherwise(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
    return met.withColumns({"part": part, "role": role}).drop("_blocks", "_own", "_other")


def may_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of one part with the roles ``a`` and ``b`` pair there."""
    return (a < LEFT) | (a != b)
