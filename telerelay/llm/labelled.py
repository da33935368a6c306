"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, zeros: int, ones: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and their labels: at most ``zeros`` and ``ones`` rows of either.

    ``usable`` is a condition on ``labels``.  Rows are taken in the order of a
    hash of their id, so the sample doesn't follow the order of the table.
    Only this sample, whose size doesn't grow with the data, reaches the driver.
    """
    usable_labels = labels.where(usable).select("doc_id", F.col(label).alias("_label"))
    chosen = reduce(
        DataFrame.union,
        [
            usable_labels.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
            for value, most in ((0, zeros), (1, ones))
        ],
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    texts = sample.column("text").combine_chunks()
    return texts.fill_null(""), sample.column("_label").to_numpy().astype(np.int64)
