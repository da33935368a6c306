"""Exact duplicate texts through an extendible-hash index.

Texts are equal when they are identical after lower-casing A-Z.  The leading
bits of a text's hash name a region, a range of keys that one task owns.  The
number of regions follows from the size of all texts and is all that the
driver knows of the index.

Each region has a directory, which its owner builds.  It maps the next bits of
a hash to a bucket.  An overfull bucket is split by its next bit; when it
already uses every bit of the directory, the directory doubles.  So buckets
stay within a size whatever the distribution of hashes.

The owner then chains the texts of a bucket that have the same hash, and
compares their bytes.  Copies are combined where they are read, so a text
that a third of all rows share reaches its owner only a few times.  Directories
and buckets are tables on shared files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telerelay.llm.ragged import text_slices
from telerelay.llm.storage import write_shared

BUCKET_BYTES = 4 << 20
COMBINE_BYTES = 16 << 20
REGION_BUCKETS = 16  # that a region fills on average at most
NO_ID = -(1 << 63)  # stands for a null id, so that any other is larger
DIRECTORY_BITS = REGION_BUCKETS.bit_length() + 4  # a few more than evenly spread texts need
INDEX_SCHEMA = "region long, bucket int, hash long, text_sha256 string, keep_id long, group_size long"


def build_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Extendible hashing for ``sizes[prefix]`` bytes under each hash prefix.

    Returns the bucket of each directory entry; entries are the leading
    ``log2(len(result))`` bits of a hash.  ``len(sizes)`` is a power of two and
    bounds the directory: one prefix is not split further.
    """
    deepest = len(sizes).bit_length() - 1
    below = np.concatenate([[0], np.cumsum(sizes)])
    directory, depth = np.zeros(1, np.int32), 0
    buckets, overfull = 1, [(0, 0, 0)]  # bucket, its own depth, its prefix
    while overfull:
        bucket, own, prefix = overfull.pop()
        span = len(sizes) >> own
        if below[(prefix + 1) * span] - below[prefix * span] <= capacity or own == deepest:
            continue
        if own == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        own, prefix = own + 1, prefix * 2
        width = 1 << (depth - own)
        directory[(prefix + 1) * width : (prefix + 2) * width] = buckets
        overfull += [(bucket, own, prefix), (buckets, own, prefix + 1)]
        buckets += 1
    return directory


def _normalised(part: pa.RecordBatch) -> list[bytes]:
    return [text.lower() for text in pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()]


def _hash(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def text_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, hash, n_bytes, text_sha256, text_hash)`` of each row; all but the last of its normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = _normalised(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(map(_hash, texts), pa.int64()),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                        part.column("text_hash"),
                    ],
                    ["doc_id", "hash", "n_bytes", "text_sha256", "text_hash"],
                )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, hash long, n_bytes long, text_sha256 string, text_hash long")


def leading_bits(skipped: int, count: int) -> Column:
    """``count`` bits of ``hash`` after the first ``skipped``, as a number."""
    # The hash is stored less 2**63, so the sign bit is flipped back.
    bits = F.shiftleft(F.col("hash").bitwiseXOR(F.lit(-(1 << 63))), skipped)
    return F.shiftrightunsigned(bits, 64 - count) if count else F.lit(0).cast("long")


def region_directories(texts: DataFrame, region_bits: int, bucket_bytes: int) -> DataFrame:
    """``(region, directory)`` from the ``hash`` and ``n_bytes`` of all distinct texts."""
    sizes = texts.groupBy(leading_bits(0, region_bits).alias("region"), leading_bits(region_bits, DIRECTORY_BITS).alias("prefix")).agg(F.sum("n_bytes").alias("n"))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        counted = np.zeros(1 << DIRECTORY_BITS, np.int64)
        counted[rows.column("prefix").to_numpy()] = rows.column("n").to_numpy()
        return pa.table({"region": pa.array([key[0].as_py()]), "directory": pa.array([build_directory(counted, bucket_bytes)], pa.list_(pa.int32()))})

    return sizes.groupBy("region").applyInArrow(build, "region long, directory array<int>")


def combined_texts(docs: DataFrame) -> DataFrame:
    """``(hash, text, keep_id, group_size)`` with copies that a task meets together as one row."""

    def rows(groups: dict[bytes, list[int]]) -> pa.RecordBatch:
        keep, size = zip(*groups.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(map(_hash, groups), pa.int64()), pa.array(groups, pa.binary()), pa.array(keep, pa.int64()), pa.array(size, pa.int64())],
            ["hash", "text", "keep_id", "group_size"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[bytes, list[int]] = {}
        held = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for doc_id, text in zip(pc.fill_null(part.column("doc_id"), NO_ID).to_pylist(), _normalised(part)):
                    group = groups.get(text)
                    if group:
                        group[:] = max(group[0], doc_id), group[1] + 1
                    else:
                        groups[text] = [doc_id, 1]
                        held += len(text)
                if held > COMBINE_BYTES:
                    yield rows(groups)
                    groups, held = {}, 0
        if groups:
            yield rows(groups)

    return docs.select("doc_id", "text").mapInArrow(run, "hash long, text binary, keep_id long, group_size long")


def chain_copies(texts: DataFrame, directories: DataFrame, region_bits: int) -> DataFrame:
    """The index: a row per distinct text with its region and bucket; owners compare bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        place, directory, current, chain = (0, 0), [0], None, []

        def finish() -> None:
            found.extend((*place, current, hashlib.sha256(text).hexdigest(), keep, size) for text, keep, size in chain)
            chain.clear()

        for batch in batches:
            for region, entries, key, text, keep, size in zip(*(c.to_pylist() for c in batch.columns)):
                if entries is not None:  # the first row of a region
                    finish()
                    directory, current = entries, None
                    continue
                if key != current:
                    finish()
                    bits = ((key + (1 << 63)) << region_bits) % (1 << 64)
                    place, current = (region, directory[bits * len(directory) >> 64]), key
                for link in chain:
                    if link[0] == text:
                        link[1:] = max(link[1], keep), link[2] + size
                        break
                else:
                    chain.append([text, keep, size])
            if found:
                yield _index_rows(found)
                found.clear()
        finish()
        if found:
            yield _index_rows(found)

    rows = directories.unionByName(texts.withColumn("region", leading_bits(0, region_bits)), allowMissingColumns=True)
    owned = rows.repartition("region").sortWithinPartitions("region", F.desc_nulls_last("directory"), "hash")
    return owned.select("region", "directory", "hash", "text", "keep_id", "group_size").mapInArrow(run, INDEX_SCHEMA)


def _index_rows(found: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*found), types)], ["region", "bucket", "hash", "text_sha256", "keep_id", "group_size"]
    )


def exact_duplicate_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256, text_hash)`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty.  Of equal texts the largest ``doc_id`` stays; rows
    that repeat that id with the same text are all marked ``kept``.  A null id
    comes before all others, so it stays only where no copy has an id.
    ``text_hash`` is the hash of the text as it is, to find the row again.  An
    empty table gives an empty result.
    """
    keys = write_shared(text_keys(docs), "text_keys")
    distinct = keys.groupBy("hash").agg(F.max("n_bytes").alias("n_bytes"))
    total = distinct.agg(F.sum("n_bytes")).first()[0] or 0
    region_bits = (total // (REGION_BUCKETS * bucket_bytes)).bit_length()
    directories = write_shared(region_directories(distinct, region_bits, bucket_bytes), "directories")
    index = write_shared(chain_copies(combined_texts(docs), directories, region_bits), "text_index")
    return keys.join(index, ["hash", "text_sha256"]).select(
        "doc_id",
        F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"),
        "group_size",
        (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("keep_id")).alias("kept"),
        "text_sha256",
        "text_hash",
    )
