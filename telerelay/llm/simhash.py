"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it.  Documents whose fingerprints differ in at most ``radius``
bits are linked, and a component of linked documents is a near-duplicate group.

Links are found without comparing all pairs.  Each of ``2**(radius+1) - 1``
bit masks keeps about half of the bits.  They are built so that for any
``radius`` bit positions some mask leaves out all of them: give each position
a non-zero vector over GF(2) of ``radius + 1`` dimensions, and let mask ``v``
keep the positions whose vector has an odd product with ``v``.  ``radius``
vectors never span that space, so some ``v`` is orthogonal to them all.  Two
fingerprints within the radius therefore agree under at least one mask, with
certainty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.llm.block_pairs import pair_parts
from telerelay.llm.components import connected_components, forest
from telerelay.llm.ragged import offsets_of, text_slices, whole_runs
from telerelay.llm.storage import write_shared

SEED = 42
BLOCK = 2048
BUCKET_BLOCK = 8192
SLICE_BYTES = 1 << 20  # of texts that are hashed together


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` given positions."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [
        sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def fingerprints_of(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text: words without white space, A-Z in lower case.

    Fewer words than a shingle has make one shingle; no words give zero.
    """
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last = ends[shingle - 1 :] - 1 if len(words) >= shingle else ends[-1:] - 1
        first = np.concatenate([[0], ends[: len(last) - 1]])
        hashes.extend([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())])
        counts[i] = len(last)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, offsets_of(counts[some])[:-1], axis=0, dtype=np.int32)
        packed = np.packbits(votes * 2 > counts[some, None], axis=1, bitorder="little")
        out[some] = np.ascontiguousarray(packed).view("<u8")[:, 0]
    return out


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint, text_hash)`` per document; the fingerprint's 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(fingerprints_of(texts, shingle).view(np.int64)), part.column("text_hash")],
                    ["doc_id", "fingerprint", "text_hash"],
                )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


def close_links(members: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the members (sorted by group) within ``radius`` bits in their group.

    Compares block by block, so that memory stays the same for any group.
    """
    bounds = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1, append=groups[-1:] + 1))
    starts, sizes = bounds[:-1], np.diff(bounds)
    pairs = starts[sizes == 2]  # most groups
    a, b = members[pairs], members[pairs + 1]
    near = np.bitwise_count((a ^ b).view(np.uint64)) <= radius
    left, right = [a[near]], [b[near]]
    for first, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        group = members[first : first + size]
        for i in range(0, size, BLOCK):
            for j in range(i, size, BLOCK):
                near = np.bitwise_count((group[i : i + BLOCK, None] ^ group[None, j : j + BLOCK]).view(np.uint64)) <= radius
                a, b = forest(*(group[k + at] for k, at in zip((i, j), np.nonzero(near))))
                left.append(a)
                right.append(b)
    return forest(np.concatenate(left), np.concatenate(right))


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has distinct values in ``fingerprint``.  A mask's bucket with
    many of them, such as pages from one template, is compared by several tasks.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    keyed = fingerprints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("bucket")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "part"):
            a, b = close_links(rows.column("fingerprint").to_numpy(), rows.column("part").to_numpy(), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    # Comparing the two blocks of a part with themselves as well finds no wrong link.
    parts = pair_parts(keyed, "bucket", "fingerprint", BUCKET_BLOCK).select("fingerprint", "part")
    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id, component, text_hash)`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts have fingerprint zero and are linked like any other.
    ``component_id`` is the smallest ``doc_id`` reachable, null only where no
    document of the group has an id; ``component`` is the group's least
    fingerprint, and ``text_hash`` the hash of the text, to find the row again.
    An empty table gives an empty result.
    """
    rows = write_shared(with_fingerprints(docs, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(first, "component").select("fingerprint", "component_id", "component")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")
