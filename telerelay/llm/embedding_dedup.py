"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes which keep
angles: close vectors differ in few bits.  Each code is cut into chunks, and a
table per chunk brings together the vectors of a label that agree in it.
Codes of several rotations are joined, so that a close pair misses every table
only with a tiny probability.

Chunks are the wider the more vectors a label has, so the number of vectors
that each one meets hardly grows with the table.  Only codes are dealt out to
the tables.  The vectors themselves follow for those that have a close code
there, and their cosine decides.

A pair counts in the first table that holds it, so every link is counted once
without a list of pairs.  Large buckets are compared in blocks by several tasks,
and equal vectors are one vector that counts several times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.llm.block_pairs import may_pair, pair_parts
from telerelay.llm.components import connected_components, forest
from telerelay.llm.ragged import whole_runs
from telerelay.llm.storage import write_shared

LEAST_CHUNK_BITS, MOST_CHUNK_BITS = 8, 30
BUCKET_ROWS = 64  # vectors that should agree in a chunk by chance
MISSED = 5e-5  # chance that a pair at the least cosine misses every table, if bits were independent
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1024


def learn_rotation(sample: np.ndarray, bits: int, random: np.random.Generator, steps: int = 30) -> np.ndarray:
    """Iterative quantisation: a projection whose signs lose least of the centred ``sample``.

    Alternates between the nearest binary codes and the rotation that best
    maps the vectors' principal directions onto them.  More bits than
    dimensions are not possible.
    """
    _, directions = np.linalg.eigh(sample.T @ sample)
    principal = directions[:, ::-1][:, :bits]
    reduced = sample @ principal
    rotation, _ = np.linalg.qr(random.normal(size=(principal.shape[1],) * 2))
    for _ in range(steps):
        codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ reduced)
        rotation = (left @ right).T
    return principal @ rotation


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can link at all, with ``unit``: the vector in double precision, of length one.

    Null vectors and labels, vectors with a null or non-finite component, and
    zero vectors are left out.
    """
    value = F.col("embedding").cast("array<double>")
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    largest = F.array_max(F.transform(value, F.abs))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = vectors.where(F.col("label").isNotNull() & (F.size(value) > 0) & finite & (largest > 0)).select(
        "vec_id", "label", F.transform(value, lambda x: x / largest).alias("scaled")
    )
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.withColumn("length", length).select("vec_id", "label", F.transform("scaled", lambda x: x / F.col("length")).alias("unit"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, label, unit, n)`` per distinct vector of a label, and ``(vec_id, first)`` with the least id of its copies."""
    keyed = vectors.select("*", F.xxhash64("label", "unit").alias("key"), F.xxhash64(F.lit(1), "label", "unit").alias("check"))
    groups = keyed.groupBy("key", "check").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    # Read from files, so that Spark can split the join at a vector with many copies.
    groups = write_shared(groups, "equal_vectors")
    members = write_shared(keyed.join(groups, ["key", "check"]), "vectors")
    return members.where("vec_id = first").select("vec_id", "label", "unit", "n").dropDuplicates(["vec_id"]), members.select("vec_id", "first")


def table_layout(largest_label: int, least_cosine: float) -> tuple[int, int]:
    """Bits of a chunk, and how many tables find a pair at ``least_cosine``."""
    width = int(np.clip(np.ceil(np.log2(max(1, largest_label) / BUCKET_ROWS)), LEAST_CHUNK_BITS, MOST_CHUNK_BITS))
    agree = (1 - np.arccos(min(1.0, least_cosine)) / np.pi) ** width
    return width, max(1, int(np.ceil(np.log(MISSED) / np.log1p(-min(agree, 1 - 1e-9)))))


def chunk_type(width: int) -> np.dtype:
    return np.dtype("<u2" if width <= 16 else "<u4")


def coded_rows(vectors: DataFrame, width: int, tables: int, seed: int = 5) -> DataFrame:
    """Add ``code``: for each table the chunk of ``width`` bits as two or four bytes."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("unit").toArrow()
    random = np.random.default_rng(seed)
    units = _matrix(sample.column("unit").combine_chunks()) if len(sample) else np.eye(width)
    centre = units.mean(axis=0)
    bits = min(64, units.shape[1])
    rotations = [learn_rotation(units - centre, bits, random) for _ in range(-(-width * tables // bits))]
    shared = vectors.sparkSession.sparkContext.broadcast((centre, np.hstack(rotations)[:, : width * tables]))

    @F.arrow_udf("binary")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        middle, projection = shared.value
        for column in columns:
            chunks = ((_matrix(column) - middle) @ projection >= 0).reshape(len(column), tables, width) @ (1 << np.arange(width))
            yield pa.array([row.tobytes() for row in chunks.astype(chunk_type(width))], pa.binary())

    return vectors.withColumn("code", code("unit"))


class CodedPart:
    """The rows of one part of a table, with their codes as chunks and as words."""

    def __init__(self, rows: pa.Table, chunk: np.dtype):
        self.ids, self.n = rows.column("vec_id").to_numpy(), rows.column("n").to_numpy()
        self.role, self.table = rows.column("role").to_numpy(), rows.column("table")[0].as_py()
        self.chunks = np.frombuffer(b"".join(rows.column("code").to_pylist()), chunk).reshape(len(self.ids), -1)
        self.words = np.ascontiguousarray(np.pad(self.chunks, [(0, 0), (0, -self.chunks.shape[1] % (8 // chunk.itemsize))])).view(np.uint64)

    def close_codes(self, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of pairs that differ in few bits and were in no earlier table together."""
        for i in range(0, len(self.ids), 512):
            for j in range(i, len(self.ids), 512):
                a, b = self.words[i : i + 512], self.words[j : j + 512]
                differing = sum(np.bitwise_count(a[:, None, k] ^ b[None, :, k]).astype(np.uint16) for k in range(a.shape[1]))
                left, right = np.nonzero(differing <= most_bits)
                left, right = left + i, right + j
                new = (left < right) & may_pair(self.role[left], self.role[right])
                left, right = left[new], right[new]
                first = ~(self.chunks[left, : self.table] == self.chunks[right, : self.table]).any(axis=1)
                yield left[first], right[first]


def close_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``(vec_id, n, other)``: partial link counts per vector, and links that connect each group.

    ``vectors`` are distinct, and ``n`` says how often each counts.
    """
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    width, tables = table_layout(largest, least_cosine)
    chunk = chunk_type(width)
    # By angle, the expected share of differing bits; five standard deviations are added.  Several
    # rotations of one vector are not independent.
    share, bits = np.arccos(min(1.0, least_cosine)) / np.pi, width * tables
    most_bits = int(np.ceil(bits * share + 5 * np.sqrt(bits * share * (1 - share)) * np.sqrt(max(1, bits / 64))))
    coded = write_shared(coded_rows(vectors, width, tables), "coded_vectors")
    dealt = coded.select("vec_id", "n", "label", "code", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table")).withColumn(
        "bucket", F.xxhash64("label", "table", F.substring("code", chunk.itemsize * F.col("table") + 1, F.lit(chunk.itemsize)))
    )
    parts = pair_parts(dealt.drop("label"), "bucket", "vec_id", BLOCK_ROWS).drop("bucket")

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that have a close code in their part."""
        for rows in whole_runs(batches, "part"):
            part = rows.column("part").to_numpy()
            cuts = np.flatnonzero(np.diff(part, prepend=part[0] - 1, append=part[-1] + 1))
            some = np.zeros(len(part), bool)
            for start, size in zip(cuts[:-1].tolist(), np.diff(cuts).tolist()):
                if size > 1:
                    for left, right in CodedPart(rows.slice(start, size), chunk).close_codes(most_bits):
                        some[start + left] = some[start + right] = True
            yield from rows.filter(pa.array(some)).combine_chunks().to_batches()

    def compare(rows: pa.Table) -> pa.Table:
        part, units = CodedPart(rows, chunk), _matrix(rows.column("unit").combine_chunks())
        counts, links = np.zeros(len(part.ids)), [(part.ids[:0], part.ids[:0])]
        for left, right in part.close_codes(most_bits):
            for i in range(0, len(left), 50_000):
                a, b = left[i : i + 50_000], right[i : i + 50_000]
                linked = np.einsum("ij,ij->i", units[a], units[b]) >= least_cosine
                a, b = a[linked], b[linked]
                counts += np.bincount(a, part.n[b], len(counts)) + np.bincount(b, part.n[a], len(counts))
                links.append(forest(part.ids[a], part.ids[b]))
        a, b = forest(*(np.concatenate(x) for x in zip(*links)))
        some = counts > 0
        return pa.table({
            "vec_id": np.concatenate([part.ids[some], a]), "n": np.concatenate([counts[some].astype(np.int64), np.zeros(len(a), np.int64)]),
            "other": np.concatenate([part.ids[some], b]),
        })

    near = write_shared(parts.repartition("part").sortWithinPartitions("part").mapInArrow(promising, parts.schema), "close_codes")
    return near.join(coded.select("vec_id", "unit"), "vec_id").groupBy("part").applyInArrow(compare, "vec_id long, n long, other long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Vectors link when their labels are equal and their cosine is at
    least ``least_cosine``.  Null, zero and non-finite vectors and those
    without a label have no links.  ``component_id`` is the smallest id
    reachable, and its vector is the one ``kept``.  All vectors that link have
    the same number of dimensions.  An empty table gives an empty result.
    """
    distinct, members = distinct_vectors(usable_vectors(vectors))
    distinct = write_shared(distinct, "distinct_vectors")
    found = write_shared(close_vectors(distinct, least_cosine), "vector_links")
    components = connected_components(found.where("vec_id <> other").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    groups = distinct.select(F.col("vec_id").alias("first"), "n").join(
        found.groupBy("vec_id").agg(F.sum("n").alias("linked")).withColumnRenamed("vec_id", "first"), "first", "left"
    ).join(components.withColumnRenamed("node", "first"), "first", "left")
    # A vector also links to its own copies.
    links = (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("links")
    groups = write_shared(groups.select("first", links, F.coalesce("component", "first").alias("component")), "vector_groups")
    usable = members.join(groups, "first").select("vec_id", "links", "component")
    return (
        vectors.select("vec_id").join(usable, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
