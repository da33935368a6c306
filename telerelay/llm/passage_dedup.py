"""Remove passages that occur more than once, within or across documents.

A byte goes when it is covered by a string of ``length`` bytes that also
starts anywhere else.  To find those strings without comparing everything:

1. Every string of ``length`` bytes has an *anchor*, the part of ``ANCHOR``
   bytes with the least hash.  Equal strings have equal anchors.  Strings in a
   row that share one anchor form a fragment.
2. Fragments whose anchor occurs once cannot repeat and are dropped.
3. The rest meet by anchor, and a suffix array over each set of fragments
   shows which of their strings repeat.
4. An anchor with very many fragments is spread over several sets.  Strings
   that a set holds only once are then matched across sets by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telerelay.llm.ragged import offsets_of, run_indices, text_slices
from telerelay.llm.storage import write_shared
from telerelay.llm.suffix_array import repeated_starts, words_at_every_byte

ANCHOR = 48
PLACE_BITS = 28  # of a packed hash; the rest orders the anchors
WINDOW_BYTES = 8 << 20  # of a long text at a time; positions in a window need at most PLACE_BITS
SET_FRAGMENTS = 2000
SORT_BYTES = 4 << 20


def fragments_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor hash of each fragment in texts laid end to end.

    Strings never cross from one text into the next.
    """
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = words_at_every_byte(data)
    code = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for depth in range(0, ANCHOR, 8):
        code = (code ^ words[depth : depth + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    place_mask = np.uint64((1 << PLACE_BITS) - 1)
    least = (code & ~place_mask) | np.arange(len(code), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span : width - span + count])
    inside = np.zeros(count, bool)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    inside[run_indices(offsets[:-1], sizes)] = True
    text = np.zeros(count + 1, bool)
    text[offsets[:-1][offsets[:-1] < count]] = True
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | text[1:count] | ~inside[:-1]
    starts = np.flatnonzero(begins)
    inside_before = offsets_of(inside)
    strings = np.diff(np.append(inside_before[starts], inside_before[-1]))
    anchors = code[(least[starts] & place_mask).astype(np.int64)]
    return starts, strings, anchors.view(np.int64)


def fragments_by_window(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``fragments_of`` in windows, so that working memory doesn't grow with a text.

    Each string begins in one window.  A fragment may be cut in two where
    windows meet; both parts keep its anchor, so they still meet their equals.
    """
    for begin in range(0, len(data) - length + 1, WINDOW_BYTES - length + 1):
        window = data[begin : begin + WINDOW_BYTES]
        starts, strings, anchors = fragments_of(window, np.clip(offsets - begin, 0, len(window)), length)
        yield starts + begin, strings, anchors


def _bytes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(part.column("text"), "")
    offsets = offsets_of(pc.binary_length(texts).to_numpy())
    return np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8), offsets


def all_fragments(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, doc_id, start, strings)`` for every fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                data, offsets = _bytes(part)
                for starts, strings, anchors in fragments_by_window(data, offsets, length):
                    row = np.searchsorted(offsets, starts, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors), part.column("doc_id").take(pa.array(row)), pa.array((starts - offsets[row]).astype(np.int32)), pa.array(strings.astype(np.int32))],
                        ["anchor", "doc_id", "start", "strings"],
                    )

    return docs.mapInArrow(run, "anchor long, doc_id long, start int, strings int")


def cut_fragments(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the fragments listed in each row's ``fragments``.

    Equal fragments of a text become one row with all their ``starts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, fragments in zip(*(batch.column(c) for c in ("doc_id", "text", "fragments"))):
                if not fragments.is_valid:
                    continue
                data = text.as_py().encode()
                found: dict[tuple, list[int]] = {}
                listed = fragments.values
                for start, strings, group, spread in zip(*(listed.field(i).to_pylist() for i in range(4))):
                    found.setdefault((group, spread, data[start : start + strings + length - 1]), []).append(start)
                groups, spreads, pieces = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups, pa.int64()), pa.array(spreads), pa.array([doc_id.as_py()] * len(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int32())), pa.array(pieces, pa.binary())],
                    ["group", "spread", "doc_id", "starts", "piece"],
                )

    return docs.mapInArrow(run, "group long, spread boolean, doc_id long, starts array<int>, piece binary")


def repeats_in_set(rows: dict[str, list], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches ``(doc_id, start, stop)`` among fragments, found by a suffix array.

    For fragments of spread anchors, strings that occur once here come as
    stretches with a ``digest``, and one of each repeated class with no document.
    """
    pieces: dict[bytes, int] = {}
    number = np.array([pieces.setdefault(p, len(pieces)) for p in rows["piece"]])
    times = np.bincount(number, [len(s) for s in rows["starts"]]).astype(np.int64)
    spread = np.zeros(len(pieces), bool)
    spread[number[np.array(rows["spread"], bool)]] = True
    data = np.frombuffer(b"".join(pieces), np.uint8)
    offsets = offsets_of([len(p) for p in pieces])
    strings = np.diff(offsets) - length + 1
    wanted = np.zeros(len(data), bool)
    wanted[run_indices(offsets[:-1], strings)] = True
    suffixes, classes = repeated_starts(data, wanted, length)
    owner = np.searchsorted(offsets, suffixes, side="right") - 1
    total = np.bincount(classes, times[owner])
    repeats = np.zeros(len(data) + 1, bool)
    repeats[suffixes] = total[classes] > 1
    edges = np.flatnonzero(np.diff(repeats.astype(np.int8), prepend=0))
    first, stop = edges[::2], edges[1::2]
    piece = np.searchsorted(offsets, first, side="right") - 1
    runs_of = offsets_of(np.bincount(piece, minlength=len(pieces)))
    # Every place of a fragment has the fragment's stretches.
    places = np.repeat(number, [len(s) for s in rows["starts"]])
    doc_ids = np.repeat(np.array(rows["doc_id"], np.int64), [len(s) for s in rows["starts"]])
    starts = np.concatenate([np.array(s, np.int64) for s in rows["starts"]])
    many = np.diff(runs_of)[places]
    run = run_indices(runs_of[:-1][places], many)
    shift = np.repeat(starts - offsets[places], many)
    yield _stretches(np.repeat(doc_ids, many), first[run] + shift, stop[run] + shift - 1 + length)
    if spread.any():
        one = np.append(True, classes[1:] != classes[:-1]) & spread[owner]
        at, alone = suffixes[one], total[classes[one]] == 1
        digests = [hashlib.blake2b(data[a : a + length], digest_size=16).digest() for a in at.tolist()]
        place_of = np.zeros(len(pieces), np.int64)
        place_of[places] = np.arange(len(places))
        place = place_of[owner[one]]
        begin = starts[place] + at - offsets[owner[one]]
        yield _stretches(np.where(alone, doc_ids[place], 0), begin, begin + length, digests, alone)


def _stretches(doc_ids, starts, stops, digests=None, alone=None) -> pa.RecordBatch:
    count = len(doc_ids)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64()),
         pa.array(digests, pa.binary()) if digests is not None else pa.nulls(count, pa.binary()),
         pa.array(alone, pa.bool_()) if alone is not None else pa.nulls(count, pa.bool_())],
        ["doc_id", "start", "stop", "digest", "alone"],
    )


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, stop)`` byte ranges covered by repeated strings; ranges may overlap."""
    fragments = write_shared(all_fragments(docs, length), "fragments")
    # Read from files, so that Spark may split the join's tasks at a frequent anchor.
    shared = write_shared(fragments.groupBy("anchor").count().where("count > 1"), "anchors")
    sets = F.ceil(F.col("count") / SET_FRAGMENTS)
    group = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), sets))
    listed = (
        fragments.join(shared, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "strings", group.alias("group"), (sets > 1).alias("spread"))).alias("fragments"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {name: [] for name in ("group", "spread", "doc_id", "starts", "piece")}
        held = 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in rows)):
                if held > SORT_BYTES and row[0] != rows["group"][-1]:
                    yield from repeats_in_set(rows, length)
                    rows, held = {name: [] for name in rows}, 0
                for values, value in zip(rows.values(), row):
                    values.append(value)
                held += len(row[-1])
        if held:
            yield from repeats_in_set(rows, length)

    # Left as it is in the join that removes the ranges, so that texts are shuffled once for both.
    cut = cut_fragments(docs.join(listed, "doc_id", "left"), length)
    found = cut.repartition("group").sortWithinPartitions("group").mapInArrow(
        search, "doc_id long, start long, stop long, digest binary, alone boolean"
    )
    # A digest has at most one row per set of its anchor.  Stretches without one pass
    # through the same window, each on its own, so that the search runs once.
    own = F.when(F.col("digest").isNull(), F.struct("doc_id", "start", "stop"))
    sets_with = F.count("*").over(Window.partitionBy("digest", own))
    return found.withColumn("sets", sets_with).where("digest is null or (alone and sets > 1)").select("doc_id", "start", "stop")


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for each row of ``docs``.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    ``removed`` lists the maximal removed byte ranges (start, stop) and
    ``kept`` is the rest of the text as bytes.  ``length`` is a multiple of 8.
    Whether a string repeats is judged on the whole input.  A null text counts
    as empty.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_stretches(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "ranges"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    np.add.at(change, found.values.field(0).to_numpy(), 1)
                    np.add.at(change, found.values.field(1).to_numpy(), -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0)).tolist()
                removed = [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.array([len(data)], pa.int64()),
                     pa.array([removed], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array([data[~gone[:-1]].tobytes()], pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    return texts.join(ranges, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    )
