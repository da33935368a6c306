"""The trie of conversation prefixes, to find how much a shared prefix cache can save.

Conversations that start with the same turns share those nodes of the trie.
It is built from sorted conversations:

1. Each turn becomes a digest, and a conversation is the string of its turns'
   digests.  Sorted by that string, the conversations below a node lie side by
   side, and neighbours branch after their longest common prefix (LCP).
2. The order is cut into parts.  A union-find per part takes the LCPs between
   neighbours in descending depth: each union joins two components at a node
   where they branch.  Between two such nodes a component has one node a turn.
3. Nodes that a neighbouring part shares are prefixes of a part's first or last
   conversation.  Each part reports what it knows of them, and these few
   reports are summed per node.

Everything that is reported is a sum or a least value, so a prefix that most
conversations share is spread over as many parts as it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.llm.ragged import offsets_of, run_indices
from telerelay.llm.storage import write_shared

DIGEST = 16  # bytes of a turn's digest
TURNS_PER_PART = 400_000
NODE_SCHEMA = (
    "node binary, parent_node binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, end_from long, ends string, ends_sha256 string"
)


def conversation_strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, turns, chars)``: the digests of a conversation's turns as one string, and each text's length.

    Only digests are shuffled.  A conversation is one row of about 24 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), F.length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("turns"), F.col("t.chars").alias("chars"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * DIGEST] == b[: middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_ids(turns: bytes, depth: int) -> list[bytes]:
    """An identifier for each prefix of a conversation up to ``depth`` turns, the empty one first."""
    digest = hashlib.md5()
    ids = [digest.digest()]
    for i in range(depth):
        digest.update(turns[i * DIGEST : (i + 1) * DIGEST])
        ids.append(digest.digest())
    return ids


def compact_trie(lcp: list[int], lengths: list[int], members: list[int], first: list[int], leaf: list[int], saved: list[int], shared: list[int]) -> np.ndarray:
    """Stretches of nodes with the same members, by union-find over LCPs in descending depth.

    Each row is (first conversation, last one, depth of the lowest node, depth
    above the highest node, members, least id, leaves, children of the lowest
    node, sum of ``saved`` and of ``shared`` at the unions, row of the parent).
    """
    count = len(lengths)
    root, last, top, children = list(range(count)), list(range(count)), list(lengths), [0] * count
    members, first, leaf, saved = list(members), list(first), list(leaf), list(saved)
    row_of, rows = list(range(count)), [None] * count

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def finish(c: int, above: int, parent: int) -> None:
        rows[row_of[c]] = (c, last[c], top[c], above, members[c], first[c], leaf[c], children[c], saved[c], parent)

    for i in (np.argsort(-np.array(lcp[1:], np.int64), kind="stable") + 1).tolist():
        left, depth = find(i - 1), lcp[i]
        if top[left] > depth:  # the union makes a new branching node
            finish(left, depth, len(rows))
            row_of[left], top[left], children[left] = len(rows), depth, 1
            rows.append(None)
        finish(i, depth, row_of[left])
        root[i], last[left] = left, last[i]
        members[left] += members[i]
        first[left] = min(first[left], first[i])
        leaf[left] += leaf[i]
        children[left] += 1
        saved[left] += saved[i] + shared[i]
    finish(0, -1, -1)
    return np.array(rows, np.int64)


def part_nodes(ids: np.ndarray, turns: list[bytes], chars: pa.ListArray, before: int, after: int) -> pa.RecordBatch:
    """All nodes of one part, whose conversations are sorted by ``turns``, then id.

    ``before`` and ``after`` are the LCPs with the neighbouring parts, -1 at the ends.
    """
    distinct = [0] + [i for i in range(1, len(turns)) if turns[i] != turns[i - 1]]
    bounds = np.array([*distinct, len(turns)])
    keys = [turns[i] for i in distinct]
    lengths = np.array([len(k) // DIGEST for k in keys])
    lcp = np.array([before, *map(common_turns, keys, keys[1:])])
    members = np.diff(bounds)
    # so_far[at[i] + k]: characters in the first k turns of conversation i.
    values, starts = chars.values.to_numpy(), chars.offsets.to_numpy()[distinct].astype(np.int64)
    at = offsets_of(lengths + 1)[:-1]
    so_far = np.zeros(int(lengths.sum()) + len(keys), np.int64)
    totals = offsets_of(values[run_indices(starts, lengths)])
    own = offsets_of(lengths)[:-1]
    so_far[:] = totals[run_indices(own, lengths + 1)] - np.repeat(totals[own], lengths + 1)
    whole, shared = so_far[at + lengths], so_far[at + np.maximum(lcp, 0)]
    leaf = np.append(lcp[1:], after) < lengths
    first_id = ids[bounds[:-1]]
    rows = compact_trie(lcp.tolist(), lengths.tolist(), members.tolist(), first_id.tolist(), leaf.astype(int).tolist(), ((members - 1) * whole).tolist(), shared.tolist())
    start, last, low, above, n, conv_id, leaves, children, saved, parent = rows.T

    # One node for each depth of a stretch, the lowest first.
    run = np.repeat(np.arange(len(rows)), low - above)
    depth = low[run] - (np.arange(len(run)) - np.repeat(offsets_of(low - above)[:-1], low - above))
    lowest, highest = depth == low[run], depth == above[run] + 1
    start, last = start[run], last[run]
    from_left, from_right = (start == 0) & (depth <= before), (last == len(keys) - 1) & (depth <= after)
    upper = np.maximum(depth - 1, 0)
    saved = saved[run] - n[run] * so_far[at[start] + upper] + so_far[at[start] + np.maximum(lcp[start], upper)]
    children = np.where(lowest, children[run], 1) - ((start == 0) & (before > depth))
    parent_id = np.where(highest, conv_id[parent[run]], conv_id[run])

    left_ids, right_ids = prefix_ids(keys[0], max(before, 0)), prefix_ids(keys[-1], max(after, 0))
    node, parent_node = [None] * len(run), [None] * len(run)
    open_above = ((start == 0) | highest) & (depth <= before + 1) | (depth <= after + 1)
    for i in np.flatnonzero(open_above).tolist():
        d, a, b = int(depth[i]), int(start[i]), int(last[i])
        if from_left[i] or from_right[i]:
            node[i] = left_ids[d] if from_left[i] else right_ids[d]
        if d and common_turns(keys[a], keys[0]) >= d - 1 <= before:
            parent_node[i] = left_ids[d - 1]
        elif d and common_turns(keys[b], keys[-1]) >= d - 1 <= after:
            parent_node[i] = right_ids[d - 1]

    ends, digests, end_from = [None] * len(run), [hashlib.sha256(b"").hexdigest()] * len(run), [None] * len(run)
    for i in np.flatnonzero(depth == lengths[start]).tolist():
        a = start[i]
        listed = ",".join(map(str, ids[bounds[a] : bounds[a + 1]].tolist()))
        if node[i] is None:
            digests[i] = hashlib.sha256(listed.encode()).hexdigest()
        else:
            ends[i], end_from[i] = listed, int(ids[bounds[a]])
    columns = [
        pa.array(node, pa.binary()), pa.array(parent_node, pa.binary()), pa.array(conv_id[run]), pa.array(depth),
        pa.array(parent_id, mask=depth == 0), pa.array(n[run]), pa.array(children), pa.array(leaves[run]), pa.array(saved),
        pa.array(end_from, pa.int64()), pa.array(ends, pa.string()), pa.array(digests),
    ]
    return pa.RecordBatch.from_arrays(columns, ["node", "parent_node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_from", "ends", "ends_sha256"])


def part_edges(parts: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part its LCPs with the parts before and after it; two conversations per part reach the driver."""
    ends = sorted(parts.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high")).collect())
    shared = [-1, *(common_turns(bytes(a.high), bytes(b.low)) for a, b in zip(ends, ends[1:])), -1]
    return {row.part: (shared[i], shared[i + 1]) for i, row in enumerate(ends)}


def merged_reports(reports: DataFrame) -> DataFrame:
    """One row per node that several parts share, from their reports."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([total | {"ends_sha256": ends.hexdigest()}], schema)

        total, ends, some = None, None, False
        for batch in batches:
            schema = batch.schema
            for report in batch.to_pylist():
                if total is None or report["node"] != total["node"]:
                    if total is not None:
                        yield finished()
                    total, ends, some = report | {"ends": None}, hashlib.sha256(), False
                else:
                    total["conv_id"] = min(total["conv_id"], report["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        total[name] += report[name]
                if report["ends"] is not None:
                    ends.update(("," * some + report["ends"]).encode())
                    some = True
        if total is not None:
            yield finished()

    return reports.repartition("node").sortWithinPartitions("node", "end_from").mapInArrow(run, NODE_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns, with who shares it and what that can save.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` (``conv_id``) adds conversations that may
    have no turn.  Turns are ordered by ``turn``, null first; turns with the
    same number have a fixed order of their own, and repeated rows are turns as
    well.  A null role or text counts as empty, and rows without a ``conv_id``
    belong to no conversation.  An empty table has no trie.

    Per node: ``conv_id`` is its smallest member and ``parent_conv_id`` its
    parent's; ``depth`` counts turns; ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, children and childless nodes below;
    ``saved_tokens`` are the characters below that a cache of prefixes need not
    process again; ``ends_sha256`` identifies the members that end here.
    """
    spark = turns.sparkSession
    strings = write_shared(conversation_strings(turns, conversations), "conversations")
    total = strings.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    count = max(spark.sparkContext.defaultParallelism, total // TURNS_PER_PART)
    ordered = strings.repartitionByRange(count, "turns", "conv_id").withColumn("part", F.spark_partition_id())
    parts = write_shared(ordered, "ordered_conversations")
    edges = part_edges(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            chars = table.column("chars").combine_chunks()
            return part_nodes(table.column("conv_id").to_numpy(), table.column("turns").to_pylist(), chars, *edges[current])

        current, held = None, []
        for batch in batches:
            part = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if current != part[a] and held:
                    yield finished()
                    held = []
                current = int(part[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield finished()

    nodes = write_shared(parts.repartition(count, "part").sortWithinPartitions("part", "turns", "conv_id").mapInArrow(run, NODE_SCHEMA), "nodes")
    merged = write_shared(merged_reports(nodes.where("node is not null")), "shared_nodes")
    returned = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("least"))
    own = nodes.where("node is null")
    below = merged.where("parent_node is not null").union(own.where("parent_node is not null"))
    below = below.join(parents, "parent_node").withColumn("parent_conv_id", F.col("least"))
    alone = merged.where("parent_node is null").union(own.where("parent_node is null"))
    return alone.select(returned).union(below.select(returned))
