import hashlib
import random
from collections import defaultdict

from telerelay.llm import prefix_trie as trie


def by_brute_force(conversations):
    """Every node from its definition; conversations are lists of (role, text)."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    below = lambda top: [p for p in members if p[: len(top)] == top]
    children = lambda top: [p for p in members if len(p) == len(top) + 1 and p[:-1] == top]
    saved = lambda p: (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return sorted(
        (
            min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), len(children(p)),
            sum(not children(q) for q in below(p)), sum(map(saved, below(p))), hashlib.sha256(ends(p).encode()).hexdigest(),
        )
        for p in members
    )


def nodes_of(spark, conversations):
    rows = [(c, i if i else None, role, text, "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(turns, ids).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in found)


def test_every_node_of_made_up_conversations(spark, monkeypatch):
    # Many parts, so that shared prefixes and copies reach across them.
    monkeypatch.setattr(trie, "TURNS_PER_PART", 12)
    pick = random.Random(4)
    for vocabulary in (["", "a", "bb🎉"], ["a"], [f"text {i}" for i in range(40)]):
        conversations = {}
        for c in pick.sample(range(1000), 70):
            length = pick.choice([0, 1, 2, 3, 3, 4, 9])
            conversations[c] = [(pick.choice(["user", "assistant"][:1 + i % 2]), pick.choice(vocabulary)) for i in range(length)]
        hot = conversations[min(conversations)]
        conversations |= {c: hot for c in range(2000, 2040)} | {3000: [*hot, ("user", "more")] * 6}
        assert nodes_of(spark, conversations) == by_brute_force(conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert trie.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, 1, "user", "lost"), (7, None, None, None), (7, 1, "user", "x"), (7, 1, "user", "x"), (8, 0, "", "")]
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(found) == [(7, 0), (7, 1), (7, 2), (7, 3)]
    assert (found[7, 1].n_convs, found[7, 1].saved_tokens, found[7, 1].ends_sha256) == (2, 0, hashlib.sha256(b"8").hexdigest())
