import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from telerelay.llm import embedding_dedup, exact_dedup, passage_dedup, simhash
from telerelay.llm.embedding_dedup import near_duplicate_vectors
from telerelay.llm.exact_dedup import build_directory, exact_duplicate_groups
from telerelay.llm.passage_dedup import remove_repeated_passages
from telerelay.llm.simhash import covering_masks, near_duplicate_groups


def least_reachable(ids, linked):
    """Components by brute force over all pairs."""
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if component[b] < component[a] and linked(a, b):
                    component[a], changed = component[b], True
    return component


def words(seed, count):
    random = np.random.default_rng(seed)
    return [f"w{n}" for n in random.integers(0, 10_000, count)]


@pytest.mark.parametrize("bucket_bytes", [exact_dedup.BUCKET_BYTES, 64])
def test_exact_copies(documents, bucket_bytes):
    texts = ["Same É", "same É", "same é", None, "", "z" * 100_000, "Z" * 100_000, *["hot"] * 40]
    rows = exact_duplicate_groups(documents(texts), bucket_bytes).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts, 1):
        groups[(text or "").encode().lower()].append(i)
    assert len(rows) == len(texts)
    for row in rows:
        key = (texts[row.doc_id - 1] or "").encode().lower()
        assert (row.keep_id, row.group_size) == (max(groups[key]), len(groups[key]))
        assert row.kept == (row.doc_id == row.keep_id) and row.text_sha256 == hashlib.sha256(key).hexdigest()
    assert exact_duplicate_groups(documents(["x"]).limit(0)).collect() == []


def test_directory_splits_only_overfull_buckets():
    directory = build_directory(np.array([9, 9, 1, 1, 1, 1, 1, 1]), 10)
    assert len(directory) == 8
    assert len(set(directory[:2])) == 2 and len(set(directory[4:])) == 1 and directory[0] != directory[4]


def test_masks_cover_every_three_bits():
    masks = covering_masks(3)
    random = np.random.default_rng(1)
    for _ in range(3000):
        bits = sum(1 << int(b) for b in random.choice(64, 3, replace=False))
        assert any(mask & bits == 0 for mask in masks)


def fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_block", [8192, 3])
def test_near_copies(documents, monkeypatch, bucket_block):
    # The small block spreads the bucket of a mask over several tasks.
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", bucket_block)
    base = words(3, 400)
    texts = [None, "", "one", "One", "one two", " ".join(base)]
    texts += [" ".join([*base[:i], "edit", *base[i + 1 :]]) for i in range(0, 400, 20)] + [" ".join(words(i, 50)) for i in range(10, 20)]
    rows = near_duplicate_groups(documents(texts)).collect()
    prints = {i: fingerprint(text) for i, text in enumerate(texts, 1)}
    want = least_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(set(want.values())) < len(texts) - 5
    assert near_duplicate_groups(documents(["x"]).limit(0)).collect() == []


def test_near_copies_among_vectors(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + random.normal(size=32) * 0.12 * (i % 4)).tolist(), i % 2) for i in range(240)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors, 0.93).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:240]}
    linked = lambda a, b: a in unit and b in unit and a != b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93
    want = least_reachable([r[0] for r in rows], linked)
    assert {i: r.n_links for i, r in got.items()} == {i: sum(linked(i, j) for j in want) for i in want}
    assert {i: r.component_id for i, r in got.items()} == want
    assert near_duplicate_vectors(vectors.limit(0), 0.93).collect() == []
    assert [r.n_links for r in near_duplicate_vectors(vectors.where("vec_id in (0, 12)"), 0.5).collect()] == [1, 1]


@pytest.mark.parametrize("chunk_bits", [8, 17])
def test_links_among_many_vectors(spark, monkeypatch, chunk_bits):
    # Small blocks, so that a bucket is compared by several tasks; made-up vectors with copies and a busy label.
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "LEAST_CHUNK_BITS", chunk_bits)
    random = np.random.default_rng(chunk_bits)
    centres = random.normal(size=(300, 48))
    which = random.integers(0, 300, 3000) * (random.random(3000) < 0.9)
    matrix = centres[which] + random.normal(size=(3000, 48)) * random.choice([0, 0.1, 0.2, 0.3], 3000)[:, None]
    vectors = spark.createDataFrame([(i, row.tolist(), int(which[i] % 7 == 3)) for i, row in enumerate(matrix)], "vec_id long, embedding array<double>, label int")
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    label = which % 7 == 3
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    got = np.array([r.n_links for r in near_duplicate_vectors(vectors, 0.93).orderBy("vec_id").collect()])
    want = linked.sum(axis=1) - 1
    assert (got <= want).all() and got.sum() >= 0.99 * want.sum()


def test_chunks_widen_with_the_table():
    for rows in (10**4, 10**5, 10**6):
        (narrow, few), (wide, more) = embedding_dedup.table_layout(rows, 0.93), embedding_dedup.table_layout(10 * rows, 0.93)
        assert 2.5 * few * rows / 2**narrow > more * 10 * rows / 2**wide


@pytest.mark.parametrize("set_fragments", [2000, 2])
def test_repeated_passages(documents, monkeypatch, set_fragments):
    monkeypatch.setattr(passage_dedup, "SET_FRAGMENTS", set_fragments)
    passage = " ".join(words(5, 60))
    texts = [None, "", "x" * 199, "a" * 201, "ab" * 300, "é" * 150, " ".join(words(6, 3000)), passage[:230], passage]
    texts += [" ".join([*words(i, 40), passage, *words(i + 50, 40)]) for i in range(20, 32)] + ["copy " * 60] * 3
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = remove_repeated_passages(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = data[row.doc_id - 1]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 199):
            if counts[own[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert sum(r.stop - r.start for r in row.removed) == gone.sum() and row.n_bytes == len(own)
    assert remove_repeated_passages(documents(["x"]).limit(0)).collect() == []


def test_fragments_of_long_texts_have_the_same_strings_in_any_window(monkeypatch):
    texts = [b"", b"x" * 150, " ".join(words(1, 900)).encode(), b"y" * 400, b"", " ".join(words(2, 500)).encode()]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])

    def anchor_of_string():
        parts = passage_dedup.fragments_by_window(data, offsets, 200)
        found = [(start + i, anchor) for part in parts for start, strings, anchor in zip(*(x.tolist() for x in part)) for i in range(strings)]
        assert len(dict(found)) == len(found)
        return dict(found)

    whole = anchor_of_string()
    assert len(whole) == sum(max(len(text) - 199, 0) for text in texts)
    for window in (200, 256, 1000, 4096):
        monkeypatch.setattr(passage_dedup, "WINDOW_BYTES", window)
        assert anchor_of_string() == whole
