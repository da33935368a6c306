"""The columns of the ready-to-run jobs over a small table with odd rows, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from telerelay.llm import queries
from telerelay.llm.tokenize import tokenizer_path

sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(folder):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_encoded_documents(spark, folder, texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = by_id(queries.encode_documents(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want = (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
        assert tuple(rows[doc_id])[1:] == want


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.encode().lower()].append(doc_id)
    want = {i: (i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert {i: tuple(r) for i, r in by_id(queries.find_exact_duplicates(spark, folder)).items()} == want


def test_fingerprints(spark, folder, texts):
    rows = by_id(queries.find_near_duplicates(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        votes = [sum(h >> bit & 1 for h in [xxhash.xxh64_intdigest(s, 42) for s in shingles]) for bit in range(64)] if len(shingles) < 200 else None
        if votes:
            assert rows[doc_id].fingerprint == f"{sum(1 << b for b, n in enumerate(votes) if 2 * n > len(shingles)):016x}"
        assert rows[rows[doc_id].component_id].component_id == rows[doc_id].component_id <= doc_id


def test_secrets(spark, folder, texts):
    kinds = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    rows = by_id(queries.find_secrets(spark, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        found = sorted((m.start(), i, kind, m.end()) for i, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if fits(m))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        row = rows[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[2] == kind for f in found) for kind in kinds)
        assert row.base_sha256 == sha(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}


def test_packed_documents(spark, folder, texts):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokens = {i: [*library.encode(text, add_special_tokens=False).ids, 0] for i, text in texts.items()}
    rows = queries.pack_documents(spark, folder).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        part = tokens[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in part))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    assert {i: sum(p[2] for p in found) for i, found in pieces.items()} == {i: len(t) for i, t in tokens.items()}
    assert all(sorted(found) == [(k, 2048 * k, min(2048, len(tokens[i]) - 2048 * k)) for k in range(len(found))] for i, found in pieces.items())
    for found in places.values():
        ends = [0]
        for offset, length in sorted(found):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
