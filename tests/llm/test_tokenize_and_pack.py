import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from telerelay.llm.packing import pack_sequences, plan_packing
from telerelay.llm.token_pieces import token_pieces
from telerelay.llm.tokenize import token_decoder, token_encoder, token_round_trip, tokenizer_path

TEXTS = [
    None, "", " ", "  a   b\n\n c ", "x \t y z", "a<|endoftext|> b<|endoftext|>", "don't I'LL 12³½", "aaab" * 50, "=" * 99,
    "İstanbul ΣΑΣ é é", "日本 語 🎉🎉", "a\x1cb \x1d c", "one two three " * 2000, "x" * 5000, "same", "same", "\0 nul \0",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizers_library(spark, documents, name):
    path = tokenizer_path(name)
    docs = documents(TEXTS)
    rows = docs.select("text", token_encoder(spark, path)("text").alias("ids")).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids


def test_decoding_gives_the_text_back(spark, documents):
    path = tokenizer_path("byte_bpe_50k.json")
    encode, decode = token_encoder(spark, path), token_decoder(spark, path)
    rows = documents(TEXTS).select("text", encode("text").alias("ids")).select("text", decode("ids").alias("back")).collect()
    assert all(row.back == (row.text or "") for row in rows)


def test_one_pass_equals_encoding_and_decoding(spark, documents):
    path = tokenizer_path("byte_bpe_50k.json")
    code, encode = token_round_trip(spark, path), token_encoder(spark, path)
    docs = documents(TEXTS)
    rows = docs.select("text", code("text").alias("coded"), encode("text").alias("ids")).collect()
    assert all((row.coded.ids, row.coded.text) == (row.ids, row.text or "") for row in rows)
    assert docs.limit(0).select(code("text")).collect() == []


def best_fit_one_by_one(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        at = min(fitting, key=room.__getitem__, default=None)
        if at is None:
            room.append(capacity)
            at = len(room) - 1
        room[at] -= length
    return sorted(room)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_placing_one_by_one(seed):
    random = np.random.default_rng(seed)
    lengths = random.integers(1, [64, 20, 5][seed % 3] + 1, 300).tolist()
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = defaultdict(int)
    plan = plan_packing(counts, 64)
    following = {}
    for step in plan.sort_values(["length", "first_rank"], ascending=[False, False]).itertuples():
        stop = following.get(step.length, counts[step.length])
        for nth in range(stop - step.first_rank):
            used[step.sequence + nth // step.per_sequence] += step.length
        following[step.length] = step.first_rank
    assert sorted(64 - n for n in used.values()) == best_fit_one_by_one(lengths, 64)


def test_packed_sequences_have_no_gaps(spark, documents):
    path = tokenizer_path("word_bpe_49k.json")
    packed = pack_sequences(token_pieces(documents(TEXTS), path, 256, 0), 256).collect()
    library = Tokenizer.from_file(path)
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
        ids = [*library.encode(TEXTS[row.doc_id - 1] or "", add_special_tokens=False).ids, 0]
        part = ids[row.start : row.start + row.length]
        assert row.start == row.piece * 256 and row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_empty_table(spark, documents):
    docs = documents(["x"]).limit(0)
    assert pack_sequences(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), 256, 0), 256).collect() == []
