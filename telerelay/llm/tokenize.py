"""Encode text columns to token ids and decode ids to text, by a compiled BPE automaton.

``token_encoder`` and ``token_decoder`` return functions from Column to
Column, so they work beside any other columns.  Whole texts are encoded.  A
null text counts as empty and gives an empty list of ids; null ids decode to
an empty text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from telerelay.llm.bpe_automaton import BpeAutomaton, load_automaton
from telerelay.llm.ragged import offsets_of, run_indices, text_slices

# How byte-level BPE cuts text into words where the tokenizer file names no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space beside a space, as the members of a character class.
WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
PIECES_KEPT = 400_000
SLICE_BYTES = 2 << 20  # of texts that are encoded together, which takes a multiple of that in memory


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts; remembers the tokens of pieces that it has met.

    Texts are cut before single spaces, where a word always begins, and each
    distinct piece is normalised, split into words and encoded once.
    """

    def __init__(self, automaton: BpeAutomaton, word_pattern: str, folds_case: bool):
        self.automaton = automaton
        self.words_of = regex.compile(word_pattern).findall
        self.folds_case = folds_case
        self.special = re.compile("(" + "|".join(map(re.escape, automaton.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.slot_of: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (none of them null) in one array, and how many each text has."""
        lists = self._pieces(texts)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slot_of) > PIECES_KEPT:
            self._forget()
        known = np.fromiter(map(self.slot_of.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(known < 0)
        new = [distinct[i] for i in unknown.tolist()]
        self._learn(new)
        known[unknown] = np.fromiter(map(self.slot_of.__getitem__, new), np.int64, len(new))
        slots = known[coded.indices.to_numpy()]
        lengths = self.lengths[slots]
        totals = offsets_of(lengths)[offsets_of(pc.list_value_length(lists).to_numpy())]
        return self.ids[run_indices(self.starts[slots], lengths)], np.diff(totals)

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Each text as pieces that can be encoded apart."""
        if self.folds_case:  # white space only separates words here
            mark, odd = " ", "<[|]"
            marked = pc.replace_substring(texts, "\n", " ")
        else:
            # A character that no text has marks the cuts.
            mark = next(c for c in map(chr, range(0xE000, 0x10FFFF)) if not pc.any(pc.match_substring(texts, c)).as_py())
            odd = f"<[|]| (?:[{WHITE_SPACE}]|$)"
            marked = pc.replace_substring(texts, " ", f"{mark} ")
        rows = pc.match_substring_regex(texts, odd)
        if pc.any(rows).as_py():
            cut = [mark.join(self._cut(text)) for text in texts.filter(rows).to_pylist()]
            marked = pc.replace_with_mask(marked, rows, pa.array(cut, texts.type))
        return pc.split_pattern(marked, mark)

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text with special tokens or with spaces in longer white space."""
        parts = self.special.split(text) if self.automaton.special else [text]
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else re.split(r"(?= \S)", part))]

    def _words(self, piece: str) -> list[str]:
        if self.folds_case:
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece)
            # Letter by letter: str.lower() of a whole word has its own rule for a final sigma.
            piece = "".join(map(str.lower, piece)) if "Σ" in piece else piece.lower()
        return [piece] if piece.isascii() and piece.isalpha() else self.words_of(piece)

    def _learn(self, pieces: list[str]) -> None:
        special = self.automaton.special
        own = [piece for piece in pieces if piece in special]
        pieces = [piece for piece in pieces if piece not in special]
        ids, lengths = [self.ids], [self.lengths]
        for start in range(0, len(pieces), 8192):
            words = [self._words(piece) for piece in pieces[start : start + 8192]]
            found, offsets = self.automaton.encode_words([w.encode() for some in words for w in some])
            ids.append(found)
            lengths.append(np.diff(offsets[offsets_of([len(some) for some in words])]))
        ids.append(np.array([special[piece] for piece in own], np.int32))
        lengths.append(np.ones(len(own), np.int64))
        known = len(self.slot_of)
        self.slot_of.update(zip(pieces + own, range(known, known + len(pieces) + len(own))))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = offsets_of(self.lengths)[:-1]


def load_encoder(path: str) -> TextEncoder:
    """The encoder of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_WORDS)
    normalizers = (spec["normalizer"] or {}).get("normalizers", [])
    return TextEncoder(load_automaton(path), pattern, any(n["type"] == "Lowercase" for n in normalizers))


def encoded_lists(encoder: TextEncoder, texts: pa.Array) -> pa.ListArray:
    """Lists of ids for an array of texts."""
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in text_slices(pa.record_batch([pc.fill_null(texts, "")], ["text"]), "text", SLICE_BYTES):
        found, sizes = encoder.encode(part.column(0))
        ids.append(found)
        counts.append(sizes)
    return pa.ListArray.from_arrays(pa.array(offsets_of(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def decoded_texts(automaton: BpeAutomaton, lists: pa.ListArray) -> pa.Array:
    """The texts of lists of ids."""
    texts: list[str] = []
    for start in range(0, len(lists), 256):
        part = lists.slice(start, 256)
        counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
        labels, sizes = automaton.decode(part.flatten().to_numpy(zero_copy_only=False))
        ends = offsets_of(sizes)[offsets_of(counts)].tolist()
        data = labels.tobytes()
        texts.extend(data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
    return pa.array(texts, pa.string())


def token_encoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function that turns a text column into ``array<int>`` of token ids."""
    shared = spark.sparkContext.broadcast(load_encoder(path))

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            yield encoded_lists(shared.value, array)

    return encode


def token_decoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function that turns ``array<int>`` of token ids into text.

    Bytes that are not UTF-8 become U+FFFD.
    """
    shared = spark.sparkContext.broadcast(load_automaton(path))

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in lists:
            yield decoded_texts(shared.value, ids)

    return decode


def token_round_trip(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function that turns a text column into structs of its ``ids`` and the ``text`` they decode to.

    Does both with one automaton in memory and one pass through Python.
    """
    shared = spark.sparkContext.broadcast(load_encoder(path))

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def code(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            ids = encoded_lists(shared.value, array)
            yield pa.StructArray.from_arrays([ids, decoded_texts(shared.value.automaton, ids)], ["ids", "text"])

    return code
