"""Spelling variants: words that differ by one letter, and the usual form of each.

Two words are near if one becomes the other by inserting, deleting or replacing
one letter.  A word's form is its most frequent near word, if that is much more
frequent than the word itself.

Near words are found in a bit-sliced index of the vocabulary: for each position
and letter a bitset of the words that have the letter there.  All queries walk
through their letters together.  At each step they keep the set of words that
agree so far, the set that differs in one letter, and the set that has one
letter more, which is looked up one position further on.

Near words agree in their first half or in their second one.  So the vocabulary
is dealt out by halves, and each word meets only those that share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.llm.block_pairs import WHOLE, may_pair, pair_parts
from telerelay.llm.storage import write_shared

WORD = "[A-Za-zÀ-ÿ]"
INDEX_WORDS = 2048  # words of an index, whose bitsets should stay in the processor's cache
FRONT, BACK = 0, 1  # which half near words share


def vocabulary(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``(word, n)``: the runs of letters in all texts, A-Z in lower case, with their number."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{WORD}{{{least_length},}}"), F.lit(0))).alias("run"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_pairs(words: list[str], length: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words among words of ``length`` and one more letter, in both directions.

    Only pairs that share the given half are found, and those that share both
    count for the front.  Pairs of two longer words are left out.
    """
    letters, codes = np.unique(np.array(words, f"U{length + 1}").view(np.uint32).reshape(len(words), -1), return_inverse=True)
    codes = codes.reshape(len(words), -1)
    longer = np.fromiter(map(len, words), np.int64, len(words)) > length
    width = -(-len(words) // 64)

    def bitset(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=-1, bitorder="little")
        return np.pad(packed, [(0, 0)] * (rows.ndim - 1) + [(0, width * 8 - packed.shape[-1])]).view(np.uint64)

    slices = lambda place: bitset(codes[:, place] == np.arange(len(letters))[:, None])
    queries = np.flatnonzero(~longer)
    equal = np.full((len(queries), width), ~np.uint64(0))  # no error so far
    replaced, extra = np.zeros_like(equal), np.zeros_like(equal)  # one error
    middle, here = length // 2, slices(0)
    for place in range(length):
        following = slices(place + 1)
        letter = codes[queries, place]
        same = here[letter]
        replaced &= same
        if (place >= middle) == (half == FRONT):  # an error may be here
            replaced |= equal & ~same
            extra |= equal
        extra &= following[letter]
        equal &= same
        if place == middle - 1:
            front = equal.copy()
        here = following
    if half == FRONT:
        extra |= equal
    else:
        extra &= ~front
    found = (replaced & bitset(~longer)) | (extra & bitset(longer))
    row, cell = np.nonzero(found)
    bits = np.unpackbits(found[row, cell].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    a, b = queries[row[at]], cell[at] * 64 + bit
    more = longer[b]
    return np.concatenate([a, b[more]]), np.concatenate([b, a[more]])


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word with near ones, the most frequent of which is ``form``."""
    # Words of a length meet each other, and those with one letter more.
    size = F.length("word")
    met = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(F.col("length") >= least_length)
    middle = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.substring("word", F.lit(1), middle), F.substring("word", middle - F.col("length"), F.col("length")))
    dealt = met.select("word", "n", "length", F.posexplode(halves).alias("half", "letters"))
    keyed = dealt.select("word", "n", "length", "half", F.xxhash64("length", "half", "letters").alias("group"))
    parts = pair_parts(keyed, "group", "word", INDEX_WORDS // 2)

    def found(rows: pa.Table) -> pa.RecordBatch:
        # By falling frequency: the first near word is the form.
        rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
        texts, role, n = rows.column("word").to_pylist(), rows.column("role").to_numpy(), rows.column("n").to_numpy()
        a, b = near_pairs(texts, rows.column("length")[0].as_py(), rows.column("half")[0].as_py())
        meet = may_pair(role[a], role[b])
        a, b = a[meet], b[meet]
        best, count = np.full(len(texts), len(texts)), np.bincount(a, minlength=len(texts))
        np.minimum.at(best, a, b)
        some = np.flatnonzero(count)
        best = best[some].tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array([texts[i] for i in some.tolist()], pa.string()), pa.array(count[some]), pa.array([texts[i] for i in best], pa.string()), pa.array(n[best] if len(some) else n[:0])],
            ["word", "n_near", "form", "form_n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Small parts share an index, as only words with an equal half can be near in it."""
        held, size, kind, was_split = [], 0, None, False
        for batch in batches:
            table = pa.Table.from_batches([batch])
            columns = [table.column(c).to_numpy() for c in ("length", "half", "part")]
            roles = table.column("role").to_numpy()
            cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
            cuts = [0, *cuts.tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                new, split = tuple(int(c[a]) for c in columns), bool(roles[a] != WHOLE)
                if held and new != kind and (split or was_split or new[:2] != kind[:2] or size + b - a > INDEX_WORDS):
                    yield found(pa.concat_tables(held))
                    held, size = [], 0
                kind, was_split = new, split
                held.append(table.slice(a, b - a))
                size += b - a
        if held:
            yield found(pa.concat_tables(held))

    rows = parts.repartition("part").sortWithinPartitions("length", "half", "part")
    near = rows.mapInArrow(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each row of ``forms`` (``word``, ``form``): where its forms lead to in the end.

    Every step doubles how far a word looks ahead, and forms never lead in a circle.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = write_shared(roots.join(onward, "root", "left"), "forms")
        roots = stepped.select("word", F.coalesce("further", "root").alias("root"))
        if stepped.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of the texts of ``docs``.

    ``docs`` has ``text``; other columns are ignored, and null and empty texts
    have no words.  Words have at least ``least_length`` letters and occur
    ``least_count`` times.  ``n_near`` counts all near words.  ``form`` is the
    most frequent of them, the first in order if several are, and null unless
    it is at least ``ratio`` times as frequent as the word.  ``root`` is where
    forms lead to from the word, itself if it has none.
    """
    words = write_shared(vocabulary(docs, least_length, least_count), "vocabulary")
    near = write_shared(near_words(words, least_length), "near_words")
    usual = F.col("form_n") >= ratio * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    variants = write_shared(joined, "variants")
    roots = last_forms(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
