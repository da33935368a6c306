"""Toxicity of documents from bags of character n-grams.

A word's vector is the mean of the vectors of its character n-grams, a
document's is the mean over its words, and a linear softmax turns it into a
probability.  All vectors are trained jointly with the softmax.  A misspelling
that was never seen shares most n-grams with its word and so most of its
vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from telerelay.llm.ragged import offsets_of, run_indices, text_slices

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAM_SIZES = (3, 4, 5)
LEAST_TEXTS = 20  # n-grams of fewer training texts keep a zero vector
STEPS = 150
DECAY = 0.00003
TOXIC_SHARE = 1 / 3  # weight of the toxic texts in training, however rare they are


@dataclass
class ToxicityModel:
    vectors: np.ndarray  # one row per n-gram bucket
    weights: np.ndarray  # dimensions x 2 classes
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty text has the bias's."""
        words, slots, lengths = distinct_words(texts)
        word_vectors = np.zeros((len(words), self.vectors.shape[1]), np.float32)
        for start in range(0, len(words), 50_000):
            grams, counts = ngram_buckets(words.slice(start, 50_000))
            word_vectors[start : start + len(counts)] = segment_sums(self.vectors[grams], counts) / np.maximum(counts, 1)[:, None]
        pooled = segment_sums(word_vectors[slots], lengths) / np.maximum(lengths, 1)[:, None]
        return softmax(pooled @ self.weights + self.bias)[:, 1]


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def segment_sums(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run gives zeros."""
    out = np.zeros((len(lengths), rows.shape[1]), np.float64)
    some = lengths > 0
    if some.any():
        out[some] = np.add.reduceat(rows, offsets_of(lengths)[:-1][some], axis=0, dtype=np.float64)
    return out


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-case words of the texts, each word's number in them, and words per text."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    empty = pc.equal(pc.binary_length(flat), 0)
    counts = pc.list_value_length(lists).to_numpy()
    if pc.any(empty).as_py():  # around the words of a text
        keep = ~empty.to_numpy(zero_copy_only=False)
        counts = np.diff(offsets_of(keep)[offsets_of(counts)])
        flat = flat.filter(pa.array(keep))
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), counts


def ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's character n-grams, with marks at its ends, and how many each word has."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    letters = np.frombuffer("".join(f"<{word}>" for word in words.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    place = np.arange(len(letters))
    word = np.repeat(np.arange(len(lengths)), lengths)
    grams, owners = [], []
    code = np.zeros(len(letters), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        code = code[: len(letters) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1 :]
        if size in NGRAM_SIZES:
            inside = place[: len(code)] + size <= ends[: len(code)]
            mixed = code[inside] * np.uint64(0xD6E8FEB86659FD93)
            grams.append((mixed >> np.uint64(64 - (BUCKETS - 1).bit_length())).astype(np.int64))
            owners.append(word[: len(code)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(grams)[order], np.bincount(owner, minlength=len(lengths))


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (text, n-gram bucket, weight) of the matrix that averages n-grams over each text."""
    rows, columns, shares = [], [], []
    for start in range(0, len(texts), 64):
        words, slots, lengths = distinct_words(texts.slice(start, 64))
        grams, counts = ngram_buckets(words)
        starts, ends = offsets_of(counts), offsets_of(lengths)
        for i, (first, stop) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            used, times = np.unique(slots[first:stop], return_counts=True)
            share = np.repeat(times / max(1, stop - first) / np.maximum(counts[used], 1), counts[used])
            buckets, which = np.unique(grams[run_indices(starts[used], counts[used])], return_inverse=True)
            rows.append(np.full(len(buckets), start + i, np.int32))
            columns.append(buckets.astype(np.int32))
            shares.append(np.bincount(which, share, len(buckets)).astype(np.float32))
    return tuple(np.concatenate(x) for x in (rows, columns, shares))


def train_toxicity(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax together, by accelerated gradient steps over all texts.

    The vectors of rare n-grams move faster, by the root of their mean share,
    and shares are centred; both make a few words count in a long text.
    """
    random = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    weights = random.normal(size=(DIMENSIONS, 2))
    weights /= np.linalg.norm(weights[:, 1] - weights[:, 0])
    bias = np.log([1 - TOXIC_SHARE, TOXIC_SHARE])
    count = int(toxic.sum())
    if not 0 < count < len(toxic):  # nothing to tell apart
        return ToxicityModel(vectors, weights, np.log([len(toxic) - count + 1, count + 1]))
    row, bucket, share = _bags(texts)
    used = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS) >= LEAST_TEXTS)
    number = np.full(BUCKETS, -1, np.int32)
    number[used] = np.arange(len(used))
    column = number[bucket]
    known = column >= 0
    row, column, share = row[known], column[known], share[known]
    del bucket, known

    def weighted(values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
        """The matrix of shares, or its transpose, times ``values``; a part at a time, to save memory."""
        total, values = np.zeros(size), values.astype(np.float32)
        for i in range(0, len(share), 1 << 20):
            part = slice(i, i + (1 << 20))
            total += np.bincount(target[part], share[part] * values[source[part]], size)
        return total

    mean = weighted(np.ones(len(toxic)), row, column, len(used)) / len(toxic)
    scale = (1 / np.sqrt(mean)).astype(np.float32)
    share *= scale[column]
    centre = mean * scale
    importance = np.where(toxic == 1, TOXIC_SHARE / count, (1 - TOXIC_SHARE) / (len(toxic) - count))

    def logits_of(v: np.ndarray) -> np.ndarray:
        return weighted(v, column, row, len(toxic)) - centre @ v

    def slopes_of(error: np.ndarray) -> np.ndarray:
        return weighted(error, row, column, len(used)) - centre * error.sum()

    probe = random.normal(size=len(used))
    for _ in range(8):  # the steepest direction bounds the step
        probe = slopes_of(importance * logits_of(probe / np.linalg.norm(probe)))
    steepest = np.linalg.norm(probe) / 4
    own = ahead = random.normal(0, 1e-3, (len(used), DIMENSIONS))
    pace = 1.0
    for _ in range(STEPS):
        across = weights[:, 1] - weights[:, 0]
        chance = softmax(np.outer(logits_of(ahead @ across), [0, 1]) + bias)[:, 1]
        error = importance * (chance - toxic)
        slope = slopes_of(error)
        # A change of a document's logit needs a change of vectors along the softmax's axis.
        new = ahead - (np.outer(slope, across) / steepest + DECAY * ahead) / (across @ across)
        turn = ahead.T @ slope / (steepest * (1 + (ahead**2).sum()))
        weights += np.outer(turn, [0.5, -0.5])
        bias += error.sum() * np.array([2.0, -2.0])
        following = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, own, pace = new + (pace - 1) / following * (new - own), new, following
    vectors[used] = own * scale[:, None]
    return ToxicityModel(vectors, weights, bias - centre @ own @ weights)


def toxicity_scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to the probability that each whole text is toxic.

    A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = text_slices(pa.record_batch([texts], ["text"]), "text")
            scores = [shared.value.probabilities(part.column(0)) for part in parts]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score
