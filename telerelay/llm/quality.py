"""Quality of documents from random-indexing word vectors and a small network.

Every word has a sparse random *index vector*.  A word's own vector is the sum
of the index vectors of the words around it, gathered over the training texts,
so words used alike get similar vectors.  A document is the mean of its words'
vectors, and a two-layer network turns it into a probability, calibrated by a
temperature on texts that the network did not see.

Words too rare to have a vector are replaced by their shape (``Aa.``,
``a***``), and a word that repeats the one before it by a mark of its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from telerelay.llm.ragged import offsets_of, text_slices
from telerelay.llm.toxicity import segment_sums

DIMENSIONS = 64
INDEX_NONZEROS = 8
WINDOW = 2
LEAST_COUNT = 20
HIDDEN = 32
EPOCHS = 60
BATCH = 64
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 16_384  # whose vectors are in memory together
REPEAT, OTHER = 0, 1  # the first words of each vocabulary
SHAPES = ((re.compile(r"[^\W\d_]*[^\WA-Z\d_][^\W\d_]*"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "0"))


def shape_of(word: str) -> str:
    """Letters in runs as ``A`` (all capitals) or ``a``, digits as ``0``, other signs as they are."""
    for pattern, mark in SHAPES:
        word = pattern.sub(mark, word)
    return word[:12]


@dataclass
class QualityModel:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    prior: float = 0.0  # log odds of the labels at large against those of the sample

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh(pooled @ w1 + b1) @ w2 + b2)[:, 0]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of label 1 for each text, empty ones included."""
        logits = self.logits(pooled_vectors(texts, self.vocabulary, self.vectors))
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature + self.prior, -500, 500)))


def word_codes(texts: pa.Array, vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words as numbers in the vocabulary, and the number of words per text."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    numbers = np.array([vocabulary[w] if w in vocabulary else vocabulary.get(shape_of(w), OTHER) for w in distinct], np.int64)
    slots = coded.indices.to_numpy()
    counts = pc.list_value_length(lists).to_numpy()
    codes = numbers[slots] if len(slots) else np.zeros(0, np.int64)
    again = np.zeros(len(slots), bool)
    again[1:] = slots[1:] == slots[:-1]
    first = offsets_of(counts)[:-1]
    again[first[first < len(slots)]] = False
    codes[again] = REPEAT
    return codes, counts


def pooled_vectors(texts: pa.Array, vocabulary: dict[str, int], vectors: np.ndarray) -> np.ndarray:
    """The mean of the vectors of each text's words, looked up for a bounded number of words at a time."""
    codes, counts = word_codes(texts, vocabulary)
    bounds = offsets_of(counts)
    sums = np.zeros((len(counts), vectors.shape[1]))
    for start in range(0, len(codes), WORDS_AT_ONCE):
        stop = min(start + WORDS_AT_ONCE, len(codes))
        first, last = np.searchsorted(bounds, start, side="right") - 1, np.searchsorted(bounds, stop)
        within = np.diff(np.clip(bounds[first : last + 1], start, stop))
        sums[first:last] += segment_sums(vectors[codes[start:stop]], within)
    return sums / np.maximum(counts, 1)[:, None]


def random_index_vectors(texts: pa.Array, random: np.random.Generator) -> tuple[dict[str, int], np.ndarray]:
    """The vocabulary of the texts and a vector of unit length for each of its words."""
    words = pc.utf8_split_whitespace(texts).flatten()
    counted = pc.value_counts(words)
    names, counts = counted.field(0).to_pylist(), counted.field(1).to_numpy()
    totals: dict[str, int] = {}
    for name, count in zip(names, counts.tolist()):
        key = name if count >= LEAST_COUNT else shape_of(name)
        totals[key] = totals.get(key, 0) + count
    vocabulary = {"\0repeat": REPEAT, "\0other": OTHER}
    vocabulary |= {w: i for i, w in enumerate((w for w in sorted(totals) if totals[w] >= LEAST_COUNT), len(vocabulary))}
    index = np.zeros((len(vocabulary), DIMENSIONS), np.float32)
    places = random.random(index.shape).argsort(axis=1)[:, :INDEX_NONZEROS]
    np.put_along_axis(index, places, random.choice([-1.0, 1.0], places.shape), axis=1)
    context = np.zeros(index.shape)
    for start in range(0, len(texts), 64):
        codes, counts = word_codes(texts.slice(start, 64), vocabulary)
        text = np.repeat(np.arange(len(counts)), counts)
        around = np.zeros((len(codes), DIMENSIONS), np.float32)
        for distance in range(1, WINDOW + 1):
            same = (text[distance:] == text[:-distance])[:, None]
            around[distance:] += index[codes[:-distance]] * same
            around[:-distance] += index[codes[distance:]] * same
        order = np.argsort(codes, kind="stable")
        context += segment_sums(around[order], np.bincount(codes, minlength=len(context)))
    return vocabulary, (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def train_quality(texts: pa.Array, quality: np.ndarray, share_of_ones: float, seed: int = 11) -> QualityModel:
    """Fit word vectors, network and temperature; a fifth of the texts serves the temperature.

    ``share_of_ones`` is the share of label 1 among all labels, whatever it is
    in the sample.
    """
    random = np.random.default_rng(seed)
    vocabulary, vectors = random_index_vectors(texts, random)
    scale = 1 / np.sqrt(DIMENSIONS)
    layers = [random.normal(0, 4 * scale, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.2, (HIDDEN, 1)), np.zeros(1)]
    model = QualityModel(vocabulary, vectors, layers)
    ones = int(quality.sum())
    if not 0 < ones < len(quality):  # nothing to tell apart
        layers[2][:] = 0
        layers[3][:] = np.log((ones + 1) / (len(quality) - ones + 1))
        return model
    pooled = np.concatenate([pooled_vectors(texts.slice(i, 256), vocabulary, vectors) for i in range(0, len(texts), 256)])
    shuffled = random.permutation(len(quality))
    aside, fit = np.split(shuffled, [len(quality) // 5])
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in layers]
    step = 0
    for epoch in range(EPOCHS):
        for batch in np.array_split(random.permutation(fit), max(1, len(fit) // BATCH)):
            step += 1
            x, w2 = pooled[batch], layers[2]
            hidden = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ w2 + layers[3]))) - quality[batch, None]) / len(batch)
            back = error @ w2.T * (1 - hidden**2)
            slopes = [x.T @ back + 1e-5 * layers[0], back.sum(0), hidden.T @ error + 1e-5 * w2, error.sum(0)]
            for layer, slope, (mean, square) in zip(layers, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                layer -= 0.01 * (1 - epoch / EPOCHS) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    logits, truth = model.logits(pooled[aside]), quality[aside]
    losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 20, 60).tolist()}
    model.temperature = min(losses, key=losses.get)
    known = min(max(share_of_ones, 1e-3), 1 - 1e-3)
    model.prior = float(np.log(known / (1 - known)) - np.log(ones / (len(quality) - ones)))
    return model


def quality_scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to the probability that each whole text is of good quality.

    A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = text_slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES)
            scores = [shared.value.probabilities(part.column(0)) for part in parts]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score
