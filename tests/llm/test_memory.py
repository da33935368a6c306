"""Working memory of what runs inside tasks, where several tasks share a machine."""

import tracemalloc

import numpy as np
import pyarrow as pa

from telerelay.llm.quality import pooled_vectors
from telerelay.llm.tokenize import encoded_lists, load_encoder, tokenizer_path


def peak_mb(work):
    """The most memory that ``work`` held at once, and its result."""
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1] / 1e6, result
    finally:
        tracemalloc.stop()


def test_word_vectors_of_a_long_text_are_pooled_in_parts():
    vocabulary = {"\0repeat": 0, "\0other": 1, "a": 2, "b": 3}
    vectors = np.random.default_rng(5).normal(size=(4, 64)).astype(np.float32)
    texts = pa.array(["", "a b", " ".join(["a b"] * 100_000), None, "b", "b b b a", ""])
    peak, pooled = peak_mb(lambda: pooled_vectors(texts, vocabulary, vectors))
    assert peak < 40
    repeat, other, a, b = vectors.astype(float)  # an empty text has one word, an unknown one
    np.testing.assert_allclose(pooled, [other, (a + b) / 2, (a + b) / 2, other, b, (b + 2 * repeat + a) / 4, other], atol=1e-12)


def test_many_texts_are_encoded_in_parts():
    encoder = load_encoder(tokenizer_path("word_bpe_49k.json"))
    text = "one two three four " * 500
    expected = encoder.encode(pa.array([text]))[0]
    peak, lists = peak_mb(lambda: encoded_lists(encoder, pa.array([text] * 800)))
    assert peak < 50
    assert len(lists) == 800 and (lists.flatten().to_numpy().reshape(800, -1) == expected).all()
