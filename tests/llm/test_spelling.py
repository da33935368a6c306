import random
import re
from collections import Counter

import pytest

from telerelay.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def by_brute_force(texts):
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), counts[form[w]] if w in form else 0) for w, n in counts.items())


@pytest.mark.parametrize("index_words", [2048, 8])
def test_variants_equal_brute_force(documents, monkeypatch, index_words):
    # The small index makes large groups of what are otherwise small ones.
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    pick = random.Random(index_words)
    base = ["aaaaaaa", "abababab", "Überraschung", "aaaaaaaaaaaa", "nnnnnnnÿ", "straßeÉné", "z" * 5000]
    texts = [None, "", "short aaaaaa", "aaaaaaaaX🎉aaaaaaaa"]
    for _ in range(150):
        word = pick.choice(base)
        for _ in range(pick.choice([0, 1, 1, 2])):
            i = pick.randrange(len(word))
            word = word[:i] + pick.choice(["", "a", "b", word[i] + "a"]) + word[i + 1 :]
        texts += [f"{word}, {word.upper() if word.isascii() else word}!"] * pick.choice([1, 1, 1, 12, 150])
    found = spelling.spelling_variants(documents(texts)).collect()
    assert sorted(tuple(v or "" if i < 3 else v or 0 for i, v in enumerate(row)) for row in found) == by_brute_force(texts)


def test_no_words(documents):
    assert spelling.spelling_variants(documents(["few", None])).collect() == []
