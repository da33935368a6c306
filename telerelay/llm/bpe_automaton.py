"""Byte-pair encoding as a deterministic automaton over tokens.

The arcs of the automaton are tokens, and its paths are exactly the token
sequences that the merge list produces.  It is compiled one merge at a time:
for a merge ``u v -> w`` the *merge gadget*

* gives ``u`` a target state of its own, from which ``v`` no longer leaves
  (after ``u`` a ``v`` would have been merged), and
* adds ``w`` wherever ``u`` leaves, ending where ``v`` ended.

All arcs of one token end in one state, so a table ``token -> state`` and a
bit table ``state x arc class -> allowed`` hold the whole automaton.  States
and arc classes are split only when a merge tells them apart, which keeps the
tables small (about 9,000 x 7,000 bits for 50,000 merges).

Every word has exactly one path.  It is found by table lookups for many
words at once: a trie proposes the tokens that start at each byte, and the
bit table accepts the one that may follow the token ending there.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

from telerelay.llm.ragged import offsets_of, run_indices

WORD_END = 256  # symbols from here on are bytes that end a word


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}


@dataclass
class BpeAutomaton:
    """Compiled tables; see the module's docstring.

    ``state_after[t]`` and ``arc_class[t]`` belong to token ``t``, and
    ``allowed`` holds one row of packed bits per state.  The trie is a sorted
    list of ``node * 512 + symbol`` keys with the node each leads to, and
    ``node_token`` names the token that a node completes (-1: none).
    """

    state_after: np.ndarray
    arc_class: np.ndarray
    allowed: np.ndarray
    trie_keys: np.ndarray
    trie_next: np.ndarray
    node_token: np.ndarray
    label_bytes: np.ndarray
    label_offsets: np.ndarray
    special: dict[str, int]
    marks_word_end: bool

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the offsets of each word in it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = offsets_of(lengths)
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        if self.marks_word_end:
            symbols[offsets[1:][lengths > 0] - 1] += WORD_END
        total = len(symbols)
        if not total:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word_end = np.repeat(offsets[1:], lengths)
        place = np.arange(total) - np.repeat(offsets[:-1], lengths)
        starts, tokens, sizes = self._candidates(symbols, word_end)
        order = np.argsort(place[starts], kind="stable")
        starts, tokens, sizes = starts[order], tokens[order], sizes[order]
        bounds = np.searchsorted(place[starts], np.arange(int(place.max()) + 2))
        # last[i]: the token that ends before byte i of the path over the word's first bytes.
        last = np.full(total + 1, -1, np.int32)
        size_of_last = np.zeros(total + 1, np.int32)
        state = np.zeros(total + 1, np.int32)
        for first, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            at, token = starts[first:stop], tokens[first:stop]
            arc = self.arc_class[token]
            source = state[at] if first else 0
            ok = (self.allowed[source, arc >> 3] >> (7 - (arc & 7))) & 1 == 1
            token, size = token[ok], sizes[first:stop][ok]
            end = at[ok] + size
            inner = end < word_end[at[ok]]
            last[end - 1], size_of_last[end - 1] = token, size
            state[end[inner]] = self.state_after[token[inner]]
        on_path = np.zeros(total, bool)
        at = offsets[1:][lengths > 0] - 1
        first_byte = offsets[:-1][lengths > 0]
        while len(at):
            on_path[at] = True
            at = at - size_of_last[at]
            more = at >= first_byte
            at, first_byte = at[more], first_byte[more]
        counts = offsets_of(on_path)
        return last[:-1][on_path], counts[offsets]

    def _candidates(self, symbols: np.ndarray, word_end: np.ndarray):
        """Every token that matches the bytes from some position: positions, tokens, sizes."""
        found = []
        at, node, depth = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0
        while len(at):
            key = node * 512 + symbols[at + depth]
            slot = np.minimum(np.searchsorted(self.trie_keys, key), len(self.trie_keys) - 1)
            hit = self.trie_keys[slot] == key
            at, node, depth = at[hit], self.trie_next[slot[hit]], depth + 1
            token = self.node_token[node]
            whole = token >= 0
            found.append((at[whole], token[whole], np.full(int(whole.sum()), depth, np.int32)))
            more = at + depth < word_end[at]
            at, node = at[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The labels of the arcs ``ids`` in one byte array, and the length of each."""
        sizes = self.label_offsets[ids + 1] - self.label_offsets[ids]
        return self.label_bytes[run_indices(self.label_offsets[ids], sizes)], sizes


def compile_merges(pairs: np.ndarray, n_tokens: int, base: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the merge gadget for each row ``(u, v, w)`` of ``pairs``, in order.

    Returns (state after each token, arc class of each token, packed bit table).
    State 0 is the start, from which every token leaves.
    """
    allowed = np.zeros((1024, 128), np.uint8)  # bits; arc class c is bit 7 - c % 8 of byte c // 8
    state_after, arc_class = np.zeros(n_tokens, np.int32), np.zeros(n_tokens, np.int32)
    state_after[base], arc_class[base] = 1, 1  # class 0 is of tokens that no text produces
    allowed[:2, 0] = 64  # class 1
    states, classes = 2, 2
    state_uses, class_uses = [0, len(base)] + [0] * len(pairs), [0, len(base)] + [0] * len(pairs)
    for u, v, w in pairs.tolist():
        if states == len(allowed) or classes == allowed.shape[1] * 8:
            allowed = np.pad(allowed, ((0, len(allowed) // 2), (0, allowed.shape[1] // 2)))
        before = int(state_after[u])
        if state_uses[before] > 1 or u == v:
            allowed[states] = allowed[before]
            state_after[u] = states
            state_uses[before] -= 1
            state_uses[states] = 1
            states += 1
        own = int(arc_class[v])
        if class_uses[own] > 1:
            copied = (allowed[:, own >> 3] >> (7 - own % 8)) & 1
            allowed[:, classes >> 3] |= copied << (7 - classes % 8)
            arc_class[v] = classes
            class_uses[own] -= 1
            class_uses[classes] = 1
            classes += 1
        row, byte, bit = int(state_after[u]), int(arc_class[v]) >> 3, 128 >> int(arc_class[v]) % 8
        reachable = allowed[row, byte] & bit
        allowed[row, byte] &= 255 - bit
        # In a run of equal tokens the merged one is followed by what could follow before.
        state_after[w] = before if u == v else state_after[v]
        arc_class[w] = arc_class[u] if reachable else 0
        state_uses[state_after[w]] += 1
        class_uses[arc_class[w]] += 1
    return state_after, arc_class, allowed[:states, : -(-classes // 8)].copy()


def load_automaton(path: str) -> BpeAutomaton:
    """Compile the merges of a byte-level BPE tokenizer file (JSON)."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    suffix = model["end_of_word_suffix"] or ""
    vocab, of_char = model["vocab"], byte_characters()
    labels, base = {}, []
    for text, token in vocab.items():
        ends = bool(suffix) and text.endswith(suffix) and text != suffix
        symbols = [of_char[c] for c in (text[: -len(suffix)] if ends else text)]
        labels[token] = (symbols, ends)
        if len(symbols) == 1:
            base.append(token)
    pairs = []
    for pair in model["merges"]:
        u, v = pair if isinstance(pair, list) else pair.split(" ")
        pairs.append((vocab[u], vocab[v], vocab[u + v]))
    n_tokens = max([*vocab.values(), *special.values()]) + 1
    state_after, arc_class, allowed = compile_merges(np.array(pairs).reshape(-1, 3), n_tokens, np.array(base))

    edges: dict[int, int] = {}
    node_token = [-1]
    for token, (symbols, ends) in labels.items():
        node = 0
        for i, symbol in enumerate(symbols):
            key = node * 512 + symbol + (WORD_END if ends and i == len(symbols) - 1 else 0)
            node = edges.setdefault(key, len(node_token))
            if node == len(node_token):
                node_token.append(-1)
        node_token[node] = token
    keys = np.array(sorted(edges), np.int64)
    text_of = [bytes(labels[t][0]) if t in labels else b"" for t in range(n_tokens)]
    for text, token in special.items():
        text_of[token] = text.encode()
    return BpeAutomaton(
        state_after, arc_class, allowed, keys,
        np.array([edges[k] for k in keys.tolist()], np.int64), np.array(node_token, np.int32),
        np.frombuffer(b"".join(text_of), np.uint8), offsets_of([len(t) for t in text_of]),
        special, bool(suffix),
    )
