"""Repeated strings of fixed length by a two-stage suffix sort.

Only suffixes that start with a byte not above the next one are sorted
directly.  Any other suffix follows from its successor, which starts with a
smaller byte: one scan over the buckets of first bytes, from the smallest up,
puts it in place.  Common prefixes of neighbours then show what repeats.
"""

from __future__ import annotations

import numpy as np


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        count = len(range(shift, len(out), 8))
        out[shift::8] = padded[shift : shift + count * 8].view(">u8") if shift + count * 8 <= len(padded) else np.append(
            padded[shift : shift + (count - 1) * 8].view(">u8"), np.uint64(0)
        )
    return out[: len(data)]


def _words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return words[np.minimum(at, len(words) - 1)]


def sort_directly(words: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Suffixes by their first ``length`` bytes, eight at a time; only ties are looked at again."""
    suffixes = suffixes[np.argsort(words[suffixes], kind="stable")]
    first = words[suffixes]
    # Places of suffixes that are still tied, and the number of the tie each belongs to.
    group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]])) if len(first) else np.zeros(0, np.int64)
    places = np.arange(len(suffixes))
    for depth in range(8, length, 8):
        tied = np.zeros(len(group), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places, group = places[tied], group[tied]
        if not len(places):
            break
        word = _words(words, suffixes[places] + depth)
        order = np.lexsort((word, group))
        suffixes[places] = suffixes[places[order]]
        word, group = word[order], group[order]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (word[1:] != word[:-1])]))
    return suffixes


def sort_suffixes(data: np.ndarray, words: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The ``wanted`` suffixes (a mask) in the order of their first ``length`` bytes."""
    following = np.append(data[1:], 0)
    direct = data <= following
    direct[-1] = True
    needed = wanted.copy()
    while True:  # an induced suffix needs its successor, down to a directly sorted one
        more = np.zeros(len(data), bool)
        more[1:] = (needed & ~direct)[:-1]
        if not (more & ~needed).any():
            break
        needed |= more
    sorted_direct = sort_directly(words, np.flatnonzero(needed & direct), length)
    bounds = np.searchsorted(data[sorted_direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], sorted_direct[bounds[byte] : bounds[byte + 1]]])
        induced[byte] = []
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & ~direct[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        at = np.searchsorted(np.sort(first), np.arange(257))
        for larger in np.flatnonzero(np.diff(at)).tolist():
            induced[larger].append(before[at[larger] : at[larger + 1]])
    ordered = np.concatenate(out) if out else np.zeros(0, np.int64)
    return ordered[wanted[ordered]]


def share_prefix(words: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the last has ``length`` bytes (a multiple of 8) in common with the next."""
    alike = np.arange(max(0, len(suffixes) - 1))
    for depth in range(0, length, 8):
        alike = alike[_words(words, suffixes[alike] + depth) == _words(words, suffixes[alike + 1] + depth)]
    out = np.zeros(max(0, len(suffixes) - 1), bool)
    out[alike] = True
    return out


def repeated_starts(data: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Wanted positions in suffix order, and for each the number of its class of equal strings."""
    words = words_at_every_byte(data)
    suffixes = sort_suffixes(data, words, wanted, length)
    return suffixes, np.cumsum(np.concatenate([[0], ~share_prefix(words, suffixes, length)])) if len(suffixes) else suffixes
