"""Hashing the words of many texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

IN_WORD = np.array([c != 0x20 and not 0x09 <= c <= 0x0D for c in range(256)])
MIX = np.uint64(0x9E3779B97F4A7C15)
PRIME = np.uint64(0x100000001B3)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def located_words(letters: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in their order: where each starts, its length in bytes, and its 64-bit hash."""
    inside = in_word[letters]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, lengths, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), PRIME))
    return starts, lengths, mixed(np.add.reduceat((letters[inside] + np.uint64(1)) * powers[place], first))


def word_hashes(texts: Sequence[bytes], in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """All words in their order: the number of the text that each stands in, and its 64-bit hash."""
    starts, _, words = located_words(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), in_word)
    if not len(starts):
        return np.zeros(0, np.int64), words
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)), words


def parts(texts: Iterable[bytes], size: int, border: re.Pattern[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in groups of about ``size`` bytes, each with its number.

    A longer text is cut where ``border`` matches next, so that its parts follow
    each other in several groups.
    """
    numbers, group, held = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text) or not start:
            cut = border.search(text, start + size)
            end = cut.start() if cut else len(text)
            numbers.append(number)
            group.append(text[start:end])
            held += end - start
            start = max(end, 1)
            if held >= size:
                yield numbers, group
                numbers, group, held = [], [], 0
    if group:
        yield numbers, group
