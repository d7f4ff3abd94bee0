"""Vectorised 64-bit hashes of words and word shingles, for code inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
CHUNK_BYTES = 1 << 22


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits look random."""
    x = x + np.uint64((salt * BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word ``data[start:end]``, from one running sum over the bytes."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers(BASE, len(data)), dtype=np.uint64, out=running[1:])
    return mix((running[ends] - running[starts]) * powers(INVERSE, len(data) + 1)[starts])


def chunks(texts: list, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of the texts that hold about ``limit`` bytes, one text at least."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text) + 1
    if size:
        yield slice(begin, len(texts))


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts made by ``byte_ngrams.normalise``, and how many each text has."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.flatnonzero(data == 32)
    texts_end = np.flatnonzero(data == 0)
    starts = np.concatenate([[0], ends + 1])[:len(ends)]
    starts = starts + (data[starts] == 0) if len(starts) else starts
    count = np.diff(np.searchsorted(ends, texts_end), prepend=0)
    if len(starts):
        first = np.cumsum(count) - count
        begins = np.concatenate([[0], texts_end[:-1] + 1])
        starts[first[count > 0]] = begins[count > 0]
    return word_hashes(data, starts, ends), count


def shingles_of(words: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, as sorted (text number, hash) arrays.

    A text with fewer words than ``length`` has all its words as its one
    shingle, and a text without words has none.
    """
    text = np.repeat(np.arange(len(count)), count)
    last = np.repeat(np.cumsum(count), count)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for k in range(length):
        part = mix(padded[at + k], k + 1)
        part[at + k >= last] = 0
        total += part
    first = last - np.repeat(count, count)
    whole = (at + length <= last) | (at == first)
    return distinct_pairs(text[whole], mix(total[whole], length))


def distinct_pairs(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]
