"""Counts of byte n-grams and the backoff automaton built from them.

A text is read as its words (runs of bytes other than ASCII white space, A-Z
in lower case), each followed by one space, between zero bytes that stand for
the start and the end of the text.

The automaton's states are the contexts that occur often enough.  A state has
an arc for each next byte seen after it, and a weighted failure arc to the
context without its first byte.  ``build_automaton`` follows the failure arcs
once for every (state, byte), so that a traversal is one table look-up a byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0
SYMBOLS = 256


def normalise(text: str | None) -> bytes:
    """The text's words in lower case, each with a space after it; empty for null."""
    words = (text or "").encode().lower().split()
    return b" ".join([*words, b""]).replace(b"\0", b"\1")


def windows(texts: list[bytes], order: int) -> np.ndarray:
    """The ``order`` bytes from each position on, packed into one integer, zeros after an end."""
    if not texts:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b"\0" + b"\0".join(texts) + b"\0" * (order + 1), np.uint8)
    n = len(data) - order - 1 + 1
    packed = data[:n].astype(np.uint64)
    inside = np.ones(n, bool)
    for j in range(1, order):
        step = data[j:j + n] * inside
        packed = (packed << np.uint64(8)) | step
        inside &= step != END
    return packed[:n - 1]


def prefixes(packed: np.ndarray, order: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` bytes of packed windows, and which of them lie within their text."""
    short = packed >> np.uint64(8 * (order - length))
    if length < 3:
        return short, np.ones(len(short), bool)
    return short, (short & np.uint64(0xFFFF)) != 0


@dataclass(frozen=True)
class Automaton:
    """Tables with one entry for each arc, that is for each (state, byte class).

    ``target`` holds the state an arc leads to and ``weights`` one row for each
    model: natural logarithms of the next byte's probability.
    """

    classes: np.ndarray
    target: np.ndarray
    weights: np.ndarray
    start: int


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of ``counts`` (one column for each model) that share a key."""
    unique, at = np.unique(keys, return_inverse=True)
    return unique, np.stack([np.bincount(at, c, len(unique)) for c in counts.T], axis=1)


def build_automaton(grams: list[tuple[np.ndarray, np.ndarray]], least_context: float,
                    discount: float) -> Automaton:
    """Compile smoothed n-grams into states with failure arcs.

    ``grams[k]`` holds the packed (k + 1)-grams, sorted, and their counts, one
    column for each model.  A context becomes a state if it was seen
    ``least_context`` times and so was the context without its first byte.
    Each arc keeps its count less ``discount``; what is left of a context's
    count goes to the failure arc, so that the next byte's probabilities sum to
    one in every state.
    """
    letters = (grams[0][0] & np.uint64(255)).astype(int)
    classes = np.full(SYMBOLS, len(letters), np.int32)
    classes[letters] = np.arange(len(letters))
    width, models = len(letters) + 1, grams[0][1].shape[1]
    names = [np.zeros(1, np.uint64)]
    for k, (keys, counts) in enumerate(grams[:-1]):
        often = keys[counts.sum(axis=1) >= least_context]
        tails = often & np.uint64((1 << (8 * k)) - 1)
        names.append(often[np.isin(tails, names[-1])])
    first = np.concatenate([[0], np.cumsum([len(x) for x in names])])
    chance = np.zeros((models, first[-1], width), np.float32)
    target = np.zeros((first[-1], width), np.int32)
    for k, contexts in enumerate(names):
        if not len(contexts):
            break
        keys, counts = grams[k]
        parent = keys >> np.uint64(8) if k else np.zeros(len(keys), np.uint64)
        row = np.minimum(np.searchsorted(contexts, parent), len(contexts) - 1)
        known = contexts[row] == parent
        keys, row, counts = keys[known], row[known], counts[known]
        symbol = classes[(keys & np.uint64(255)).astype(int)]
        mine = slice(first[k], first[k + 1])
        if k:
            tail = contexts & np.uint64((1 << (8 * (k - 1))) - 1)
            shorter = first[k - 1] + np.searchsorted(names[k - 1], tail)
            target[mine] = target[shorter]
        for m in range(models):
            size = np.maximum(np.bincount(row, counts[:, m], len(contexts)), 1)
            kept = np.maximum(counts[:, m] - discount, 0) / size[row]
            left = (1 - np.bincount(row, kept, len(contexts)))[:, None]
            chance[m, mine] = left * (chance[m, shorter] if k else 1 / SYMBOLS)
            chance[m, first[k] + row, symbol] += kept
        if k + 1 < len(names) and len(names[k + 1]):
            longer = np.minimum(np.searchsorted(names[k + 1], keys), len(names[k + 1]) - 1)
            state = names[k + 1][longer] == keys
            target[first[k] + row[state], symbol[state]] = first[k + 1] + longer[state]
    return Automaton(classes, target.ravel(), np.log(chance).reshape(models, -1),
                     int(target[0, classes[END]]))


def traverse(data: np.ndarray, lengths: np.ndarray, automaton: Automaton) -> np.ndarray:
    """The arc that each byte of the joined texts takes, as an index into ``weights``.

    Each text ends with its zero byte, which counts in ``lengths``.  The texts
    advance together, one byte a step, longest first, so that those still
    running are always the first ones.
    """
    arcs = np.empty(len(data), np.int32)
    width = automaton.classes.max() + 1
    data = automaton.classes[data]
    if not len(lengths):
        return arcs
    order = np.argsort(-lengths, kind="stable")
    at = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    state = np.full(len(lengths), automaton.start, np.int32)
    for step, n in enumerate(running):
        here = at[:n] + step
        arc = state[:n] * width + data[here]
        arcs[here] = arc
        state[:n] = automaton.target[arc]
    return arcs
