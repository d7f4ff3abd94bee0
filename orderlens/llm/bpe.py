"""Byte-level BPE: encoding texts to token ids and decoding ids to texts.

The merges are compiled into a finite-state transducer whose states are made
when a text first reaches them.  A state is the pair (last token emitted, bytes
read since).  It rests on one property of BPE: the tokens of a text are the
tokens of some prefix and one more token, and a token may follow another
exactly if encoding the two together gives these two back.  While bytes are
read, the possible ends are followed side by side; a token is emitted as soon
as all of them share it, at most a longest token's length later.
"""

from __future__ import annotations

import base64
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The pieces that are encoded separately: English contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Transitions that a task keeps; beyond them the paths are followed without making states.
MAX_TRANSITIONS = 100_000
#: Encoded pieces, and pairs of tokens, that a task remembers before it starts anew.
MAX_PIECES = 400_000
#: Texts encoded or decoded before their results leave the task.
TEXTS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes pieces byte by byte; states and their transitions are made on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Ranks of the tokens, and -1 for the other beginnings of tokens.
        self.known = {token[:n]: -1 for token in ranks for n in range(1, len(token))} | ranks
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        start = (None, b"", ((0, ()),))
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, 1 << 62), i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding both tokens' bytes together gives these two tokens.

        Takes the merges on both sides of the seam back, the latest first.  If
        the neighbours at the seam could have merged before a merge taken back,
        they would have.  Of equal merges the left one comes first.
        """
        known = self.follows.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, 1 << 62
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], 1 << 62) < before:
                known = False
                break
            halves_a, halves_b = self.last_merge(a), self.last_merge(b)
            if halves_a and (a > b or not halves_b):
                a, before = halves_a[1], a
            elif halves_b:
                b, before = halves_b[0], b + 1
            else:
                known = True
                break
        if len(self.follows) >= MAX_PIECES:
            self.follows.clear()
        self.follows[left, right] = known
        return known

    def step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state's number and the tokens emitted on the way.

        A state is ``(last, pending, paths)``.  ``paths`` pairs each place in the
        pending bytes at which a later token could still begin with the tokens
        that lead there from ``last``.
        """
        last, pending, paths = self.states[number]
        pending += bytes((byte,))
        live, reached = [], None
        for place, path in paths:
            token = self.known.get(pending[place:])
            if token is None:
                continue
            live.append((place, path))
            if reached is None and token >= 0:
                before = path[-1] if path else last
                if before is None or self.may_follow(before, token):
                    reached = (*path, token)
        if reached is not None:
            live.append((len(pending), reached))
        first, settled = live[0][1], 0
        for token in first:
            if any(path[settled:settled + 1] != (token,) for _, path in live):
                break
            settled += 1
        emitted = first[:settled]
        cut = sum(len(self.tokens[t]) for t in emitted)
        state = (emitted[-1] if emitted else last, pending[cut:],
                 tuple((place - cut, path[settled:]) for place, path in live))
        following = self.numbers.setdefault(state, len(self.states))
        if following == len(self.states):
            self.states.append(state)
        self.steps[number << 8 | byte] = following, emitted
        return following, emitted

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        ids: tuple[int, ...] = ()
        number, steps = 0, self.steps
        for at, byte in enumerate(data):
            known = steps.get(number << 8 | byte)
            if known is None:
                if len(steps) >= MAX_TRANSITIONS:
                    return ids + self.follow(number, data[at:])
                known = self.step(number, byte)
            number, emitted = known
            ids += emitted
        return ids + self.states[number][2][-1][1]

    def follow(self, number: int, rest: bytes) -> tuple[int, ...]:
        """The tokens still to come from a state, found without making further states.

        Takes the longest token that may follow, and goes back where none may.  A
        place is reached by one token only, so none is tried again after that.
        """
        last, pending, _ = self.states[number]
        data, lookup, follows = pending + rest, self.known.get, self.follows.get
        place, size = 0, len(data)
        tokens: list[int] = []
        choices: list[tuple[int, list[tuple[int, int]]]] = []
        dead = set()
        while place < size:
            fitting = []
            for end in range(place + 1, size + 1):
                token = lookup(data[place:end])
                if token is None:
                    break
                if token >= 0:
                    fitting.append((token, end))
            while True:
                before = tokens[-1] if tokens else last
                while fitting:
                    token, end = fitting.pop()
                    if end in dead:
                        continue
                    fits = before is None or follows((before, token))
                    if fits is None:
                        fits = self.may_follow(before, token)
                    if fits:
                        break
                else:
                    dead.add(place)
                    tokens.pop()
                    place, fitting = choices.pop()
                    continue
                break
            choices.append((place, fitting))
            tokens.append(token)
            place = end
        return tuple(tokens)

    def encode(self, text: str, split: regex.Pattern) -> list[int]:
        pieces, ids = self.pieces, []
        for piece in split.findall(text):
            known = pieces.get(piece)
            if known is None:
                known = self.encode_piece(piece)
                if len(pieces) >= MAX_PIECES:
                    pieces.clear()
                if len(piece) < 64:
                    pieces[piece] = known
            ids += known
        return ids


def unfinished(data: bytes) -> int:
    """How many bytes at the end begin a character that the next bytes may finish."""
    for back in range(1, min(3, len(data)) + 1):
        lead = data[-back]
        if lead & 0xC0 != 0x80:
            length = 4 if lead >= 0xF0 else 3 if lead >= 0xE0 else 2 if lead >= 0xC0 else 1
            return back if length > back else 0
    return 0


def decode_stream(parts: Iterable[bytes]) -> Iterator[str]:
    """Turn token bytes into text as they arrive, holding back unfinished characters."""
    rest = b""
    for part in parts:
        rest += part
        cut = len(rest) - unfinished(rest)
        if cut:
            yield rest[:cut].decode("utf-8", "replace")
            rest = rest[cut:]
    if rest:
        yield rest.decode("utf-8", "replace")


def encode(spark: SparkSession, ranks: dict[bytes, int], text: Column,
           pattern: str = SPLIT_PATTERN) -> Column:
    """Each text's token ids; null and empty texts have none.  The vocabulary is broadcast."""
    shared = spark.sparkContext.broadcast({"ranks": ranks})

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        if "transducer" not in kept:  # stays with the worker, so that its next tasks know the states
            kept["transducer"] = Transducer(kept["ranks"])
        transducer, split = kept["transducer"], regex.compile(pattern)
        for texts in batches:
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                # Encoding makes no reference cycles, and looking for them means walking all states and pieces.
                gc.disable()
                try:
                    encoded = [np.array(transducer.encode(t or "", split), np.int32) for t in texts[i:i + TEXTS_AT_ONCE]]
                finally:
                    gc.enable()
                yield pd.Series(encoded)

    return ids(text)


def decode(spark: SparkSession, ranks: dict[bytes, int], ids: Column) -> Column:
    """The text of each list of token ids; null gives an empty text.

    Bytes that aren't UTF-8 become replacement characters.  An id outside the
    vocabulary is an error.
    """
    vocabulary = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in vocabulary.value.items()}
        for lists in batches:
            for first in range(0, len(lists), TEXTS_AT_ONCE):
                yield pd.Series([
                    "".join(decode_stream(b"".join(map(tokens.__getitem__, part[i:i + 4096].tolist()))
                                          for i in range(0, len(part), 4096)))
                    if part is not None else "" for part in lists[first:first + TEXTS_AT_ONCE]])

    return text(ids)
