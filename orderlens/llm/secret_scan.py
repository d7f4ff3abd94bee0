"""Finding secrets with one deterministic automaton for all rules.

The rules' patterns are compiled together: to a nondeterministic automaton, by
subset construction to a deterministic one, which is then minimised and stored
in transition arrays.  One pass over a text's bytes tells which rules occur in
it.  Only for these the exact spans are then read off.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.byte_ngrams import Automaton, traverse
from orderlens.llm.hashing import chunks

CHUNK_BYTES = 1 << 23
#: The automaton counts repetitions up to this many; the exact spans settle the rest.
MOST_COUNTED = 16


@dataclass(frozen=True)
class Rule:
    """A lead followed by a run of one kind of character, of ``least`` characters or more.

    A shorter run is no secret but still takes its place in the text, so that a
    match can't begin inside it.  ``rest`` is what else belongs to the secret.
    """

    kind: str
    lead: str
    unit: str
    least: int
    any_case: bool = False
    rest: str = ""

    def spans(self, text: str) -> list[tuple[int, int]]:
        flags = re.ASCII | (re.IGNORECASE if self.any_case else 0)
        return [m.span() for m in re.finditer(f"{self.lead}({self.unit}+){self.rest}", text, flags)
                if m.end(1) - m.start(1) >= self.least]


#: A key up to its END line, or without one, to the end of its base64 lines.
KEY_BODY = (r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:\s+[A-Za-z0-9+/=]{16,}|\r?\n[A-Za-z0-9+/=]+(?=\r?\n|\Z))*)")

RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         "[A-Za-z0-9+/_.=-]", 12, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY----", "-", 1, rest=KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.]", "[A-Za-z0-9_-]", 10),
)


class Pieces:
    """A nondeterministic automaton under construction; ``step`` builds parts that follow a state."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, any_case: bool, begin: int) -> int:
        """Add a pattern of characters, classes, groups, ``|``, ``?``, ``*``, ``+``; returns its end."""
        tokens = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]])+\]|\(\?:|.", pattern, re.DOTALL)
        end, rest = self.choice(tokens, any_case, begin)
        if rest:
            raise ValueError(f"unexpected {rest[0]!r} in {pattern!r}")
        return end

    def choice(self, tokens: list[str], any_case: bool, begin: int) -> tuple[int, list[str]]:
        end = self.state()
        while True:
            at = begin
            while tokens and tokens[0] not in ("|", ")"):
                first = self.state()
                self.free[at].append(first)
                if tokens[0] in ("(", "(?:"):
                    last, tokens = self.choice(tokens[1:], any_case, first)
                else:
                    last = self.state()
                    self.moves[first].append((characters(tokens[0], any_case), last))
                repeat = tokens[1] if tokens[1:] and tokens[1] in ("?", "*", "+") else ""
                tokens = tokens[2 if repeat else 1:]
                at = self.state()
                self.free[last].append(at)
                if repeat in ("?", "*"):
                    self.free[first].append(at)
                if repeat in ("*", "+"):
                    self.free[last].append(first)
            self.free[at].append(end)
            if not tokens or tokens[0] == ")":
                return end, tokens
            tokens = tokens[1:]

    def reachable(self, states: set[int]) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for following in self.free[waiting.pop()]:
                if following not in found:
                    found.add(following)
                    waiting.append(following)
        return frozenset(s for s in found if self.moves[s] or not self.free[s])


def characters(token: str, any_case: bool) -> frozenset[int]:
    """The bytes that a pattern's character or class stands for."""
    allowed = re.compile(token.encode(), re.DOTALL | (re.IGNORECASE if any_case else 0))
    return frozenset(b for b in range(256) if allowed.fullmatch(bytes([b])))


def compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, np.ndarray]:
    """The minimal automaton that finds all rules anywhere, and each arc's set of rules as bits."""
    pieces = Pieces()
    start = pieces.state()
    accepts = {}
    for number, rule in enumerate(rules):
        pattern = rule.lead + rule.unit * min(rule.least, MOST_COUNTED)
        accepts[pieces.add(pattern, rule.any_case, start)] = 1 << number
    alike: dict[tuple, int] = {}
    used = sorted({chars for moves in pieces.moves for chars, _ in moves}, key=sorted)
    classes = np.array([alike.setdefault(tuple(b in chars for chars in used), len(alike)) for b in range(256)])
    examples = [int(np.argmax(classes == c)) for c in range(len(alike))]
    first = pieces.reachable({start})
    numbers, waiting, targets = {first: 0}, [first], []
    for states in waiting:
        row = []
        for byte in examples:
            moved = {to for s in states for chars, to in pieces.moves[s] if byte in chars}
            following = pieces.reachable(moved | {start})
            if following not in numbers:
                numbers[following] = len(waiting)
                waiting.append(following)
            row.append(numbers[following])
        targets.append(row)
    target = np.array(targets)
    found = np.array([sum(bit for end, bit in accepts.items() if end in states) for states in waiting])
    group, groups = np.unique(found, return_inverse=True)[1], 0
    while groups != group.max() + 1:
        groups = group.max() + 1
        group = np.unique(np.column_stack([group, group[target]]), axis=0, return_inverse=True)[1].ravel()
    _, member = np.unique(group, return_index=True)
    small = group[target[member]]
    return (Automaton(classes.astype(np.int32), small.ravel().astype(np.int32), np.zeros(0), int(group[0])),
            found[member][small].ravel())


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Each text's secrets: an array of (kind, start, end) by start, then in the rules' order.

    Positions count code points, the end not included.  Matches of one kind
    don't overlap.  Null and empty texts have none.
    """
    automaton, occurs = compile_rules(rules)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        strings = [t or "" for t in texts]
        coded = [t.encode() for t in strings]
        result: list[list[dict]] = [[] for _ in strings]
        for part in chunks(coded, CHUNK_BYTES):
            lengths = np.array([len(t) + 1 for t in coded[part]])
            data = np.frombuffer(b"\0".join(coded[part]) + b"\0", np.uint8)
            bits = occurs[traverse(data, lengths, automaton)]
            here = np.bitwise_or.reduceat(bits, np.cumsum(lengths) - lengths)
            for i in np.flatnonzero(here):
                found = [(start, number, end) for number, rule in enumerate(rules) if here[i] >> number & 1
                         for start, end in rule.spans(strings[part.start + i])]
                result[part.start + i] = [{"kind": rules[number].kind, "start": start, "end": end}
                                          for start, number, end in sorted(found)]
        return pd.Series(result)

    return spans(text)
