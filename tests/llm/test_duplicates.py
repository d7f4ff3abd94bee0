"""Near duplicates and repeated lines against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm import near_duplicates, similar_groups
from samples import corpus, frame


def shingles(text: str | None, length: int, short: bool) -> frozenset:
    found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < length:
        return frozenset([tuple(found)] if found and short else [])
    return frozenset(tuple(found[i:i + length]) for i in range(len(found) - length + 1))


def components(sets: dict) -> dict:
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in keys}


@pytest.mark.parametrize("length", [4, 5])
def test_near_duplicates_match_all_pairs(spark, length):
    rows = corpus()
    sets = {r[0]: shingles(r[1], length, short=True) for r in rows}
    expected = components(sets)
    found = near_duplicates.near_duplicates(frame(spark, rows), length).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def earlier_matches(sets: dict) -> dict:
    """For each key the earlier ones that it matches."""
    keys = sorted(key for key in sets if sets[key])
    found = {a: {b for b in keys[:i] if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
             for i, a in enumerate(keys)}
    return {key: matches for key, matches in found.items() if matches}


def test_a_large_group_of_near_copies(spark, monkeypatch):
    """Copies with few changes are linked at some comparisons each; those with many aren't compared with all others."""
    rng = random.Random(10)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(1200):
        text = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 6, 7, 9]) if i else 0):
            text[rng.randrange(120)] = f"x{rng.randrange(10_000)}"
        rows.append((i, " ".join(text), "", "", 0, 0, "", ""))
    compared = []
    similar_pairs = similar_groups.similar_pairs
    monkeypatch.setattr(similar_groups, "similar_pairs",
                        lambda pairs, *rest: compared.append(pairs.count()) or similar_pairs(pairs, *rest))
    expected = components({r[0]: shingles(r[1], 4, short=True) for r in rows})
    found = near_duplicates.near_duplicates(frame(spark, rows), 4).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert sum(compared) < 0.05 * len(rows) ** 2 / 2
