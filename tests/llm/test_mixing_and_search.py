"""Source mixing, exact and approximate vector search."""

from __future__ import annotations

import random

import numpy as np

from orderlens.llm import mixing, neighbours, top_k
from orderlens.llm.vector_blocks import usable
from samples import corpus, frame


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share by weight, stop sources at their bound, share the rest again."""
    capped: dict = {}
    while True:
        left = total - sum(capped.values())
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        level = {s: left * w / open_weight for s, w in weights.items() if s not in capped}
        above = {s: most * sizes[s] for s, t in level.items() if t > most * sizes[s]}
        if not above:
            return capped | level
        capped |= above


def test_each_source_gets_its_target(spark):
    rng = random.Random(1)
    rows = corpus() + [(2000 + i, "w " * rng.randint(0, 40), "", rng.choice(["s1", "s1", "s9", "Z", "é"]), 0, 0, "", "")
                       for i in range(4000)]
    found = mixing.mix_sources(frame(spark, rows)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    source = {r[0]: r[3] for r in rows}
    length = {r[0]: len((r[1] or "").split()) for r in rows}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = {s: sum(n for d, n in length.items() if source[d] == s) for s in names}
    expected = targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    taken = dict.fromkeys(names, 0)
    for r in found:
        assert r["size"] == length[r.doc_id] and r.source_size == sizes[source[r.doc_id]] and 0 <= r.copies <= 2
        assert abs(r.target - expected[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        taken[source[r.doc_id]] += r.copies * r["size"]
    for s in names:
        longest = max(n for d, n in length.items() if source[d] == s)
        assert abs(taken[s] - expected[s]) <= longest
    again = mixing.mix_sources(frame(spark, rows[::-1])).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in found}
    assert mixing.mix_sources(frame(spark, [])).count() == 0


def test_exact_search_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    data = rng.integers(-9, 9, (700, 8))
    data[100:300] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(900, [float(2**28)] * 8), (901, [3.0, 4.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").repartition(5)
    found = top_k.exact_top_k(vectors.where("id % 20 = 0 OR id = 901"), vectors, 6).collect()
    expected = []
    for q, v in rows:
        if q % 20 == 0:
            scored = sorted((-sum(int(a) * int(b) for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:6], 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_neighbours_are_mostly_found(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(9000, 24)) + 2 * rng.normal(size=(30, 24))[rng.integers(0, 30, 9000)]
    data *= rng.uniform(0.5, 1.5, (9000, 1))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, vector array<double>")
    found = neighbours.nearest(vectors.where("id % 200 = 0"), vectors, 20).collect()
    scores = data[::200] @ data.T
    scores[np.arange(45), np.arange(0, 9000, 200)] = -np.inf
    true = {(q * 200, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
    assert all(abs(r.score - data[r.query_id] @ data[r.vec_id]) < 1e-9 for r in found) and len(found) == 900


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan")]), (6, [float("-inf"), 1.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    assert [r.id for r in frame.where(usable(frame["vector"])).collect()] == [1]
