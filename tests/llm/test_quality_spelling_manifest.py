"""Quality verdicts, spelling variants and manifests against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest, quality, spelling
from samples import corpus, frame, words


def counts_of(text: str) -> tuple:
    found = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_text_counts_match_plain_ones(spark):
    rng = random.Random(12)
    parts = ["a b c", "a", " ", "\n", "\t", "é#", "🙂", "\x0b\r", " ", "b c\n", "$$ |"]
    rows = corpus() + [(5000 + i, "".join(rng.choices(parts, k=rng.randint(1, 60))), "", "", 0, 0, "", "")
                       for i in range(300)]
    found = quality.text_counts(frame(spark, rows)).drop("lang", "source").collect()
    assert {tuple(r) for r in found} == {(r[0], *counts_of(r[1] or "")) for r in rows}


def test_each_source_has_its_own_limits(spark):
    """Symbols are usual in one source and junk in the other; a small source goes by its language."""
    rng = random.Random(13)
    rows, symbols = [], {}
    for i in range(900):
        source = ("plain", "code", "small")[0 if i % 2 else 1 if i > 20 else 2]
        text = words(rng, 80)
        share = {"plain": 0.0, "code": rng.uniform(0.2, 0.4), "small": 0.0}[source] if i % 97 else 3.0
        text = [w + "#" * (rng.random() < share) + "$$" * (share > 1) for w in text]
        rows.append((i, " ".join(text), "en", source, 0, 0, "", ""))
        symbols[i] = share
    rows += [(1000, None, None, None, 0, 0, "", ""), (1001, "", "en", "plain", 0, 0, "", ""),
             (1002, "a b c " * 40, "en", "plain", 0, 0, "", "")]
    found = {r.doc_id: r for r in quality.judge_quality(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept == (share <= 1) and not found[i].base_failed for i, share in symbols.items())
    assert all(found[i].base_failed and not found[i].kept for i in (1000, 1001, 1002))
    assert quality.judge_quality(frame(spark, [])).count() == 0


def variants_of(counts: dict, factor: int) -> set:
    letters = set("".join(counts))

    def near(word: str) -> set:
        cuts = range(len(word) + 1)
        changed = {word[:i] + word[i + 1:] for i in cuts} | {
            word[:i] + x + word[i + k:] for i in cuts for x in letters for k in (0, 1)}
        return {w for w in changed if w in counts and w != word}

    near_by = {w: near(w) for w in counts}
    form = {}
    for word, others in near_by.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near_by[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_all_single_edits(spark):
    rng = random.Random(14)
    counts = {}
    for base in ("".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(150)):
        n = rng.randint(500, 90_000)
        for _ in range(6):
            counts[base] = n
            at = rng.randrange(len(base) + 1)
            base = (base[:at] + rng.choice(["", "a", "é", "z"]) + base[at + rng.randint(0, 1):]) or "a"
            n = max(n // rng.randint(1, 9), 1)
    counts |= {"a" * n: 7 ** (n % 5) for n in range(190, 200)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, key string")
    found = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert found == variants_of(counts, spelling.FACTOR)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Éclair éclair ECLAIR eclair-eclair", "中eclairs中 " * 7 + "eclair2eclair"]
    rows = [(i, t, "", "", 0, 0, "", "") for i, t in enumerate(texts)]
    found = {tuple(r) for r in spelling.count_words(frame(spark, rows), 6, 2).collect()}
    assert found == {("eclair", 5), ("eclairs", 7)}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("leaves", [*range(1, 30), 81, 82])
def test_places_in_the_log(leaves):
    names = [digest(str(i)) for i in range(leaves)]
    for levels in {manifest.height(leaves), manifest.height(leaves) + 2}:
        log, level = manifest.build_log(names, levels), list(names)
        for k in range(levels + 1):
            for number, node in enumerate(level):
                assert log[int(manifest.position(k, np.array(number), leaves, levels))] == node
            level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    assert log[-1] == node


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = corpus()
    rows += rows[:3] + [(None, "no id", None, None, None, 1, "k", ""), (9, "a\nb", "en", "", 3, 1, "k", "")]
    documents = frame(spark, rows)
    columns = ["doc_id", "source", "text"]
    leaves = documents.withColumn("digest", manifest.row_digest(*columns))
    found = manifest.prove(leaves, "source", "doc_id").withColumn("folded", manifest.fold(F.col("digest"), F.col("proof")))
    found = found.withColumn("other", manifest.fold(manifest.row_digest("doc_id", "source", F.lit("x")), F.col("proof")))

    def leaf(row: tuple) -> str:
        values = (row[0], row[3], row[1])
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[3], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    subroots = {s: plain_root([x for _, x in sorted(group)]) for s, group in groups.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    collected = found.collect()
    assert sorted(r.digest for r in collected) == sorted(map(leaf, rows))
    assert all(r.root == r.folded == root != r.other and r.subroot == subroots[r.source] for r in collected)


def test_manifest_of_nothing(spark):
    leaves = frame(spark, []).withColumn("digest", manifest.row_digest("doc_id"))
    assert manifest.prove(leaves, "source", "doc_id").count() == 0
