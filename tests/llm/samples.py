"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, items string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 5))) for _ in range(n)]


def corpus(seed: int = 3) -> list[tuple]:
    """Texts with exact and near copies, nulls, empty, blank, short and very long ones.

    The last three columns only clash with names that operators use themselves.
    """
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "a b c", "a  b\nc", "x " * 3000]
    for _ in range(25):
        base = words(rng, rng.randint(5, 80))
        texts.append(" ".join(base))
        for changes in rng.choices(range(8), k=4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(["zz", "yy", "Zz"])
            texts.append(" ".join(copy))
    texts += [texts[20]] * 5 + ["\n".join(" ".join(words(rng, 9)) for _ in range(400))]
    rng.shuffle(texts)
    return [(7 * i - 50, t, "en", rng.choice(["s1", "s2", None]), None if t is None else len(t), 1, "k", "[]")
            for i, t in enumerate(texts)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)
