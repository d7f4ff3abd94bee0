"""Tokens, secrets, licence notices and models, against plain versions and held-out texts."""

from __future__ import annotations

import math
import os
import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlens.llm import bpe, byte_ngrams, language_model, licences, secret_scan, toxicity
from samples import corpus, frame, words


def test_tokens_match_tiktoken_and_decode(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["the", " cat", "ing", "é", "中文", "🙂", "  ", "\n\n", "'s", "12", "$$", "\0", "ß", "=", "aaaa", "Z"]
    rows = corpus() + [(1000 + i, "".join(rng.choices(parts, k=40)), "", "", 0, 0, "", "") for i in range(300)]
    encoded = frame(spark, rows).withColumn("ids", bpe.encode(spark, ranks, F.col("text")))
    for row in encoded.withColumn("back", bpe.decode(spark, ranks, F.col("ids"))).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_pieces_beyond_the_kept_states_take_few_tries(monkeypatch):
    """Made-up words give tiktoken's tokens, with about as many pairs of tokens judged as there are tokens."""
    monkeypatch.setattr(bpe, "MAX_TRANSITIONS", 0)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    words = ["".join(rng.choices(["th", "e", "ing", "tion", "a", "ß", "ou", "中", "r"], k=rng.randint(3, 30))) for _ in range(2000)]
    transducer = bpe.Transducer(ranks)
    judged = []
    may_follow = transducer.may_follow
    monkeypatch.setattr(transducer, "may_follow", lambda *pair: judged.append(pair) or may_follow(*pair))
    tokens = [transducer.encode_piece(word) for word in words]
    assert [list(found) for found in tokens] == [plain.encode_ordinary(word) for word in words]
    assert len(judged) < sum(map(len, tokens))


def test_decoding_a_stream_holds_unfinished_characters_back():
    text = "aé中🙂x" * 9
    data = text.encode()
    for size in (1, 2, 3, 7):
        parts = list(bpe.decode_stream(data[i:i + size] for i in range(0, len(data), size)))
        assert "".join(parts) == text
    assert "".join(bpe.decode_stream([b"a\xe4\xb8"])) == "a�"


def test_secrets_match_plain_patterns(spark):
    """The secrets are made up."""
    rng = random.Random(4)
    parts = ["password", "PassWd", "api_key", "apikey", "token", "secret", "=", ": ", "'", '"', " ", "AKIA", "A1B2C3D4E5F6G7",
             "deadbeef", "0123456789abcdef", "xyz", "é", "🙂", "\n", "ſecret", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    rows = [(i, t, "", "", 0, 0, "", "") for i, t in enumerate(texts)]
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    found = frame(spark, rows).select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found")).collect()
    assert len(found) == len(rows)
    for row in found:
        for kind, (pattern, group, least) in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, texts[row.doc_id] or "", re.ASCII)
                        if len(m[group]) >= least]
            assert [(s.start, s.end) for s in row.found if s.kind == kind] == expected
    assert any(s.kind == "private_key" for row in found for s in row.found)


def test_private_keys_are_covered_whole(spark):
    """The keys are made up."""
    begin, body = "-----BEGIN RSA PRIVATE KEY-----", "\n" + "MIIabc+/" * 8 + "\nQUJD=="
    keys = [begin + body + "\n-----END RSA PRIVATE KEY-----", begin + body]
    rows = [(i, f"see {key}\nand more text", "", "", 0, 0, "", "") for i, key in enumerate(keys)]
    found = frame(spark, rows).select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found")).collect()
    for row in found:
        assert [(s.start, s.end) for s in row.found if s.kind == "private_key"] == [(4, 4 + len(keys[row.doc_id]))]


def test_licence_notices_are_found_anywhere(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for i in range(200):
        text = words(rng, rng.randint(0, 300))
        chosen = sorted(rng.sample(sorted(licences.NOTICES), rng.randint(0, 2)))
        for name in chosen:
            text.insert(rng.choice([0, len(text)]), licences.NOTICES[name])
        expected[i] = chosen
        rows.append((i, " ".join(text), "", "", 0, 0, "", ""))
    rows.append((200, None, "", "", 0, 0, "", ""))
    expected[200] = []
    found = frame(spark, rows).select("doc_id", licences.find_licences(F.col("text")).alias("found")).collect()
    assert {r.doc_id: [f.licence for f in r.found] for r in found} == expected


def test_usual_licence_notices_are_found(spark):
    """File headers in comments and whole licence texts, between made-up words."""
    rng = random.Random(7)
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     http://www.apache.org/licenses/LICENSE-2.0"""
    gnu = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""
    mit = """// Permission is hereby granted, free of charge, to any person obtaining a copy
""" + (licences.TEXTS / "MIT.txt").read_text().partition("copy")[2]
    cases = {"Apache-2.0": apache, "GPL-2.0": gnu.format(2), "GPL-3.0": gnu.format(3), "MIT": mit,
             "MPL-2.0": (licences.TEXTS / "MPL-2.0.txt").read_text()}
    rows = [(i, " ".join([*words(rng, 40), "\n", text, "\n", *words(rng, 40)]), "", "", 0, 0, "", "")
            for i, text in enumerate(cases.values())]
    found = frame(spark, rows).select("doc_id", licences.find_licences(F.col("text")).alias("found")).collect()
    assert {r.doc_id: [f.licence for f in r.found] for r in found} == {i: [name] for i, name in enumerate(cases)}
    assert all(40 <= f.word <= 42 for r in found for f in r.found)


def test_language_model_knows_its_language(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices(["ba", "no", "ri", "tel"], k=rng.randint(3, 8))) for _ in range(60)),
             "", "", 0, 0, "", "") for i in range(300)] + corpus()[:3]
    documents = frame(spark, rows)
    model = language_model.fit_language_model(documents.where("doc_id % 5 != 0"))
    scores = language_model.score_texts(model, documents).where("doc_id % 5 = 0 AND doc_id >= 0").collect()
    backwards = {r.doc_id: r.score for r in language_model.score_texts(
        model, documents.withColumn("text", F.reverse("text"))).collect()}
    assert all(r.score > 0.75 * backwards[r.doc_id] for r in scores)
    counts: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        if doc_id % 5:
            for word in [*(text or "").lower().split(), "\0"]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    texts = {r[0]: r[1] for r in rows}
    for row in scores:
        tokens = [*(texts[row.doc_id] or "").lower().split(), "\0"]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert row.base_score == pytest.approx(base)


def test_contexts_that_texts_share_are_looked_up_once(monkeypatch):
    """Steps that differ only in their oldest byte have all shorter contexts in common."""
    looked_up = []
    context_ids = language_model.context_ids
    monkeypatch.setattr(language_model, "context_ids",
                        lambda history, length: looked_up.append(len(history)) or context_ids(history, length))
    steps = (np.arange(97, 123) << 40) + int.from_bytes(b"bcdef")
    states = pa.table({"context": [0, ord("e") + (1 << language_model.LENGTH_BIT)],
                       "arcs": [[4 * 256 + ord("f"), 4 * 256 + ord("e")], [2 * 256 + ord("f")]]})
    weights = language_model.step_weights(steps, language_model.sorted_arcs(states))
    shortest = (4 - 0.75 + 0.75 * 2 / 256) / 8
    assert np.allclose(10 ** weights, (2 - 0.75 + 0.75 * shortest) / 2)
    assert looked_up == [1, 1, 1, 1, 1, 26]


def test_language_model_keeps_rare_contexts(spark):
    """A phrase seen three times in a million bytes counts, as in an automaton of all contexts."""
    rng = random.Random(11)
    texts = [" ".join(words(rng, 250)) for _ in range(1000)] + ["quux vortex wizardry"] * 3 + ["", None]
    documents = frame(spark, [(i, t, "", "", 0, 0, "", "") for i, t in enumerate(texts)])
    grams = []
    packed, n = np.unique(byte_ngrams.windows([byte_ngrams.normalise(t) for t in texts], 6), return_counts=True)
    for length in range(1, 7):
        short, inside = byte_ngrams.prefixes(packed, 6, length)
        grams.append(byte_ngrams.sum_by_key(short[inside], n[inside, None]))
    automaton = byte_ngrams.build_automaton(grams, 1, language_model.DISCOUNT)
    model = language_model.fit_language_model(documents)
    asked = ["quux vortex wizardry", "quux wizardry", "vort", "Éa quux", texts[5], "", None]
    scores = language_model.score_texts(model, frame(
        spark, [(i, t, "", "", 0, 0, "", "") for i, t in enumerate(asked)])).collect()
    assert len(scores) == len(asked)
    for row in scores:
        text = byte_ngrams.normalise(asked[row.doc_id]) + b"\0"
        arcs = byte_ngrams.traverse(np.frombuffer(text, np.uint8), np.array([len(text)]), automaton)
        assert row.score == pytest.approx(automaton.weights[0][arcs].sum(dtype=float) / math.log(10), rel=1e-4)


def test_toxicity_of_texts_not_learned_from(spark):
    """The insults are made up, each a stem with changing ends."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        text, toxic = words(rng, rng.randint(20, 120)), int(i % 4 == 0)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), "klump" + rng.choice(["er", "ig", "ze", "an"]))
        rows.append((i, " ".join(text), "", "", 0, 0, "", ""))
        labels.append((i, toxic if i % 50 else None))
    documents = frame(spark, rows + [(5000, None, "", "", 0, 0, "", ""), (5001, "", "", "", 0, 0, "", "")])
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labelled.where("doc_id < 600"))
    assert len(pickle.dumps(model)) < 5_000  # the tables are broadcast, not part of every task's function
    scores = {r.doc_id: r.s for r in documents.select(
        "doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(600, 900)]
    assert sum(right) >= 0.95 * len(right)
    assert scores[5000] == scores[5001] < toxicity.THRESHOLD
    nothing = toxicity.fit_toxicity(documents, labelled.limit(0))
    assert documents.select(toxicity.toxicity_score(nothing, F.col("text")).alias("s")).distinct().collect()[0].s == 0.5
