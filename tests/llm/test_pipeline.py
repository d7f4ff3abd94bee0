"""The pipeline over a small made-up folder, with columns that clash with names used inside."""

from __future__ import annotations

import os
import random

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import bpe
from orderlens.session import scratch_path
from samples import words


def test_every_stage_takes_effect(spark):
    """Half of the labelled texts hold a made-up insult; some documents and lines are copies."""
    rng = random.Random(15)
    rows, labels = [], []
    for i in range(400):
        lines = [" ".join(words(rng, 30)) for _ in range(3)]
        if i % 4 == 0:
            lines[1] += " klumper klumpig klumpze" * 2
        if i % 10 == 1:
            lines[2] = "this line stands in very many of the documents and goes from all but one"
        rows.append((i, "\n".join(lines), "en", f"s{i % 3}", 0, "x", "y", "z", 1))
        labels.append((i, 1, int(i % 4 == 0)))
    rows += [(1000 + i, rows[i][1], *rows[i][2:]) for i in range(1, 40, 4)] + [(2000, None, None, None, None, "x", "y", "z", 1)]
    folder = scratch_path(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy string, removed string, key long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    documents, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        documents = stage(spark, documents, folder)
        kept[name] = documents.collect()
        assert documents.columns[:9] == schema.replace(",", "").split()[::2]
        documents = spark.createDataFrame(kept[name], documents.schema)
    clean = {r[0] for r in rows if r[0] % 4 or r[0] >= 1000}
    assert {r.doc_id for r in kept["toxicity"]} == clean
    without = {r.doc_id: r.text for r in kept["line dedup"]}
    assert sum("stands in very many" in (text or "") for text in without.values()) == 1
    assert not any(1000 <= doc_id < 2000 for doc_id in without) and 2000 in without
    assert {r.doc_id for r in kept["near-duplicate dedup"]} == without.keys()
    assert all(r.text == without[r.doc_id] and r["copy"] == "y" for r in kept["source mix"])
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert kept["tokens"] and all(r.decodes and r.token_ids == plain.encode_ordinary(r.text) for r in kept["tokens"])
    whole = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in whole.select(F.col("doc_id")).collect()} == {r.doc_id for r in kept["tokens"]}
