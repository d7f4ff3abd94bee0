"""Scoring texts with a byte n-gram model, a weighted backoff automaton.

All training texts are counted, and every context seen in them is a state of the
automaton, so it grows with the corpus.  It stays in a table with one row for
each state.  Texts are scored in blocks of bounded size: a block names the
contexts it has, gets their rows by a join, and sums the weights of the arcs
that its texts take.

Beside it stands a plain estimate from counts of whole words.  Words with at
least one in 500,000 of all tokens are looked up in a broadcast list, the
others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.byte_ngrams import SYMBOLS, normalise, windows
from orderlens.llm.hashing import chunks, words_of
from orderlens.llm.storage import keep

ORDER = 6
FREQUENT = 2e-6
DISCOUNT = 0.75
CHUNK_BYTES = 1 << 23
#: Scoring needs many times a chunk's size in memory.
SCORED_BYTES = 1 << 21
BLOCK_BYTES = 1 << 23
WORD, GRAM = 0, 1
END_TOKEN = 0
#: A context's id is its bytes, packed, with its length above them.
LENGTH_BIT = 8 * (ORDER - 1)


@dataclass(frozen=True)
class LanguageModel:
    """``states`` has a context's id and its arcs, each the next byte's count times 256 plus the byte."""

    states: DataFrame
    words: DataFrame
    frequent: tuple[np.ndarray, np.ndarray]
    tokens: int
    distinct: int


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each batch's words, text ends and packed byte n-grams."""
    for batch in batches:
        texts = [normalise(t) for t in batch.column("text").to_pylist()]
        for part in chunks(texts, CHUNK_BYTES):
            words, count = words_of(texts[part])
            for kind, keys in ((WORD, words), (GRAM, windows(texts[part], ORDER))):
                keys, n = np.unique(keys, return_counts=True)
                if kind == WORD:
                    keys, n = np.append(keys, np.uint64(END_TOKEN)), np.append(n, len(count))
                yield pa.RecordBatch.from_pydict({
                    "kind": np.full(len(keys), kind, np.int32), "key": keys.astype(np.int64), "n": n})


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Count the texts (text); null ones are empty.  A text's end counts as a token."""
    counts = keep(texts.select("text").mapInArrow(count_batches, "kind int, key long, n long")
                  .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= FREQUENT * tokens).toPandas().sort_values("key")
    grams = counts.where(F.col("kind") == GRAM)
    beginnings = grams.select("n", F.explode(F.array(*(
        F.struct(F.lit(length).alias("length"), F.shiftright("key", 8 * (ORDER - length)).alias("key"))
        for length in range(1, ORDER + 1)))).alias("gram")).select("gram.*", "n")
    context = F.shiftleft((F.col("length") - 1).cast("long"), LENGTH_BIT) + F.shiftright("key", 8)
    states = keep(beginnings.where("length < 3 OR (key & 65535) != 0")
                  .groupBy("length", "key").agg(F.sum("n").alias("n"))
                  .groupBy(context.alias("context"))
                  .agg(F.collect_list(F.col("n") * SYMBOLS + F.col("key") % SYMBOLS).alias("arcs")), "states")
    return LanguageModel(states, words, (frequent["key"].to_numpy(), frequent["n"].to_numpy()), tokens, distinct)


def steps_of(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts and their ends, packed with the bytes before it in its text, five at most."""
    data = np.frombuffer(b"\0" * (ORDER - 1) + b"\0".join(texts) + b"\0", np.uint8)
    n = len(data) - ORDER + 1
    packed = data[ORDER - 1:].astype(np.int64)
    inside = np.ones(n, bool)
    for j in range(1, ORDER):
        before = data[ORDER - 1 - j:][:n] * inside
        packed |= before.astype(np.int64) << (8 * j)
        inside = before != 0
    return packed


def context_ids(history: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the last ``length`` bytes before a step, and which texts reach back so far.

    A text's start counts as a byte, zero.
    """
    reached = history >> (8 * (length - 2)) != 0 if length > 1 else np.ones(len(history), bool)
    return (length << LENGTH_BIT) + (history & ((1 << (8 * length)) - 1)), reached


def contexts_of(block: pa.Table) -> pa.Table:
    """The distinct contexts of a block's texts: (block, context)."""
    texts = [normalise(t) for t in block.column("text").to_pylist()]
    history = pd.unique(np.concatenate([pd.unique(steps_of(texts[part]) >> 8) for part in chunks(texts, SCORED_BYTES)]))
    found = []
    for length in range(ORDER):
        ids, reached = context_ids(history, length)
        found.append(pd.unique(ids[reached]))
    context = np.concatenate(found)
    return pa.table({"block": np.full(len(context), block.column("block")[0].as_py(), np.int64), "context": context})


@dataclass(frozen=True)
class Arcs:
    """A block's states, sorted by context, and their arcs, sorted by name: the context and the next byte."""

    contexts: np.ndarray
    types: np.ndarray
    size: np.ndarray
    names: np.ndarray
    counts: np.ndarray


def sorted_arcs(states: pa.Table) -> Arcs:
    states = states.combine_chunks().sort_by("context")
    contexts = states.column("context").to_numpy()
    arcs = states.column("arcs").combine_chunks()
    types = arcs.value_lengths().to_numpy()
    counts, symbols = np.divmod(arcs.flatten().to_numpy(), SYMBOLS)
    size = np.add.reduceat(counts, np.cumsum(types) - types)
    names = np.repeat(contexts, types) * SYMBOLS + symbols
    order = np.argsort(names)
    return Arcs(contexts, types, size, names[order], counts[order])


def step_weights(steps: np.ndarray, arcs: Arcs | None) -> np.ndarray:
    """The log10 probability of each step's last byte after the others.

    Each arc keeps its count less ``DISCOUNT``; what is left of a context's
    count goes to the failure arc, which leads to the context without its first
    byte.  So the next byte's probabilities sum to one in every state.  Steps
    that end alike share their shorter contexts, which are looked up once.
    """
    if arcs is None:
        return np.log10(np.full(len(steps), 1 / SYMBOLS))
    endings = []
    for length in reversed(range(ORDER)):
        steps, longer = np.unique(steps & ((1 << (8 * (length + 1))) - 1), return_inverse=True)
        endings.append((length, steps, longer))
    chance = np.full(len(steps), 1 / SYMBOLS)
    for length, steps, longer in reversed(endings):
        ids, reached = context_ids(steps >> 8, length)
        row = np.minimum(np.searchsorted(arcs.contexts, ids), len(arcs.contexts) - 1)
        known = np.flatnonzero(reached & (arcs.contexts[row] == ids))
        row, name = row[known], ids[known] * SYMBOLS + steps[known] % SYMBOLS
        at = np.minimum(np.searchsorted(arcs.names, name), len(arcs.names) - 1)
        kept = np.where(arcs.names[at] == name, arcs.counts[at] - DISCOUNT, 0)
        chance[known] = (kept + DISCOUNT * arcs.types[row] * chance[known]) / arcs.size[row]
        chance = chance[longer]
    return np.log10(chance)


def score_block(frequent: tuple[np.ndarray, np.ndarray]):
    """A function that scores a block's (doc_id, text) and sets the words aside that are not frequent."""
    known, counts = frequent

    def score(documents: pa.Table, states: pa.Table) -> pa.Table:
        texts = [normalise(t) for t in documents.column("text").to_pylist()]
        arcs = sorted_arcs(states) if states.num_rows else None
        parts = []
        for part in chunks(texts, SCORED_BYTES):
            block = texts[part]
            lengths = np.array([len(t) + 1 for t in block])
            at, steps = pd.factorize(steps_of(block))
            scores = np.add.reduceat(step_weights(steps, arcs)[at], np.cumsum(lengths) - lengths)
            words, count = words_of(block)
            words = np.append(words.astype(np.int64), np.full(len(count), END_TOKEN))
            owner = np.append(np.repeat(np.arange(len(count)), count), np.arange(len(count)))
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            often = known[at] == words if len(known) else np.zeros(len(words), bool)
            found = np.bincount(owner[often], minlength=len(count))
            base = np.bincount(owner[often], np.log10(counts[at[often]] + 1) if often.any() else None,
                               minlength=len(count))
            rare = owner[~often].argsort(kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~often], minlength=len(count)))])
            parts.append(pa.table({
                "doc_id": documents.column("doc_id").slice(part.start, part.stop - part.start),
                "n_tokens": count + 1, "n_frequent": found, "frequent_sum": base.astype(float),
                "score": scores,
                "rare": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words[~often][rare]))}))
        return pa.concat_tables(parts)

    return score


def score_texts(model: LanguageModel, documents: DataFrame) -> DataFrame:
    """Scores of documents (doc_id, text): (doc_id, n_tokens, n_known, base_score, score).

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its tokens by their counts plus one.  ``n_known`` counts tokens seen in
    training.  Null and empty texts have one token, their end.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)))
    states = (texts.groupBy("block").applyInArrow(contexts_of, "block long, context long")
              .join(model.states, "context"))
    scored = keep(texts.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(
        score_block(model.frequent), "doc_id long, n_tokens long, n_frequent long, frequent_sum double, "
                                     "score double, rare array<long>"), "scores")
    rare = (scored.select("doc_id", F.explode("rare").alias("key"))
            .join(model.words.where(F.col("n") < FREQUENT * model.tokens), "key")
            .groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum")))
    level = float(np.log10(model.tokens + model.distinct + 1))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * level).alias("base_score"),
        "score")
