"""Grouping spelling variants: words one edit apart, each led to its usual form.

All words are kept in one trie, a distributed table of edges.  A search state is
a word, how much of it was read, the trie node reached and the edits made.  All
states advance together by joins with the edges, one edge a round; a state with
one edit that ends together with a word of the trie has found a neighbour.

A word one edit away shares either the first or the second half of a word.  So
the trie holds each word forwards and backwards, and a word's states start at
the node of its half, where few words are left, and not at the root.  Runs of
nodes with one child are one edge, so that long words take few rounds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import BASE, INVERSE, chunks, mix, powers
from orderlens.llm.storage import keep

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times more frequent a variant's usual form must be.
FACTOR = 5
FORWARDS, BACKWARDS, END = ">", "<", "\n"
#: Prefixes up to this length, the direction included, are nodes whatever follows them.
TOP = 4
MOST_WAITING = 1 << 20
CHUNK = 1 << 18


def count_runs(least_length: int):
    """A function that turns batches of (text) into counts of runs of letters: (word, n)."""
    # Letters up to U+00FF are single bytes in this encoding, and others become question marks.
    runs = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def counted(waiting: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "word": pa.array([w.decode("latin-1") for w in waiting], pa.string()),
            "n": pa.array(waiting.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                waiting.update(runs.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(waiting) > MOST_WAITING:
                    yield counted(waiting)
                    waiting = Counter()
        yield counted(waiting)

    return count


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of the texts and how often they occur: (word, n).

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case.  Shorter and rarer words are left out.  Null texts have none.
    """
    return (documents.select("text").mapInArrow(count_runs(least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every proper prefix of the keys: (key, length, node, next), the node being its hash."""
    for batch in batches:
        keys = batch.column("key").to_pylist()
        for part in chunks(keys, CHUNK):
            lengths = np.array([len(k) for k in keys[part]])
            points = np.frombuffer("".join(keys[part]).encode("utf-32-le"), np.uint32)
            running = np.cumsum(mix(points.astype(np.uint64)) * powers(BASE, len(points)), dtype=np.uint64)
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            before = np.concatenate([np.zeros(1, np.uint64), running])[first]
            nodes = mix((running - before) * powers(INVERSE, len(points) + 1)[first])
            size = np.arange(len(points)) - first + 1
            inner = np.flatnonzero(size < np.repeat(lengths, lengths))
            owner = np.repeat(np.arange(len(lengths)), lengths)[inner]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").slice(part.start, part.stop - part.start).take(pa.array(owner)),
                "length": size[inner].astype(np.int32), "node": nodes[inner].astype(np.int64),
                "next": points[inner + 1].astype(np.int32)})


def letter_bit(text: Column) -> Column:
    """A number with one of 64 bits set, named by the text's first letter."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(text) % 64)


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's edges and where each word's search starts.

    Edges are (node, label, child, ahead, leaf), with the bits of the letters
    that follow the child as ``ahead``, and the word as ``leaf`` where one ends.
    Starts are (key, position, node): the key is the word in one direction with
    an end mark.
    """
    half = F.floor(F.length("word") / 2)
    keys = words.select("word", F.explode(F.array(
        F.struct(F.concat(F.lit(FORWARDS), "word", F.lit(END)).alias("key"), (1 + half).alias("half")),
        F.struct(F.concat(F.lit(BACKWARDS), F.reverse("word"), F.lit(END)).alias("key"),
                 (1 + F.length("word") - half).alias("half")))).alias("k")).select("word", "k.key", "k.half")
    steps = keep(keys.select("key").mapInArrow(prefixes, "key string, length int, node long, next int"), "prefixes")
    deep = steps.where(F.col("length") > TOP)
    forks = deep.groupBy("node").agg(F.min("next").alias("a"), F.max("next").alias("b")).where("a < b").select("node")
    stops = steps.where(F.col("length") <= TOP).union(deep.join(forks, "node").select(steps.columns))
    paths = keep(stops.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("length", "node"))).alias("path"))
                 .join(keys, "key"), "paths")
    path = F.col("path")
    step = F.explode(F.transform(path, lambda at, i: F.struct(
        at["node"].alias("node"), at["length"].alias("begin"), F.get(path, i + 1).alias("following")))).alias("step")
    end = F.coalesce("step.following.length", F.length("key"))
    edges = keep(paths.select("word", "key", step).select(
        "step.node", F.substring("key", F.col("step.begin") + 1, end - F.col("step.begin")).alias("label"),
        F.col("step.following.node").alias("child"),
        F.when(F.col("step.following").isNull(), F.col("word")).alias("leaf")).distinct(), "edges")
    ahead = edges.groupBy(F.col("node").alias("child")).agg(F.bit_or(letter_bit(F.col("label"))).alias("ahead"))
    start = F.element_at(F.filter(path, lambda at: at["length"] <= F.col("half")), -1)
    starts = paths.select("key", start["length"].alias("position"), start["node"].alias("node"))
    ends = edges.where("child IS NULL").withColumn("ahead", F.lit(None).cast("long"))
    return keep(edges.join(ahead, "child").unionByName(ends), "edges"), starts


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (word) that are one inserted, deleted or replaced character apart: (word, near)."""
    edges, starts = trie(words)
    states = keep(starts.withColumn("edits", F.lit(0)), "states")
    found = words.select("word", F.col("word").alias("near")).limit(0)
    inner = F.substring("key", F.lit(2), F.length("key") - 2)
    word = F.when(F.col("key").startswith(FORWARDS), inner).otherwise(F.reverse(inner)).alias("word")
    while not states.isEmpty():
        size = F.length("label")
        # What the word has in place of the label may be as long, or one character shorter or longer.
        piece = F.substring("key", F.col("position") + 1, F.col("taken"))
        onward = letter_bit(F.substring("key", F.col("position") + 1, F.lit(1)))
        moved = (states.join(edges, "node")
                 .where((F.col("edits") == 0) | F.col("key").substr(F.col("position") + 1, size).eqNullSafe(F.col("label")))
                 .withColumn("taken", F.explode(F.when(F.col("edits") == 0, F.array(size - 1, size, size + 1))
                                                .otherwise(F.array(size))))
                 .where(F.col("position") + F.col("taken") <= F.length("key"))
                 .withColumn("edits", F.col("edits") + F.levenshtein(piece, F.col("label")))
                 .where("edits <= 1")
                 .select("key", (F.col("position") + F.col("taken")).alias("position"), F.col("child").alias("node"),
                         "edits", "leaf", "ahead")
                 .where(F.when(F.col("leaf").isNull(), (F.col("edits") == 0) | (F.col("ahead").bitwiseAND(onward) != 0))
                        .otherwise((F.col("edits") == 1) & (F.col("position") == F.length("key"))))
                 .drop("ahead"))
        moved = keep(moved, "states")
        found = found.union(moved.where("leaf IS NOT NULL").select(word, F.col("leaf").alias("near")))
        states = moved.where("leaf IS NULL").drop("leaf")
    # Nodes are hashes; a pair met through equal hashes of different prefixes is no neighbour.
    return found.where(F.levenshtein("word", "near") == 1).distinct()


def spelling_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Each word's usual form: (word, form, root, n, n_near, form_n).

    ``words`` holds distinct words and their counts (word, n); other columns are
    not read.  ``n_near`` counts the words one edit away.  ``form`` is the most
    frequent of them, on ties the first in code-point order, if it occurs
    ``factor`` (above 1) times as often as the word, else null.  ``root`` is where
    the forms lead in the end, the word itself if it has none.
    """
    words = keep(words.select("word", "n"), "words")
    best = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    usual = -F.col("best.less") >= factor * F.col("n")
    formed = keep(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the number of forms followed; there are few, as counts grow by the factor.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = keep(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
