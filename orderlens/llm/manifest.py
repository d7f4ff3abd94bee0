"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows of a group (a source) are the leaves of a tree in which every three
neighbours become one node; the groups' roots are the leaves of one more tree.

A tree is an append-only log of digests in the order in which nodes are
complete: each leaf, then the nodes that it completes (postorder).  Where a
node stands in the log follows from its level and number alone.  So leaves are
cut into aligned blocks, each block's part of the log is written on its own,
and a proof finds its siblings by their places in it.  The blocks' last
digests are the leaves of the next round, until one is left for each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.storage import keep

FAN = 3
#: Levels that one block spans, and so FAN ** LEVELS leaves at most.
LEVELS = 7
#: A proof: for each level the digests left and right of the row's own node.
STEPS = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values, each as its length in bytes, a colon and its text, or "-" for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's ``number`` within its group, from 0, and the group's ``size``.

    Sorted slices are numbered by themselves and then moved by the sizes of the
    slices before, so a large group is spread over many tasks.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    # Within a partition this id counts rows from 0; the partition's own number lies above.
    cut = rows.repartitionByRange(slices, *keys).sortWithinPartitions(*keys).withColumn(
        "place", F.monotonically_increasing_id())
    cut = keep(cut.withColumn("slice", F.shiftright("place", 33)), "slices")
    sizes = cut.groupBy("slice", F.col(group).alias("of_group")).agg(
        F.count("*").alias("n"), F.min("place").alias("first"))
    in_order = Window.partitionBy("of_group").orderBy("slice")
    whole = Window.partitionBy("of_group")
    sizes = sizes.select(F.col("slice").alias("of_slice"), "of_group", F.sum("n").over(whole).alias("size"),
                         (F.sum("n").over(in_order) - F.col("n") - F.col("first")).alias("moved"))
    return cut.join(sizes, (F.col("slice") == F.col("of_slice")) & F.col(group).eqNullSafe(F.col("of_group"))).select(
        *rows.columns, "size", (F.col("place") + F.col("moved")).alias("number"))


def height(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def position(level: int, number: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the log of a tree with so many leaves and levels has the given nodes of a level.

    A node with all its leaves follows the last of them and the lower nodes that
    this completes.  Nodes that lack leaves, one a level at most, come last,
    lowest first.
    """
    last = (number + 1) * FAN ** level - 1
    inside = last + sum(last // FAN ** k for k in range(1, levels + 1)) + level
    complete = sum(leaves // FAN ** k for k in range(levels + 1))
    lowest = next((k for k in range(levels + 1) if leaves % FAN ** k), 0)
    return np.where(last < leaves, inside, complete + level - lowest)


def build_log(leaves: list[str], levels: int) -> list[str]:
    """The digests of a tree in the order in which its nodes are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int) -> None:
        log.append(hashlib.sha256("".join(waiting[level]).encode()).hexdigest())
        waiting[level].clear()
        waiting[level + 1].append(log[-1])

    for leaf in leaves:
        log.append(leaf)
        waiting[0].append(leaf)
        for level in range(levels):
            if len(waiting[level]) < FAN:
                break
            complete(level)
    for level in range(levels):
        if waiting[level]:
            complete(level)
    return log


def levels_of(leaves: int, blocks: int) -> int:
    """A block's levels: all it can span, if others stand beside it, else only up to its one root."""
    return LEVELS if blocks > 1 else height(leaves)


def siblings(log: np.ndarray, leaves: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf and level the digests left and right of its node within their run, joined."""
    own, width = np.arange(leaves), leaves
    left, right = np.full((2, leaves, levels), "", object)
    for level in range(levels):
        first = own - own % FAN
        for other in (first + k for k in range(FAN)):
            digests = log[np.where(other < width, position(level, other, leaves, levels), 0)]
            left[:, level] += np.where(other < own, digests, "")
            right[:, level] += np.where((other > own) & (other < width), digests, "")
        own, width = own // FAN, -(-width // FAN)
    return left, right


def prove_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block with their proofs, continued by the block's own proof."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, log, blocks, above = (batch.column(c)[i] for c in ("rows", "log", "blocks", "above"))
            rows, above = rows.values, above.as_py()
            n = len(rows)
            sides = siblings(np.array(log.as_py(), object), n, levels_of(n, blocks.as_py()))
            steps = [np.hstack([own, np.tile(np.array([s[side] for s in above], object), (n, 1))])
                     for own, side in zip(sides, ("left", "right"))]
            proof = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * steps[0].shape[1]),
                pa.StructArray.from_arrays([pa.array(s.ravel(), pa.string()) for s in steps], ["left", "right"]))
            names = [f.name for f in rows.type]
            yield pa.RecordBatch.from_arrays([*rows.flatten(), proof], [*names, "proof"])


def build_rounds(leaves: DataFrame) -> list[DataFrame]:
    """Blocks (tree, block, blocks, rows, log), the leaves' ones first, the roots' last.

    ``leaves`` has tree, number, size (the tree's number of leaves), digest and
    any columns that shall be carried along.
    """

    @F.pandas_udf("array<string>")
    def log(digests: pd.Series, blocks: pd.Series) -> pd.Series:
        return pd.Series([build_log(list(d), levels_of(len(d), b)) for d, b in zip(digests, blocks)])

    rounds = []
    while True:
        most = FAN ** LEVELS
        rows = F.struct("number", "tree", *(c for c in leaves.columns if c not in ("number", "tree", "size")))
        blocks = leaves.groupBy("tree", F.floor(F.col("number") / most).alias("block")).agg(
            F.ceil(F.first("size") / most).alias("blocks"), F.sort_array(F.collect_list(rows)).alias("rows"))
        rounds.append(keep(blocks.withColumn("log", log("rows.digest", "blocks")), "log"))
        if rounds[-1].where("blocks > 1").isEmpty():
            return rounds
        leaves = rounds[-1].select("tree", F.col("block").alias("number"), F.col("blocks").alias("size"),
                                   F.element_at("log", -1).alias("digest"))


def prove_rounds(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of the first round with their proofs; ``above`` continues them: (tree, number, proof), number 0."""
    for blocks in reversed(rounds):
        onward = above.select(F.col("tree"), F.col("number").alias("block"), F.col("proof").alias("above"))
        rows = T.StructType([*blocks.schema["rows"].dataType.elementType.fields, T.StructField("proof", STEPS)])
        above = blocks.join(onward, ["tree", "block"]).mapInArrow(prove_blocks, rows)
    return above


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add each row's place in the manifest: the columns subroot, root and proof.

    ``leaves`` has the row digests as ``digest``.  The rows of a group stand by
    ``order``, nulls first; equal ones by digest.  Groups stand by their bytes as
    text, null first.  ``fold`` of a digest and its proof gives the root; the
    proof's digests are the row's siblings, level by level.  A table without
    rows has no root and gives none.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    rounds = build_rounds(numbered(named, "tree", [order, "digest"]))
    subroots = keep(rounds[-1].select(F.col("tree").alias("of"), F.element_at("log", -1).alias("digest"),
                                      F.lit("").alias("tree")), "subroots")
    top = build_rounds(numbered(subroots, "tree", ["of"]))
    last = top[-1].select("tree", F.col("block").alias("number"), F.array().cast(STEPS).alias("proof"),
                          F.element_at("log", -1).alias("root"))
    root = last.first()
    proved = prove_rounds(top, last.drop("root"))
    proved = prove_rounds(rounds, proved.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("number"), "proof"))
    named_roots = subroots.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    return proved.join(named_roots, "tree").select(
        *leaves.columns, "subroot", F.lit(root.root if root else None).cast("string").alias("root"), "proof")
