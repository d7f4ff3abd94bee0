"""Exact top-k search by inner product in three phases.

First each lane scores the queries against its first block only and reports its
best scores.  The k-th best of these for a query is a safe cutoff: k vectors
reach it.  Then the cutoffs travel with the queries to all blocks, which collect
the vectors whose floating-point score may reach it.  Last, these vectors'
scores are worked out in exact integers, and each query's best are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import keep
from orderlens.llm.vector_blocks import (BLOCK, QUERY_BLOCK, best, each_pair, lane_count, packed,
                                         ranked, unpack)


def search_blocks(k: int):
    """A function that turns pairs of blocks into each query's best exact scores above its cutoff."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors, _ = unpack(row)
                query_ids, queries, cutoffs = unpack(row, "query_")
                scores = queries @ vectors.T
                error = 1e-14 * queries.shape[1] * (np.abs(queries).max() * np.abs(vectors).max() + 1)
                enough = (scores >= cutoffs[:, None] - error) & (query_ids[:, None] != ids)
                if error * 1e2 * queries.shape[1] >= 1:  # floating point may be off by one or more
                    of, at = np.nonzero(enough)
                    exact = np.array([sum(int(a) * int(b) for a, b in zip(queries[i], vectors[j]))
                                      for i, j in zip(of, at)], object)
                    keep_rows = []
                    for i in np.unique(of):
                        mine = np.flatnonzero(of == i)
                        keep_rows += sorted(mine, key=lambda m: (-exact[m], ids[at[m]]))[:k]
                    of, at, score = of[keep_rows], at[keep_rows], exact[keep_rows].astype(np.int64)
                else:
                    of, at = np.nonzero(best(np.where(enough, np.rint(scores), -np.inf), k))
                    score = np.einsum("ij,ij->i", queries[of].astype(np.int64), vectors[at].astype(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {"query_id": query_ids[of], "vec_id": ids[at], "score": score.astype(np.int64)})

    return search


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query: (query_id, rank, vec_id, score).

    Both tables hold (id, vector) with whole numbers as components, whose inner
    products fit 64 bits.  A query isn't compared with the vector of its own id,
    nor with vectors of another width.  Ties go to the smaller id.  Queries get
    all candidates if there are fewer than k.
    """
    form = "query_id long, vec_id long, score long"
    lanes = lane_count(vectors)
    no_cutoff = F.lit(float("-inf")).alias("cutoff")
    blocks = keep(packed(vectors.select("id", "vector", no_cutoff), BLOCK), "vectors")
    first = each_pair(packed(queries.select("id", "vector", no_cutoff), QUERY_BLOCK),
                      blocks.where("number = 0"), lanes)
    cutoffs = (ranked(first.mapInArrow(search_blocks(k), form), k).where(F.col("rank") == k)
               .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff")))
    informed = queries.join(cutoffs, "id", "left").select(
        "id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))
    pairs = each_pair(packed(informed, QUERY_BLOCK), blocks, lanes)
    return ranked(pairs.mapInArrow(search_blocks(k), form), k)
