"""Approximate nearest neighbours by collision counting.

Every block of vectors is projected on random directions and keeps one sorted
array for each.  A query looks at windows around its own projections.  Vectors
that lie in many of these windows are likely to be near and are verified on the
original vectors.  If too few are found, all windows grow, which has the effect
of hashing anew with wider buckets.

To find the largest inner products by distance, a vector gets one more
component that brings all to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.vector_blocks import (BLOCK, QUERY_BLOCK, best, each_pair, lane_count, packed,
                                         ranked, unpack)

DIRECTIONS = 64
COLLISIONS = 36
FIRST_WINDOW = 1.1
GROWTH = 1.15
LEAST_VERIFIED = 0.05


def candidates(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, by number, the places of the vectors that collide with it often enough."""
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max()
    last = np.sqrt(np.maximum(1 - (lengths / longest) ** 2, 0))
    directions = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
    places = vectors / longest @ directions[:-1] + last[:, None] * directions[-1]
    order = np.argsort(places, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(places.T, order, axis=1)
    centres = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ directions[:-1]
    wanted = min(len(vectors), k + int(LEAST_VERIFIED * len(vectors)))
    window = FIRST_WINDOW
    waiting = np.arange(len(queries))
    count = np.zeros((len(queries), len(vectors)), np.uint8)
    low = high = np.stack([a.searchsorted(c) for a, c in zip(arrays, centres.T)])
    while len(waiting):
        left = np.stack([a.searchsorted(c - window) for a, c in zip(arrays, centres.T)])
        right = np.stack([a.searchsorted(c + window, "right") for a, c in zip(arrays, centres.T)])
        still = []
        for i in waiting:
            newly = [row[a:b] for row, a, b in zip(order, left[:, i], low[:, i])]
            newly += [row[a:b] for row, a, b in zip(order, high[:, i], right[:, i])]
            count[i] += np.bincount(np.concatenate(newly), minlength=len(vectors)).astype(np.uint8)
            near = np.flatnonzero(count[i] >= COLLISIONS)
            if len(near) >= wanted:
                yield int(i), near
            else:
                still.append(i)
        waiting, low, high = np.array(still, int), left, right
        window *= GROWTH


def search_blocks(k: int):
    """A function that turns pairs of blocks into each query's best verified vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors, _ = unpack(row)
                query_ids, queries, _ = unpack(row, "query_")
                for i, near in candidates(queries, vectors, k):
                    query_id, query = query_ids[i], queries[i]
                    near = near[ids[near] != query_id]
                    scores = (vectors[near] * query).sum(axis=1)
                    chosen = best(scores[None, :], k)[0]
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.full(chosen.sum(), query_id), "vec_id": ids[near[chosen]],
                        "score": scores[chosen]})

    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """About the k vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables hold (id, vector) of finite components, not all zero.  Scores
    are exact; a vector may be missed.  A query isn't compared with the vector
    of its own id, nor with vectors of another width.  Ties go to the smaller id.
    """
    no_cutoff = F.lit(float("-inf")).alias("cutoff")
    pairs = each_pair(packed(queries.select("id", "vector", no_cutoff), QUERY_BLOCK),
                      packed(vectors.select("id", "vector", no_cutoff), BLOCK), lane_count(vectors))
    return ranked(pairs.mapInArrow(search_blocks(k), "query_id long, vec_id long, score double"), k)
