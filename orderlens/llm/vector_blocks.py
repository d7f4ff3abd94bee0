"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
QUERY_BLOCK = 1024
BLOCK_TYPE = "width int, number int, ids binary, vectors binary, cutoffs binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, vector array<double>, cutoff double) as blocks of vectors of one width, by id.

    ``number`` counts a partition's blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = 0, {}

        def block(width: int, ids: list, vectors: list, cutoffs: list) -> pa.RecordBatch:
            order = np.argsort(ids, kind="stable")
            return pa.RecordBatch.from_pydict({
                "width": pa.array([width], pa.int32()), "number": pa.array([number], pa.int32()),
                "ids": [np.array(ids, np.int64)[order].tobytes()],
                "vectors": [np.array(vectors, float)[order].tobytes()],
                "cutoffs": [np.array(cutoffs, float)[order].tobytes()]})

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "vector", "cutoff"))):
                ids, vectors, cutoffs = waiting.setdefault(len(row[1]), ([], [], []))
                for values, value in zip((ids, vectors, cutoffs), row):
                    values.append(value)
                if len(ids) == size:
                    yield block(len(row[1]), *waiting.pop(len(row[1])))
                    number += 1
        for width, rest in waiting.items():
            yield block(width, *rest)
            number += 1

    return rows.select("id", "vector", "cutoff").mapInArrow(pack, BLOCK_TYPE)


def each_pair(queries: DataFrame, candidates: DataFrame, lanes: int) -> DataFrame:
    """Bring every block of queries together with every block of candidates of the same width.

    The candidates are dealt over ``lanes``, and each lane gets all queries.
    """
    names = [c.split()[0] for c in BLOCK_TYPE.split(", ")]
    dealt = candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    copied = queries.select("width", *(F.col(c).alias(f"query_{c}") for c in names[1:]),
                            F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    return dealt.join(copied, ["lane", "width"])


def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    vectors = np.frombuffer(row[f"{prefix}vectors"]).reshape(len(ids), row["width"])
    return ids, vectors, np.frombuffer(row[f"{prefix}cutoffs"])


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks each row's k highest scores above minus infinity, ties to the earlier column."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        above, level = scores > least, scores == least
        chosen = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        chosen = np.ones(scores.shape, bool)
    return chosen & (scores > -np.inf)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of (query_id, vec_id, score) for each query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def lane_count(frame: DataFrame) -> int:
    """As many lanes as the session deals shuffled rows into."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
