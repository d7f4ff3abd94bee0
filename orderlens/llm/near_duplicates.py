"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct word shingles.  Documents with equal sets
are one class.  Signatures of the classes are cut into bands; classes that agree
in a band are compared on their full sets, and similar ones are grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.byte_ngrams import normalise
from orderlens.llm.hashing import chunks, shingles_of, words_of
from orderlens.llm.similar_groups import BIT_WORDS, similar_groups
from orderlens.llm.storage import keep
from orderlens.llm.super_minhash import band_keys, signatures

#: At a similarity of 0.8, 20 bands of 4 places miss a pair about once in 37,000 times.
BANDS = 20
PLACES = 4
PERCENT = 80
CHUNK_BYTES = 1 << 21


def odd_bits(owner: np.ndarray, items: np.ndarray, sets: int) -> np.ndarray:
    """For each set ``BIT_WORDS`` integers, whose bits tell where an odd number of its items fall."""
    width = 64 * BIT_WORDS
    odd = np.bincount(owner * width + (items % np.uint64(width)).astype(np.int64), minlength=sets * width) % 2
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def sketches(length: int):
    """A function that turns batches of (doc_id, text) into set sizes, set digests, odd bits and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalise(t) for t in batch.column("text").to_pylist()]
            for part in chunks(texts, CHUNK_BYTES):
                words, count = words_of(texts[part])
                owner, items = shingles_of(words, count, length)
                sizes = np.bincount(owner, minlength=len(count))
                ends = np.cumsum(sizes)
                keys = band_keys(signatures(owner, items, len(count), BANDS * PLACES), BANDS)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(part.start, part.stop - part.start),
                    "n_shingles": sizes,
                    "digest": [hashlib.blake2b(items[end - size:end].tobytes(), digest_size=16).digest()
                               if size else None for end, size in zip(ends, sizes)],
                    "bits": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(count) + 1, dtype=np.int32) * BIT_WORDS),
                        pa.array(odd_bits(owner, items, len(count)))),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(count) + 1, dtype=np.int32) * BANDS),
                        pa.array(keys.astype(np.int64).ravel()))})

    return sketch


def shingle_sets(length: int):
    """A function that turns batches of (doc_id, text) into (id, items) with distinct shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalise(t) for t in batch.column("text").to_pylist()]
            for part in chunks(texts, CHUNK_BYTES):
                words, count = words_of(texts[part])
                owner, items = shingles_of(words, count, length)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(count)))])
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("doc_id").slice(part.start, part.stop - part.start),
                    "items": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                      pa.array(items.astype(np.int64)))})

    return sets


def near_duplicates(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Each document's group: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their sets of ``shingle_words``-word shingles share
    80 % of their union.  ``component_id`` is the smallest doc_id that links
    lead to, and ``kept`` marks the document that has it.  A text shorter than a
    shingle is one shingle; a null or empty text has none and stays alone.
    Other columns of ``documents`` are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = keep(documents.mapInArrow(
        sketches(shingle_words), "doc_id long, n_shingles long, digest binary, "
                                   "bits array<long>, bands array<long>"), "sketches")
    classes = keep(sketched.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "bits", "bands")).alias("first")).select("digest", "first.*"), "classes")
    keys = classes.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"),
                          F.col("n_shingles").alias("size"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keys = keep(keys.join(shared, "key").join(classes.select(F.col("doc_id").alias("id"), "bits"), "id"), "candidates")
    suspects = documents.join(keys.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = keep(suspects.mapInArrow(shingle_sets(shingle_words), "id long, items array<long>"), "sets")
    groups = similar_groups(keys, sets, PERCENT)
    representative = classes.join(groups, classes["doc_id"] == groups["id"], "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketched.drop("bits", "bands").join(representative, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))
