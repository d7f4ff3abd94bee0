"""Jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (bpe, language_model, licences, mixing, near_duplicates,
                           neighbours, quality, secret_scan, top_k, toxicity)
from orderlens.llm.storage import read_table
from orderlens.llm.vector_blocks import usable


def fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = read_table(spark, folder, "documents")
    encoded = documents.select("doc_id", bpe.encode(spark, ranks, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two of the three folds of the labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(3) != 1)
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.select("doc_id", (fold(3) == 1).alias("held_out"),
                              toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, counted by kind, and a digest of those of the first three kinds."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(joined(of(*basic)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, by exact inner products of whole numbers."""
    vectors = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    return top_k.exact_top_k(vectors.where("id % 20 = 0"), vectors, 20)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest of every twentieth vector, by inner product."""
    vectors = (read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
               .where(F.exists("embedding", lambda x: x != 0))
               .select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")))
    return neighbours.nearest(vectors.where("id % 20 = 0"), vectors, 20)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of six of the seven folds."""
    documents = read_table(spark, folder, "documents")
    model = language_model.fit_language_model(documents.where(fold(7) != 2))
    scored = language_model.score_texts(model, documents)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", licences.find_licences(F.col("text")).alias("licences"))
    return found.withColumn("n_licences", F.size("licences").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's text, and whether its quality is usual for its language and source."""
    return quality.judge_quality(read_table(spark, folder, "documents"))
