"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared checkpoint folder, where the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, line_dedup, mixing, near_duplicates, toxicity
from orderlens.llm.storage import keep, read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score, learned from the folder's labels, reaches 0.7."""
    model = toxicity.fit_toxicity(documents, read_table(spark, folder, "labels"))
    return documents.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat earlier ones, and documents of which nothing is left."""
    cut = line_dedup.without_lines(documents, line_dedup.repeated_lines(documents))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(documents)
    return documents.join(groups.where("NOT kept"), "doc_id", "left_anti")


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    copies = mixing.mix_sources(documents).where("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    # The documents stay in one column, so that no column of theirs can clash.
    rows = documents.select(F.col("doc_id").alias("key"), F.struct("*").alias("row")).join(copies, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def tokenise(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids, and whether decoding them gives the text again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = documents.withColumn("token_ids", bpe.encode(spark, ranks, F.col("text")))
    return encoded.withColumn(
        "decodes", bpe.decode(spark, ranks, F.col("token_ids")) == F.coalesce("text", F.lit("")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = keep(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
