"""Mixing sources to target shares of words by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import keep

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
STEPS = 4096


def word_count(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has; 0 for null."""
    parts = F.split(text, "[ \\t-\\r]+")
    blank_ends = (F.get(parts, F.lit(0)) == "").cast("long") + (
        (F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("long")
    return F.coalesce(F.size(parts) - blank_ends, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's words and target words: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn.  They
    share ``share`` times all words by weight; none gets more than ``most``
    times its own, and the others share what is left by weight.  With the
    sources in order of the level at which they reach their bound, the common
    level is the first that no later source's bound lies under.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), number))
    by_bound = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bound = most * F.col("source_size")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(earlier), F.lit(0.0))
    totals = totals.withColumn("level", left / F.sum("weight").over(onward))
    reached = F.when(F.col("level") * F.col("weight") <= bound, F.col("level"))
    return totals.withColumn("common", F.max(reached).over(everything)).select(
        "source", "source_size",
        F.least(bound, F.coalesce(F.col("common") * F.col("weight"), bound)).alias("target"))


def running_words(rows: DataFrame, step: str) -> DataFrame:
    """Words of each source's steps: (source, step, before, after), running over the steps."""
    order = Window.partitionBy("source").orderBy(step)
    sums = rows.groupBy("source", step).agg(F.sum("size").alias("words"))
    return sums.withColumn("after", F.sum("words").over(order)).select(
        "source", step, (F.col("after") - F.col("words")).alias("before"), "after")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES) -> DataFrame:
    """How often to take each document: (doc_id, size, source_size, target, copies).

    ``documents`` has doc_id, source and text.  A document's size is its number
    of words.  Each source first takes whole copies of all its documents, as
    many as its target holds.  For the rest it ranks them by random odds
    divided by the odds of inclusion and takes them in this order up to the
    words still missing.  The random number comes from doc_id, so that reruns
    agree.  The order is cut at a threshold found from sums over two levels of
    steps, not by sorting a source.  Documents without words get no copies.
    """
    sizes = keep(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = keep(targets.withColumn("whole", F.floor(ratio + 1e-12))
                   .withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0))), "targets")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    odds = F.col("chance") / (1 - F.col("chance"))
    rank = (uniform / (1 - uniform)) / odds
    place = F.floor(rank / (1 + rank) * STEPS * STEPS)
    ranked = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("missing", F.col("chance") * F.col("source_size"))
              .withColumn("place", F.when(F.col("chance") > 0, place))
              .withColumn("step", F.floor(F.col("place") / STEPS)))
    open_sources = ranked.where("chance > 0")
    crossing = (running_words(open_sources, "step")
                .join(targets.select(F.col("source").alias("s"), (F.col("chance") * F.col("source_size")).alias("missing")),
                      F.col("source").eqNullSafe(F.col("s"))).drop("s")
                .where("before < missing AND missing <= after"))
    crossing = keep(crossing.select(F.col("source").alias("s"), F.col("step").alias("cut"),
                                    F.col("before").alias("base"), "missing"), "cuts")
    inside = open_sources.drop("missing").join(
        crossing, F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("cut")))
    finer = running_words(inside, "place").join(crossing, F.col("source").eqNullSafe(F.col("s")))
    nearer = F.col("base") + (F.col("before") + F.col("after")) / 2 <= F.col("missing")
    last = finer.groupBy("s").agg(
        F.max(F.when(nearer, F.col("place"))).alias("last"), F.min("cut").alias("cut")).select(
        "s", F.coalesce("last", F.col("cut") * STEPS - 1).alias("last"))
    copies = F.col("whole") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    return ranked.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies"))
