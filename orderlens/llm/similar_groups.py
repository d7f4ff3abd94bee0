"""Groups of similar sets, found from shared keys without comparing all pairs.

Sets that share a key are candidates.  A key may be shared by very many sets, so
a round compares each key's sets with a few of them only, the pivots, and links
those that are similar.  Sets that are linked, directly or through others, form
a group, and a key whose sets are all in one group needs no more comparing.
Later rounds take more pivots for the keys that remain, until each pair of sets
with a common key was compared or lies in one group.  So no link between groups
is lost, and a large group of near copies costs about one comparison a member.

A set that was changed too much to belong to a large group would be compared
with all of it in vain.  Therefore sets carry a few hundred bits, each telling
whether an odd number of items falls on it.  Two sets differ in at least as many
items as bits, which rules out most such pairs without reading the items.

Only DataFrame operations are used.  Each round's results are written to the
shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import keep

FIRST_PIVOTS = 1
MORE_PIVOTS = 8
#: Sets carry so many integers of 64 bits.
BIT_WORDS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` holds pairs (low, high) with low < high.  It is a union-find in
    rounds: each id's parents are hooked to the smallest of them, then each id
    moves up to its parent's parent, until every id has one parent, a root.
    """
    edges = keep(links.select(F.col("high").alias("id"), F.col("low").alias("up")).distinct(), "links")
    while True:
        lowest = edges.groupBy("id").agg(F.min("up").alias("least"))
        hooked = edges.join(lowest, "id").select(
            F.explode(F.array(F.struct("id", F.col("least").alias("up")),
                              F.struct(F.col("up").alias("id"), F.col("least").alias("up")))).alias("e")
        ).select("e.id", "e.up").where("id > up").distinct()
        above = lowest.select(F.col("id").alias("up"), F.col("least").alias("top"))
        risen = hooked.join(above, "up", "left").select("id", F.coalesce("top", "up").alias("up")).distinct()
        edges = keep(risen, "links")
        parents = edges.groupBy("id").agg(F.count("*").alias("n"))
        roots = edges.select(F.col("up").alias("id")).distinct()
        open_ids = parents.join(roots, "id", "left").where("n > 1").select("id").union(
            parents.join(roots, "id").select("id"))
        if open_ids.isEmpty():
            return edges.select("id", F.col("up").alias("component"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (low, high) whose sets (id, items) overlap by ``percent`` of their union."""
    low = sets.select(F.col("id").alias("low"), F.col("items").alias("low_items"))
    high = sets.select(F.col("id").alias("high"), F.col("items").alias("high_items"))
    common = F.size(F.array_intersect("low_items", "high_items")).cast("long")
    union = F.size("low_items") + F.size("high_items") - F.col("common")
    return (pairs.join(low, "low").join(high, "high").withColumn("common", common)
            .where(100 * F.col("common") >= percent * union).select("low", "high"))


def may_match(a: Column, b: Column, percent: int) -> Column:
    """Whether sets with these sizes and bits can overlap by ``percent`` of their union."""
    total = a["size"] + b["size"]
    apart = reduce(add, (F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(BIT_WORDS)))
    return ((100 + percent) * F.least(a["size"], b["size"]) >= percent * total) & (
        (100 + percent) * apart <= (100 - percent) * total)


def similar_groups(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Group the sets that are linked by similarity: (id, component) for every linked set.

    ``sets`` has rows (id, items) with distinct items.  ``keys`` has rows (key,
    id, size, bits), where ``bits`` is an array of ``BIT_WORDS`` integers: bit k
    of all is set if an odd number of the set's items belong to k.
    ``component`` is the smallest id of the group.
    """
    rows = keys.select("key", F.struct("id", "size", "bits").alias("of"), F.col("id").alias("component"))
    links = components = None
    pivots = FIRST_PIVOTS
    while True:
        mixed = (rows.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
                 .where("a < b").select("key"))
        rows = keep(rows.join(mixed, "key"), "candidates")
        if rows.isEmpty():
            break
        chosen = (rows.groupBy("key", F.pmod(F.xxhash64("of.id"), F.lit(pivots)).alias("part"))
                  .agg(F.min(F.struct("of", "component")).alias("pivot")).select("key", "pivot"))
        pairs = (rows.join(chosen, "key")
                 .where("component != pivot.component")
                 .where(may_match(F.col("of"), F.col("pivot.of"), percent))
                 .select(F.least("of.id", "pivot.of.id").alias("low"), F.greatest("of.id", "pivot.of.id").alias("high"))
                 .distinct())
        found = keep(similar_pairs(pairs, sets, percent), "links")
        used = chosen.select(F.col("key").alias("used_key"), F.col("pivot.of.id").alias("used_id"))
        rows = rows.join(used, (F.col("key") == F.col("used_key")) & (F.col("of.id") == F.col("used_id")), "left_anti")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
            rows = (rows.select("key", "of").join(components, F.col("of.id") == F.col("id"), "left")
                    .select("key", "of", F.coalesce("component", "of.id").alias("component")))
        pivots *= MORE_PIVOTS
    if components is None:
        return keys.select("id", F.col("id").alias("component")).limit(0)
    return components
