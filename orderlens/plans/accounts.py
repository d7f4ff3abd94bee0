"""Customer accounts: spelling variants of one account, and groups of like customers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import delivered
from orderlens.operators.components import connected_groups
from orderlens.session import scratch_path
from orderlens.sources.tables import Tables

MAX_EDITS = 2


def matching_names(names: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of names (id, block, name) of one block that are at most ``edits`` edits apart: (a, b).

    A name is cut into one piece more than there may be edits, so any match has
    one of its pieces unchanged, moved by ``edits`` places at most.  Only names
    that share such a piece are compared, not all of a block.
    """
    pieces, size = edits + 1, F.length("name")

    def begin(length: F.Column, piece: F.Column) -> F.Column:
        return F.floor(length * piece / pieces).cast("int")

    number = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")
    stored = names.select(F.col("id").alias("a"), "block", F.col("name").alias("a_name"), size.alias("length"), number)
    first, after = begin(F.col("length"), F.col("piece")), begin(F.col("length"), F.col("piece") + 1)
    stored = stored.withColumn("text", F.substring("a_name", first + 1, after - first))
    # The stored name of a pair is the longer one, or either if they are equally long.
    sought = names.select(F.col("id").alias("b"), "block", F.col("name").alias("b_name"),
                          F.explode(F.sequence(size, size + edits)).alias("length"))
    sought = sought.select("*", number).select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved"))
    sought = sought.withColumn("at", first + F.col("moved")).filter("at >= 0") \
        .withColumn("text", F.substring("b_name", F.col("at") + 1, after - first)).drop("at", "moved").distinct()
    return stored.join(sought, ["block", "length", "piece", "text"]).filter("a != b") \
        .filter(F.levenshtein("a_name", "b_name", edits) >= 0) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def duplicate_customer_accounts(t: Tables) -> DataFrame:
    """Map each account to the one that should stay among its spelling variants.

    Accounts match if they are in the same city, have the same digits in their
    names, and the names are at most two edits apart, letter case and extra
    white space aside.  Equal names become one row before names are compared.
    """
    name = F.trim(F.regexp_replace(F.lower("customer_name"), r"\s+", " "))
    block = F.when(F.col("city").isNotNull(), F.to_json(F.struct(
        "city", F.regexp_replace("customer_name", "[^0-9]", "").alias("digits"))))
    accounts = t.customers.select("customer_id", name.alias("name"), block.alias("block"))
    known = accounts.filter("block IS NOT NULL AND name IS NOT NULL")
    names = known.groupBy("block", "name").agg(F.min("customer_id").alias("id"))
    groups = connected_groups(matching_names(names), "a", "b").withColumnRenamed("key", "id")
    main = names.join(groups, "id", "left").select("block", "name", F.coalesce("group", "id").alias("main"))
    mapped = accounts.join(main, ["block", "name"], "left") \
        .select("customer_id", F.coalesce("main", "customer_id").alias("main_customer_id"))
    sizes = mapped.groupBy("main_customer_id").agg(F.count(F.lit(1)).alias("group_size"))
    return mapped.join(sizes, "main_customer_id").select("customer_id", "main_customer_id", "group_size")


def customer_value_groups(t: Tables, groups: int = 5, seed: int = 7) -> DataFrame:
    """Divide customers into groups alike in recency, frequency and revenue, group 1 with the highest mean revenue.

    k-means on the scaled logarithms of the three measures.  The customers are
    written once in a fixed arrangement, so that the groups don't depend on how
    the orders were stored.
    """
    rows = delivered(t.orders).filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    # One row for each order and customer first, so that a large account is spread over many tasks.
    orders = rows.groupBy("customer_id", "order_id").agg(F.sum("revenue").alias("revenue"), F.max("order_date").alias("last"))
    customers = orders.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("orders"),
        F.round(F.coalesce(F.sum("revenue"), F.lit(0)), 2).cast("double").alias("revenue"))
    latest = rows.agg(F.max("order_date").alias("latest"))
    customers = customers.crossJoin(latest).select(
        "customer_id", F.datediff("latest", "last").alias("recency_days"), "orders", "revenue")
    parts = int(t.orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(t.orders.sparkSession, "customer-values")
    customers.repartition(parts, "customer_id").sortWithinPartitions("customer_id").write.parquet(path)
    customers = t.orders.sparkSession.read.schema(customers.schema).parquet(path)
    if customers.isEmpty():
        return customers.withColumn("value_group", F.lit(1))
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"log_{c}")
            for c in ("recency_days", "orders", "revenue")]
    vectors = VectorAssembler(inputCols=["log_recency_days", "log_orders", "log_revenue"], outputCol="logs") \
        .transform(customers.select("*", *logs))
    scaled = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=groups, seed=seed, maxIter=50, initSteps=5).fit(scaled)
    grouped = model.transform(scaled)
    by_revenue = Window.orderBy(F.desc("mean"), "prediction")
    order = grouped.groupBy("prediction").agg(F.avg("revenue").alias("mean")) \
        .select("prediction", F.row_number().over(by_revenue).alias("value_group"))
    return grouped.join(F.broadcast(order), "prediction") \
        .select("customer_id", "recency_days", "orders", "revenue", "value_group")
