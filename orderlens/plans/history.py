"""Reports that need the history of orders: restated months and customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_start
from orderlens.functions.measures import DELIVERED, delivered, money, pct
from orderlens.sources.tables import Tables


def revenue_restatement(t: Tables) -> DataFrame:
    """Each month's delivered revenue when it closed, now, and the change between.

    An order's state at a moment is its latest version landed before it.  So a
    version is the state at its month's close if it landed before and the next
    one, if any, did not.  Copies of a version become one row before the
    shuffle on the order.
    """
    versions = t.orders.select("order_id", "loaded_at", "status", "revenue",
                               month_start("order_date").alias("month")).distinct()
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    close = F.add_months("month", 1).cast("timestamp_ntz")
    counted = versions.withColumn("next_at", following) \
        .filter((F.col("status") == F.lit(DELIVERED)) & F.col("month").isNotNull()) \
        .withColumn("at_close", (F.col("loaded_at") < close)
                    & F.coalesce(F.col("next_at") >= close, F.lit(True))) \
        .withColumn("now", F.col("next_at").isNull()).filter("at_close OR now")

    def revenue(when: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(when), F.col("revenue"))), F.lit(0))

    months = counted.groupBy("month").agg(
        F.count_if("at_close").alias("orders_at_close"), revenue("at_close").alias("before"),
        F.count_if("now").alias("orders_now"), revenue("now").alias("after"))
    change = F.col("after") - F.col("before")
    return months.select(
        "month", "orders_at_close", money("before").alias("revenue_at_close"), "orders_now",
        money("after").alias("revenue_now"), money(change).alias("revenue_change"),
        pct(change, "before").alias("change_pct")).orderBy("month")


REVENUE_RESTATEMENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_records),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM v
           WHERE order_date IS NOT NULL),
states AS (
  SELECT m.month, v.order_id, arg_max(v.status, v.loaded_at) AS status,
         max_by(struct_pack(d := v.order_date, r := v.revenue), v.loaded_at) AS s, 'close' AS moment
  FROM months m JOIN v ON v.loaded_at < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) GROUP BY 1, 2
  UNION ALL
  SELECT CAST(date_trunc('month', s.d) AS DATE), order_id, s.st, struct_pack(d := s.d, r := s.r), 'now'
  FROM (SELECT order_id, max_by(struct_pack(st := status, d := order_date, r := revenue), loaded_at) AS s
        FROM v GROUP BY 1)),
sums AS (
  SELECT month, count(*) FILTER (WHERE moment = 'close') AS oc,
         coalesce(sum(s.r) FILTER (WHERE moment = 'close'), 0) AS rc,
         count(*) FILTER (WHERE moment = 'now') AS o, coalesce(sum(s.r) FILTER (WHERE moment = 'now'), 0) AS r
  FROM states WHERE status = 'Delivered' AND date_trunc('month', s.d) = month GROUP BY month)
SELECT month, oc AS orders_at_close, rc::DOUBLE AS revenue_at_close, o AS orders_now, r::DOUBLE AS revenue_now,
       (r - rc)::DOUBLE AS revenue_change, round(100 * (r - rc) / nullif(rc, 0), 2) AS change_pct
FROM sums
"""


def customer_retention_cohorts(t: Tables) -> DataFrame:
    """How many customers of each first month order again in later months, and for how much.

    Rows are first summed per customer and month, so a large account is a few
    dozen rows when its months are brought together.
    """
    monthly = delivered(t.orders).filter("customer_id IS NOT NULL AND order_date IS NOT NULL") \
        .groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.withColumn("cohort_month", cohort) \
        .groupBy("cohort_month", since.alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # Everyone of a cohort is active in month 0; there is one row per cohort and month here.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        pct("active_customers", "cohort_size").alias("retention_pct"), money("revenue").alias("revenue")) \
        .orderBy("cohort_month", "months_since")


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH d AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, revenue
           FROM order_records
           WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM d GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       round(100.0 * count(DISTINCT customer_id) / cohort_size, 2) AS retention_pct,
       round(sum(revenue), 2)::DOUBLE AS revenue
FROM d JOIN c USING (customer_id) JOIN n USING (cohort_month)
GROUP BY 1, 2, 3
"""
