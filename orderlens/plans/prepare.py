"""Row-level preparation of landed order and shipment rows.

Derived calendar and profit columns, repricing from unit amounts, and
rebuilding or auditing the dimension attributes copied onto each order row
are map-side steps: dimension lookups are broadcast joins behind a row-count
bound, so the facts are never shuffled.  Deriving shipment outcomes joins each
shipment with the first landed version of its order, a shuffle on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_label, month_start
from orderlens.functions.measures import nan_to_null
from orderlens.operators.versions import first_version
from orderlens.sources.tables import Tables

DRIFT_ATTRIBUTES = ["customer_name", "segment", "region", "city", "product_name", "category",
                    "sub_category", "supplier_name", "supplier_country"]


def order_derived_columns(t: Tables) -> DataFrame:
    o = t.orders
    m = month_start("order_date")
    return o.select(
        "order_id", "loaded_at",
        (F.col("revenue") - F.col("cogs")).cast("double").alias("gross_profit"),
        F.round(F.col("discount") * F.lit(100), 2).cast("double").alias("discount_pct"),
        m.alias("month"), F.year(m).alias("year"), F.month(m).alias("month_num"),
        month_label(m).alias("month_label"),
    )


ORDER_DERIVED_COLUMNS_SQL = """
SELECT order_id, loaded_at, (revenue - cogs)::DOUBLE AS gross_profit,
       round(discount * 100, 2)::DOUBLE AS discount_pct,
       CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num,
       strftime(order_date, '%b %Y') AS month_label
FROM order_records
"""


def _dimension_lookups(t: Tables):
    customers = (t.customers.select(
        "customer_id", F.col("customer_name").alias("c_customer_name"),
        F.col("segment").alias("c_segment"), F.col("region").alias("c_region"),
        F.col("city").alias("c_city")))
    products = (t.products.select(
        "product_id", F.col("product_name").alias("p_product_name"),
        F.col("category").alias("p_category"), F.col("sub_category").alias("p_sub_category"),
        F.col("supplier_id").alias("p_supplier_id")))
    suppliers = t.suppliers.select(
        F.col("supplier_id").alias("r_supplier_id"),
        F.col("supplier_name").alias("r_supplier_name"),
        F.col("country").alias("r_supplier_country"))
    return customers, products, suppliers


def denormalize_orders(t: Tables) -> DataFrame:
    """Re-derive the copied attributes of each order row from the dimensions."""
    customers, products, suppliers = _dimension_lookups(t)
    o = t.orders.select("order_id", "loaded_at", "customer_id", "product_id")
    j = o.join(customers, "customer_id", "left").join(products, "product_id", "left")
    j = j.join(suppliers, F.col("p_supplier_id") == F.col("r_supplier_id"), "left")
    return j.select(
        "order_id", "loaded_at",
        F.col("c_customer_name").alias("customer_name"), F.col("c_segment").alias("segment"),
        F.col("c_region").alias("region"), F.col("c_city").alias("city"),
        F.col("p_product_name").alias("product_name"), F.col("p_category").alias("category"),
        F.col("p_sub_category").alias("sub_category"), F.col("p_supplier_id").alias("supplier_id"),
        F.col("r_supplier_name").alias("supplier_name"),
        F.col("r_supplier_country").alias("supplier_country"))


DENORMALIZE_ORDERS_SQL = """
SELECT o.order_id, o.loaded_at, c.customer_name, c.segment, c.region, c.city,
       p.product_name, p.category, p.sub_category, p.supplier_id,
       r.supplier_name, r.country AS supplier_country
FROM order_records o
LEFT JOIN customer_accounts c ON o.customer_id = c.customer_id
LEFT JOIN product_catalog p ON o.product_id = p.product_id
LEFT JOIN supplier_roster r ON p.supplier_id = r.supplier_id
"""


def attribute_drift_audit(t: Tables) -> DataFrame:
    """Order rows whose copied attributes differ from the current dimension rows.

    The supplier is looked up by the order row's own supplier_id.  Each
    differing attribute becomes one row (a stack, not a self-join).
    """
    customers, products, _ = _dimension_lookups(t)
    suppliers = (t.suppliers.select(
        "supplier_id", F.col("supplier_name").alias("r_supplier_name"),
        F.col("country").alias("r_supplier_country")))
    o = t.orders.select("order_id", "loaded_at", "customer_id", "product_id", "supplier_id",
                        *DRIFT_ATTRIBUTES)
    j = o.join(customers.withColumn("_c", F.lit(True)), "customer_id", "left") \
         .join(products.withColumn("_p", F.lit(True)), "product_id", "left") \
         .join(suppliers.withColumn("_s", F.lit(True)), "supplier_id", "left")
    found = {"customer_name": "_c", "segment": "_c", "region": "_c", "city": "_c",
             "product_name": "_p", "category": "_p", "sub_category": "_p",
             "supplier_name": "_s", "supplier_country": "_s"}
    current = {"customer_name": "c_customer_name", "segment": "c_segment", "region": "c_region",
               "city": "c_city", "product_name": "p_product_name", "category": "p_category",
               "sub_category": "p_sub_category", "supplier_name": "r_supplier_name",
               "supplier_country": "r_supplier_country"}
    checks = F.array(*[
        F.when(F.col(found[a]).isNotNull() & ~F.col(a).eqNullSafe(F.col(current[a])),
               F.struct(F.lit(a).alias("attribute"), F.col(a).alias("stored_value"),
                        F.col(current[a]).alias("current_value")))
        for a in DRIFT_ATTRIBUTES])
    drift = j.select("order_id", "loaded_at", F.explode(F.filter(checks, lambda x: x.isNotNull()))
                     .alias("d"))
    # Re-sent copies of a row give the same (order_id, loaded_at, attribute).
    return drift.select("order_id", "loaded_at", "d.attribute", "d.stored_value", "d.current_value") \
        .dropDuplicates(["order_id", "loaded_at", "attribute"])


ATTRIBUTE_DRIFT_AUDIT_SQL = """
WITH j AS (
  SELECT o.order_id, o.loaded_at,
         [CASE WHEN c.customer_id IS NOT NULL AND o.customer_name IS DISTINCT FROM c.customer_name
               THEN {'a': 'customer_name', 's': o.customer_name, 'c': c.customer_name} END,
          CASE WHEN c.customer_id IS NOT NULL AND o.segment IS DISTINCT FROM c.segment
               THEN {'a': 'segment', 's': o.segment, 'c': c.segment} END,
          CASE WHEN c.customer_id IS NOT NULL AND o.region IS DISTINCT FROM c.region
               THEN {'a': 'region', 's': o.region, 'c': c.region} END,
          CASE WHEN c.customer_id IS NOT NULL AND o.city IS DISTINCT FROM c.city
               THEN {'a': 'city', 's': o.city, 'c': c.city} END,
          CASE WHEN p.product_id IS NOT NULL AND o.product_name IS DISTINCT FROM p.product_name
               THEN {'a': 'product_name', 's': o.product_name, 'c': p.product_name} END,
          CASE WHEN p.product_id IS NOT NULL AND o.category IS DISTINCT FROM p.category
               THEN {'a': 'category', 's': o.category, 'c': p.category} END,
          CASE WHEN p.product_id IS NOT NULL AND o.sub_category IS DISTINCT FROM p.sub_category
               THEN {'a': 'sub_category', 's': o.sub_category, 'c': p.sub_category} END,
          CASE WHEN r.supplier_id IS NOT NULL AND o.supplier_name IS DISTINCT FROM r.supplier_name
               THEN {'a': 'supplier_name', 's': o.supplier_name, 'c': r.supplier_name} END,
          CASE WHEN r.supplier_id IS NOT NULL AND o.supplier_country IS DISTINCT FROM r.country
               THEN {'a': 'supplier_country', 's': o.supplier_country, 'c': r.country} END] AS arr
  FROM order_records o
  LEFT JOIN customer_accounts c ON o.customer_id = c.customer_id
  LEFT JOIN product_catalog p ON o.product_id = p.product_id
  LEFT JOIN supplier_roster r ON o.supplier_id = r.supplier_id),
u AS (SELECT order_id, loaded_at, unnest(arr) AS d FROM j)
SELECT DISTINCT order_id, loaded_at, d.a AS attribute, d.s AS stored_value, d.c AS current_value
FROM u WHERE d IS NOT NULL
"""


def price_orders(t: Tables) -> DataFrame:
    """Recompute revenue and cost of goods from unit amounts and flag disagreements."""
    o = t.orders
    qty = F.col("quantity").cast("decimal(10,0)")
    revenue_calc = F.round(qty * F.col("unit_price") * (F.lit(1) - F.col("discount")), 2)
    cogs_calc = F.round(qty * F.col("unit_cost"), 2)
    return o.select(
        "order_id", "loaded_at",
        revenue_calc.cast("double").alias("revenue_calc"),
        cogs_calc.cast("double").alias("cogs_calc"),
        (F.col("revenue").eqNullSafe(revenue_calc) & F.col("cogs").eqNullSafe(cogs_calc))
        .alias("amounts_match"),
    )


PRICE_ORDERS_SQL = """
SELECT order_id, loaded_at,
       round(quantity * unit_price * (1 - discount), 2)::DOUBLE AS revenue_calc,
       round(quantity * unit_cost, 2)::DOUBLE AS cogs_calc,
       (revenue IS NOT DISTINCT FROM round(quantity * unit_price * (1 - discount), 2))
         AND (cogs IS NOT DISTINCT FROM round(quantity * unit_cost, 2)) AS amounts_match
FROM order_records
"""


def derive_shipment_outcomes(t: Tables) -> DataFrame:
    """Delivery dates, punctuality and delay of shipments that only have transit inputs yet.

    The estimate is the order's ship date plus the supplier's lead time and the
    shipment's variance; the actual date is the delay after that.  Both dates,
    ship date included, follow the order as first landed.  Only Delivered and
    Shipped orders get an actual date, and only Delivered ones a delay and a
    punctuality.  Unknown inputs give null; each shipment is returned once.
    """
    first = first_version(t.orders.select("order_id", "loaded_at", "ship_date", "status", "supplier_id")) \
        .drop("loaded_at")
    known = t.transit.dropDuplicates(["shipment_id"]).join(first, "order_id", "left") \
        .join(t.suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
    estimate = F.date_add("ship_date", F.col("lead_time_days") + F.col("variance_days"))
    is_delivered = F.col("status") == F.lit("Delivered")
    return known.select(
        "shipment_id", "order_id", "carrier", "ship_date", estimate.alias("estimated_delivery"),
        F.when(F.col("status").isin("Delivered", "Shipped"), F.date_add(estimate, F.col("delay_days")))
        .alias("actual_delivery"),
        F.when(is_delivered, F.col("delay_days") == 0).alias("on_time"),
        F.when(is_delivered, F.col("delay_days")).alias("delay_days"), "shipment_cost")


DERIVE_SHIPMENT_OUTCOMES_SQL = """
WITH o AS (SELECT order_id, min_by(struct_pack(d := ship_date, st := status, s := supplier_id), loaded_at) AS f
           FROM order_records GROUP BY order_id),
e AS (SELECT t.*, o.f.d AS ship_date, o.f.st AS status, o.f.d + r.lead_time_days + t.variance_days AS estimate
      FROM (SELECT DISTINCT * FROM transit_records) t LEFT JOIN o ON t.order_id = o.order_id
      LEFT JOIN supplier_roster r ON o.f.s = r.supplier_id)
SELECT shipment_id, order_id, carrier, ship_date, estimate AS estimated_delivery,
       CASE WHEN status IN ('Delivered', 'Shipped') THEN estimate + delay_days END AS actual_delivery,
       CASE WHEN status = 'Delivered' THEN delay_days = 0 END AS on_time,
       CASE WHEN status = 'Delivered' THEN delay_days END AS delay_days, shipment_cost
FROM e
"""
