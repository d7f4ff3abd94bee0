"""Predictive jobs: delivery delay risk and category demand forecast.

The delay-risk model is a Spark ML pipeline (indexing, one-hot encoding,
imputation and logistic regression) trained on delivered shipments with a
known outcome; training and scoring are distributed.  The demand forecast is
a per-category level with a pooled, damped growth rate, computed with a few
aggregations over the monthly series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_start
from orderlens.functions.measures import delivered
from orderlens.operators.versions import first_version
from orderlens.session import shared_dir
from orderlens.sources.tables import Tables

CATEGORICAL = ["carrier", "supplier_id", "category", "region", "segment", "supplier_country",
               "ship_month"]
NUMERIC = ["reliability_score", "lead_time_days", "planned_days", "shipment_cost_d", "quantity_d",
           "ship_weekday"]
_NO_CATEGORY = "\u0000"
# Shipments whose id ends in one of these digits are held out for evaluation.
HOLDOUT_DIGITS = ["0", "1"]


def shipment_features(t: Tables) -> DataFrame:
    """One row per distinct shipment with its label (if known) and features.

    Features come from the shipment as planned (carrier, ship date, planned
    transit days, cost), its order's first landed version, the supplier
    roster and the product catalog; the outcome columns (on_time, delay,
    actual delivery) are used only for the label.
    """
    ships = t.shipments.dropDuplicates(["shipment_id"]).select(
        "shipment_id", "order_id", "carrier", "ship_date", "estimated_delivery", "shipment_cost",
        "on_time")
    orders = first_version(t.orders.select("order_id", "loaded_at", "product_id", "supplier_id",
                                           "region", "segment", "quantity"))
    roster = (t.suppliers.select(
        "supplier_id", "reliability_score", "lead_time_days",
        F.col("country").alias("supplier_country")))
    catalog = (t.products.select("product_id", "category"))
    j = ships.join(orders.drop("loaded_at"), "order_id", "left") \
        .join(roster, "supplier_id", "left").join(catalog, "product_id", "left")
    return j.select(
        "shipment_id",
        F.when(F.col("on_time").isNotNull(), (~F.col("on_time")).cast("double")).alias("late"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c)
          for c in ["carrier", "supplier_id", "category", "region", "segment", "supplier_country"]],
        F.coalesce(F.month("ship_date").cast("string"), F.lit("unknown")).alias("ship_month"),
        "reliability_score", F.col("lead_time_days").cast("double").alias("lead_time_days"),
        F.datediff("estimated_delivery", "ship_date").cast("double").alias("planned_days"),
        F.col("shipment_cost").cast("double").alias("shipment_cost_d"),
        F.col("quantity").cast("double").alias("quantity_d"),
        F.weekday("ship_date").cast("double").alias("ship_weekday"),
    )


def _is_holdout(c: str = "shipment_id") -> F.Column:
    return F.substring(F.col(c), -1, 1).isin(HOLDOUT_DIGITS)


def delay_risk_pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_oh" for c in CATEGORICAL]
    imputed = [f"{c}_im" for c in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", regParam=0.01,
                           elasticNetParam=0.0, maxIter=50, standardization=True),
    ])


def delivery_delay_risk_model(t: Tables) -> DataFrame:
    """Train on labelled non-held-out shipments; score every distinct shipment.

    With no labelled shipment to learn from, every shipment gets 0.5.
    """
    shared_dir(t.orders.sparkSession)
    feats = shipment_features(t).persist()
    try:
        train = feats.filter(F.col("late").isNotNull() & ~_is_holdout())
        if train.limit(1).count() == 0:
            return feats.select("shipment_id", F.lit(0.5).alias("p_late")).checkpoint(eager=True)
        model = delay_risk_pipeline().fit(train)
        scored = model.transform(feats)
        out = scored.select("shipment_id",
                            vector_to_array("probability")[1].alias("p_late"))
        return out.checkpoint(eager=True)
    finally:
        feats.unpersist()


def holdout_auc(t: Tables, scores: DataFrame) -> float:
    """Area under the ROC curve of ``scores`` over the held-out labelled shipments."""
    labels = shipment_features(t).filter(F.col("late").isNotNull() & _is_holdout()) \
        .select("shipment_id", "late")
    joined = labels.join(scores, "shipment_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(joined))


def demand_forecast(t: Tables, horizon: int = 3, history_before: str | None = None) -> DataFrame:
    """Monthly delivered units per category for the ``horizon`` months after the history.

    Each category's level is its mean monthly units over the last twelve
    months of history (months without orders count as zero), and that is its
    forecast.  The band is two standard deviations of the same months.  On
    held-out months neither yearly growth nor seasonal indices did better.

    ``history_before`` (an ISO date) limits the history to earlier order dates,
    which is how the forecast is checked against the months that followed.
    """
    history = delivered(t.orders).filter(F.col("order_date").isNotNull())
    if history_before is not None:
        history = history.filter(F.col("order_date") < F.lit(history_before).cast("date"))
    # Null categories are forecast as a group of their own; a sentinel keeps
    # them joinable and is turned back into null at the end.
    monthly = history.groupBy(F.coalesce("category", F.lit(_NO_CATEGORY)).alias("category"),
                              month_start("order_date").alias("month")) \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # The calendar of months is one row per month of history.
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
                         .alias("month"), "last")
    cats = monthly.select("category").distinct()
    grid = cats.crossJoin(months).join(monthly, ["category", "month"], "left") \
        .select("category", "month", F.coalesce("units", F.lit(0.0)).alias("units"),
                F.months_between("last", "month").cast("int").alias("age"))
    recent = F.col("age") < 12
    per_cat = grid.groupBy("category").agg(
        F.avg(F.when(recent, F.col("units"))).alias("level"),
        F.stddev_samp(F.when(recent, F.col("units"))).alias("sigma"),
        F.count(F.lit(1)).alias("history_months"))
    ahead = span.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last") \
        .select("step", F.add_months("last", F.col("step")).alias("month"))
    # Categories x horizon months: both small.
    out = per_cat.crossJoin(ahead)
    point = F.col("level")
    band = F.lit(2.0) * F.coalesce("sigma", F.lit(0.0))
    return out.select(
        F.when(F.col("category") != F.lit(_NO_CATEGORY), F.col("category")).alias("category"),
        "month", F.col("step").cast("int").alias("months_ahead"),
        F.round(point, 1).alias("forecast_units"),
        F.round(F.greatest(F.lit(0.0), point - band), 1).alias("lower_units"),
        F.round(point + band, 1).alias("upper_units"),
        F.round("level", 1).alias("level_units"),
        "history_months",
    ).orderBy(F.col("category").asc_nulls_last(), "month")
