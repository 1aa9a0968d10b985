"""Predicting at purchase time whether an order will arrive after its promised date."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import normalize_code
from martlane.functions.labels import late_flag
from martlane.plans.ml import fit_with_features, order_basket, seeded_split
from martlane.plans.staging import stage_orders

NUMBERS = ["promised_days", "total_price", "total_freight", "items_count"]


def late_delivery_examples(orders_raw: DataFrame, items_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """One example per delivered order row; all features are known at purchase.

    A customer with several states counts with the least one, and a missing
    state is a category of its own.
    """
    delivered = stage_orders(orders_raw).where(F.col("order_delivered_customer_date").isNotNull())
    rows = delivered.select(
        "order_id",
        "customer_id",
        F.datediff("order_estimated_delivery_date", "order_purchase_timestamp").cast("double").alias("promised_days"),
        late_flag("order_delivered_customer_date", "order_estimated_delivery_date").cast("double").alias("is_late"),
    )
    state = F.nullif(normalize_code("customer_state"), F.lit(""))
    states = customers_raw.groupBy("customer_id").agg(F.min(state).alias("customer_state"))
    return (
        order_basket(rows, items_raw)
        .join(states, "customer_id", "left")
        .withColumn("customer_state", F.coalesce("customer_state", F.lit("(missing)")))
        .fillna(0.0, ["promised_days"])
    )


def fit_late_delivery_model(examples: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fit on four fifths of the orders; return the model with the scored rest.

    Scaling and state levels are fitted on the training rows alone.
    """
    split = seeded_split(examples, [F.col("order_id")], 0.2, seed)
    model = fit_with_features(
        split.train, NUMBERS, "customer_state", False, LogisticRegression(labelCol="is_late", threshold=0.5)
    )
    return model, model.transform(split.test)
