"""Learned models over the staged tables, fitted with Spark ML.

* Payment failure: a logistic regression of whether a payment attempt fails,
  from its method, amount, timing and the order it pays for.
* Revenue forecast: a linear trend with day-of-week effects fitted to the
  zero-filled daily revenue series, projected over the next days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.money import MONEY_SUM
from tidemart.session import checkpointed

PAYMENT_NUMERIC = [
    "amount",
    "amount_to_total",
    "days_after_order",
    "order_quantity",
    "order_total",
    "earlier_attempts",
    "known_order",
]
PAYMENT_CATEGORIES = ["payment_method", "weekday"]


def payment_features(staged_payments: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """One row per payment attempt with its label (``failed``; null while pending) and features.

    Only what is known when the payment is made counts: of an order's other
    attempts, those of earlier days. They are counted per order and day first,
    so an order id shared by many payments (such as unparseable ids that all
    read as 0) is a few rows in the window and in the join.
    """
    daily = staged_payments.groupBy("order_id", "payment_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = "coalesce(sum(n) over (partition by order_id order by payment_date rows between unbounded preceding and 1 preceding), 0)"
    attempts = daily.select("order_id", "payment_date", F.expr(earlier).alias("earlier_attempts"))
    orders = staged_orders.select(
        "order_id",
        F.col("total_amount").alias("order_total"),
        F.col("quantity").alias("order_quantity"),
        "order_date",
        F.lit(1.0).alias("known_order"),
    )
    # One row per order and day, written before the payments join it, so Spark can split a hot order id.
    context = checkpointed(attempts.join(orders, "order_id", "left").withColumnsRenamed({"order_id": "_order", "payment_date": "_day"}))
    same = F.col("order_id").eqNullSafe(F.col("_order")) & F.col("payment_date").eqNullSafe(F.col("_day"))
    joined = staged_payments.join(context, same, "left")
    status = F.col("payment_status")
    return joined.select(
        "payment_id",
        "payment_method",
        F.when(status == "FAILED", 1.0).when(status == "COMPLETED", 0.0).alias("failed"),
        F.coalesce(F.col("payment_amount").cast("double"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.try_divide(F.col("payment_amount"), F.col("order_total")).cast("double"), F.lit(0.0)).alias("amount_to_total"),
        F.coalesce(F.datediff("payment_date", "order_date").cast("double"), F.lit(0.0)).alias("days_after_order"),
        F.coalesce(F.col("order_quantity").cast("double"), F.lit(0.0)).alias("order_quantity"),
        F.coalesce(F.col("order_total").cast("double"), F.lit(0.0)).alias("order_total"),
        F.coalesce(F.col("earlier_attempts").cast("double"), F.lit(0.0)).alias("earlier_attempts"),
        F.coalesce("known_order", F.lit(0.0)).alias("known_order"),
        F.coalesce(F.dayofweek("payment_date").cast("string"), F.lit("NONE")).alias("weekday"),
    )


def payment_failure_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in PAYMENT_CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in PAYMENT_CATEGORIES], outputCols=[f"{c}_oh" for c in PAYMENT_CATEGORIES], handleInvalid="keep"
    )
    numeric = VectorAssembler(inputCols=PAYMENT_NUMERIC, outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_scaled"] + [f"{c}_oh" for c in PAYMENT_CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="failed", regParam=0.01, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, features, model])


def fit_payment_failure(features: DataFrame) -> PipelineModel:
    """Fit on attempts with a known outcome (completed or failed)."""
    return payment_failure_pipeline().fit(features.where(F.col("failed").isNotNull()))


def score_payments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``payment_id, payment_method, failed, failure_probability`` for every attempt."""
    scored = model.transform(features)
    return scored.select(
        "payment_id",
        "payment_method",
        F.col("failed").cast("int").alias("failed"),
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def daily_series(revenue_daily: DataFrame) -> DataFrame:
    """Daily revenue from the first to the last order date, days without orders as 0."""
    days = revenue_daily.where(F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("day"), F.coalesce("total_revenue", F.lit(0)).cast("double").alias("revenue")
    )
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(days, "day", "left").select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double")).withColumn(
        "weekday", F.dayofweek("day").cast("string")
    )


def forecast_pipeline() -> Pipeline:
    weekday = StringIndexer(inputCol="weekday", outputCol="weekday_ix", stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=["weekday_ix"], outputCols=["weekday_oh"])
    features = VectorAssembler(inputCols=["t", "weekday_oh"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0)
    return Pipeline(stages=[weekday, onehot, features, model])


def forecast_revenue(series: DataFrame, horizon: int = 28, last_day: dt.date | None = None) -> DataFrame:
    """``day, forecast_revenue``: the next ``horizon`` days after ``last_day`` or the end of the series.

    Days after ``last_day`` are left out: before its load no order of theirs can be real.

    Negative projections are floored at 0, since daily revenue is not negative.
    """
    if last_day is not None:
        series = series.where(F.col("day") <= F.lit(last_day))
    bounds = series.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds.lo is None:
        return series.sparkSession.createDataFrame([], "day date, forecast_revenue decimal(28,2)")
    train = _calendar_features(series, bounds.lo)
    model = forecast_pipeline().fit(train)
    future = series.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(bounds.hi), F.col("id").cast("int")).alias("day")
    )
    predicted = model.transform(_calendar_features(future, bounds.lo))
    return predicted.select("day", F.greatest(F.col("prediction"), F.lit(0.0)).cast(MONEY_SUM).alias("forecast_revenue"))
