"""Learned models with Spark ML: conversion propensity, refund risk, customer
segments and a daily order forecast.

Features are built with DataFrame expressions and the estimators are Spark
ML's distributed ones, so training and scoring run on the executors; only
model coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import channel_or_direct, date_lit, ts_lit, weekday_name
from plushmetrics.operators.pageviews import landings
from plushmetrics.operators.refunds import net_orders, sales_lines
from plushmetrics.sources.tables import ShopTables

# Origin of the time-trend feature (years since this date).
TREND_ORIGIN = "2012-01-01"


def _years_since_origin(col: str) -> F.Column:
    return F.datediff(F.to_date(col), date_lit(TREND_ORIGIN)).cast("double") / 365.25


#: Places that the values of text features are hashed to; the number of coefficients, however many values there are.
FEATURE_PLACES = 4096


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=categorical, outputCol="hashed", numFeatures=FEATURE_PLACES),
        VectorAssembler(inputCols=["hashed", *numeric], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001),
    ])


# --------------------------------------------------------- conversion --

def session_features(t: ShopTables) -> DataFrame:
    """Per session: what is known at landing (channel, campaign, device, landing page,
    hour, weekday, stored repeat flag, time trend) and whether it placed an order."""
    landing = landings(t.raw_pageviews).select("website_session_id", "landing_page")
    ordered = (t.orders_where(F.col("website_session_id").isNotNull())
               .select("website_session_id").distinct().withColumn("label", F.lit(1.0)))
    return (t.sessions.join(landing, "website_session_id", "left").join(ordered, "website_session_id", "left")
            .select("website_session_id", "created_at",
                    channel_or_direct().alias("channel"),
                    F.coalesce("utm_campaign", F.lit("none")).alias("campaign"),
                    F.coalesce("device_type", F.lit("unknown")).alias("device"),
                    F.coalesce("landing_page", F.lit("none")).alias("landing"),
                    F.hour("created_at").cast("string").alias("hour"),
                    weekday_name("created_at").alias("weekday"),
                    F.coalesce(F.col("is_repeat_session").cast("string"), F.lit("unknown")).alias("repeat"),
                    _years_since_origin("created_at").alias("trend"),
                    F.coalesce("label", F.lit(0.0)).alias("label")))


def conversion_propensity_model(t: ShopTables, cutoff: str = "2014-09-01") -> DataFrame:
    """Chance that a session orders, learned on sessions before ``cutoff`` and
    scored on every session from it (crawler visits included).

    Logistic regression on hashed landing-time features plus a linear time
    trend, since conversion rises as the shop matures.
    """
    data = session_features(t)
    model = _classifier(["channel", "campaign", "device", "landing", "hour", "weekday", "repeat"],
                        ["trend"], "label").fit(data.where(F.col("created_at") < ts_lit(cutoff)))
    scored = model.transform(data.where(F.col("created_at") >= ts_lit(cutoff)))
    return scored.select("website_session_id", vector_to_array("probability")[1].alias("probability"))


# --------------------------------------------------------- refund risk --

def line_features(t: ShopTables) -> DataFrame:
    """Per order line: product, price, month of year, lines in its order, channel and refund label."""
    channels = t.sessions.select("website_session_id", channel_or_direct().alias("channel"))
    lines = sales_lines(t)
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("double").alias("lines_in_order"))
    return (lines.join(per_order, "order_id").join(channels, "website_session_id", "left")
            .select("order_item_id", "order_created_at",
                    F.col("product_id").cast("string").alias("product"),
                    F.col("price_usd").cast("double").alias("price"),
                    F.month("order_created_at").cast("string").alias("month_of_year"),
                    "lines_in_order",
                    F.coalesce("channel", F.lit("unknown")).alias("channel"),
                    _years_since_origin("order_created_at").alias("trend"),
                    (F.col("refund_count") > 0).cast("double").alias("label")))


def refund_risk_model(t: ShopTables, cutoff: str = "2014-09-01") -> DataFrame:
    """Chance that an order line is refunded, learned on lines sold before ``cutoff``
    and scored on lines sold from it; the observed outcome is kept beside it."""
    data = line_features(t)
    model = _classifier(["product", "month_of_year", "channel"], ["price", "lines_in_order", "trend"],
                        "label").fit(data.where(F.col("order_created_at") < ts_lit(cutoff)))
    scored = model.transform(data.where(F.col("order_created_at") >= ts_lit(cutoff)))
    return scored.select("order_item_id", vector_to_array("probability")[1].alias("probability"),
                         F.col("label").cast("int").alias("refunded"))


# ------------------------------------------------------------ segments --

CHANNEL_PLACES = 32


def buyer_features(t: ShopTables, as_of: str | None = None) -> DataFrame:
    """Per buyer: recency in days, orders, net value and the share of orders per channel.

    Channel names are hashed to a fixed number of places, so the features stay
    the same however many channels there are; two channels may share a place.
    """
    channels = t.sessions.select("website_session_id", channel_or_direct().alias("channel"))
    orders = (net_orders(t).where(F.col("user_id").isNotNull())
              .join(channels, "website_session_id", "left")
              .withColumn("channel", F.coalesce("channel", F.lit("unknown"))))
    reference = date_lit(as_of) if as_of else F.date_add(
        F.to_date(orders.agg(F.max("created_at")).scalar()), 1)
    place = F.pmod(F.xxhash64("channel"), F.lit(CHANNEL_PLACES))
    shares = [F.avg((place == i).cast("double")).alias(f"share_{i}") for i in range(CHANNEL_PLACES)]
    return (orders.groupBy("user_id")
            .agg(F.datediff(reference, F.to_date(F.max("created_at"))).alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("net_revenue").cast("double").alias("net_value"), *shares))


def customer_kmeans_segments(t: ShopTables, k: int = 4, seed: int = 7, as_of: str | None = None) -> DataFrame:
    """Buyers grouped into ``k`` clusters by standardised recency, frequency, net value and channel mix."""
    feats = buyer_features(t, as_of)
    inputs = [c for c in feats.columns if c != "user_id"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    feats = feats.withColumn("recency_days", F.col("recency_days").cast("double"))
    model = pipeline.fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int"),
                                         F.col("recency_days").cast("int"), "frequency", "net_value")


# ------------------------------------------------------------ forecast --

FOURIER_TERMS = 3


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    doy = F.dayofyear("date").cast("double")
    cols = [(F.datediff("date", origin).cast("double") / 365.25).alias("trend")]
    for k in range(1, FOURIER_TERMS + 1):
        cols.append(F.sin(2 * 3.141592653589793 * k * doy / 365.25).alias(f"sin{k}"))
        cols.append(F.cos(2 * 3.141592653589793 * k * doy / 365.25).alias(f"cos{k}"))
    for d in range(2, 8):
        cols.append((F.dayofweek("date") == d).cast("double").alias(f"dow{d}"))
    return df.select("*", *cols)


def daily_orders_forecast(t: ShopTables, cutoff: str = "2015-02-19", horizon: int = 28) -> DataFrame:
    """Daily orders for the ``horizon`` days from ``cutoff``, from the history before it.

    A linear model of log(1 + daily orders) on a trend, weekday indicators and
    yearly Fourier terms, fitted on every day from the first order to the cutoff
    (days without orders count 0).  The daily series has one row per day.
    """
    daily = (t.orders_where((F.col("created_at") < ts_lit(cutoff)))
             .groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("orders")))
    spark = t.orders.sparkSession
    start = daily.agg(F.min("date")).scalar()
    calendar = spark.range(1).select(F.explode(F.sequence(start, F.date_sub(date_lit(cutoff), 1))).alias("date"))
    train = (calendar.join(daily, "date", "left")
             .withColumn("y", F.log1p(F.coalesce("orders", F.lit(0)).cast("double"))))
    feature_cols = ["trend"] + [f"{f}{k}" for k in range(1, FOURIER_TERMS + 1) for f in ("sin", "cos")] + \
        [f"dow{d}" for d in range(2, 8)]
    origin = date_lit(cutoff)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01, elasticNetParam=0.0).fit(
        assembler.transform(_calendar_features(train, origin)))
    future = spark.range(1).select(F.explode(F.sequence(date_lit(cutoff), F.date_add(date_lit(cutoff), horizon - 1)))
                                   .alias("date"))
    predicted = model.transform(assembler.transform(_calendar_features(future, origin)))
    return predicted.select("date", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast"))
