"""What was known about a visitor when a visit began: training rows free of later knowledge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import channel_or_direct, whole_seconds
from plushmetrics.operators.sequence import totals_so_far
from plushmetrics.plans.sqltext import CLEAN, channel_sql
from plushmetrics.session import new_work_dir
from plushmetrics.sources.sinks import overwrite_partitions
from plushmetrics.sources.tables import ShopTables, load_shop

HISTORY_COLUMNS = ["website_session_id", "user_id", "created_at", "earlier_sessions", "seconds_since_last", "last_channel",
                   "earlier_orders", "earlier_net_revenue", "ordered"]


def _events(rows: DataFrame, at: Column, **values: Column) -> DataFrame:
    """Rows of one kind as events of a visitor, with what they add to the visitor's history."""
    types = {"visit": "struct<at: timestamp_ntz, id: bigint, channel: string, ordered: boolean>", "sessions": "bigint",
             "orders": "bigint", "revenue": "decimal(12,2)"}
    nothing = {"visit": F.lit(None), "sessions": F.lit(0), "orders": F.lit(0), "revenue": F.lit(0)}
    return rows.where(F.col("user_id").isNotNull()).select(
        "user_id", at.alias("at"), *[value.cast(types[name]).alias(name) for name, value in (nothing | values).items()])


def visit_history_features(t: ShopTables) -> DataFrame:
    """Per visit: the visitor's earlier visits, orders and net revenue, the last visit's channel and how long ago
    it was, and whether the visit placed an order, the value to predict.

    Earlier means before the visit began; what happens at that very moment is left
    out.  A refund counts from when it was given.  Visits, orders and refunds become
    events of their visitor, and each visit reads the totals just before it.  A
    visitor's events are spread over days, so a crawler doesn't end up in one task.
    """
    orders = t.orders.select("order_id", "user_id", F.col("created_at").alias("ordered_at"), "price_usd")
    refunds = (t.refunds.select("order_item_id", "created_at", "refund_amount_usd")
               .join(t.items.select("order_item_id", "order_id"), "order_item_id").join(orders, "order_id"))
    # Joined while visits are still dealt out by their id, as removing copies leaves them.
    buyers = t.raw_orders.select("website_session_id").distinct().withColumn("_ordered", F.lit(True))
    ordered = F.col("_ordered").isNotNull()
    visits = t.sessions.join(buyers, "website_session_id", "left")
    visit = F.struct("created_at", "website_session_id", channel_or_direct(), ordered)
    history = reduce(DataFrame.unionByName, [
        _events(visits, F.col("created_at"), visit=visit, sessions=F.lit(1)),
        _events(orders, F.col("ordered_at"), orders=F.lit(1), revenue=F.col("price_usd")),
        _events(refunds, F.greatest("created_at", "ordered_at"), revenue=-F.col("refund_amount_usd")),
    ])
    known = (totals_so_far(history, ["user_id"], "at", F.to_date("at"), ["sessions", "orders", "revenue"], "visit")
             .where(F.col("visit").isNotNull() & F.col("at").isNotNull()))
    new = t.sessions_where(F.col("user_id").isNull()).join(buyers, "website_session_id", "left")
    return known.select(
        F.col("visit.id").alias("website_session_id"), "user_id", F.col("at").alias("created_at"), "earlier_sessions",
        whole_seconds(F.col("earlier_visit.at"), F.col("at")).alias("seconds_since_last"), F.col("earlier_visit.channel").alias("last_channel"),
        "earlier_orders", F.col("earlier_revenue").cast("decimal(38,2)").alias("earlier_net_revenue"), F.col("visit.ordered").alias("ordered"),
    ).unionByName(new.select(
        "website_session_id", "user_id", "created_at", F.lit(0).cast("bigint").alias("earlier_sessions"),
        F.lit(None).cast("bigint").alias("seconds_since_last"), F.lit(None).cast("string").alias("last_channel"),
        F.lit(0).cast("bigint").alias("earlier_orders"), F.lit(0).cast("decimal(38,2)").alias("earlier_net_revenue"),
        ordered.alias("ordered"))).select(*HISTORY_COLUMNS)


VISIT_HISTORY_FEATURES_SQL = f"""
WITH {CLEAN},
es AS (SELECT a.website_session_id, COUNT(*) AS n, MAX(b.created_at) AS last_at,
              arg_max({channel_sql('b.utm_source')}, (b.created_at, b.website_session_id)) AS channel
       FROM s a JOIN s b ON b.user_id = a.user_id AND b.created_at < a.created_at GROUP BY 1),
eo AS (SELECT a.website_session_id, COUNT(*) AS n, SUM(o.price_usd) AS paid
       FROM s a JOIN o ON o.user_id = a.user_id AND o.created_at < a.created_at GROUP BY 1),
er AS (SELECT a.website_session_id, SUM(r.refund_amount_usd) AS refunded
       FROM s a JOIN o ON o.user_id = a.user_id AND o.created_at < a.created_at JOIN i ON i.order_id = o.order_id
       JOIN r ON r.order_item_id = i.order_item_id AND r.created_at < a.created_at GROUP BY 1)
SELECT s.website_session_id, s.user_id, s.created_at, COALESCE(es.n, 0) AS earlier_sessions,
       (epoch_us(s.created_at) - epoch_us(es.last_at)) // 1000000 AS seconds_since_last, es.channel AS last_channel,
       COALESCE(eo.n, 0) AS earlier_orders,
       CAST(COALESCE(eo.paid, 0) - COALESCE(er.refunded, 0) AS DECIMAL(38,2)) AS earlier_net_revenue,
       EXISTS (SELECT 1 FROM o WHERE o.website_session_id = s.website_session_id) AS ordered
FROM s LEFT JOIN es USING (website_session_id) LEFT JOIN eo USING (website_session_id) LEFT JOIN er USING (website_session_id)
"""


def build_visit_history(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Build and write the feature table partitioned by month of the visit, then return it."""
    out = out_path or f"{new_work_dir(spark, 'features')}/visit_history"
    features = visit_history_features(load_shop(spark, raw_path))
    overwrite_partitions(features.withColumn("visit_month", F.date_format("created_at", "yyyy-MM")), out, ["visit_month"])
    return spark.read.parquet(out).select(*HISTORY_COLUMNS)
