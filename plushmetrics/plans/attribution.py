"""Marketing attribution: first and last touch, and Markov-chain removal effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plushmetrics.functions.expressions import channel_or_direct
from plushmetrics.operators.markov import CONVERSION, NULL, START, removal_effects
from plushmetrics.operators.sequence import first_and_last, previous_within
from plushmetrics.plans.sqltext import CLEAN, channel_sql
from plushmetrics.sources.tables import ShopTables


def first_last_touch_attribution(t: ShopTables) -> DataFrame:
    """Orders and revenue credited to the channel of the buyer's first and last visit.

    First touch: the buyer's earliest session (ties by id) if it is at or
    before the order.  Last touch: the order's own session, or, when that is
    NULL or unknown, the buyer's latest session at or before the order.
    Orders without a qualifying session are 'unknown'.

    The buyer's sessions and orders go through one time-ordered frame, split by
    month, so no buyer's history is sorted in one task and no session-order
    pairs form.  Copies of a session change neither its first nor its last
    channel.  No table is broadcast, so the driver's memory does not depend on
    the number of visits.
    """
    sessions = (t.raw_sessions.where(F.col("user_id").isNotNull())
                .select("user_id", "created_at", F.lit(0).alias("kind"), F.col("website_session_id").alias("id"),
                        channel_or_direct().alias("channel")))
    orders = (t.orders_where(F.col("user_id").isNotNull())
              .select("user_id", "created_at", F.lit(1).alias("kind"), F.col("order_id").alias("id"),
                      "website_session_id", "price_usd"))
    touched = first_and_last(sessions.unionByName(orders, allowMissingColumns=True), ["user_id"],
                             ["created_at", "kind", "id"], F.date_trunc("month", "created_at"), "channel").where("kind = 1")
    own = t.sessions.select("website_session_id", channel_or_direct().alias("own_channel"))
    credited = (touched.join(own.hint("merge"), "website_session_id", "left")
                .select("price_usd", F.coalesce("first_channel", F.lit("unknown")).alias("first"),
                        F.coalesce("own_channel", "last_channel", F.lit("unknown")).alias("last")))
    long = credited.selectExpr("price_usd", "stack(2, 'first', first, 'last', last) AS (model, channel)")
    return (long.groupBy("model", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast("decimal(38,2)").alias("revenue")))


FIRST_LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {CLEAN},
sc AS (SELECT website_session_id, user_id, created_at, {channel_sql()} AS channel FROM s WHERE user_id IS NOT NULL),
fs AS (SELECT user_id, arg_min(channel, (created_at, website_session_id)) AS first_channel, MIN(created_at) AS first_at FROM sc GROUP BY 1),
oo AS (SELECT o.order_id, o.user_id, o.created_at, o.price_usd, own.channel AS own_channel
       FROM o LEFT JOIN (SELECT website_session_id, {channel_sql()} AS channel FROM s) own USING (website_session_id)
       WHERE o.user_id IS NOT NULL),
fb AS (SELECT oo.order_id, sc.channel AS prior_channel FROM oo ASOF JOIN sc ON oo.user_id = sc.user_id AND oo.created_at >= sc.created_at
       WHERE oo.own_channel IS NULL),
tt AS (SELECT oo.price_usd, CASE WHEN fs.first_at <= oo.created_at THEN fs.first_channel ELSE 'unknown' END AS first_touch,
              COALESCE(oo.own_channel, fb.prior_channel, 'unknown') AS last_touch
       FROM oo LEFT JOIN fb USING (order_id) LEFT JOIN fs USING (user_id))
SELECT 'first' AS model, first_touch AS channel, COUNT(*) AS orders, CAST(SUM(price_usd) AS DECIMAL(38,2)) AS revenue FROM tt GROUP BY 2
UNION ALL
SELECT 'last', last_touch, COUNT(*), CAST(SUM(price_usd) AS DECIMAL(38,2)) FROM tt GROUP BY 2
"""


MARKOV_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("removal_effect", T.DoubleType()),
    T.StructField("attributed_orders", T.DoubleType()),
])


def journey_transitions(t: ShopTables) -> DataFrame:
    """Transition counts (from_state, to_state, transitions) of all visitor journeys.

    A journey is one visitor's sessions in time order (ties by id), each
    labelled by channel, cut after the first session that placed an order;
    it starts at 'start' and ends in 'conversion' or 'null'.  The previous
    session is found per (visitor, month) and stitched across months, and
    each journey's cut and end are per-visitor partial aggregations.
    """
    converted = (t.orders_where(F.col("website_session_id").isNotNull())
                 .select("website_session_id").distinct().withColumn("converted", F.lit(True)))
    sessions = (t.sessions_where(F.col("user_id").isNotNull())
                .select("website_session_id", "user_id", "created_at", channel_or_direct().alias("channel"))
                .join(converted, "website_session_id", "left")
                .withColumn("converted", F.coalesce("converted", F.lit(False))))
    pos = F.struct("created_at", "website_session_id")
    cut = (sessions.where("converted").groupBy("user_id").agg(F.min(pos).alias("cut")))
    kept = (sessions.join(cut, "user_id", "left").where(F.col("cut").isNull() | (pos <= F.col("cut"))))
    with_prev = previous_within(kept.drop("cut"), ["user_id"], [F.col("created_at"), F.col("website_session_id")],
                                F.date_trunc("month", "created_at"), ["channel"])
    moves = with_prev.select(F.coalesce("prev_channel", F.lit(START)).alias("from_state"),
                             F.col("channel").alias("to_state"))
    ends = (kept.groupBy("user_id")
            .agg(F.max_by("channel", pos).alias("from_state"), F.max("converted").alias("converted"))
            .select("from_state", F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state")))
    return (moves.unionByName(ends).groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("transitions")))


def markov_channel_attribution(t: ShopTables) -> DataFrame:
    """Orders credited to channels by their removal effect in the journey Markov chain.

    Removal effect of a channel = (P - P') / P, where P is the chance of
    reaching conversion from start and P' the same with every transition into
    the channel sent to 'null'.  Converting journeys are shared out in
    proportion to the effects.
    """
    counts = journey_transitions(t).withColumn("_all", F.lit(0))
    return counts.groupBy("_all").applyInPandas(
        lambda pdf: removal_effects(pdf), schema=MARKOV_SCHEMA)
