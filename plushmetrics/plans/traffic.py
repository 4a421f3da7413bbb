"""Traffic reports: daily and weekly volumes, traffic types, devices, channels,
year-over-year change, anomalies and new-versus-repeat arrival channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import (
    channel_or_direct, clean_source, date_lit, mean_2dp, money_percent, percent, round_money, since, week_start)
from plushmetrics.plans.sqltext import CLEAN, channel_sql, money_pct_sql, pct_sql, ratio_sql
from plushmetrics.sources.tables import ShopTables

DEFAULT_SINCE = "2014-01-01"


def _orders_per_session(t: ShopTables) -> DataFrame:
    """Per visit with orders: order count and summed price (orders once each)."""
    return (t.orders_where(F.col("website_session_id").isNotNull())
            .groupBy("website_session_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue")))


def _sessions_with_orders(t: ShopTables) -> DataFrame:
    return (t.sessions.join(_orders_per_session(t), "website_session_id", "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0)))
            .withColumn("revenue", F.coalesce("revenue", F.lit(0))))


# ------------------------------------------------------------------ daily --

def daily_traffic(t: ShopTables) -> DataFrame:
    """Per calendar day with a session or an order: sessions, visitors, orders, revenue."""
    s = (t.sessions.groupBy(F.to_date("created_at").alias("date"))
         .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("visitors")))
    o = (t.orders.groupBy(F.to_date("created_at").alias("date"))
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue")))
    return (s.join(o, "date", "full")
            .select("date",
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")))


DAILY_TRAFFIC_SQL = f"""
WITH {CLEAN},
sd AS (SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS visitors FROM s GROUP BY 1),
od AS (SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS orders, SUM(price_usd) AS revenue FROM o GROUP BY 1)
SELECT COALESCE(sd.date, od.date) AS date, COALESCE(sessions, 0) AS sessions, COALESCE(visitors, 0) AS visitors,
       COALESCE(orders, 0) AS orders, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM sd FULL JOIN od ON sd.date = od.date
"""


def weekly_traffic(t: ShopTables, year: int | None = None) -> DataFrame:
    """Per Monday-starting week with a session: sessions and the orders they placed.

    With ``year``, only weeks whose Monday lies in that year.
    """
    weekly = (_sessions_with_orders(t)
              .groupBy(week_start("created_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders")))
    if year is not None:
        weekly = weekly.where(F.year("week_start") == year)
    return weekly.orderBy("week_start")


WEEKLY_TRAFFIC_SQL = f"""
WITH {CLEAN}
SELECT CAST(date_trunc('week', s.created_at) AS DATE) AS week_start,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY 1 ORDER BY 1
"""


def traffic_type_mix(t: ShopTables) -> DataFrame:
    """Monthly sessions by traffic type and their share of the month.

    Paid brand, paid social (source ``socialhub``), paid non-brand (any other
    source), organic search (no source, a referrer) and direct type-in.
    """
    source = clean_source()
    traffic_type = (F.when(source.isNotNull() & (F.col("utm_campaign") == "brand"), F.lit("paid_brand"))
                    .when(source == "socialhub", F.lit("paid_social"))
                    .when(source.isNotNull(), F.lit("paid_nonbrand"))
                    .when(F.col("http_referer").isNotNull(), F.lit("organic_search"))
                    .otherwise(F.lit("direct_type_in")))
    grouped = (t.sessions.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                                  traffic_type.alias("traffic_type"))
               .agg(F.count(F.lit(1)).alias("sessions")))
    month_total = F.sum("sessions").over(Window.partitionBy("year", "month"))
    return grouped.withColumn("share", percent(F.col("sessions"), month_total, "decimal(5,2)"))


TRAFFIC_TYPE_MIX_SQL = f"""
WITH {CLEAN},
tt AS (SELECT created_at,
         CASE WHEN lower(trim(utm_source)) IS NOT NULL AND utm_campaign = 'brand' THEN 'paid_brand'
              WHEN lower(trim(utm_source)) = 'socialhub' THEN 'paid_social'
              WHEN lower(trim(utm_source)) IS NOT NULL THEN 'paid_nonbrand'
              WHEN http_referer IS NOT NULL THEN 'organic_search'
              ELSE 'direct_type_in' END AS traffic_type FROM s),
g AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, traffic_type,
             COUNT(*) AS sessions FROM tt GROUP BY 1, 2, 3)
SELECT year, month, traffic_type, sessions,
       {pct_sql('sessions', 'SUM(sessions) OVER (PARTITION BY year, month)', out='DECIMAL(5,2)')} AS share
FROM g
"""


def year_over_year_growth(t: ShopTables) -> DataFrame:
    """Monthly sessions, orders and revenue with change against the same month a year earlier."""
    s = (t.sessions.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("sessions")))
    o = (t.orders.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue")))
    m = (s.join(o, ["year", "month"], "full")
         .select("year", "month",
                 F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                 F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                 F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    prev = m.select((F.col("year") + 1).alias("year"), "month",
                    F.col("sessions").alias("p_sessions"), F.col("orders").alias("p_orders"),
                    F.col("revenue").alias("p_revenue"))
    j = m.join(prev, ["year", "month"], "left")
    return j.select(
        "year", "month", "sessions", "orders", "revenue",
        percent(F.col("sessions") - F.col("p_sessions"), F.col("p_sessions")).alias("sessions_yoy"),
        percent(F.col("orders") - F.col("p_orders"), F.col("p_orders")).alias("orders_yoy"),
        money_percent(F.col("revenue") - F.col("p_revenue"), F.col("p_revenue")).alias("revenue_yoy"))


YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH {CLEAN},
sm AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(*) AS sessions FROM s GROUP BY 1, 2),
om AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(*) AS orders, SUM(price_usd) AS revenue FROM o GROUP BY 1, 2),
m AS (SELECT COALESCE(sm.year, om.year) AS year, COALESCE(sm.month, om.month) AS month,
             COALESCE(sessions, 0) AS sessions, COALESCE(orders, 0) AS orders, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
      FROM sm FULL JOIN om ON sm.year = om.year AND sm.month = om.month)
SELECT m.year, m.month, m.sessions, m.orders, m.revenue,
       {pct_sql('m.sessions - p.sessions', 'p.sessions')} AS sessions_yoy,
       {pct_sql('m.orders - p.orders', 'p.orders')} AS orders_yoy,
       {money_pct_sql('m.revenue - p.revenue', 'p.revenue')} AS revenue_yoy
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""


def device_conversion(t: ShopTables) -> DataFrame:
    """Per (session month, device type as stored): sessions, orders, conversion rate."""
    grouped = (_sessions_with_orders(t)
               .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "device_type")
               .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders")))
    return grouped.withColumn("conversion_rate", percent(F.col("orders"), F.col("sessions")))


DEVICE_CONVERSION_SQL = f"""
WITH {CLEAN},
g AS (SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month, s.device_type,
             COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
      FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id GROUP BY 1, 2, 3)
SELECT year, month, device_type, sessions, orders, {pct_sql('orders', 'sessions')} AS conversion_rate FROM g
"""


def channel_campaign_conversion(t: ShopTables) -> DataFrame:
    """Per (session month, channel, campaign): sessions, orders, revenue, conversion rate."""
    grouped = (_sessions_with_orders(t)
               .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                        channel_or_direct().alias("channel"), F.col("utm_campaign").alias("campaign"))
               .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders"),
                    F.sum("revenue").alias("revenue")))
    return grouped.select("year", "month", "channel", "campaign", "sessions", "orders",
                          round_money(F.col("revenue")).alias("revenue"),
                          percent(F.col("orders"), F.col("sessions")).alias("conversion_rate"))


CHANNEL_CAMPAIGN_CONVERSION_SQL = f"""
WITH {CLEAN},
g AS (SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
             {channel_sql('s.utm_source')} AS channel, s.utm_campaign AS campaign,
             COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
             COALESCE(SUM(o.price_usd), 0) AS revenue
      FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id GROUP BY 1, 2, 3, 4)
SELECT year, month, channel, campaign, sessions, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {pct_sql('orders', 'sessions')} AS conversion_rate FROM g
"""


def channel_device_weekly(t: ShopTables) -> DataFrame:
    """Per (Monday-starting week, channel, device): sessions and the orders they placed."""
    return (_sessions_with_orders(t)
            .groupBy(week_start("created_at").alias("week_start"), channel_or_direct().alias("channel"),
                     "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders")))


CHANNEL_DEVICE_WEEKLY_SQL = f"""
WITH {CLEAN}
SELECT CAST(date_trunc('week', s.created_at) AS DATE) AS week_start, {channel_sql('s.utm_source')} AS channel,
       s.device_type, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id GROUP BY 1, 2, 3
"""


def traffic_anomalies(t: ShopTables, threshold: float = 3.0) -> DataFrame:
    """Days whose sessions depart from the previous four same-weekday dates by |z| > threshold.

    Days without sessions between the first and last session date count 0.
    The calendar is generated from the two bounding dates, one row per day,
    and compared with the same weekday 7, 14, 21 and 28 days earlier by
    ``lag`` within each weekday (seven window partitions of daily rows).
    """
    daily = t.sessions.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("sessions"))
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = (calendar.join(daily, "date", "left")
              .withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("bigint")))
    w = Window.partitionBy(F.dayofweek("date")).orderBy("date")
    lags = [F.lag("sessions", k).over(w) for k in (1, 2, 3, 4)]
    with_lags = filled.select("date", "sessions", *[lag.alias(f"l{k}") for k, lag in zip((1, 2, 3, 4), lags)])
    cols = [F.col(f"l{k}").cast("double") for k in (1, 2, 3, 4)]
    baseline = sum(cols) / 4.0
    variance = sum([(c - baseline) * (c - baseline) for c in cols]) / 4.0
    spread = F.sqrt(variance)
    scored = (with_lags.where(F.col("l4").isNotNull())
              .select("date", "sessions", baseline.alias("baseline"), spread.alias("spread"))
              .withColumn("z_score", F.when(F.col("spread") != 0,
                                            (F.col("sessions") - F.col("baseline")) / F.col("spread"))))
    return scored.where(F.abs("z_score") > threshold).select("date", "sessions", "baseline", "z_score")


TRAFFIC_ANOMALIES_SQL = f"""
WITH {CLEAN},
d AS (SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS sessions FROM s GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT MIN(date) FROM d), (SELECT MAX(date) FROM d), INTERVAL 1 DAY)) AS DATE) AS date),
f AS (SELECT cal.date, COALESCE(d.sessions, 0) AS sessions FROM cal LEFT JOIN d USING (date)),
l AS (SELECT f.date, f.sessions, a.sessions AS l1, b.sessions AS l2, c.sessions AS l3, e.sessions AS l4
      FROM f JOIN f a ON a.date = f.date - 7 JOIN f b ON b.date = f.date - 14
             JOIN f c ON c.date = f.date - 21 JOIN f e ON e.date = f.date - 28),
z AS (SELECT date, sessions, (l1 + l2 + l3 + l4) / 4.0 AS baseline,
             sqrt(((l1 - (l1 + l2 + l3 + l4) / 4.0) ^ 2 + (l2 - (l1 + l2 + l3 + l4) / 4.0) ^ 2
                 + (l3 - (l1 + l2 + l3 + l4) / 4.0) ^ 2 + (l4 - (l1 + l2 + l3 + l4) / 4.0) ^ 2) / 4.0) AS spread FROM l)
SELECT date, CAST(sessions AS BIGINT) AS sessions, CAST(baseline AS DOUBLE) AS baseline,
       CAST(CASE WHEN spread <> 0 THEN (sessions - baseline) / spread END AS DOUBLE) AS z_score
FROM z WHERE abs(CASE WHEN spread <> 0 THEN (sessions - baseline) / spread END) > 3
"""


def _first_two_sessions(sessions: DataFrame) -> DataFrame:
    """Per visitor: sessions found (1 or 2), and the times t1 of the first and t2 of the last of these.

    ``row_number() <= 2`` is limited per task before the shuffle, so a visitor
    with very many sessions sends at most two rows per task.
    """
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("created_at", "website_session_id"))
    return (sessions.withColumn("rn", rank).where(F.col("rn") <= 2).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("t1"), F.max("created_at").alias("t2")))


def time_to_second_session(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Days between a visitor's first and second session since a date: visitors, min, max, mean."""
    sessions = t.sessions_where(since("created_at", since_date) & F.col("user_id").isNotNull())
    gaps = (_first_two_sessions(sessions).where(F.col("n") == 2)
            .select(F.datediff(F.to_date("t2"), F.to_date("t1")).alias("gap")))
    return gaps.agg(F.count(F.lit(1)).alias("visitors"),
                    F.min("gap").cast("int").alias("min_days"),
                    F.max("gap").cast("int").alias("max_days"),
                    mean_2dp(F.sum("gap"), F.count("gap")).alias("avg_days"))


TIME_TO_SECOND_SESSION_SQL = f"""
WITH {CLEAN},
days AS (SELECT list_sort(list(created_at)) AS times FROM s
         WHERE created_at >= TIMESTAMP '2014-01-01' AND user_id IS NOT NULL GROUP BY user_id),
g AS (SELECT CAST(times[2] AS DATE) - CAST(times[1] AS DATE) AS gap FROM days WHERE len(times) > 1)
SELECT COUNT(*) AS visitors, CAST(MIN(gap) AS INTEGER) AS min_days, CAST(MAX(gap) AS INTEGER) AS max_days,
       {ratio_sql('SUM(gap)', 'COUNT(gap)', out='DECIMAL(12,2)')} AS avg_days
FROM g
"""


def visitor_return_curve(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Share of visitors back within each number of days, allowing for visitors seen only briefly.

    A product-limit estimate: of the visitors still watched after so many days,
    it takes the share that returned just then.  A visitor who never returned is
    watched until the latest session of anyone.  Only one row per number of days
    goes through the windows without a key.
    """
    sessions = t.sessions_where(since("created_at", since_date) & F.col("user_id").isNotNull())
    latest = sessions.agg(F.max("created_at")).scalar()
    returned = F.col("n") == 2
    per_day = (_first_two_sessions(sessions)
               .select(returned.alias("returned"),
                       F.datediff(F.to_date(F.when(returned, F.col("t2")).otherwise(latest)), F.to_date("t1")).alias("days"))
               .groupBy("days").agg(F.count(F.lit(1)).alias("visitors"), F.count_if("returned").alias("returned")))
    longer = Window.orderBy(F.desc("days"))
    with_risk = per_day.withColumn("at_risk", F.sum("visitors").over(longer)).where(F.col("returned") > 0)
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return with_risk.select("days", "at_risk", "returned", (100 * (1 - away)).alias("return_share"))


VISITOR_RETURN_CURVE_SQL = f"""
WITH {CLEAN},
seen AS (SELECT user_id, CAST(created_at AS DATE) AS day FROM s WHERE created_at >= TIMESTAMP '2014-01-01' AND user_id IS NOT NULL),
v AS (SELECT list_sort(list(day)) AS days FROM seen GROUP BY user_id),
w AS (SELECT len(days) > 1 AS back, COALESCE(days[2], (SELECT MAX(day) FROM seen)) - days[1] AS span FROM v),
d AS (SELECT span, COUNT(*) AS returned, (SELECT COUNT(*) FROM w x WHERE x.span >= w.span) AS at_risk FROM w WHERE back GROUP BY span)
SELECT CAST(span AS INTEGER) AS days, at_risk, returned,
       100 * (1 - product(1 - returned / at_risk) OVER (ORDER BY span)) AS return_share
FROM d
"""


def repeat_return_channels(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Sessions since a date per (stored session type, channel) and their share within the type."""
    session_type = (F.when(F.col("is_repeat_session") == 1, F.lit("repeat"))
                    .when(F.col("is_repeat_session") == 0, F.lit("new"))
                    .when(F.col("is_repeat_session").isNull(), F.lit("unknown")))
    grouped = (t.sessions_where(since("created_at", since_date))
               .groupBy(session_type.alias("session_type"), channel_or_direct().alias("channel"))
               .agg(F.count(F.lit(1)).alias("sessions")))
    type_total = F.sum("sessions").over(Window.partitionBy("session_type"))
    return grouped.withColumn("share", percent(F.col("sessions"), type_total, "decimal(5,2)"))


REPEAT_RETURN_CHANNELS_SQL = f"""
WITH {CLEAN},
g AS (SELECT CASE WHEN is_repeat_session = 1 THEN 'repeat' WHEN is_repeat_session = 0 THEN 'new'
                  WHEN is_repeat_session IS NULL THEN 'unknown' END AS session_type,
             {channel_sql()} AS channel, COUNT(*) AS sessions
      FROM s WHERE created_at >= TIMESTAMP '2014-01-01' GROUP BY 1, 2)
SELECT session_type, channel, sessions,
       {pct_sql('sessions', 'SUM(sessions) OVER (PARTITION BY session_type)', out='DECIMAL(5,2)')} AS share
FROM g
"""


def repeat_flag_audit(t: ShopTables) -> DataFrame:
    """Sessions whose stored repeat flag is NULL or disagrees with the visitor's own history.

    The derived flag is 0 for a visitor's earliest session (ties by smallest
    id) and 1 otherwise.  The earliest session per visitor is a partial
    ``min`` aggregation, joined back on the session id, so a visitor with very
    many sessions never forms a hot key.
    """
    known = t.sessions_where(F.col("user_id").isNotNull())
    firsts = (known.groupBy("user_id")
              .agg(F.min(F.struct("created_at", "website_session_id")).alias("first"))
              .select(F.col("first.website_session_id").alias("website_session_id"), F.lit(0).alias("derived")))
    audited = (known.join(firsts, "website_session_id", "left")
               .withColumn("derived_repeat", F.coalesce("derived", F.lit(1)).cast("int")))
    return (audited.where(F.col("is_repeat_session").isNull()
                          | (F.col("is_repeat_session") != F.col("derived_repeat")))
            .select("website_session_id", "user_id", "created_at", "is_repeat_session", "derived_repeat"))


REPEAT_FLAG_AUDIT_SQL = f"""
WITH {CLEAN},
d AS (SELECT website_session_id, user_id, created_at, is_repeat_session,
             CAST(CASE WHEN ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1 THEN 0 ELSE 1 END AS INTEGER) AS derived_repeat
      FROM s WHERE user_id IS NOT NULL)
SELECT * FROM d WHERE is_repeat_session IS NULL OR is_repeat_session <> derived_repeat
"""


def channel_bid_sensitivity(t: ShopTables, change_date: str = "2014-01-01") -> DataFrame:
    """Weekly sessions and conversion of each channel and device around a change of bids.

    Weeks are counted from the change, week 0 being the seven days from it on, so none mixes old and new bids.
    Every pair of channel and device has every week from the first to the last with any session.
    """
    change = date_lit(change_date)
    week = F.floor(F.datediff(F.to_date("created_at"), change) / 7).cast("int")
    weekly = (_sessions_with_orders(t)
              .groupBy(channel_or_direct().alias("channel"), "device_type", week.alias("week"))
              .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders")))
    weeks = weekly.agg(F.sequence(F.min("week"), F.max("week"))).scalar()
    none = F.lit(0).cast("bigint")
    quiet = (weekly.select("channel", "device_type").distinct()
             .select("channel", "device_type", F.explode(weeks).alias("week"), none.alias("sessions"), none.alias("orders")))
    return (weekly.union(quiet).groupBy("channel", "device_type", "week")
            .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
            .select("channel", "device_type", "week", F.date_add(change, F.col("week") * 7).alias("week_start"),
                    "sessions", "orders", percent(F.col("orders"), F.col("sessions")).alias("conversion_rate")))
