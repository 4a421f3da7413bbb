"""KPI tables behind the marketing, executive, product and investor reports.

These use the corrected measures throughout: each order line and each order
price counts once, net of the distinct refunds booked against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import (
    channel_or_direct, money_per, money_percent, percent, round_money)
from plushmetrics.operators.refunds import order_line_totals, sales_lines, session_net_revenue
from plushmetrics.plans.sqltext import CLEAN, channel_sql, money_pct_sql, money_per_sql, pct_sql
from plushmetrics.sources.tables import ShopTables


def marketing_kpis(t: ShopTables) -> DataFrame:
    """Per (session month, channel): sessions, repeat sessions, conversions and net revenue."""
    per_session = session_net_revenue(t)
    sessions = (t.sessions.select("website_session_id", "created_at", "is_repeat_session",
                                  channel_or_direct().alias("channel"))
                .join(per_session, "website_session_id", "left")
                .withColumn("revenue", F.coalesce("net_revenue", F.lit(0))))
    grouped = (sessions.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "channel")
               .agg(F.count(F.lit(1)).alias("sessions"),
                    F.count(F.when(F.col("is_repeat_session") == 1, True)).alias("repeat_sessions"),
                    F.count(F.when(F.col("revenue") > 0, True)).alias("conversions"),
                    F.sum("revenue").alias("net_revenue")))
    return grouped.select(
        "year", "month", "channel", "sessions", "repeat_sessions", "conversions",
        percent(F.col("conversions"), F.col("sessions")).alias("conversion_rate"),
        round_money(F.col("net_revenue")).alias("net_revenue"),
        money_per(F.col("net_revenue"), F.col("sessions")).alias("revenue_per_session"))


MARKETING_KPIS_SQL = f"""
WITH {CLEAN},
orf AS (SELECT i.order_id, SUM(r.refund_amount_usd) AS refunds FROM i JOIN r USING (order_item_id) GROUP BY 1),
sv AS (SELECT o.website_session_id, SUM(o.price_usd - COALESCE(orf.refunds, 0)) AS rev
       FROM o LEFT JOIN orf USING (order_id) WHERE o.website_session_id IS NOT NULL GROUP BY 1),
ss AS (SELECT s.*, {channel_sql('s.utm_source')} AS channel, COALESCE(sv.rev, 0) AS rev
       FROM s LEFT JOIN sv USING (website_session_id))
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, channel,
       COUNT(*) AS sessions, COUNT(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions,
       COUNT(*) FILTER (WHERE rev > 0) AS conversions,
       {pct_sql('COUNT(*) FILTER (WHERE rev > 0)', 'COUNT(*)')} AS conversion_rate,
       CAST(SUM(rev) AS DECIMAL(38,2)) AS net_revenue,
       {money_per_sql('SUM(rev)', 'COUNT(*)')} AS revenue_per_session
FROM ss GROUP BY 1, 2, 3
"""


def _orders_with_lines(t: ShopTables) -> DataFrame:
    return (t.orders.select("order_id", "created_at", "user_id")
            .join(order_line_totals(t), "order_id", "inner"))


def executive_kpis(t: ShopTables) -> DataFrame:
    """Per order month: orders, customers, gross sales, refunds, net revenue, margin,
    average order value and refund rate, over orders with lines."""
    grouped = (_orders_with_lines(t)
               .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.count_distinct("user_id").alias("customers"),
                    F.sum("gross").alias("gross"), F.sum("refunds").alias("refunds"),
                    F.sum("margin").alias("margin")))
    return grouped.select(
        "year", "month", "orders", "customers",
        round_money(F.col("gross")).alias("gross_revenue"),
        round_money(F.col("refunds")).alias("refunds"),
        round_money(F.col("gross") - F.col("refunds")).alias("net_revenue"),
        round_money(F.col("margin")).alias("margin"),
        money_per(F.col("gross"), F.col("orders")).alias("avg_order_value"),
        money_percent(F.col("refunds"), F.col("gross")).alias("refund_rate"))


_LINES_SQL = f"""
WITH {CLEAN},
lr AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY 1),
ln AS (SELECT i.*, COALESCE(lr.refund_total, 0) AS refund_total, o.created_at AS order_created_at, o.user_id
       FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN lr ON i.order_item_id = lr.order_item_id)
"""

EXECUTIVE_KPIS_SQL = _LINES_SQL + f"""
SELECT CAST(year(order_created_at) AS INTEGER) AS year, CAST(month(order_created_at) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT user_id) AS customers,
       CAST(SUM(price_usd) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(SUM(refund_total) AS DECIMAL(38,2)) AS refunds,
       CAST(SUM(price_usd) - SUM(refund_total) AS DECIMAL(38,2)) AS net_revenue,
       CAST(SUM(price_usd - cogs_usd - refund_total) AS DECIMAL(38,2)) AS margin,
       {money_per_sql('SUM(price_usd)', 'COUNT(DISTINCT order_id)')} AS avg_order_value,
       {money_pct_sql('SUM(refund_total)', 'SUM(price_usd)')} AS refund_rate
FROM ln GROUP BY 1, 2
"""


def product_performance(t: ShopTables) -> DataFrame:
    """Per (product, order month): units, net revenue, margin, refund rate and revenue share,
    with months counted from the product's first month with a line."""
    lines = sales_lines(t)
    refund = F.col("refund_total")
    grouped = (lines.groupBy("product_id", F.year("order_created_at").alias("year"),
                             F.month("order_created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("units"),
                    F.sum("price_usd").alias("gross"), F.sum(refund).alias("refunds"),
                    F.sum(F.col("price_usd") - refund).alias("net"),
                    F.sum(F.col("price_usd") - F.col("cogs_usd") - refund).alias("margin")))
    month_index = F.col("year") * 12 + F.col("month")
    first_month = F.min(month_index).over(Window.partitionBy("product_id"))
    month_net = F.sum("net").over(Window.partitionBy("year", "month"))
    return grouped.select(
        "product_id", "year", "month",
        (month_index - first_month).cast("int").alias("months_since_launch"),
        "units",
        round_money(F.col("net")).alias("net_revenue"),
        round_money(F.col("margin")).alias("margin"),
        money_percent(F.col("refunds"), F.col("gross")).alias("refund_rate"),
        money_percent(F.col("net"), month_net).alias("revenue_share"))


PRODUCT_PERFORMANCE_SQL = _LINES_SQL + f""",
g AS (SELECT product_id, CAST(year(order_created_at) AS INTEGER) AS year, CAST(month(order_created_at) AS INTEGER) AS month,
             COUNT(*) AS units, SUM(price_usd) AS gross, SUM(refund_total) AS refunds,
             SUM(price_usd - refund_total) AS net, SUM(price_usd - cogs_usd - refund_total) AS margin
      FROM ln GROUP BY 1, 2, 3)
SELECT product_id, year, month,
       CAST(year * 12 + month - MIN(year * 12 + month) OVER (PARTITION BY product_id) AS INTEGER) AS months_since_launch,
       units, CAST(net AS DECIMAL(38,2)) AS net_revenue, CAST(margin AS DECIMAL(38,2)) AS margin,
       {money_pct_sql('refunds', 'gross')} AS refund_rate,
       {money_pct_sql('net', 'SUM(net) OVER (PARTITION BY year, month)')} AS revenue_share
FROM g
"""


def growth_summary(t: ShopTables) -> DataFrame:
    """Quarterly sessions, orders, net revenue and margin, with growth and running revenue.

    Sessions count by their own date, orders by theirs (orders with lines).
    Growth compares with the immediately preceding calendar quarter and is
    NULL when that quarter has no row or no revenue.  The window steps run
    over one row per quarter.
    """
    sessions = (t.sessions.groupBy(F.year("created_at").alias("year"), F.quarter("created_at").alias("quarter"))
                .agg(F.count(F.lit(1)).alias("sessions")))
    orders = (_orders_with_lines(t)
              .groupBy(F.year("created_at").alias("year"), F.quarter("created_at").alias("quarter"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum(F.col("gross") - F.col("refunds")).alias("net"),
                   F.sum("margin").alias("margin")))
    zero = F.lit(0).cast("decimal(38,2)")
    q = (sessions.join(orders, ["year", "quarter"], "full")
         .select("year", "quarter",
                 F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                 F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                 F.coalesce("net", zero).alias("net"), F.coalesce("margin", zero).alias("margin"))
         .withColumn("qidx", F.col("year") * 4 + F.col("quarter") - 1))
    ordered = Window.orderBy("qidx")
    prev_idx = F.lag("qidx").over(ordered)
    prev_net = F.when(prev_idx == F.col("qidx") - 1, F.lag("net").over(ordered))
    running = F.sum("net").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return q.select(
        "year", "quarter", "sessions", "orders",
        round_money(F.col("net")).alias("net_revenue"),
        round_money(F.col("margin")).alias("margin"),
        money_percent(F.col("net") - prev_net, prev_net).alias("revenue_growth"),
        round_money(running).alias("cumulative_revenue"))


GROWTH_SUMMARY_SQL = f"""
WITH {CLEAN},
lr AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY 1),
ol AS (SELECT i.order_id, SUM(i.price_usd - COALESCE(lr.refund_total, 0)) AS net,
              SUM(i.price_usd - i.cogs_usd - COALESCE(lr.refund_total, 0)) AS margin
       FROM i LEFT JOIN lr USING (order_item_id) GROUP BY 1),
oq AS (SELECT CAST(year(o.created_at) AS INTEGER) AS year, CAST(quarter(o.created_at) AS INTEGER) AS quarter,
              COUNT(*) AS orders, SUM(ol.net) AS net, SUM(ol.margin) AS margin
       FROM o JOIN ol USING (order_id) GROUP BY 1, 2),
sq AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(quarter(created_at) AS INTEGER) AS quarter, COUNT(*) AS sessions
       FROM s GROUP BY 1, 2),
q AS (SELECT COALESCE(sq.year, oq.year) AS year, COALESCE(sq.quarter, oq.quarter) AS quarter,
             COALESCE(sessions, 0) AS sessions, COALESCE(orders, 0) AS orders,
             COALESCE(net, 0) AS net, COALESCE(margin, 0) AS margin
      FROM sq FULL JOIN oq ON sq.year = oq.year AND sq.quarter = oq.quarter),
w AS (SELECT q.*, p.net AS prev_net FROM q LEFT JOIN q p ON p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1)
SELECT year, quarter, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       CAST(net AS DECIMAL(38,2)) AS net_revenue, CAST(margin AS DECIMAL(38,2)) AS margin,
       {money_pct_sql('net - prev_net', 'prev_net')} AS revenue_growth,
       CAST(SUM(net) OVER (ORDER BY year, quarter) AS DECIMAL(38,2)) AS cumulative_revenue
FROM w
"""


def revenue_growth_drivers(t: ShopTables) -> DataFrame:
    """Per quarter: revenue growth over the same quarter of the year before, split into three effects.

    More sessions, better conversion and larger orders each get the part that
    they alone explain, at the other figures' earlier or current level; the parts
    add up to the change.  Orders and revenue belong to the quarter of the session
    that placed them.  The change and its parts are NULL without orders the year
    before.  The window steps run over one row per quarter.
    """
    quarters = (t.sessions.select("website_session_id", "created_at").join(session_net_revenue(t), "website_session_id", "left")
                .groupBy(F.year("created_at").alias("year"), F.quarter("created_at").alias("quarter"))
                .agg(F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                     F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(38,2)").alias("net_revenue")))
    year_before = Window.partitionBy("quarter").orderBy("year").rangeBetween(-1, -1)
    for name in ("sessions", "orders", "net_revenue"):
        quarters = quarters.withColumn(f"{name}_0", F.max(name).over(year_before))
    s, o, r, s0, o0, r0 = (F.col(c) for c in ("sessions", "orders", "net_revenue", "sessions_0", "orders_0", "net_revenue_0"))
    known = lambda value: F.when(o0 > 0, value)
    return quarters.select(
        "year", "quarter", "sessions", "orders", "net_revenue",
        known(r - r0).cast("decimal(38,2)").alias("revenue_change"),
        known(money_per((s - s0) * r0, s0)).alias("traffic_effect"),
        known(money_per((o * s0 - s * o0) * r0, s0 * o0)).alias("conversion_effect"),
        known(money_per(r * o0 - o * r0, o0)).alias("order_value_effect"))


REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH {CLEAN},
rf AS (SELECT i.order_id, SUM(r.refund_amount_usd) AS refunds FROM r JOIN i USING (order_item_id) GROUP BY 1),
v AS (SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd - COALESCE(refunds, 0)) AS net
      FROM o LEFT JOIN rf USING (order_id) GROUP BY 1),
q AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(quarter(created_at) AS INTEGER) AS quarter, COUNT(*) AS n,
             CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS k, COALESCE(SUM(net), 0) AS rev
      FROM s LEFT JOIN v USING (website_session_id) GROUP BY 1, 2),
b AS (SELECT q.*, p.n AS n0, p.k AS k0, p.rev AS rev0 FROM q LEFT JOIN q p ON p.quarter = q.quarter AND p.year = q.year - 1 AND p.k > 0)
SELECT year, quarter, n AS sessions, k AS orders, CAST(rev AS DECIMAL(38,2)) AS net_revenue,
       CAST(rev - rev0 AS DECIMAL(38,2)) AS revenue_change,
       {money_per_sql('(n - n0) * rev0', 'n0')} AS traffic_effect,
       {money_per_sql('(k * n0 - n * k0) * rev0', 'n0 * k0')} AS conversion_effect,
       {money_per_sql('rev * k0 - k * rev0', 'k0')} AS order_value_effect
FROM b
"""


def revenue_bridge(t: ShopTables) -> DataFrame:
    """Per month: from the marketing revenue to the executive revenue, step by step.

    Marketing dates an order's value (price minus refunds) by its visit, the
    executive report dates line prices minus refunds by the order.  Orders placed
    in another month than their visit, orders of unknown visits, order prices that
    differ from their lines, and orders without lines make up the difference.
    """
    lines = order_line_totals(t).select("order_id", "gross", "refunds")
    visits = t.sessions.select("website_session_id", F.col("created_at").alias("visited_at"))
    zero = F.lit(0).cast("decimal(38,2)")
    price, gross, refunds = F.col("price_usd"), F.col("gross"), F.coalesce("refunds", zero)
    value, known, has_lines = price - refunds, F.col("visited_at").isNotNull(), F.col("gross").isNotNull()
    part = lambda when, at, **amounts: F.struct(at.alias("at"), *(
        F.coalesce(F.when(when, amounts[name]) if name in amounts else zero, zero).cast("decimal(38,2)").alias(name) for name in BRIDGE))
    # Each order adds to the month of its visit and to its own.
    parts = F.array(part(known, F.col("visited_at"), marketing_revenue=value, month_shift=-value),
                    part(F.lit(True), F.col("created_at"), month_shift=F.when(known, value), unknown_visit=F.when(~known, value),
                         price_difference=F.when(has_lines, gross - price), no_lines=F.when(~has_lines, -price),
                         executive_revenue=F.when(has_lines, gross - refunds)))
    return (t.orders.select("order_id", "website_session_id", "created_at", "price_usd")
            .join(lines, "order_id", "left").join(visits, "website_session_id", "left")
            .select(F.inline(parts)).where(F.col("at").isNotNull())
            .groupBy(F.year("at").alias("year"), F.month("at").alias("month"))
            .agg(*(F.sum(name).cast("decimal(38,2)").alias(name) for name in BRIDGE)))


BRIDGE = ("marketing_revenue", "month_shift", "unknown_visit", "price_difference", "no_lines", "executive_revenue")

REVENUE_BRIDGE_SQL = f"""
WITH {CLEAN},
lr AS (SELECT order_item_id, SUM(refund_amount_usd) AS back FROM r GROUP BY 1),
ln AS (SELECT order_id, SUM(price_usd) AS gross, SUM(COALESCE(back, 0)) AS refunds FROM i LEFT JOIN lr USING (order_item_id) GROUP BY 1),
x AS (SELECT date_trunc('month', o.created_at) AS m, date_trunc('month', s.created_at) AS vm, price_usd, gross, COALESCE(refunds, 0) AS refunds
      FROM o LEFT JOIN ln USING (order_id) LEFT JOIN s USING (website_session_id)),
mk AS (SELECT vm AS m, SUM(price_usd - refunds) AS marketing FROM x WHERE vm IS NOT NULL GROUP BY 1),
ex AS (SELECT m, SUM(price_usd - refunds) FILTER (WHERE vm IS NOT NULL) AS known, SUM(price_usd - refunds) FILTER (WHERE vm IS NULL) AS unknown,
              SUM(gross - price_usd) AS difference, -SUM(price_usd) FILTER (WHERE gross IS NULL) AS bare, SUM(gross - refunds) AS executive
       FROM x GROUP BY 1),
b AS (SELECT COALESCE(mk.m, ex.m) AS m, * EXCLUDE (m) FROM mk FULL JOIN ex ON mk.m = ex.m)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(COALESCE(marketing, 0) AS DECIMAL(38,2)) AS marketing_revenue,
       CAST(COALESCE(known, 0) - COALESCE(marketing, 0) AS DECIMAL(38,2)) AS month_shift,
       CAST(COALESCE(unknown, 0) AS DECIMAL(38,2)) AS unknown_visit, CAST(COALESCE(difference, 0) AS DECIMAL(38,2)) AS price_difference,
       CAST(COALESCE(bare, 0) AS DECIMAL(38,2)) AS no_lines, CAST(COALESCE(executive, 0) AS DECIMAL(38,2)) AS executive_revenue
FROM b
"""
