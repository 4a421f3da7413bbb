"""Customer reports: lifetime value, RFM scores and purchase and visit cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import channel_or_direct, date_lit, month_start, percent, round_money, ts_lit
from plushmetrics.operators.ranking import rank_by_value
from plushmetrics.operators.refunds import net_orders, order_refunds
from plushmetrics.plans.sqltext import CLEAN, channel_sql, pct_sql
from plushmetrics.sources.tables import ShopTables


def customer_lifetime_value(t: ShopTables) -> DataFrame:
    """Per buyer: orders, gross and net revenue after refunds, first and last order, days active."""
    orders = (t.orders_where(F.col("user_id").isNotNull())
              .join(order_refunds(t), "order_id", "left"))
    zero = F.lit(0).cast("decimal(12,2)")
    return (orders.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("price_usd").alias("gross"),
                 F.coalesce(F.sum("order_refund_total"), zero).alias("refunds"),
                 F.min("created_at").alias("first_order"), F.max("created_at").alias("last_order"))
            .select("user_id", "orders",
                    round_money(F.col("gross")).alias("gross_revenue"),
                    round_money(F.col("refunds")).alias("refunds"),
                    round_money(F.col("gross") - F.col("refunds")).alias("net_revenue"),
                    "first_order", "last_order",
                    F.datediff(F.to_date("last_order"), F.to_date("first_order")).cast("int").alias("active_days")))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CLEAN},
orf AS (SELECT i.order_id, SUM(r.refund_amount_usd) AS refunds FROM i JOIN r USING (order_item_id) GROUP BY 1)
SELECT user_id, COUNT(*) AS orders, CAST(SUM(price_usd) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(COALESCE(SUM(orf.refunds), 0) AS DECIMAL(38,2)) AS refunds,
       CAST(SUM(price_usd) - COALESCE(SUM(orf.refunds), 0) AS DECIMAL(38,2)) AS net_revenue,
       MIN(created_at) AS first_order, MAX(created_at) AS last_order,
       CAST(date_diff('day', CAST(MIN(created_at) AS DATE), CAST(MAX(created_at) AS DATE)) AS INTEGER) AS active_days
FROM o LEFT JOIN orf USING (order_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""


def rfm_segments(t: ShopTables, as_of: str = "2015-03-20") -> DataFrame:
    """Recency, frequency and monetary scores (1-5 by quintile) for each buyer at a date.

    rank = 1 + buyers strictly better on the measure (smaller recency, larger
    frequency or spend), so ties share a rank; score = 5 - floor(5 (rank - 1) / buyers).
    """
    buyers = (t.orders_where((F.col("created_at") < ts_lit(as_of)) & F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.max("created_at").alias("last"), F.count(F.lit(1)).alias("frequency"),
                   F.sum("price_usd").alias("monetary"))
              .select("user_id",
                      F.datediff(date_lit(as_of), F.to_date("last")).cast("int").alias("recency_days"),
                      "frequency", F.col("monetary").cast("decimal(38,2)").alias("monetary")))
    ranked = rank_by_value(buyers, "recency_days", higher_is_better=False, out="r_rank")
    ranked = rank_by_value(ranked, "frequency", higher_is_better=True, out="f_rank")
    ranked = rank_by_value(ranked, "monetary", higher_is_better=True, out="m_rank")
    n = buyers.agg(F.count(F.lit(1))).scalar()

    def score(rank_col: str):
        return (F.lit(5) - F.call_function("div", F.lit(5) * (F.col(rank_col) - 1), n)).cast("int")

    return ranked.select("user_id", "recency_days", "frequency", "monetary",
                         score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
                         score("m_rank").alias("m_score"))


RFM_SEGMENTS_SQL = f"""
WITH {CLEAN},
b AS (SELECT user_id, CAST(date_diff('day', CAST(MAX(created_at) AS DATE), DATE '2015-03-20') AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(SUM(price_usd) AS DECIMAL(38,2)) AS monetary
      FROM o WHERE created_at < TIMESTAMP '2015-03-20' AND user_id IS NOT NULL GROUP BY 1),
k AS (SELECT *, RANK() OVER (ORDER BY recency_days) AS rr, RANK() OVER (ORDER BY frequency DESC) AS fr,
             RANK() OVER (ORDER BY monetary DESC) AS mr, COUNT(*) OVER () AS n FROM b)
SELECT user_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM k
"""


def _cohorts(events: DataFrame, count_name: str) -> DataFrame:
    """Cohort table from (user_id, created_at) events of non-NULL users.

    Activity is reduced to distinct (user, month) first; the cohort of a user
    is the first active month.  Both steps are partial aggregations, so a
    very active user does not skew them.
    """
    activity = events.select("user_id", month_start("created_at").alias("month")).distinct()
    cohort = activity.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    active = (activity.join(cohort, "user_id")
              .groupBy("cohort_month", months_after.cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias(count_name)))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_after", "cohort_size", count_name,
                    percent(F.col(count_name), F.col("cohort_size")).alias("retention")))


def purchase_cohort_retention(t: ShopTables) -> DataFrame:
    """Buyers by month of first order, and how many order again in each later month."""
    return _cohorts(t.orders_where(F.col("user_id").isNotNull()).select("user_id", "created_at"), "buyers")


def visitor_cohort_retention(t: ShopTables) -> DataFrame:
    """Visitors by month of first session, and how many return in each later month."""
    return _cohorts(t.sessions_where(F.col("user_id").isNotNull()).select("user_id", "created_at"), "visitors")


def _cohort_sql(table: str, name: str) -> str:
    return f"""
WITH {CLEAN},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM {table} WHERE user_id IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS months_after,
             COUNT(*) AS {name} FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, months_after, cohort_size, {name}, {pct_sql(name, 'cohort_size')} AS retention FROM g JOIN z USING (cohort_month)
"""


PURCHASE_COHORT_RETENTION_SQL = _cohort_sql("o", "buyers")
VISITOR_COHORT_RETENTION_SQL = _cohort_sql("s", "visitors")


def acquired_visitor_value(t: ShopTables, days: int = 30) -> DataFrame:
    """Net revenue that a new visitor brings in over the periods of ``days`` after the first visit, by its channel.

    A period counts for the visitors who have been known for all of it.  Visitors are added up by channel and by
    how many periods they have behind them, before each such group is spread over its periods.
    """
    sessions = t.raw_sessions  # copies don't change the first or the latest session
    latest = sessions.agg(F.max("created_at")).scalar()
    first = F.min(F.struct("created_at", "website_session_id", channel_or_direct().alias("channel")))
    periods = lambda since, until: F.floor(F.timestamp_diff("MICROSECOND", since, until) / F.lit(days * 86_400_000_000)).cast("int")
    visitors = (sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(first.alias("first"))
                .select("user_id", F.col("first.channel").alias("channel"), F.col("first.created_at").alias("acquired_at"))
                .withColumn("complete", periods(F.col("acquired_at"), latest)).where(F.col("complete") > 0))
    counts = (visitors.groupBy("channel", "complete").agg(F.count(F.lit(1)).alias("n"))
              .select("channel", "n", F.explode(F.sequence(F.lit(1), F.col("complete"))).alias("period"))
              .groupBy("channel", "period").agg(F.sum("n").alias("visitors")))
    sales = (net_orders(t).select("user_id", "created_at", "net_revenue").join(visitors, "user_id")
             .withColumn("period", periods(F.col("acquired_at"), F.col("created_at")) + 1)
             .where((F.col("created_at") >= F.col("acquired_at")) & (F.col("period") <= F.col("complete")))
             .groupBy("channel", "period").agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net_revenue")))
    known = counts.join(sales, ["channel", "period"], "left").select(
        "channel", "period", "visitors", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("net_revenue", F.lit(0)).cast("decimal(38,2)").alias("net_revenue"))
    value = F.sum(F.col("net_revenue").cast("double") / F.col("visitors")).over(Window.partitionBy("channel").orderBy("period"))
    return known.withColumn("value_per_visitor", value)


ACQUIRED_VISITOR_VALUE_SQL = f"""
WITH {CLEAN},
a AS (SELECT user_id, MIN(created_at) AS since, arg_min({channel_sql()}, (created_at, website_session_id)) AS channel
      FROM s WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT CAST(unnest(range(1, 60)) AS INTEGER) AS period),
v AS (SELECT a.*, period, since + to_days(30 * (period - 1)) AS starts, since + to_days(30 * period) AS ends FROM a, n
      WHERE since + to_days(30 * period) <= (SELECT MAX(created_at) FROM s)),
rf AS (SELECT i.order_id, SUM(refund_amount_usd) AS back FROM r JOIN i USING (order_item_id) GROUP BY 1),
net AS (SELECT user_id, created_at, price_usd - COALESCE(back, 0) AS net FROM o LEFT JOIN rf USING (order_id)),
g AS (SELECT channel, period, COUNT(DISTINCT v.user_id) AS visitors, COUNT(net) AS orders, COALESCE(SUM(net), 0) AS net
      FROM v LEFT JOIN net ON net.user_id = v.user_id AND net.created_at >= starts AND net.created_at < ends GROUP BY ALL)
SELECT channel, period, visitors, orders, CAST(net AS DECIMAL(38,2)) AS net_revenue,
       SUM(CAST(net AS DOUBLE) / visitors) OVER (PARTITION BY channel ORDER BY period) AS value_per_visitor
FROM g
"""
