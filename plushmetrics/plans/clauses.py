"""The relational building blocks of the shop analyses, one query each.

The seven analyses are made of a small set of clauses: scans, projections,
filters, joins, aggregations, two window functions, sorts and a dozen scalar
functions.  Each function here runs one clause over the whole shop tables, so
that every building block can be run, timed and checked on its own; the
constant ``NAME_SQL`` beside it states the same result in plain SQL.

Scans return the raw tables as delivered.  Every other query works on the
deduplicated tables of the bundle (one row per id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import (
    channel_or_direct, date_lit, in_year, money_per, percent, since, ts_lit)
from plushmetrics.functions.expressions import weekday_name as weekday_of
from plushmetrics.operators.refunds import line_refunds
from plushmetrics.operators.sequence import number_within
from plushmetrics.plans.analyses import (
    DEFAULT_SINCE, STAFFING_END, STAFFING_EXCLUDED, STAFFING_START, customer_segments, purchase_records)
from plushmetrics.plans.sqltext import CLEAN, channel_sql, money_per_sql, pct_sql
from plushmetrics.sources.tables import ShopTables

_EXCLUDED_SQL = ", ".join(f"DATE '{d}'" for d in STAFFING_EXCLUDED)


def _orders_per_session(t: ShopTables) -> DataFrame:
    """Per visit with orders: number of orders and their total price.

    Aggregated before any join to sessions, so that join is one-to-one and
    both sides share the hash partitioning on the visit id.
    """
    return (t.orders_where(F.col("website_session_id").isNotNull())
            .groupBy("website_session_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue")))


# ------------------------------------------------------------------------
# Scans: each table as delivered, every column, copies included
# ------------------------------------------------------------------------

def scan_orders(t: ShopTables) -> DataFrame:
    """All rows of shop_orders with their declared types."""
    return t.raw_orders


def scan_order_items(t: ShopTables) -> DataFrame:
    """All rows of order_items."""
    return t.raw_items


def scan_order_item_refunds(t: ShopTables) -> DataFrame:
    """All rows of order_item_refunds."""
    return t.raw_refunds


def scan_products(t: ShopTables) -> DataFrame:
    """All rows of products."""
    return t.raw_products


def scan_website_sessions(t: ShopTables) -> DataFrame:
    """All rows of website_sessions."""
    return t.raw_sessions


def scan_website_pageviews(t: ShopTables) -> DataFrame:
    """All rows of website_pageviews."""
    return t.raw_pageviews


SCAN_ORDERS_SQL = "SELECT * FROM shop_orders"
SCAN_ORDER_ITEMS_SQL = "SELECT * FROM order_items"
SCAN_ORDER_ITEM_REFUNDS_SQL = "SELECT * FROM order_item_refunds"
SCAN_PRODUCTS_SQL = "SELECT * FROM products"
SCAN_WEBSITE_SESSIONS_SQL = "SELECT * FROM website_sessions"
SCAN_WEBSITE_PAGEVIEWS_SQL = "SELECT * FROM website_pageviews"


# ------------------------------------------------------------------------
# Projections, filters and predicates
# ------------------------------------------------------------------------

def project_alias(t: ShopTables) -> DataFrame:
    """Per visit: computed calendar columns under new names.

    Only two columns leave the scan (``ReadSchema`` shows the pruning).
    """
    ts = F.col("created_at")
    return t.sessions.select("website_session_id", F.year(ts).alias("year"), F.month(ts).alias("month"),
                             weekday_of(ts).alias("weekday"), F.hour(ts).alias("hour_of_day"))


PROJECT_ALIAS_SQL = f"""
WITH {CLEAN}
SELECT website_session_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       dayname(created_at) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour_of_day
FROM s
"""


def filter_year(t: ShopTables, year: int = 2012) -> DataFrame:
    """Visits of one calendar year, as a half-open range the scan can push down."""
    return t.sessions_where(in_year("created_at", year))


FILTER_YEAR_SQL = f"WITH {CLEAN} SELECT * FROM s WHERE year(created_at) = 2012"


def filter_since(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Orders at or after the midnight of a date, with no upper bound."""
    return t.orders_where(since("created_at", since_date))


FILTER_SINCE_SQL = f"WITH {CLEAN} SELECT * FROM o WHERE created_at >= TIMESTAMP '2014-01-01'"


def filter_between(t: ShopTables, start: str = STAFFING_START, end: str = STAFFING_END) -> DataFrame:
    """Visits in the closed range between two midnights (only the end's first instant counts)."""
    return t.sessions_where(F.col("created_at").between(ts_lit(start), ts_lit(end)))


FILTER_BETWEEN_SQL = f"""
WITH {CLEAN}
SELECT * FROM s WHERE created_at BETWEEN TIMESTAMP '2013-09-15' AND TIMESTAMP '2013-11-15'
"""


def filter_excluded_dates(t: ShopTables, excluded_dates=None) -> DataFrame:
    """Visits on any day except the listed ones (by default the staffing window's Sundays)."""
    dates = [date_lit(d) for d in (STAFFING_EXCLUDED if excluded_dates is None else excluded_dates)]
    return t.sessions_where(~F.to_date("created_at").isin(*dates)) if dates else t.sessions


FILTER_EXCLUDED_DATES_SQL = f"""
WITH {CLEAN}
SELECT * FROM s WHERE CAST(created_at AS DATE) NOT IN ({_EXCLUDED_SQL})
"""


def filter_conjunction(t: ShopTables, start: str = STAFFING_START, end: str = STAFFING_END,
                       excluded_dates=None) -> DataFrame:
    """Visits in the closed range AND not on an excluded day: both predicates at once."""
    dates = [date_lit(d) for d in (STAFFING_EXCLUDED if excluded_dates is None else excluded_dates)]
    in_range = F.col("created_at").between(ts_lit(start), ts_lit(end))
    return t.sessions_where(in_range & ~F.to_date("created_at").isin(*dates) if dates else in_range)


FILTER_CONJUNCTION_SQL = f"""
WITH {CLEAN}
SELECT * FROM s
WHERE created_at BETWEEN TIMESTAMP '2013-09-15' AND TIMESTAMP '2013-11-15'
  AND CAST(created_at AS DATE) NOT IN ({_EXCLUDED_SQL})
"""


def filter_having(t: ShopTables, since_date: str = DEFAULT_SINCE, more_than: int = 1) -> DataFrame:
    """Visitors with more than ``more_than`` visits since a date (NULL visitor is a group too)."""
    return (t.sessions_where(since("created_at", since_date))
            .groupBy("user_id").agg(F.count("website_session_id").alias("session_count"))
            .where(F.col("session_count") > more_than))


FILTER_HAVING_SQL = f"""
WITH {CLEAN}
SELECT user_id, COUNT(website_session_id) AS session_count
FROM s WHERE created_at >= TIMESTAMP '2014-01-01'
GROUP BY user_id HAVING COUNT(website_session_id) > 1
"""


def case_no_else(t: ShopTables) -> DataFrame:
    """Per visitor: purchasing visits and a label that is NULL when no branch matches.

    'New Customer' for one purchasing visit, 'Repeat Customer' for two or
    more, NULL for visitors who never bought.  Purchasing visits are counted
    from distinct (visitor, visit) pairs, so the per-visitor step is a plain
    count that aggregates partially before the shuffle.
    """
    visitors = t.sessions.select("user_id").distinct()
    bought = (t.orders.select("user_id", "website_session_id").distinct()
              .groupBy("user_id").agg(F.count("website_session_id").alias("purchase_sessions")))
    n = F.coalesce(F.col("purchase_sessions"), F.lit(0))
    return (visitors.join(bought, visitors["user_id"].eqNullSafe(bought["user_id"]), "left")
            .select(visitors["user_id"], n.alias("purchase_sessions"),
                    F.when(n == 1, F.lit("New Customer")).when(n >= 2, F.lit("Repeat Customer"))
                    .alias("customer_type")))


CASE_NO_ELSE_SQL = f"""
WITH {CLEAN},
v AS (SELECT DISTINCT user_id FROM s),
b AS (SELECT user_id, COUNT(DISTINCT website_session_id) AS n FROM o GROUP BY user_id)
SELECT v.user_id, COALESCE(b.n, 0) AS purchase_sessions,
       CASE WHEN COALESCE(b.n, 0) = 1 THEN 'New Customer' WHEN COALESCE(b.n, 0) >= 2 THEN 'Repeat Customer' END
         AS customer_type
FROM v LEFT JOIN b ON v.user_id IS NOT DISTINCT FROM b.user_id
"""


def case_else(t: ShopTables) -> DataFrame:
    """Per visit: a label with a default and a 0/1 flag computed over an aggregate."""
    per_session = _orders_per_session(t)
    orders = F.coalesce(F.col("orders"), F.lit(0))
    return (t.sessions.select("website_session_id", "is_repeat_session")
            .join(per_session, "website_session_id", "left")
            .select("website_session_id",
                    F.when(F.col("is_repeat_session") == 1, F.lit("Repeat Session"))
                    .otherwise(F.lit("New Session")).alias("session_type"),
                    orders.alias("orders"),
                    F.when(orders > 0, F.lit(1)).otherwise(F.lit(0)).alias("converted")))


CASE_ELSE_SQL = f"""
WITH {CLEAN}
SELECT s.website_session_id,
       CASE WHEN s.is_repeat_session = 1 THEN 'Repeat Session' ELSE 'New Session' END AS session_type,
       COUNT(o.order_id) AS orders,
       CASE WHEN COUNT(o.order_id) > 0 THEN 1 ELSE 0 END AS converted
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY s.website_session_id, s.is_repeat_session
"""


def cte_chain(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Named subresults chained: order summary, then segments, then buyers per segment."""
    return (customer_segments(t, since_date)
            .groupBy("customer_type").agg(F.count(F.lit(1)).alias("customers")))


# ------------------------------------------------------------------------
# Joins and subqueries
# ------------------------------------------------------------------------

def join_inner(t: ShopTables) -> DataFrame:
    """Orders with their lines; orders without lines and orphan lines drop out.

    The order side is already hash-partitioned on ``order_id`` by its
    deduplication, so only the lines are shuffled for the join.
    """
    orders = t.orders.select("order_id", "user_id", "website_session_id",
                             F.col("created_at").alias("order_created_at"))
    lines = t.items.select("order_item_id", "order_id", "product_id", "is_primary_item", "price_usd", "cogs_usd")
    return orders.join(lines, "order_id", "inner")


JOIN_INNER_SQL = f"""
WITH {CLEAN}
SELECT o.order_id, o.user_id, o.website_session_id, o.created_at AS order_created_at,
       i.order_item_id, i.product_id, i.is_primary_item, i.price_usd, i.cogs_usd
FROM o JOIN i ON o.order_id = i.order_id
"""


def join_left(t: ShopTables) -> DataFrame:
    """Every visit with its orders, if any (NULL order columns otherwise)."""
    sessions = t.sessions.select("website_session_id", "user_id", F.col("created_at").alias("session_created_at"))
    orders = t.orders.select("website_session_id", "order_id", F.col("created_at").alias("order_created_at"),
                             "price_usd")
    return sessions.join(orders, "website_session_id", "left")


JOIN_LEFT_SQL = f"""
WITH {CLEAN}
SELECT s.website_session_id, s.user_id, s.created_at AS session_created_at,
       o.order_id, o.created_at AS order_created_at, o.price_usd
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
"""


def join_inner_left(t: ShopTables) -> DataFrame:
    """Sold lines of known orders, each with its refunds if any: one row per refund.

    The two joins have different keys; the line-to-refund join runs first so
    that the refunds are only ever shuffled by line id.
    """
    orders = t.orders.select("order_id", F.col("created_at").alias("order_created_at"))
    lines = t.items.select("order_item_id", "order_id", "price_usd", "cogs_usd")
    refunds = t.refunds.select("order_item_id", "order_item_refund_id", "refund_amount_usd")
    with_refunds = lines.join(refunds, "order_item_id", "left")
    return (orders.join(with_refunds, "order_id", "inner")
            .select("order_id", "order_created_at", "order_item_id", "price_usd", "cogs_usd",
                    "order_item_refund_id", "refund_amount_usd"))


JOIN_INNER_LEFT_SQL = f"""
WITH {CLEAN}
SELECT o.order_id, o.created_at AS order_created_at, i.order_item_id, i.price_usd, i.cogs_usd,
       r.order_item_refund_id, r.refund_amount_usd
FROM o JOIN i ON o.order_id = i.order_id
LEFT JOIN r ON i.order_item_id = r.order_item_id
"""


def join_aggregate_back(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Each buyer's segment joined back to their orders since a date, and to the visit of each order.

    The per-buyer segment table has one row per buyer, so the join is
    many-to-one; a buyer holding many orders only repeats one small row.
    """
    segments = customer_segments(t, since_date)
    orders = (t.orders_where(since("created_at", since_date))
              .select("order_id", "user_id", "website_session_id"))
    sessions = t.sessions.select("website_session_id", "utm_source")
    return (segments.join(orders, "user_id")
            .join(sessions, "website_session_id")
            .select("customer_type", "user_id", "order_id", "website_session_id", "utm_source"))


def join_left_chain(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Every visit since a date with its orders, their lines and the lines' refunds, if any.

    Clashing columns (``created_at``, ``price_usd``) are renamed before each
    join.  The chain runs from the refunds outwards, so each join is keyed by
    the id of the side that is many-to-one onto the next.
    """
    sessions = (t.sessions_where(since("created_at", since_date))
                .select("website_session_id", "user_id", "is_repeat_session"))
    orders = t.orders.select("order_id", "website_session_id")
    lines = t.items.select("order_item_id", "order_id", F.col("price_usd").alias("item_price_usd"))
    refunds = t.refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd")
    line_chain = lines.join(refunds, "order_item_id", "left")
    order_chain = orders.join(line_chain, "order_id", "left")
    return (sessions.join(order_chain, "website_session_id", "left")
            .select("website_session_id", "user_id", "is_repeat_session", "order_id", "order_item_id",
                    "item_price_usd", "order_item_refund_id", "refund_amount_usd"))



def join_self_ranked(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """Each buyer's first purchase record paired with their second, and the days between.

    One ranking, limited to two rows a buyer before the shuffle, holds both
    records; grouping pairs them, so nothing is joined.  Buyers with a single
    record, and the NULL buyer, drop out.
    """
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("created_at", "website_session_id"))
    record = F.struct("website_session_id", "created_at")
    return (purchase_records(t, since_date).where(F.col("user_id").isNotNull())
            .withColumn("rank", rank).where(F.col("rank") <= 2)
            .groupBy("user_id").agg(F.max(F.when(F.col("rank") == 1, record)).alias("first"),
                                    F.max(F.when(F.col("rank") == 2, record)).alias("second"))
            .where(F.col("second").isNotNull())
            .select("user_id", F.col("first.website_session_id").alias("first_session_id"),
                    F.col("first.created_at").alias("first_purchase_at"),
                    F.col("second.website_session_id").alias("second_session_id"),
                    F.col("second.created_at").alias("second_purchase_at"),
                    F.datediff(F.to_date("second.created_at"), F.to_date("first.created_at")).alias("days_between")))


def join_semi(t: ShopTables, since_date: str = DEFAULT_SINCE, more_than: int = 1) -> DataFrame:
    """Visits since a date by visitors who have more than ``more_than`` such visits.

    ``IN (subquery)`` becomes a left-semi join: the key side is one row per
    visitor, and no column of it is carried along.
    """
    recent = t.sessions_where(since("created_at", since_date))
    keys = (recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > more_than).select("user_id"))
    return recent.join(keys, "user_id", "left_semi").select(*t.sessions.columns)


def scalar_subquery(t: ShopTables) -> DataFrame:
    """Visits per month and their percentage of all visits, the total being an uncorrelated subquery.

    ``DataFrame.scalar()`` keeps the total inside the plan as a scalar
    subquery, evaluated once on the executors; nothing is collected.
    """
    total = t.sessions.agg(F.count(F.lit(1))).scalar()
    ts = F.col("created_at")
    return (t.sessions.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .withColumn("share_of_all_sessions", percent(F.col("sessions"), total)))


SCALAR_SUBQUERY_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(*) AS sessions,
       {pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM s)')} AS share_of_all_sessions
FROM s GROUP BY 1, 2
"""


# ------------------------------------------------------------------------
# Aggregations
# ------------------------------------------------------------------------

def group_by_keys(t: ShopTables) -> DataFrame:
    """Visits per year, month and device: grouping on expressions and a column."""
    ts = F.col("created_at")
    return (t.sessions.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "device_type")
            .agg(F.count(F.lit(1)).alias("sessions")))


GROUP_BY_KEYS_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, device_type,
       COUNT(*) AS sessions
FROM s GROUP BY 1, 2, 3
"""


def agg_global(t: ShopTables, since_date: str = DEFAULT_SINCE) -> DataFrame:
    """One row of totals over visits since a date, also when no visit qualifies."""
    return (t.sessions_where(since("created_at", since_date))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("visitors"),
                 F.min("created_at").alias("first_session_at"),
                 F.max("created_at").alias("last_session_at")))


AGG_GLOBAL_SQL = f"""
WITH {CLEAN}
SELECT COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS visitors,
       MIN(created_at) AS first_session_at, MAX(created_at) AS last_session_at
FROM s WHERE created_at >= TIMESTAMP '2014-01-01'
"""


def count_non_null(t: ShopTables) -> DataFrame:
    """Per device: all visits against visits with a source, a visitor and a referrer."""
    return (t.sessions.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count("utm_source").alias("tagged_sessions"),
                 F.count("user_id").alias("sessions_with_visitor"),
                 F.count("http_referer").alias("sessions_with_referer")))


COUNT_NON_NULL_SQL = f"""
WITH {CLEAN}
SELECT device_type, COUNT(*) AS sessions, COUNT(utm_source) AS tagged_sessions,
       COUNT(user_id) AS sessions_with_visitor, COUNT(http_referer) AS sessions_with_referer
FROM s GROUP BY device_type
"""


def count_distinct(t: ShopTables) -> DataFrame:
    """Per order month: distinct buyers and distinct days with an order."""
    ts = F.col("created_at")
    return (t.orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count_distinct("user_id").alias("buyers"),
                 F.count_distinct(F.to_date(ts)).alias("order_days")))


COUNT_DISTINCT_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(DISTINCT user_id) AS buyers, COUNT(DISTINCT CAST(created_at AS DATE)) AS order_days
FROM o GROUP BY 1, 2
"""


def count_multi_distinct(t: ShopTables) -> DataFrame:
    """Per visit month: distinct visits and distinct orders of those visits, in one grouping."""
    sessions = t.sessions.select("website_session_id", "created_at")
    orders = t.orders.select("order_id", "website_session_id")
    ts = F.col("created_at")
    return (sessions.join(orders, "website_session_id", "left")
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count_distinct("website_session_id").alias("sessions"),
                 F.count_distinct("order_id").alias("orders")))


COUNT_MULTI_DISTINCT_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY 1, 2
"""


def sum_expression(t: ShopTables) -> DataFrame:
    """Per line month: revenue, margin, and counts of primary and added lines from 0/1 flags."""
    ts = F.col("created_at")
    return (t.items.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.sum("price_usd").alias("revenue"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"),
                 F.sum("is_primary_item").alias("primary_lines"),
                 F.sum(F.when(F.col("is_primary_item") == 0, F.lit(1)).otherwise(F.lit(0))).alias("added_lines")))


SUM_EXPRESSION_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       SUM(price_usd) AS revenue, SUM(price_usd - cogs_usd) AS margin,
       SUM(is_primary_item) AS primary_lines,
       SUM(CASE WHEN is_primary_item = 0 THEN 1 ELSE 0 END) AS added_lines
FROM i GROUP BY 1, 2
"""


def min_max(t: ShopTables) -> DataFrame:
    """Per product: first and last sale and the lowest and highest line price."""
    return (t.items.groupBy("product_id")
            .agg(F.min("created_at").alias("first_sold_at"), F.max("created_at").alias("last_sold_at"),
                 F.min("price_usd").alias("min_price_usd"), F.max("price_usd").alias("max_price_usd")))


MIN_MAX_SQL = f"""
WITH {CLEAN}
SELECT product_id, MIN(created_at) AS first_sold_at, MAX(created_at) AS last_sold_at,
       MIN(price_usd) AS min_price_usd, MAX(price_usd) AS max_price_usd
FROM i GROUP BY product_id
"""


def avg_integer(t: ShopTables) -> DataFrame:
    """Per order month: orders and the mean items per order, truncated to an integer.

    An integer mean truncates toward zero; ``sum div count`` reproduces that,
    where ``avg`` would give a fraction.
    """
    ts = F.col("created_at")
    return (t.orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.call_function("div", F.sum("items_purchased"), F.count("items_purchased"))
                 .alias("avg_items_purchased")))


AVG_INTEGER_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(*) AS orders, SUM(items_purchased) // COUNT(items_purchased) AS avg_items_purchased
FROM o GROUP BY 1, 2
"""


def group_dedupe(t: ShopTables) -> DataFrame:
    """Distinct (buyer, visit) purchase pairs of the raw orders: a GROUP BY without aggregates."""
    return t.raw_orders.select("user_id", "website_session_id").distinct()


GROUP_DEDUPE_SQL = "SELECT user_id, website_session_id FROM shop_orders GROUP BY user_id, website_session_id"


def agg_two_level(t: ShopTables) -> DataFrame:
    """Orders and revenue per visit, then visits, converted visits, orders and revenue per device."""
    per_session = (t.sessions.select("website_session_id", "device_type")
                   .join(_orders_per_session(t), "website_session_id", "left")
                   .select("device_type", F.coalesce("orders", F.lit(0)).alias("orders"),
                           F.coalesce("revenue", F.lit(0).cast("decimal(12,2)")).alias("revenue")))
    return (per_session.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.when(F.col("orders") > 0, F.lit(1)).otherwise(F.lit(0))).alias("converted_sessions"),
                 F.sum("orders").alias("orders"),
                 F.sum("revenue").alias("revenue")))


AGG_TWO_LEVEL_SQL = f"""
WITH {CLEAN},
ps AS (SELECT s.website_session_id, s.device_type, COUNT(o.order_id) AS orders,
              COALESCE(SUM(o.price_usd), 0) AS revenue
       FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
       GROUP BY s.website_session_id, s.device_type)
SELECT device_type, COUNT(*) AS sessions, SUM(CASE WHEN orders > 0 THEN 1 ELSE 0 END) AS converted_sessions,
       SUM(orders) AS orders, SUM(revenue) AS revenue
FROM ps GROUP BY device_type
"""


# ------------------------------------------------------------------------
# Window functions
# ------------------------------------------------------------------------

def window_row_number(t: ShopTables) -> DataFrame:
    """Each visitor's visits numbered 1, 2, ... in time order, ties broken by visit id.

    The numbering is split by month of the visit and stitched through a
    per-visitor month summary, so a visitor with a third of all visits is
    spread over many tasks instead of sorting in one.
    """
    visits = t.sessions.select("user_id", "website_session_id", "created_at")
    return number_within(visits, ["user_id"], [F.col("created_at"), F.col("website_session_id")],
                         F.date_trunc("month", "created_at"), out="session_number")


WINDOW_ROW_NUMBER_SQL = f"""
WITH {CLEAN}
SELECT user_id, website_session_id, created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS INTEGER)
         AS session_number
FROM s
"""


def window_partition_total(t: ShopTables) -> DataFrame:
    """Visits per device and channel, the device's total on every row, and the channel's share.

    The window runs over the aggregated rows, at most one per (device,
    channel), so its partitions stay small however many visits there are.
    """
    counts = (t.sessions.groupBy("device_type", channel_or_direct().alias("channel"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    total = F.sum("sessions").over(Window.partitionBy("device_type"))
    return (counts.withColumn("device_sessions", total)
            .withColumn("channel_share", percent(F.col("sessions"), F.col("device_sessions"))))


WINDOW_PARTITION_TOTAL_SQL = f"""
WITH {CLEAN},
c AS (SELECT device_type, {channel_sql()} AS channel, COUNT(*) AS sessions FROM s GROUP BY 1, 2)
SELECT device_type, channel, sessions, SUM(sessions) OVER (PARTITION BY device_type) AS device_sessions,
       {pct_sql('sessions', 'SUM(sessions) OVER (PARTITION BY device_type)')} AS channel_share
FROM c
"""


# ------------------------------------------------------------------------
# Sorts
# ------------------------------------------------------------------------

def sort_ascending(t: ShopTables) -> DataFrame:
    """Visits per year, month and hour, sorted ascending on all three."""
    ts = F.col("created_at")
    return (t.sessions.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"),
                               F.hour(ts).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy("year", "month", "hour_of_day"))


SORT_ASCENDING_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(hour(created_at) AS INTEGER) AS hour_of_day, COUNT(*) AS sessions
FROM s GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def sort_mixed(t: ShopTables) -> DataFrame:
    """Orders per year and channel, by year ascending, orders descending, then channel."""
    orders = t.orders.select("order_id", "website_session_id", "created_at")
    sessions = t.sessions.select("website_session_id", channel_or_direct().alias("channel"))
    return (orders.join(sessions, "website_session_id", "inner")
            .groupBy(F.year("created_at").alias("year"), "channel")
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("year"), F.desc("orders"), F.col("channel")))


SORT_MIXED_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(o.created_at) AS INTEGER) AS year, {channel_sql('s.utm_source')} AS channel, COUNT(*) AS orders
FROM o JOIN s ON o.website_session_id = s.website_session_id
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""


# ------------------------------------------------------------------------
# Scalar functions
# ------------------------------------------------------------------------

def date_parts(t: ShopTables) -> DataFrame:
    """Per order: year, month (1-12) and hour (0-23) of its time."""
    ts = F.col("created_at")
    return t.orders.select("order_id", F.year(ts).alias("year"), F.month(ts).alias("month"),
                           F.hour(ts).alias("hour"))


DATE_PARTS_SQL = f"""
WITH {CLEAN}
SELECT order_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(hour(created_at) AS INTEGER) AS hour
FROM o
"""


def weekday_name(t: ShopTables) -> DataFrame:
    """Per visit: the English full weekday name of its day (Monday ... Sunday)."""
    return t.sessions.select("website_session_id", weekday_of("created_at").alias("weekday"))


WEEKDAY_NAME_SQL = f"WITH {CLEAN} SELECT website_session_id, dayname(created_at) AS weekday FROM s"


def cast_date(t: ShopTables) -> DataFrame:
    """Per visit: its calendar day, the time of day dropped."""
    return t.sessions.select("website_session_id", F.to_date("created_at").alias("session_date"))


CAST_DATE_SQL = f"WITH {CLEAN} SELECT website_session_id, CAST(created_at AS DATE) AS session_date FROM s"


def date_literal(t: ShopTables, day: str = DEFAULT_SINCE) -> DataFrame:
    """One row: an ISO date read as a date and as its midnight, and the visits each selects.

    ``sessions_from_midnight`` counts visits at or after the midnight,
    ``sessions_on_day`` visits whose day equals the date.
    """
    return t.sessions.agg(
        F.count(F.when(F.col("created_at") >= ts_lit(day), F.lit(1))).alias("sessions_from_midnight"),
        F.count(F.when(F.to_date("created_at") == date_lit(day), F.lit(1))).alias("sessions_on_day"),
    ).select(date_lit(day).alias("day"), ts_lit(day).alias("midnight"), "sessions_from_midnight", "sessions_on_day")


DATE_LITERAL_SQL = f"""
WITH {CLEAN}
SELECT DATE '2014-01-01' AS day, TIMESTAMP '2014-01-01' AS midnight,
       COUNT(CASE WHEN created_at >= TIMESTAMP '2014-01-01' THEN 1 END) AS sessions_from_midnight,
       COUNT(CASE WHEN CAST(created_at AS DATE) = DATE '2014-01-01' THEN 1 END) AS sessions_on_day
FROM s
"""


def day_difference(t: ShopTables) -> DataFrame:
    """Per refund of a known line: midnights crossed from the sale to the refund.

    23:50 on one day to 00:10 on the next is one day, as a count of
    midnights; Spark SQL's three-argument ``datediff`` would count 0.
    """
    lines = t.items.select("order_item_id", F.col("created_at").alias("sold_at"))
    refunds = t.refunds.select("order_item_refund_id", "order_item_id", F.col("created_at").alias("refunded_at"))
    return (refunds.join(lines, "order_item_id", "inner")
            .select("order_item_refund_id", "order_item_id", "sold_at", "refunded_at",
                    F.datediff(F.to_date("refunded_at"), F.to_date("sold_at")).alias("days_to_refund")))


DAY_DIFFERENCE_SQL = f"""
WITH {CLEAN}
SELECT r.order_item_refund_id, r.order_item_id, i.created_at AS sold_at, r.created_at AS refunded_at,
       CAST(date_diff('day', CAST(i.created_at AS DATE), CAST(r.created_at AS DATE)) AS INTEGER) AS days_to_refund
FROM r JOIN i ON r.order_item_id = i.order_item_id
"""


def round_half_up(t: ShopTables) -> DataFrame:
    """Per order month: orders, revenue and mean order value rounded to cents, ties away from zero.

    The mean is rounded from the exact quotient, not from Spark's
    six-place decimal average, so a second rounding cannot move a cent.
    """
    ts = F.col("created_at")
    return (t.orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue"))
            .withColumn("avg_order_value", money_per(F.col("revenue"), F.col("orders"))))


ROUND_HALF_UP_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(*) AS orders, SUM(price_usd) AS revenue,
       {money_per_sql('SUM(price_usd)', 'COUNT(*)')} AS avg_order_value
FROM o GROUP BY 1, 2
"""


def coalesce_default(t: ShopTables) -> DataFrame:
    """Per visit: orders and revenue, 0 when the visit placed no order."""
    return (t.sessions.select("website_session_id")
            .join(_orders_per_session(t), "website_session_id", "left")
            .select("website_session_id", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(12,2)")).alias("revenue")))


COALESCE_DEFAULT_SQL = f"""
WITH {CLEAN}
SELECT s.website_session_id, COUNT(o.order_id) AS orders, COALESCE(SUM(o.price_usd), 0) AS revenue
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY s.website_session_id
"""


def isnull_default(t: ShopTables) -> DataFrame:
    """Per line: its refund total, or 0 of the same money type when it has no refund."""
    refunds = line_refunds(t.refunds).select("order_item_id", "refund_total")
    money = t.items.schema["price_usd"].dataType
    return (t.items.select("order_item_id", "price_usd")
            .join(refunds, "order_item_id", "left")
            .select("order_item_id", "price_usd",
                    F.coalesce(F.col("refund_total"), F.lit(0).cast(money)).alias("refund_total")))


ISNULL_DEFAULT_SQL = f"""
WITH {CLEAN},
rt AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY order_item_id)
SELECT i.order_item_id, i.price_usd, COALESCE(rt.refund_total, 0) AS refund_total
FROM i LEFT JOIN rt ON i.order_item_id = rt.order_item_id
"""


def money_subtraction(t: ShopTables) -> DataFrame:
    """Per line: net revenue (price minus refunds) and margin (also minus cost).

    Decimal arithmetic keeps every cent; a NULL price or cost makes the
    result NULL rather than guessing a value.
    """
    refunds = line_refunds(t.refunds).select("order_item_id", "refund_total")
    refund = F.coalesce(F.col("refund_total"), F.lit(0).cast("decimal(12,2)"))
    return (t.items.select("order_item_id", "price_usd", "cogs_usd")
            .join(refunds, "order_item_id", "left")
            .select("order_item_id", "price_usd", "cogs_usd", refund.alias("refund_total"),
                    (F.col("price_usd") - refund).alias("net_revenue"),
                    (F.col("price_usd") - F.col("cogs_usd") - refund).alias("margin")))


MONEY_SUBTRACTION_SQL = f"""
WITH {CLEAN},
rt AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY order_item_id)
SELECT i.order_item_id, i.price_usd, i.cogs_usd, COALESCE(rt.refund_total, 0) AS refund_total,
       i.price_usd - COALESCE(rt.refund_total, 0) AS net_revenue,
       i.price_usd - i.cogs_usd - COALESCE(rt.refund_total, 0) AS margin
FROM i LEFT JOIN rt ON i.order_item_id = rt.order_item_id
"""


def integer_division(t: ShopTables) -> DataFrame:
    """Per weekday: visits, days with a visit, and visits per day truncated to an integer."""
    return (t.sessions.groupBy(weekday_of("created_at").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct(F.to_date("created_at")).alias("days"))
            .withColumn("sessions_per_day", F.call_function("div", F.col("sessions"), F.col("days"))))


INTEGER_DIVISION_SQL = f"""
WITH {CLEAN}
SELECT dayname(created_at) AS weekday, COUNT(*) AS sessions, COUNT(DISTINCT CAST(created_at AS DATE)) AS days,
       COUNT(*) // COUNT(DISTINCT CAST(created_at AS DATE)) AS sessions_per_day
FROM s GROUP BY 1
"""


def decimal_ratio(t: ShopTables) -> DataFrame:
    """Per visit month: conversion percentage and revenue per visit, exact to two places."""
    ts = F.col("created_at")
    per_month = (t.sessions.select("website_session_id", "created_at")
                 .join(_orders_per_session(t), "website_session_id", "left")
                 .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
                 .agg(F.count(F.lit(1)).alias("sessions"),
                      F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                      F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(12,2)")).alias("revenue")))
    return (per_month.withColumn("conversion_pct", percent(F.col("orders"), F.col("sessions")))
            .withColumn("revenue_per_session", money_per(F.col("revenue"), F.col("sessions"))))


DECIMAL_RATIO_SQL = f"""
WITH {CLEAN},
pm AS (SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
              COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
              COALESCE(SUM(o.price_usd), 0) AS revenue
       FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
       GROUP BY 1, 2)
SELECT year, month, sessions, orders, revenue,
       {pct_sql('orders', 'sessions')} AS conversion_pct,
       {money_per_sql('revenue', 'sessions')} AS revenue_per_session
FROM pm
"""


def float_ratio(t: ShopTables) -> DataFrame:
    """Per device: visits, orders and the conversion rate in floating point, unrounded."""
    per_device = (t.sessions.select("website_session_id", "device_type")
                  .join(_orders_per_session(t), "website_session_id", "left")
                  .groupBy("device_type")
                  .agg(F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")))
    return per_device.withColumn("conversion_rate", F.col("orders").cast("double") / F.col("sessions") * 100)


FLOAT_RATIO_SQL = f"""
WITH {CLEAN},
pd AS (SELECT s.device_type, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders
       FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id GROUP BY 1)
SELECT device_type, sessions, orders, CAST(orders AS DOUBLE) / sessions * 100 AS conversion_rate FROM pd
"""
