"""Website funnels: landing pages, bounces, checkout steps, product pages and
page-to-page transitions, all from the page views.

Every per-visit question is answered from one pass that partitions the views
by visit id (``operators.pageviews.by_visit``); the product list, which does
not grow with traffic, is broadcast after a size check.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import money_per, page_path, percent, ts_lit
from plushmetrics.operators.pageviews import by_visit, landings
from plushmetrics.operators.refunds import session_net_revenue
from plushmetrics.operators.sequence import previous_within
from plushmetrics.plans.sqltext import CLEAN, money_per_sql, path_sql, pct_sql
from plushmetrics.sources.sinks import cut_lineage
from plushmetrics.sources.tables import ShopTables

CART, SHIPPING, THANK_YOU = "/cart", "/shipping", "/thank-you-for-your-order"
BILLING_PAGES = ("/billing", "/billing-2")

# Checkout funnel steps: number, name, and the page test that reaches it.
FUNNEL_STEPS = [
    (1, "landing"),
    (2, "products"),
    (3, "product_page"),
    (4, "cart"),
    (5, "shipping"),
    (6, "billing"),
    (7, "thank_you"),
]


def _product_pages(t: ShopTables) -> DataFrame:
    pages = t.products.select("product_id", F.rtrim(F.lower("product_url")).alias("product_path"))
    return pages


def _views_with_product(t: ShopTables) -> DataFrame:
    """Views partitioned by visit, with the product id of product pages (else NULL)."""
    views = by_visit(t.raw_pageviews)
    pages = _product_pages(t)
    return views.join(pages, views["page_path"] == pages["product_path"], "left").drop("product_path")


# ------------------------------------------------------------ landing --

def landing_page_bounce_rates(t: ShopTables) -> DataFrame:
    """Per (month of the landing view, landing page): sessions, bounces, bounce rate.

    A bounce is a visit with exactly one distinct view.
    """
    v = landings(t.raw_pageviews)
    grouped = (v.groupBy(F.year("first_view_at").alias("year"), F.month("first_view_at").alias("month"),
                         "landing_page")
               .agg(F.count(F.lit(1)).alias("sessions"),
                    F.count_if("bounced").alias("bounces")))
    return grouped.withColumn("bounce_rate", percent(F.col("bounces"), F.col("sessions")))


_LANDING_SQL = f"""
WITH {CLEAN},
pvp AS (SELECT *, {path_sql()} AS page_path FROM pv),
ls AS (SELECT website_session_id, arg_min(page_path, (created_at, website_pageview_id)) AS landing_page,
              MIN(created_at) AS first_view_at, COUNT(*) AS views
       FROM pvp GROUP BY 1)
"""

LANDING_PAGE_BOUNCE_RATES_SQL = _LANDING_SQL + f"""
SELECT CAST(year(first_view_at) AS INTEGER) AS year, CAST(month(first_view_at) AS INTEGER) AS month, landing_page,
       COUNT(*) AS sessions, COUNT(*) FILTER (WHERE views = 1) AS bounces,
       {pct_sql('COUNT(*) FILTER (WHERE views = 1)', 'COUNT(*)')} AS bounce_rate
FROM ls GROUP BY 1, 2, 3
"""


def landing_page_conversion(t: ShopTables) -> DataFrame:
    """Per (month of the landing view, landing page): sessions, orders, conversion, revenue per session."""
    v = landings(t.raw_pageviews)
    orders = (t.orders_where(F.col("website_session_id").isNotNull())
              .groupBy("website_session_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue")))
    grouped = (v.join(orders, "website_session_id", "left")
               .groupBy(F.year("first_view_at").alias("year"), F.month("first_view_at").alias("month"),
                        "landing_page")
               .agg(F.count(F.lit(1)).alias("sessions"),
                    F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    return grouped.select("year", "month", "landing_page", "sessions", "orders",
                          percent(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
                          money_per(F.col("revenue"), F.col("sessions")).alias("revenue_per_session"))


LANDING_PAGE_CONVERSION_SQL = _LANDING_SQL + f""",
os AS (SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue FROM o GROUP BY 1),
g AS (SELECT CAST(year(first_view_at) AS INTEGER) AS year, CAST(month(first_view_at) AS INTEGER) AS month, landing_page,
             COUNT(*) AS sessions, CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders, COALESCE(SUM(revenue), 0) AS revenue
      FROM ls LEFT JOIN os USING (website_session_id) GROUP BY 1, 2, 3)
SELECT year, month, landing_page, sessions, orders, {pct_sql('orders', 'sessions')} AS conversion_rate,
       {money_per_sql('revenue', 'sessions')} AS revenue_per_session
FROM g
"""


def top_landing_pages(t: ShopTables, k: int = 10) -> DataFrame:
    """The k landing pages with most sessions in each month; ties at the cut-off kept.

    rank = 1 + pages with more sessions that month.  The ranking window runs
    over one row per (month, page), and ``rank() <= k`` is limited per task
    before the shuffle.
    """
    per_page = (landings(t.raw_pageviews)
                .groupBy(F.year("first_view_at").alias("year"), F.month("first_view_at").alias("month"),
                         "landing_page")
                .agg(F.count(F.lit(1)).alias("sessions")))
    ranked = per_page.withColumn(
        "rank", F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("sessions"))).cast("int"))
    return ranked.where(F.col("rank") <= k)


TOP_LANDING_PAGES_SQL = _LANDING_SQL + """,
g AS (SELECT CAST(year(first_view_at) AS INTEGER) AS year, CAST(month(first_view_at) AS INTEGER) AS month, landing_page,
             COUNT(*) AS sessions FROM ls GROUP BY 1, 2, 3),
rk AS (SELECT *, CAST(RANK() OVER (PARTITION BY year, month ORDER BY sessions DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM rk WHERE rank <= 10
"""


# ----------------------------------------------------------- checkout --

def conversion_funnel(t: ShopTables) -> DataFrame:
    """Sessions reaching each checkout step per session month, with continuation rates.

    A session reaches a step if it has a view of that step's page, in any
    order.  Views of visits missing from the sessions table are ignored.
    Every month with sessions gets all seven steps.
    """
    views = _views_with_product(t)
    p = F.col("page_path")
    reached = (views.groupBy("website_session_id")
               .agg(F.lit(1).alias("s1"),
                    F.max((p == "/products").cast("int")).alias("s2"),
                    F.max(F.col("product_id").isNotNull().cast("int")).alias("s3"),
                    F.max((p == CART).cast("int")).alias("s4"),
                    F.max((p == SHIPPING).cast("int")).alias("s5"),
                    F.max(p.isin(*BILLING_PAGES).cast("int")).alias("s6"),
                    F.max((p == THANK_YOU).cast("int")).alias("s7")))
    sessions = t.sessions.select("website_session_id", "created_at")
    per_month = (sessions.join(reached, "website_session_id", "left")
                 .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
                 .agg(*[F.coalesce(F.sum(f"s{k}"), F.lit(0)).alias(f"s{k}") for k, _ in FUNNEL_STEPS]))
    stack = ", ".join(f"{k}, '{name}', s{k}" for k, name in FUNNEL_STEPS)
    long = per_month.selectExpr("year", "month", f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step, step_name, sessions)")
    prev = F.lag("sessions").over(Window.partitionBy("year", "month").orderBy("step"))
    return long.select("year", "month", F.col("step").cast("int").alias("step"), "step_name",
                       F.col("sessions").cast("bigint").alias("sessions"),
                       percent(F.col("sessions"), prev).alias("rate"))


CONVERSION_FUNNEL_SQL = f"""
WITH {CLEAN},
pvp AS (SELECT pv.website_session_id, {path_sql('pv.pageview_url')} AS page_path FROM pv),
pp AS (SELECT rtrim(lower(product_url)) AS product_path FROM p),
fl AS (SELECT website_session_id,
              MAX(CASE WHEN page_path = '/products' THEN 1 ELSE 0 END) AS s2,
              MAX(CASE WHEN page_path IN (SELECT product_path FROM pp) THEN 1 ELSE 0 END) AS s3,
              MAX(CASE WHEN page_path = '/cart' THEN 1 ELSE 0 END) AS s4,
              MAX(CASE WHEN page_path = '/shipping' THEN 1 ELSE 0 END) AS s5,
              MAX(CASE WHEN page_path IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS s6,
              MAX(CASE WHEN page_path = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS s7
       FROM pvp GROUP BY 1),
m AS (SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
             COUNT(fl.website_session_id) AS c1, COALESCE(SUM(s2), 0) AS c2, COALESCE(SUM(s3), 0) AS c3,
             COALESCE(SUM(s4), 0) AS c4, COALESCE(SUM(s5), 0) AS c5, COALESCE(SUM(s6), 0) AS c6, COALESCE(SUM(s7), 0) AS c7
      FROM s LEFT JOIN fl USING (website_session_id) GROUP BY 1, 2),
l AS (SELECT year, month, 1 AS step, 'landing' AS step_name, c1 AS sessions, NULL AS prev FROM m
      UNION ALL SELECT year, month, 2, 'products', c2, c1 FROM m
      UNION ALL SELECT year, month, 3, 'product_page', c3, c2 FROM m
      UNION ALL SELECT year, month, 4, 'cart', c4, c3 FROM m
      UNION ALL SELECT year, month, 5, 'shipping', c5, c4 FROM m
      UNION ALL SELECT year, month, 6, 'billing', c6, c5 FROM m
      UNION ALL SELECT year, month, 7, 'thank_you', c7, c6 FROM m)
SELECT year, month, CAST(step AS INTEGER) AS step, step_name, CAST(sessions AS BIGINT) AS sessions,
       {pct_sql('sessions', 'prev')} AS rate
FROM l
"""


def billing_page_test(t: ShopTables, since_date: str = "2013-07-01", until_date: str = "2013-10-01") -> DataFrame:
    """Per billing page: sessions that saw it in [since, until) and the share that ordered.

    A session that saw both pages counts under each.
    """
    views = by_visit(t.raw_pageviews)
    seen = (views.where((F.col("created_at") >= ts_lit(since_date)) & (F.col("created_at") < ts_lit(until_date))
                        & F.col("page_path").isin(*BILLING_PAGES))
            .select("website_session_id", F.col("page_path").alias("billing_page")).distinct())
    ordered = (t.orders_where(F.col("website_session_id").isNotNull())
               .select("website_session_id").distinct().withColumn("ordered", F.lit(1)))
    grouped = (seen.join(ordered, "website_session_id", "left")
               .groupBy("billing_page")
               .agg(F.count(F.lit(1)).alias("sessions"), F.count("ordered").alias("orders")))
    return grouped.withColumn("order_rate", percent(F.col("orders"), F.col("sessions")))


BILLING_PAGE_TEST_SQL = f"""
WITH {CLEAN},
seen AS (SELECT DISTINCT website_session_id, {path_sql()} AS billing_page FROM pv
         WHERE created_at >= TIMESTAMP '2013-07-01' AND created_at < TIMESTAMP '2013-10-01'
           AND {path_sql()} IN ('/billing', '/billing-2')),
ord AS (SELECT DISTINCT website_session_id FROM o WHERE website_session_id IS NOT NULL),
g AS (SELECT billing_page, COUNT(*) AS sessions, COUNT(ord.website_session_id) AS orders
      FROM seen LEFT JOIN ord USING (website_session_id) GROUP BY 1)
SELECT billing_page, sessions, orders, {pct_sql('orders', 'sessions')} AS order_rate FROM g
"""


# ---------------------------------------------------------- products --

def product_page_clickthrough(t: ShopTables) -> DataFrame:
    """From the product listing, share of sessions going on to each product page, by month.

    Sessions with a '/products' view are grouped by the month of their first
    such view; a click is a later view (strictly after that first view) of
    the product's page.  Every product has a row for every month with listing
    sessions, with 0 clicks where there are none.
    """
    views = _views_with_product(t)
    listing = (views.where(F.col("page_path") == "/products")
               .groupBy("website_session_id").agg(F.min("created_at").alias("listed_at")))
    product_views = (views.where(F.col("product_id").isNotNull())
                     .groupBy("website_session_id", "product_id").agg(F.max("created_at").alias("last_seen")))
    clicks = (listing.join(product_views, "website_session_id", "inner")
              .where(F.col("last_seen") > F.col("listed_at"))
              .groupBy(F.year("listed_at").alias("year"), F.month("listed_at").alias("month"), "product_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    listing_sessions = (listing.groupBy(F.year("listed_at").alias("year"), F.month("listed_at").alias("month"))
                        .agg(F.count(F.lit(1)).alias("listing_sessions")))
    products = t.products.agg(F.collect_set("product_id")).scalar()
    return (listing_sessions.withColumn("product_id", F.explode(products))
            .join(clicks, ["year", "month", "product_id"], "left").withColumn("clicks", F.coalesce("clicks", F.lit(0)))
            .select("year", "month", "product_id", "listing_sessions", "clicks",
                    percent(F.col("clicks"), F.col("listing_sessions")).alias("clickthrough_rate")))


PRODUCT_PAGE_CLICKTHROUGH_SQL = f"""
WITH {CLEAN},
pvp AS (SELECT pv.*, {path_sql('pv.pageview_url')} AS page_path FROM pv),
pp AS (SELECT product_id, rtrim(lower(product_url)) AS product_path FROM p),
ls AS (SELECT website_session_id, MIN(created_at) AS listed_at FROM pvp WHERE page_path = '/products' GROUP BY 1),
lm AS (SELECT CAST(year(listed_at) AS INTEGER) AS year, CAST(month(listed_at) AS INTEGER) AS month, COUNT(*) AS listing_sessions FROM ls GROUP BY 1, 2),
c AS (SELECT CAST(year(ls.listed_at) AS INTEGER) AS year, CAST(month(ls.listed_at) AS INTEGER) AS month, pp.product_id,
             COUNT(DISTINCT ls.website_session_id) AS clicks
      FROM ls JOIN pvp ON pvp.website_session_id = ls.website_session_id AND pvp.created_at > ls.listed_at
      JOIN pp ON pvp.page_path = pp.product_path GROUP BY 1, 2, 3)
SELECT year, month, product_id, listing_sessions, COALESCE(clicks, 0) AS clicks,
       {pct_sql('COALESCE(clicks, 0)', 'listing_sessions')} AS clickthrough_rate
FROM lm CROSS JOIN (SELECT DISTINCT product_id FROM p) LEFT JOIN c USING (year, month, product_id)
"""


def product_funnel(t: ShopTables) -> DataFrame:
    """Per product page: sessions continuing to cart, shipping, billing and order.

    A session belongs to the product whose page it viewed first (ties by view
    id), in the month of that view; later steps count views strictly after it.
    """
    views = _views_with_product(t)
    first_product = (views.where(F.col("product_id").isNotNull())
                     .groupBy("website_session_id")
                     .agg(F.min(F.struct("created_at", "website_pageview_id", "product_id")).alias("_f"))
                     .select("website_session_id", F.col("_f.created_at").alias("seen_at"),
                             F.col("_f.product_id").alias("product_id")))
    later = (views.join(first_product, "website_session_id", "inner")
             .where(F.col("created_at") > F.col("seen_at"))
             .groupBy("website_session_id")
             .agg(F.max((F.col("page_path") == CART).cast("int")).alias("cart"),
                  F.max((F.col("page_path") == SHIPPING).cast("int")).alias("shipping"),
                  F.max(F.col("page_path").isin(*BILLING_PAGES).cast("int")).alias("billing")))
    ordered = (t.orders_where(F.col("website_session_id").isNotNull())
               .select("website_session_id").distinct().withColumn("ordered", F.lit(1)))
    return (first_product.join(later, "website_session_id", "left").join(ordered, "website_session_id", "left")
            .groupBy("product_id", F.year("seen_at").alias("year"), F.month("seen_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("cart"), F.lit(0)).cast("bigint").alias("to_cart"),
                 F.coalesce(F.sum("shipping"), F.lit(0)).cast("bigint").alias("to_shipping"),
                 F.coalesce(F.sum("billing"), F.lit(0)).cast("bigint").alias("to_billing"),
                 F.count("ordered").alias("to_order")))


PRODUCT_FUNNEL_SQL = f"""
WITH {CLEAN},
pvp AS (SELECT pv.*, {path_sql('pv.pageview_url')} AS page_path FROM pv),
pp AS (SELECT product_id, rtrim(lower(product_url)) AS product_path FROM p),
fp AS (SELECT website_session_id, arg_min(pp.product_id, (created_at, website_pageview_id)) AS product_id,
              MIN(created_at) AS seen_at
       FROM pvp JOIN pp ON pvp.page_path = pp.product_path GROUP BY 1),
lt AS (SELECT fp.website_session_id,
              MAX(CASE WHEN page_path = '/cart' THEN 1 ELSE 0 END) AS cart,
              MAX(CASE WHEN page_path = '/shipping' THEN 1 ELSE 0 END) AS shipping,
              MAX(CASE WHEN page_path IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing
       FROM fp JOIN pvp ON pvp.website_session_id = fp.website_session_id AND pvp.created_at > fp.seen_at GROUP BY 1),
ord AS (SELECT DISTINCT website_session_id FROM o WHERE website_session_id IS NOT NULL)
SELECT fp.product_id, CAST(year(seen_at) AS INTEGER) AS year, CAST(month(seen_at) AS INTEGER) AS month,
       COUNT(*) AS sessions, CAST(COALESCE(SUM(cart), 0) AS BIGINT) AS to_cart,
       CAST(COALESCE(SUM(shipping), 0) AS BIGINT) AS to_shipping, CAST(COALESCE(SUM(billing), 0) AS BIGINT) AS to_billing,
       COUNT(ord.website_session_id) AS to_order
FROM fp LEFT JOIN lt USING (website_session_id) LEFT JOIN ord USING (website_session_id)
GROUP BY 1, 2, 3
"""


# -------------------------------------------------------- transitions --

def page_transition_matrix(t: ShopTables) -> DataFrame:
    """Counts and probabilities of moving from one page to the next within a visit.

    Views of a visit are ordered by time, ties by view id; the last view
    moves to '(exit)'.  Views are dealt out by visit once, and each is paired with
    the next one where it lies.
    """
    views = (by_visit(t.raw_pageviews).select("website_session_id", "website_pageview_id", "created_at", "page_path")
             .withColumn("view", F.lit(True)))
    backwards = [F.desc("created_at"), F.desc("website_pageview_id")]
    with_next = previous_within(views, ["website_session_id"], backwards, None, ["page_path", "view"], "next_")
    last = F.col("next_view").isNull()
    moves = (with_next.where(last | F.col("page_path").isNotNull())
             .select(F.col("page_path").alias("from_page"), F.when(last, "(exit)").otherwise(F.col("next_page_path")).alias("to_page")))
    counts = moves.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("probability", F.col("transitions") / total)


PAGE_TRANSITION_MATRIX_SQL = f"""
WITH {CLEAN},
seq AS (SELECT {path_sql()} AS from_page,
               COALESCE(LEAD({path_sql()}) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id), '(exit)') AS to_page
        FROM pv),
c AS (SELECT from_page, to_page, COUNT(*) AS transitions FROM seq GROUP BY 1, 2)
SELECT from_page, to_page, transitions, transitions / SUM(transitions) OVER (PARTITION BY from_page) AS probability FROM c
"""


# ---------------------------------------------------------- page tests --

def landing_page_ab_test(t: ShopTables, pages: tuple[str, str] = ("/lander-1", "/lander-2")) -> DataFrame:
    """Sessions, bounces and conversion of two landing pages while both received traffic.

    The window runs from the later of their first landings to the earlier of their last, both included.
    z_score compares a page's conversion with the other's; it is NULL where it has no value.  Both pages
    always have a row.
    """
    landed = landings(t.raw_pageviews.where("website_session_id IS NOT NULL")).where(F.col("landing_page").isin(*pages))
    edges = [edge(F.when(F.col("landing_page") == page, F.col("first_view_at")))
             for edge in (F.min, F.max) for page in pages]
    window = landed.agg(F.array(*edges).alias("edges")).select(F.when(
        ~F.exists("edges", lambda edge: edge.isNull()),
        F.struct(F.greatest(F.get("edges", F.lit(0)), F.get("edges", F.lit(1))).alias("first"),
                 F.least(F.get("edges", F.lit(2)), F.get("edges", F.lit(3))).alias("last")))).scalar()
    buyers = t.orders.select("website_session_id").distinct().withColumn("ordered", F.lit(True))
    tested = (landed.where(F.col("first_view_at").between(window["first"], window["last"]))
              .join(buyers, "website_session_id", "left"))
    sides = [F.struct(*(F.count_if((F.col("landing_page") == page) & met).alias(name) for name, met in (
        ("sessions", F.lit(True)), ("bounces", F.col("bounced")), ("conversions", F.col("ordered"))))).alias(side)
        for side, page in zip("ab", pages)]
    rows = F.array(*(F.struct(F.lit(page).alias("landing_page"), F.col(own).alias("own"), F.col(other).alias("other"))
                     for page, own, other in zip(pages, "ab", "ba")))
    own, other = F.col("own"), F.col("other")
    n, m = own["sessions"], other["sessions"]
    both = F.try_divide(own["conversions"] + other["conversions"], n + m)
    spread = F.sqrt(both * (1 - both) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), m)))
    z = F.try_divide(F.try_divide(own["conversions"], n) - F.try_divide(other["conversions"], m), spread)
    return (tested.agg(*sides).select(F.inline(rows)).select(
        "landing_page", n.alias("sessions"), own["bounces"].alias("bounces"), percent(own["bounces"], n).alias("bounce_rate"),
        own["conversions"].alias("conversions"), percent(own["conversions"], n).alias("conversion_rate"),
        F.round(z, 4).cast("decimal(12,4)").alias("z_score")))


def frequent_page_paths(t: ShopTables, min_share: float = 0.02) -> DataFrame:
    """Paths of two or more pages that at least ``min_share`` of all visits follow, by sequential pattern mining.

    Other pages may lie between those of a path.  A visit's pages come together in
    one row, so a visit must fit into memory; all else is spread over the visits.
    """
    pages = F.transform(F.array_sort(F.collect_list(F.struct("created_at", "website_pageview_id", "page_path"))), lambda v: F.array(v.page_path))
    visits = cut_lineage(by_visit(t.raw_pageviews).groupBy("website_session_id").agg(pages.alias("sequence")).select("sequence"))
    total = visits.count()
    least = max(1, math.ceil(min_share * total))
    while least > 1 and (least - 1) / total >= min_share:  # the product may be rounded up
        least -= 1
    miner = PrefixSpan(minSupport=(least - 0.5) / max(1, total), maxPatternLength=2 ** 31 - 1)
    steps = F.flatten("sequence")
    return (miner.findFrequentSequentialPatterns(visits).where(F.size("sequence") > 1)
            .select(F.array_join(steps, " > ").alias("path"), F.size(steps).alias("pages"), F.col("freq").alias("visits"),
                    (F.col("freq") / F.lit(total)).alias("share")))


def landing_page_revenue_interval(t: ShopTables, since_date: str = "2014-01-01", draws: int = 2000) -> DataFrame:
    """Revenue per session of each landing page, with a 95% bootstrap interval.

    Sessions with the same landing page and revenue are counted first.  Redrawing a
    page's sessions with replacement then means drawing how many of them have each
    revenue, so a page with any number of sessions costs as much as it has different
    revenues.  The page's name and ``draws`` fix the random numbers.
    """
    first = F.min(F.struct("created_at", "website_pageview_id", "pageview_url"))  # copies don't change it
    landed = (t.raw_pageviews.groupBy("website_session_id").agg(first.alias("first"))
              .where(F.col("first.created_at") >= ts_lit(since_date))
              .select("website_session_id", F.col("first.pageview_url").alias("pageview_url")).withColumn("landing_page", page_path()))
    amounts = (landed.join(session_net_revenue(t), "website_session_id", "left")
               .groupBy("landing_page", F.coalesce("net_revenue", F.lit(0)).cast("double").alias("revenue"))
               .agg(F.count(F.lit(1)).alias("sessions")))

    def interval(page: pd.DataFrame) -> pd.DataFrame:
        page = page.sort_values("revenue")
        revenue, counts = page["revenue"].to_numpy(), page["sessions"].to_numpy()
        total, name = int(counts.sum()), page["landing_page"].iloc[0]
        random = np.random.default_rng(crc32(name.encode()))
        means = np.concatenate([random.multinomial(total, counts / total, size=min(100, draws - k)) @ revenue / total
                                for k in range(0, draws, 100)])
        low, high = np.clip(np.quantile(means, [0.025, 0.975]), revenue[0], revenue[-1])
        return pd.DataFrame({"landing_page": [name], "sessions": [total], "revenue_per_session": [revenue @ counts / total],
                             "low": [low], "high": [high]})

    return amounts.groupBy("landing_page").applyInPandas(
        interval, "landing_page string, sessions long, revenue_per_session double, low double, high double")
