"""Data-quality checks on the raw tables, and the orders whose price, cost or
line count disagree with their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import clean_source
from plushmetrics.operators.refunds import line_refunds
from plushmetrics.plans.sqltext import CLEAN
from plushmetrics.sources.tables import ShopTables


def _checks(table: str, frame: DataFrame, raw_rows: DataFrame, checks: dict) -> DataFrame:
    """One row per check of ``table``: ``copy_rows`` and each named failing count.

    ``frame`` is the deduplicated table; every check is a conditional count over
    it, so each table is aggregated in a single pass.
    """
    aggs = [F.count(F.lit(1)).alias("_distinct")] + [
        F.count(F.when(cond, True)).alias(name) for name, cond in checks.items()]
    counts = frame.agg(*aggs).withColumn("copy_rows", raw_rows.agg(F.count(F.lit(1))).scalar() - F.col("_distinct"))
    names = ["copy_rows"] + list(checks)
    stack = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return counts.selectExpr(f"'{table}' AS table_name", f"stack({len(names)}, {stack}) AS (check_name, failing_rows)")


def data_quality_report(t: ShopTables) -> DataFrame:
    """Rows failing each fixed check in each raw table; every check is always listed.

    copy_rows = rows minus distinct ids.  The other counts are of distinct ids:
    sessions with no user, no repeat flag, a channel spelled other than
    trimmed lower case, or a repeat flag contradicting the visitor's own
    history; page views of unknown visits; orders with no user, no visit, a
    price different from their lines, or no lines; lines of unknown orders or
    without cost; refunds of unknown lines, and lines refunded above their price.
    """
    s = t.sessions
    known = s.where(F.col("user_id").isNotNull())
    firsts = (known.groupBy("user_id").agg(F.min(F.struct("created_at", "website_session_id")).alias("f"))
              .select(F.col("f.website_session_id").alias("website_session_id"), F.lit(0).alias("derived")))
    s_flags = (s.join(firsts, "website_session_id", "left")
               .withColumn("derived", F.when(F.col("user_id").isNotNull(), F.coalesce("derived", F.lit(1)))))
    sessions = _checks("website_sessions", s_flags, t.raw_sessions, {
        "null_user": F.col("user_id").isNull(),
        "null_repeat_flag": F.col("is_repeat_session").isNull(),
        "source_spelling": F.col("utm_source").isNotNull() & (F.col("utm_source") != clean_source()),
        "flag_disagrees_history": F.col("user_id").isNotNull() & F.col("is_repeat_session").isNotNull()
        & (F.col("is_repeat_session") != F.col("derived")),
    })
    session_ids = s.select("website_session_id").withColumn("_known", F.lit(True))
    pv = t.pageviews.join(session_ids, "website_session_id", "left")
    pageviews = _checks("website_pageviews", pv, t.raw_pageviews, {"unknown_session": F.col("_known").isNull()})

    line_totals = (t.items.groupBy("order_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("price_usd").alias("_line_price")))
    o = t.orders.join(line_totals, "order_id", "left")
    orders = _checks("shop_orders", o, t.raw_orders, {
        "null_user": F.col("user_id").isNull(),
        "null_session": F.col("website_session_id").isNull(),
        "price_not_items": F.col("_lines").isNotNull() & (F.col("price_usd") != F.col("_line_price")),
        "no_items": F.col("_lines").isNull(),
    })
    order_ids = t.orders.select("order_id").withColumn("_known", F.lit(True))
    i = t.items.dropDuplicates(["order_item_id"]).join(order_ids, "order_id", "left")
    items = _checks("order_items", i, t.raw_items, {
        "unknown_order": F.col("_known").isNull(),
        "null_cost": F.col("cogs_usd").isNull(),
    })
    # Refund checks: refunds of unknown lines (per refund id), lines refunded above price (per line id).
    item_prices = t.items.select("order_item_id", "price_usd").withColumn("_known", F.lit(True))
    r = t.refunds.join(item_prices, "order_item_id", "left")
    over = (line_refunds(t.refunds).join(item_prices, "order_item_id", "inner")
            .agg(F.count(F.when(F.col("refund_total") > F.col("price_usd"), True)).alias("n")).scalar())
    refunds = (_checks("order_item_refunds", r, t.raw_refunds, {"unknown_item": F.col("_known").isNull()})
               .unionByName(t.refunds.sparkSession.range(1).select(
                   F.lit("order_item_refunds").alias("table_name"), F.lit("over_refund").alias("check_name"),
                   over.cast("bigint").alias("failing_rows"))))
    return sessions.unionByName(pageviews).unionByName(orders).unionByName(items).unionByName(refunds)


DATA_QUALITY_REPORT_SQL = f"""
WITH {CLEAN},
fs AS (SELECT website_session_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS rn
       FROM s WHERE user_id IS NOT NULL),
sd AS (SELECT s.*, CASE WHEN s.user_id IS NULL THEN NULL WHEN fs.rn = 1 THEN 0 ELSE 1 END AS derived
       FROM s LEFT JOIN fs USING (website_session_id)),
lt AS (SELECT order_id, COUNT(*) AS lines, SUM(price_usd) AS line_price FROM i GROUP BY 1),
lr AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY 1)
SELECT 'website_sessions' AS table_name, 'copy_rows' AS check_name,
       CAST((SELECT COUNT(*) FROM website_sessions) - (SELECT COUNT(DISTINCT website_session_id) FROM website_sessions) AS BIGINT) AS failing_rows
UNION ALL SELECT 'website_sessions', 'null_user', (SELECT COUNT(*) FROM s WHERE user_id IS NULL)
UNION ALL SELECT 'website_sessions', 'null_repeat_flag', (SELECT COUNT(*) FROM s WHERE is_repeat_session IS NULL)
UNION ALL SELECT 'website_sessions', 'source_spelling', (SELECT COUNT(*) FROM s WHERE utm_source IS NOT NULL AND utm_source <> lower(trim(utm_source)))
UNION ALL SELECT 'website_sessions', 'flag_disagrees_history', (SELECT COUNT(*) FROM sd WHERE user_id IS NOT NULL AND is_repeat_session IS NOT NULL AND is_repeat_session <> derived)
UNION ALL SELECT 'website_pageviews', 'copy_rows', (SELECT COUNT(*) FROM website_pageviews) - (SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews)
UNION ALL SELECT 'website_pageviews', 'unknown_session', (SELECT COUNT(*) FROM pv WHERE website_session_id NOT IN (SELECT website_session_id FROM s))
UNION ALL SELECT 'shop_orders', 'copy_rows', (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(DISTINCT order_id) FROM shop_orders)
UNION ALL SELECT 'shop_orders', 'null_user', (SELECT COUNT(*) FROM o WHERE user_id IS NULL)
UNION ALL SELECT 'shop_orders', 'null_session', (SELECT COUNT(*) FROM o WHERE website_session_id IS NULL)
UNION ALL SELECT 'shop_orders', 'price_not_items', (SELECT COUNT(*) FROM o JOIN lt USING (order_id) WHERE price_usd <> line_price)
UNION ALL SELECT 'shop_orders', 'no_items', (SELECT COUNT(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM i))
UNION ALL SELECT 'order_items', 'copy_rows', (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(DISTINCT order_item_id) FROM order_items)
UNION ALL SELECT 'order_items', 'unknown_order', (SELECT COUNT(*) FROM i WHERE order_id NOT IN (SELECT order_id FROM o))
UNION ALL SELECT 'order_items', 'null_cost', (SELECT COUNT(*) FROM i WHERE cogs_usd IS NULL)
UNION ALL SELECT 'order_item_refunds', 'copy_rows', (SELECT COUNT(*) FROM order_item_refunds) - (SELECT COUNT(DISTINCT order_item_refund_id) FROM order_item_refunds)
UNION ALL SELECT 'order_item_refunds', 'unknown_item', (SELECT COUNT(*) FROM r WHERE order_item_id NOT IN (SELECT order_item_id FROM i))
UNION ALL SELECT 'order_item_refunds', 'over_refund', (SELECT COUNT(*) FROM lr JOIN i USING (order_item_id) WHERE refund_total > price_usd)
"""


def order_price_reconciliation(t: ShopTables) -> DataFrame:
    """Orders whose price, line count or cost disagree with their lines, with the first issue.

    Issues in order: 'no_lines', 'price', 'count', 'cost' (cost only when
    every line has a cost).
    """
    zero = F.lit(0).cast("decimal(38,2)")
    lines = (t.items.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum("price_usd").cast("decimal(38,2)").alias("line_price"),
                  F.sum("cogs_usd").cast("decimal(38,2)").alias("line_cost"),
                  F.count("cogs_usd").alias("costed")))
    o = (t.orders.join(lines, "order_id", "left")
         .select("order_id", "price_usd", F.coalesce("line_price", zero).alias("line_price"),
                 "items_purchased", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                 "cogs_usd", F.coalesce("line_cost", zero).alias("line_cost"),
                 F.coalesce("costed", F.lit(0)).alias("costed")))
    all_costed = F.col("costed") == F.col("line_count")
    issue = (F.when(F.col("line_count") == 0, F.lit("no_lines"))
             .when(F.col("price_usd") != F.col("line_price"), F.lit("price"))
             .when(F.col("items_purchased") != F.col("line_count"), F.lit("count"))
             .when(all_costed & (F.col("cogs_usd") != F.col("line_cost")), F.lit("cost")))
    return (o.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .drop("costed"))


ORDER_PRICE_RECONCILIATION_SQL = f"""
WITH {CLEAN},
lt AS (SELECT order_id, COUNT(*) AS line_count, SUM(price_usd) AS line_price, SUM(cogs_usd) AS line_cost,
              COUNT(cogs_usd) AS costed FROM i GROUP BY 1),
x AS (SELECT o.order_id, o.price_usd, CAST(COALESCE(line_price, 0) AS DECIMAL(38,2)) AS line_price, o.items_purchased,
             CAST(COALESCE(line_count, 0) AS BIGINT) AS line_count, o.cogs_usd,
             CAST(COALESCE(line_cost, 0) AS DECIMAL(38,2)) AS line_cost, COALESCE(costed, 0) AS costed
      FROM o LEFT JOIN lt USING (order_id)),
y AS (SELECT *, CASE WHEN line_count = 0 THEN 'no_lines' WHEN price_usd <> line_price THEN 'price'
                     WHEN items_purchased <> line_count THEN 'count'
                     WHEN costed = line_count AND cogs_usd <> line_cost THEN 'cost' END AS issue FROM x)
SELECT order_id, price_usd, line_price, items_purchased, line_count, cogs_usd, line_cost, issue FROM y WHERE issue IS NOT NULL
"""
