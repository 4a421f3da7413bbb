"""Product reports: cross-sell, refund rates and latency, order value, launch
impact and the top products of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import (
    date_lit, mean_2dp, money_per, percent, round_money, ts_lit)
from plushmetrics.operators.refunds import sales_lines
from plushmetrics.plans.sqltext import CLEAN, money_per_sql, pct_sql, ratio_sql
from plushmetrics.sources.tables import ShopTables


def product_cross_sell(t: ShopTables) -> DataFrame:
    """Per (order month, primary product, other product): orders with both, and the attach rate.

    The primary product is the product of the order's primary line; orders
    without one are skipped.  primary_orders counts all orders of the
    primary product that month.
    """
    lines = sales_lines(t).select("order_id", "product_id", "is_primary_item", "order_created_at")
    month = [F.year("order_created_at").alias("year"), F.month("order_created_at").alias("month")]
    primaries = (lines.where(F.col("is_primary_item") == 1)
                 .select("order_id", *month, F.col("product_id").alias("primary_product_id")).distinct())
    others = (lines.where(F.col("is_primary_item") != 1)
              .select("order_id", F.col("product_id").alias("cross_product_id")).distinct())
    pairs = (primaries.join(others, "order_id")
             .groupBy("year", "month", "primary_product_id", "cross_product_id")
             .agg(F.count_distinct("order_id").alias("orders")))
    primary_orders = (primaries.groupBy("year", "month", "primary_product_id")
                      .agg(F.count_distinct("order_id").alias("primary_orders")))
    return (pairs.join(primary_orders, ["year", "month", "primary_product_id"])
            .select("year", "month", "primary_product_id", "cross_product_id", "orders", "primary_orders",
                    percent(F.col("orders"), F.col("primary_orders")).alias("attach_rate")))


PRODUCT_CROSS_SELL_SQL = f"""
WITH {CLEAN},
ln AS (SELECT i.*, o.created_at AS oc FROM i JOIN o USING (order_id)),
pr AS (SELECT DISTINCT order_id, CAST(year(oc) AS INTEGER) AS year, CAST(month(oc) AS INTEGER) AS month, product_id AS primary_product_id
       FROM ln WHERE is_primary_item = 1),
ot AS (SELECT DISTINCT order_id, product_id AS cross_product_id FROM ln WHERE is_primary_item <> 1),
pa AS (SELECT year, month, primary_product_id, cross_product_id, COUNT(DISTINCT order_id) AS orders
       FROM pr JOIN ot USING (order_id) GROUP BY 1, 2, 3, 4),
po AS (SELECT year, month, primary_product_id, COUNT(DISTINCT order_id) AS primary_orders FROM pr GROUP BY 1, 2, 3)
SELECT year, month, primary_product_id, cross_product_id, orders, primary_orders,
       {pct_sql('orders', 'primary_orders')} AS attach_rate
FROM pa JOIN po USING (year, month, primary_product_id)
"""


def product_refund_rates(t: ShopTables) -> DataFrame:
    """Per (product, month of the line): units, refunded units, refund amount and unit refund rate."""
    grouped = (sales_lines(t)
               .groupBy("product_id", F.year("line_created_at").alias("year"), F.month("line_created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("units"),
                    F.count(F.when(F.col("refund_count") > 0, True)).alias("refunded_units"),
                    F.sum("refund_total").alias("refund_amount")))
    return grouped.select("product_id", "year", "month", "units", "refunded_units",
                          round_money(F.col("refund_amount")).alias("refund_amount"),
                          percent(F.col("refunded_units"), F.col("units")).alias("unit_refund_rate"))


PRODUCT_REFUND_RATES_SQL = f"""
WITH {CLEAN},
lr AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY 1),
ln AS (SELECT i.*, lr.refund_total FROM i JOIN o USING (order_id) LEFT JOIN lr USING (order_item_id))
SELECT product_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(*) AS units, COUNT(refund_total) AS refunded_units,
       CAST(COALESCE(SUM(refund_total), 0) AS DECIMAL(38,2)) AS refund_amount,
       {pct_sql('COUNT(refund_total)', 'COUNT(*)')} AS unit_refund_rate
FROM ln GROUP BY 1, 2, 3
"""


def refund_latency(t: ShopTables) -> DataFrame:
    """Per product: refunds, min, max, mean and lower median of whole days from sale to refund.

    Days are whole 86,400-second periods, rounded down.  The median is exact:
    it is read from a histogram of (product, days), whose size is bounded by
    the refund window, so no product's refunds are sorted in one task.
    """
    day_micros = 86_400_000_000
    lines = t.items.select("order_item_id", "product_id", F.col("created_at").alias("sold_at"))
    diff = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("created_at"))
    floor_days = F.call_function("div", diff - F.pmod(diff, F.lit(day_micros)), F.lit(day_micros))
    refunds = (t.refunds.join(lines, "order_item_id", "inner")
               .select("product_id", floor_days.cast("int").alias("days")))
    hist = refunds.groupBy("product_id", "days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("product_id").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("cum", F.sum("n").over(w))
            .withColumn("total", F.sum("n").over(Window.partitionBy("product_id"))))
    median = (hist.where(F.col("cum") >= F.call_function("div", F.col("total") + 1, F.lit(2)))
              .groupBy("product_id").agg(F.min("days").alias("median_days")))
    stats = hist.groupBy("product_id").agg(F.sum("n").alias("refunds"), F.min("days").alias("min_days"),
                                           F.max("days").alias("max_days"),
                                           F.sum(F.col("n") * F.col("days")).alias("day_sum"))
    return (stats.join(median, "product_id")
            .select("product_id", "refunds", F.col("min_days").cast("int"), F.col("max_days").cast("int"),
                    mean_2dp(F.col("day_sum"), F.col("refunds")).alias("avg_days"),
                    F.col("median_days").cast("int")))


REFUND_LATENCY_SQL = f"""
WITH {CLEAN},
d AS (SELECT i.product_id, CAST(floor((epoch_us(r.created_at) - epoch_us(i.created_at)) / 86400000000.0) AS INTEGER) AS days
      FROM r JOIN i USING (order_item_id)),
k AS (SELECT product_id, days, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY days) AS rn,
             COUNT(*) OVER (PARTITION BY product_id) AS n FROM d)
SELECT product_id, COUNT(*) AS refunds, CAST(MIN(days) AS INTEGER) AS min_days, CAST(MAX(days) AS INTEGER) AS max_days,
       {ratio_sql('SUM(days)', 'COUNT(*)', out='DECIMAL(12,2)')} AS avg_days,
       CAST(MIN(days) FILTER (WHERE rn = (n + 1) // 2) AS INTEGER) AS median_days
FROM k GROUP BY product_id
"""


def order_value_trend(t: ShopTables) -> DataFrame:
    """Per order month: orders, revenue, average order value, mean lines and multi-line share."""
    grouped = (t.orders.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue"),
                    F.sum("items_purchased").alias("items"),
                    F.count(F.when(F.col("items_purchased") >= 2, True)).alias("multi")))
    return grouped.select("year", "month", "orders", round_money(F.col("revenue")).alias("revenue"),
                          money_per(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
                          mean_2dp(F.col("items"), F.col("orders")).alias("avg_items"),
                          percent(F.col("multi"), F.col("orders")).alias("multi_item_share"))


ORDER_VALUE_TREND_SQL = f"""
WITH {CLEAN}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(*) AS orders,
       CAST(SUM(price_usd) AS DECIMAL(38,2)) AS revenue, {money_per_sql('SUM(price_usd)', 'COUNT(*)')} AS avg_order_value,
       {ratio_sql('SUM(items_purchased)', 'COUNT(*)', out='DECIMAL(12,2)')} AS avg_items,
       {pct_sql('COUNT(*) FILTER (WHERE items_purchased >= 2)', 'COUNT(*)')} AS multi_item_share
FROM o GROUP BY 1, 2
"""


def product_launch_impact(t: ShopTables, days: int = 30) -> DataFrame:
    """Sessions, conversion and revenue per session in the ``days`` before and after each launch.

    The launch windows are expanded into one row per (product, calendar date)
    they touch, a table bounded by products x (2 days + 2), and joined to the
    sessions on the session date, an equality join; the exact bounds are
    then checked per row.  Both periods appear for every product.
    """
    launches = t.products.select("product_id", F.col("created_at").alias("launch"))
    lo = F.to_date(F.col("launch") - F.make_dt_interval(F.lit(days)))
    hi = F.to_date(F.col("launch") + F.make_dt_interval(F.lit(days)))
    launch_days = launches.select("product_id", "launch", F.explode(F.sequence(lo, hi)).alias("date"))
    orders = (t.orders_where(F.col("website_session_id").isNotNull())
              .groupBy("website_session_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue")))
    window = F.make_dt_interval(F.lit(days))
    period = (F.when((F.col("created_at") >= F.col("launch") - window) & (F.col("created_at") < F.col("launch")), F.lit("before"))
              .when((F.col("created_at") >= F.col("launch")) & (F.col("created_at") < F.col("launch") + window), F.lit("after")))
    hits = (t.sessions.select("website_session_id", "created_at", F.to_date("created_at").alias("date"))
            .join(launch_days, "date")
            .withColumn("period", period).where(F.col("period").isNotNull())
            .join(orders, "website_session_id", "left")
            .groupBy("product_id", "period")
            .agg(F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    frame = launches.select("product_id", F.explode(F.array(F.lit("before"), F.lit("after"))).alias("period"))
    return (frame.join(hits, ["product_id", "period"], "left")
            .select("product_id", "period",
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    percent(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
                    money_per(F.col("revenue"), F.col("sessions")).alias("revenue_per_session")))


PRODUCT_LAUNCH_IMPACT_SQL = f"""
WITH {CLEAN},
os AS (SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue FROM o WHERE website_session_id IS NOT NULL GROUP BY 1),
pe AS (SELECT product_id, created_at AS launch, unnest(['before', 'after']) AS period FROM p),
h AS (SELECT pe.product_id, pe.period, COUNT(s.website_session_id) AS sessions,
             COALESCE(SUM(os.orders), 0) AS orders, COALESCE(SUM(os.revenue), 0) AS revenue
      FROM pe LEFT JOIN s ON (pe.period = 'before' AND s.created_at >= pe.launch - INTERVAL 30 DAY AND s.created_at < pe.launch)
                          OR (pe.period = 'after' AND s.created_at >= pe.launch AND s.created_at < pe.launch + INTERVAL 30 DAY)
      LEFT JOIN os ON os.website_session_id = s.website_session_id
      GROUP BY 1, 2)
SELECT product_id, period, sessions, CAST(orders AS BIGINT) AS orders, {pct_sql('orders', 'sessions')} AS conversion_rate,
       {money_per_sql('revenue', 'sessions')} AS revenue_per_session
FROM h
"""


def top_products_by_month(t: ShopTables, k: int = 3) -> DataFrame:
    """The k products with the highest net revenue in each order month; ties at the cut-off kept."""
    per_product = (sales_lines(t)
                   .groupBy(F.year("order_created_at").alias("year"), F.month("order_created_at").alias("month"),
                            "product_id")
                   .agg(F.sum(F.col("price_usd") - F.col("refund_total")).alias("net")))
    ranked = per_product.withColumn(
        "rank", F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("net"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "product_id",
                                                  round_money(F.col("net")).alias("net_revenue"), "rank")


TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH {CLEAN},
lr AS (SELECT order_item_id, SUM(refund_amount_usd) AS refund_total FROM r GROUP BY 1),
g AS (SELECT CAST(year(o.created_at) AS INTEGER) AS year, CAST(month(o.created_at) AS INTEGER) AS month, i.product_id,
             SUM(i.price_usd - COALESCE(lr.refund_total, 0)) AS net
      FROM i JOIN o USING (order_id) LEFT JOIN lr USING (order_item_id) GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY year, month ORDER BY net DESC) AS INTEGER) AS rank FROM g)
SELECT year, month, product_id, CAST(net AS DECIMAL(38,2)) AS net_revenue, rank FROM k WHERE rank <= 3
"""


def product_launch_cannibalization(t: ShopTables) -> DataFrame:
    """Monthly order share of each existing product before and after every launch of a new one.

    A product is launched by its first sold line, and existing products are those launched earlier.  A pair has
    each month with any order since the existing product's launch.  Pairs are made from one row per product.
    """
    def months(time: str) -> Column:
        return F.year(time) * 12 + F.month(time) - 1

    orders = t.orders.select("order_id", "primary_product_id", months("created_at").alias("at"))
    launches = (t.items.where("product_id IS NOT NULL").join(orders.select("order_id"), "order_id", "left_semi")
                .groupBy("product_id").agg(F.min("created_at").alias("launched_at")))
    sold = orders.groupBy("at", "primary_product_id").agg(F.count(F.lit(1)).alias("orders"))
    totals = sold.groupBy("at").agg(F.sum("orders").alias("all_orders"))
    last = totals.agg(F.max("at")).scalar()
    first = months("launched_at")
    shares = (launches.select(F.col("product_id").alias("existing_product_id"), F.col("launched_at").alias("existing_since"),
                              F.explode(F.sequence(first, F.greatest(first, last))).alias("at"))
              .join(totals, "at")
              .join(sold.withColumnRenamed("primary_product_id", "existing_product_id"), ["at", "existing_product_id"], "left")
              .withColumn("orders", F.coalesce("orders", F.lit(0).cast("bigint"))))
    new = launches.select(F.col("product_id").alias("new_product_id"), "launched_at")
    return (shares.join(new, F.col("existing_since") < F.col("launched_at"))
            .select("new_product_id", "existing_product_id", F.floor(F.col("at") / 12).cast("int").alias("year"),
                    (F.col("at") % 12 + 1).alias("month"), (F.col("at") - months("launched_at")).alias("months_from_launch"),
                    "orders", percent(F.col("orders"), F.col("all_orders")).alias("order_share")))


def product_price_history(t: ShopTables) -> DataFrame:
    """Periods in which a product's usual selling price stayed the same, with the discounts given from it.

    The usual price of a date is the commonest one, ties to the higher.  Lines are
    counted per product, date and price first; the windows then run over these
    counts, of which a product has a few for each date, however many lines it sells.
    """
    counts = (t.items.groupBy("product_id", F.to_date("created_at").alias("date"), "price_usd").agg(F.count(F.lit(1)).alias("n")))
    commonest = Window.partitionBy("product_id", "date").orderBy(F.desc("n"), F.desc("price_usd"))
    priced = counts.withColumn("usual_price", F.first("price_usd").over(commonest))
    below = F.col("price_usd") < F.col("usual_price")
    days = (priced.groupBy("product_id", "date", "usual_price")
            .agg(F.sum("n").alias("lines"), F.sum(F.when(below, F.col("n")).otherwise(0)).alias("discounted_lines"),
                 F.sum(F.when(below, (F.col("usual_price") - F.col("price_usd")) * F.col("n")).otherwise(0)).alias("discount_usd")))
    by_date = Window.partitionBy("product_id").orderBy("date")
    changed = F.lag("usual_price").over(by_date).eqNullSafe(F.col("usual_price"))
    periods = (days.withColumn("period", F.when(changed, 0).otherwise(1)).withColumn("period", F.sum("period").over(by_date))
               .groupBy("product_id", "period", "usual_price")
               .agg(F.min("date").alias("valid_from"), *(F.sum(c).alias(c) for c in ("lines", "discounted_lines", "discount_usd"))))
    return periods.select(
        "product_id", "valid_from", F.date_sub(F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("period")), 1).alias("valid_to"),
        "usual_price", "lines", "discounted_lines", F.col("discount_usd").cast("decimal(38,2)").alias("discount_usd"))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {CLEAN},
n AS (SELECT product_id, CAST(created_at AS DATE) AS date, price_usd, COUNT(*) AS n FROM i GROUP BY ALL),
u AS (SELECT product_id, date, arg_max(price_usd, (n, price_usd)) AS usual FROM n GROUP BY ALL),
c AS (SELECT *, lag(usual) OVER (PARTITION BY product_id ORDER BY date) IS DISTINCT FROM usual AS starts FROM u),
periods AS (SELECT product_id, date AS valid_from, lead(date) OVER (PARTITION BY product_id ORDER BY date) AS next, usual FROM c WHERE starts)
SELECT periods.product_id, valid_from, CAST(next - 1 AS DATE) AS valid_to, usual AS usual_price, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE price_usd < usual) AS discounted_lines,
       CAST(COALESCE(SUM(usual - price_usd) FILTER (WHERE price_usd < usual), 0) AS DECIMAL(38,2)) AS discount_usd
FROM periods JOIN i ON i.product_id = periods.product_id AND i.created_at >= valid_from AND (next IS NULL OR i.created_at < next)
GROUP BY ALL
"""


def refund_reserve(t: ShopTables, as_of: str = "2015-03-20") -> DataFrame:
    """Per sales month: refunds so far, and those still to come if later sales are refunded like earlier ones.

    For each delay in days, the share of sales refunded after just so long comes from all sales old enough to
    show it.  A day's sales still expect the shares of all delays they haven't reached.  Sales by age and refunds
    by delay are both added up per number of days first, so the windows run over one small row for each.
    """
    before, day = F.col("created_at") < ts_lit(as_of), date_lit(as_of)
    sold = t.orders_where(before).select("order_id", F.datediff(day, F.to_date("created_at")).alias("age"))
    lines = t.items.select("order_item_id", "order_id", "price_usd").join(sold, "order_id")
    refunds = (t.refunds_where(before).select("order_item_id", "refund_amount_usd", F.datediff(day, F.to_date("created_at")).alias("refund_age"))
               .join(lines.select("order_item_id", "age"), "order_item_id"))
    none, amount = F.lit(None).cast("decimal(38,2)"), F.col("refund_amount_usd").cast("decimal(38,2)")
    entry = lambda days, refunded, delayed: F.struct(days.alias("days"), none.alias("sales"), refunded.alias("refunded"), delayed.alias("delayed"))
    delay = F.greatest(F.col("age") - F.col("refund_age"), F.lit(0))
    days = (lines.groupBy(F.col("age").alias("days")).agg(F.sum("price_usd").cast("decimal(38,2)").alias("sales"))
            .select("days", "sales", none.alias("refunded"), none.alias("delayed"))
            .unionByName(refunds.select(F.inline(F.array(entry(F.col("age"), amount, none), entry(delay, none, amount)))))
            .groupBy("days").agg(*(F.sum(c).cast("decimal(38,2)").alias(c) for c in ("sales", "refunded", "delayed"))))
    oldest_first = Window.orderBy(F.desc("days"))
    exposed = F.sum("sales").over(oldest_first.rowsBetween(Window.unboundedPreceding, -1))
    rate = F.when(exposed > 0, F.coalesce("delayed", F.lit(0)).cast("double") / exposed.cast("double")).otherwise(0.0)
    pending = F.sum("rate").over(oldest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    date = F.date_sub(day, F.col("days"))
    months = (days.withColumn("rate", rate).withColumn("expected", F.col("sales").cast("double") * pending).where(F.col("sales").isNotNull())
              .groupBy(F.year(date).alias("year"), F.month(date).alias("month"))
              .agg(F.sum("sales").cast("decimal(38,2)").alias("sales"), F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(38,2)").alias("refunded"),
                   F.sum("expected").alias("expected_refunds")))
    return months.withColumn("expected_net_revenue", (F.col("sales") - F.col("refunded")).cast("double") - F.col("expected_refunds"))


REFUND_RESERVE_SQL = f"""
WITH {CLEAN},
ln AS (SELECT order_item_id, i.price_usd, CAST(o.created_at AS DATE) AS x FROM i JOIN o USING (order_id) WHERE o.created_at < TIMESTAMP '2015-03-20'),
rf AS (SELECT x, greatest(CAST(r.created_at AS DATE) - x, 0) AS d, refund_amount_usd AS back FROM r JOIN ln USING (order_item_id)
       WHERE r.created_at < TIMESTAMP '2015-03-20'),
sd AS (SELECT x, CAST(SUM(price_usd) AS DOUBLE) AS sales FROM ln GROUP BY x),
rt AS (SELECT d, COALESCE(CAST(SUM(back) AS DOUBLE) / NULLIF((SELECT SUM(sales) FROM sd WHERE sd.x + CAST(rf.d AS INTEGER) < DATE '2015-03-20'), 0), 0) AS rate
       FROM rf GROUP BY d),
ex AS (SELECT x, sales, sales * COALESCE((SELECT SUM(rate) FROM rt WHERE sd.x + CAST(rt.d AS INTEGER) >= DATE '2015-03-20'), 0) AS expected FROM sd),
m AS (SELECT year(x) AS y, month(x) AS m, SUM(sales) AS sales, SUM(expected) AS expected FROM ex GROUP BY ALL),
b AS (SELECT year(x) AS y, month(x) AS m, SUM(back) AS back FROM rf GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(sales AS DECIMAL(38,2)) AS sales,
       CAST(COALESCE(back, 0) AS DECIMAL(38,2)) AS refunded, expected AS expected_refunds, sales - COALESCE(CAST(back AS DOUBLE), 0) - expected AS expected_net_revenue
FROM m LEFT JOIN b USING (y, m)
"""
