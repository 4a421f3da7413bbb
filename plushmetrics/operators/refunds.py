"""Refund totals and the order-line frame most sales reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.sources.tables import ShopTables


def line_refunds(refunds: DataFrame) -> DataFrame:
    """Per refunded line: number of refunds and their total.

    ``refunds`` must already hold one row per refund id.  The aggregation is
    partial on the map side, so a line with many refunds does not skew it.
    """
    return (refunds.groupBy("order_item_id")
            .agg(F.count(F.lit(1)).alias("refund_count"),
                 F.sum("refund_amount_usd").alias("refund_total")))


def sales_lines(t: ShopTables) -> DataFrame:
    """Order lines of known orders, each with its distinct-refund total (0 if none).

    Columns: order_item_id, order_id, product_id, is_primary_item, line_created_at,
    price_usd, cogs_usd, refund_total, refund_count, order_created_at, user_id,
    website_session_id.
    """
    orders = t.orders.select("order_id", F.col("created_at").alias("order_created_at"),
                             "user_id", "website_session_id")
    lines = (t.items.select("order_item_id", "order_id", "product_id", "is_primary_item",
                            F.col("created_at").alias("line_created_at"), "price_usd", "cogs_usd")
             .join(line_refunds(t.refunds), "order_item_id", "left")
             .withColumn("refund_total", F.coalesce("refund_total", F.lit(0).cast("decimal(12,2)")))
             .withColumn("refund_count", F.coalesce("refund_count", F.lit(0))))
    return lines.join(orders, "order_id", "inner")


def order_refunds(t: ShopTables) -> DataFrame:
    """Per order: total of the distinct refunds of its lines (orders with refunds only)."""
    return (t.items.select("order_item_id", "order_id")
            .join(line_refunds(t.refunds), "order_item_id", "inner")
            .groupBy("order_id").agg(F.sum("refund_total").alias("order_refund_total")))


def net_orders(t: ShopTables) -> DataFrame:
    """Orders with ``net_revenue`` = price minus the distinct refunds of their lines."""
    return (t.orders.join(order_refunds(t), "order_id", "left")
            .withColumn("net_revenue",
                        F.col("price_usd") - F.coalesce("order_refund_total", F.lit(0))))


def session_net_revenue(t: ShopTables) -> DataFrame:
    """Per visit with orders: number of orders and the sum of their net revenue.

    Net revenue of an order is its price minus the distinct refunds of its
    lines; each order counts once whatever its lines.
    """
    return (net_orders(t).where(F.col("website_session_id").isNotNull())
            .groupBy("website_session_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net_revenue")))


def order_line_totals(t: ShopTables) -> DataFrame:
    """Per order with lines: gross line price, refund totals and margin of its lines.

    Margin sums ``price - cogs - refund`` over lines with a cost.
    """
    refund = F.coalesce("refund_total", F.lit(0))
    return (t.items.select("order_item_id", "order_id", "price_usd", "cogs_usd")
            .join(line_refunds(t.refunds), "order_item_id", "left")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("price_usd").alias("gross"),
                 F.coalesce(F.sum("refund_total"), F.lit(0)).alias("refunds"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd") - refund).alias("margin")))
