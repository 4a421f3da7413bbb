"""Ingest jobs: raw deliveries in, clean tables and quarantined rows out.

Each job reads the raw parquet files with a declared schema, sets rows that
break its rules aside in a quarantine table, keeps one row per id (copies
repeat every column, so any row of an id is the original), and overwrites its
output, so a re-run replaces rather than appends.  The clean/quarantine split
is a pure DataFrame function, testable without writing anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import page_path
from plushmetrics.operators.refunds import line_refunds
from plushmetrics.session import new_work_dir
from plushmetrics.sources.tables import read_table


@dataclass
class Split:
    clean: DataFrame
    quarantine: DataFrame


def split_sessions(raw: DataFrame) -> Split:
    """Sessions with an id and a time, one per id, channel spelling unified."""
    valid = F.col("website_session_id").isNotNull() & F.col("created_at").isNotNull()
    source = F.lower(F.trim("utm_source"))
    clean = (raw.where(valid).dropDuplicates(["website_session_id"])
             .withColumn("utm_source", F.when(source != "", source)))
    return Split(clean, raw.where(~valid))


def split_pageviews(raw: DataFrame, sessions: DataFrame) -> Split:
    """Page views of known visits, one per id, with a normalised ``page_path``."""
    views = raw.dropDuplicates(["website_pageview_id"])
    known = sessions.where(F.col("website_session_id").isNotNull()).select("website_session_id").distinct()
    clean = views.join(known, "website_session_id", "left_semi").withColumn("page_path", page_path())
    bad = views.join(known, "website_session_id", "left_anti")
    cols = ["website_pageview_id", "created_at", "website_session_id", "user_id", "pageview_url"]
    return Split(clean.select(*cols, "page_path"), bad.select(*cols))


def split_orders(raw: DataFrame) -> Split:
    """Orders with a time, non-negative money and at least one line, one per id."""
    valid = (F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
             & (F.col("price_usd") >= 0) & (F.col("cogs_usd") >= 0) & (F.col("items_purchased") >= 1))
    valid = F.coalesce(valid, F.lit(False))
    return Split(raw.where(valid).dropDuplicates(["order_id"]), raw.where(~valid))


def split_items(raw: DataFrame, orders: DataFrame) -> Split:
    """Lines of known orders with a non-negative price, one per id."""
    lines = raw.dropDuplicates(["order_item_id"])
    known = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_known", F.lit(True))
    tagged = lines.join(known, "order_id", "left")
    ok = F.col("_known").isNotNull() & F.coalesce(F.col("price_usd") >= 0, F.lit(False))
    return Split(tagged.where(ok).select(*raw.columns), tagged.where(~ok).select(*raw.columns))


def split_refunds(raw: DataFrame, items: DataFrame) -> Split:
    """Refunds of known lines, one per id, with the line's order and an over-refund flag."""
    refunds = raw.dropDuplicates(["order_item_refund_id"])
    lines = items.dropDuplicates(["order_item_id"]).select(
        "order_item_id", F.col("order_id").alias("_line_order"), F.col("price_usd").alias("_price"))
    totals = line_refunds(refunds)
    joined = refunds.join(lines, "order_item_id", "left")
    clean = (joined.where(F.col("_line_order").isNotNull())
             .join(totals, "order_item_id", "left")
             .select("order_item_refund_id", "created_at", "order_item_id",
                     F.col("_line_order").alias("order_id"), "refund_amount_usd",
                     (F.col("refund_total") > F.col("_price")).alias("over_refund")))
    return Split(clean, joined.where(F.col("_line_order").isNull()).select(*raw.columns))


def split_products(raw: DataFrame) -> Split:
    """Products, one per id, names trimmed of surrounding white space."""
    clean = (raw.where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"])
             .withColumn("product_name", F.regexp_replace("product_name", r"^\s+|\s+$", "")))
    return Split(clean, raw.where(F.col("product_id").isNull()))


def _write(split: Split, out_path: str, name: str) -> None:
    split.clean.write.mode("overwrite").parquet(f"{out_path}/{name}")
    split.quarantine.write.mode("overwrite").parquet(f"{out_path}/quarantine/{name}")


def _out(spark: SparkSession, out_path: str | None) -> str:
    return out_path or new_work_dir(spark, "ingest")


def ingest_website_sessions(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load raw visits into ``<out>/website_sessions``; bad rows to ``<out>/quarantine``."""
    out = _out(spark, out_path)
    _write(split_sessions(read_table(spark, raw_path, "website_sessions")), out, "website_sessions")
    return spark.read.parquet(f"{out}/website_sessions")


def ingest_website_pageviews(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load raw page views of known visits into ``<out>/website_pageviews``."""
    out = _out(spark, out_path)
    split = split_pageviews(read_table(spark, raw_path, "website_pageviews"),
                            read_table(spark, raw_path, "website_sessions"))
    _write(split, out, "website_pageviews")
    return spark.read.parquet(f"{out}/website_pageviews")


def ingest_shop_orders(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load valid raw orders into ``<out>/shop_orders``."""
    out = _out(spark, out_path)
    _write(split_orders(read_table(spark, raw_path, "shop_orders")), out, "shop_orders")
    return spark.read.parquet(f"{out}/shop_orders")


def ingest_order_items(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load raw lines of known orders into ``<out>/order_items``."""
    out = _out(spark, out_path)
    split = split_items(read_table(spark, raw_path, "order_items"), read_table(spark, raw_path, "shop_orders"))
    _write(split, out, "order_items")
    return spark.read.parquet(f"{out}/order_items")


def ingest_order_item_refunds(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load raw refunds of known lines into ``<out>/order_item_refunds``."""
    out = _out(spark, out_path)
    split = split_refunds(read_table(spark, raw_path, "order_item_refunds"),
                          read_table(spark, raw_path, "order_items"))
    _write(split, out, "order_item_refunds")
    return spark.read.parquet(f"{out}/order_item_refunds")


def ingest_products(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load the product list into ``<out>/products``."""
    out = _out(spark, out_path)
    _write(split_products(read_table(spark, raw_path, "products")), out, "products")
    return spark.read.parquet(f"{out}/products")
