"""Loading one delivery of all six raw tables as a whole.

Each table is written once, split into folders by what became of its rows: those
loaded, and those set aside for each reason.  A row needs the row that it belongs
to, so a bad order takes its lines and their refunds with it.  The reporting facts
are then built from the loaded rows, so that they agree with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from plushmetrics.plans.facts import sales_fact, session_fact, write_sales_fact, write_session_fact
from plushmetrics.session import new_work_dir
from plushmetrics.sources.sinks import new_edition
from plushmetrics.sources.tables import TABLES, ShopTables, dedupe, read_table

LOADED = "loaded"

# Table -> the table that its rows belong to, by that table's id.  Owners come before what they own in TABLES.
OWNERS = {"website_pageviews": "website_sessions", "order_items": "shop_orders", "order_item_refunds": "order_items"}


def faults(name: str) -> dict[str, Column]:
    """Reasons to set a row of the table aside by its own values."""
    money = {"negative price": F.col("price_usd") < 0}
    return {"shop_orders": money | {"negative cost": F.col("cogs_usd") < 0, "no items": F.col("items_purchased") < 1},
            "order_items": money}.get(name, {})


def with_outcome(rows: DataFrame, name: str, owners: DataFrame | None) -> DataFrame:
    """``rows``, one per id, with ``outcome``: ``loaded``, or the first reason to set the row aside.

    ``owners`` are the loaded rows of the table that these belong to, if any.
    """
    reasons = [F.when(fault, F.lit(reason)) for reason, fault in faults(name).items()]
    columns = rows.columns
    if owners is not None:
        key = TABLES[OWNERS[name]][1]
        rows = rows.join(owners.select(key, F.lit(True).alias("_owned")), key, "left")
        reasons.append(F.when(F.col("_owned").isNull(), F.lit(f"not in {OWNERS[name]}")))
    return rows.select(*columns, F.coalesce(*reasons, F.lit(LOADED)).alias("outcome"))


def stored(spark: SparkSession, edition: str, name: str) -> DataFrame:
    """All rows of a table in a loaded delivery, with their ``outcome``."""
    return spark.read.schema(StructType([*TABLES[name][0]]).add("outcome", StringType())).parquet(f"{edition}/{name}")


def clean_table(spark: SparkSession, edition: str, name: str) -> DataFrame:
    """The loaded rows of a table; only their folder is read."""
    return stored(spark, edition, name).where(F.col("outcome") == LOADED).drop("outcome")


def clean_shop(spark: SparkSession, edition: str) -> ShopTables:
    """The six clean tables of a loaded delivery, ready for any analysis."""
    return ShopTables.from_frames(*(clean_table(spark, edition, name) for name in TABLES), unique=True)


def load_account(spark: SparkSession, raw_path: str, edition: str) -> DataFrame:
    """Per table: rows received, copies among them, rows set aside and rows loaded."""
    def account(name: str) -> DataFrame:
        received = read_table(spark, raw_path, name).agg(F.count(F.lit(1))).scalar()
        loaded = F.count_if(F.col("outcome") == LOADED)
        return stored(spark, edition, name).agg(
            F.count(F.lit(1)).alias("kept"), loaded.alias("loaded")).select(
            F.lit(name).alias("table_name"), received.alias("received"), (received - F.col("kept")).alias("copies"),
            (F.col("kept") - F.col("loaded")).alias("set_aside"), "loaded")
    return reduce(DataFrame.unionByName, map(account, TABLES))


WAREHOUSE_LOAD_SQL = """
WITH s AS (SELECT DISTINCT ON (website_session_id) * FROM website_sessions),
v AS (SELECT DISTINCT ON (website_pageview_id) * FROM website_pageviews),
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
i AS (SELECT DISTINCT ON (order_item_id) * FROM order_items),
r AS (SELECT DISTINCT ON (order_item_refund_id) * FROM order_item_refunds),
lo AS (SELECT order_id FROM o WHERE NOT COALESCE(price_usd < 0 OR cogs_usd < 0 OR items_purchased < 1, FALSE)),
li AS (SELECT order_item_id FROM i SEMI JOIN lo USING (order_id) WHERE NOT COALESCE(price_usd < 0, FALSE)),
n AS (
  SELECT 'website_sessions' AS table_name, (SELECT COUNT(*) FROM website_sessions) AS received,
         (SELECT COUNT(*) FROM s) AS kept, (SELECT COUNT(*) FROM s) AS loaded
  UNION ALL SELECT 'website_pageviews', (SELECT COUNT(*) FROM website_pageviews), (SELECT COUNT(*) FROM v),
         (SELECT COUNT(*) FROM v SEMI JOIN s USING (website_session_id))
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM o), (SELECT COUNT(*) FROM lo)
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM i), (SELECT COUNT(*) FROM li)
  UNION ALL SELECT 'order_item_refunds', (SELECT COUNT(*) FROM order_item_refunds), (SELECT COUNT(*) FROM r),
         (SELECT COUNT(*) FROM r SEMI JOIN li USING (order_item_id))
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(DISTINCT product_id) FROM products),
         (SELECT COUNT(DISTINCT product_id) FROM products))
SELECT table_name, received, received - kept AS copies, kept - loaded AS set_aside, loaded FROM n
"""


def warehouse_load(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load a delivery below ``out_path`` and return the account of its rows, one row per table.

    Writes the six tables split by outcome, ``session_fact``, ``sales_fact`` and the
    account as one edition: a failed load leaves the last one in use, and loading a
    delivery again gives the same tables.  Columns stay as delivered.
    """
    with new_edition(spark, out_path or new_work_dir(spark, "warehouse")) as edition:
        for name in TABLES:
            owners = clean_table(spark, edition, OWNERS[name]) if name in OWNERS else None
            rows = with_outcome(dedupe(read_table(spark, raw_path, name), name), name, owners)
            rows.write.partitionBy("outcome").parquet(f"{edition}/{name}")
        shop = clean_shop(spark, edition)
        write_session_fact(session_fact(shop), f"{edition}/session_fact")
        write_sales_fact(sales_fact(shop), f"{edition}/sales_fact")
        load_account(spark, raw_path, edition).write.parquet(f"{edition}/account")
    return spark.read.parquet(f"{edition}/account")
