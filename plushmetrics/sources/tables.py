"""Schemas of the six shop tables and a bundle that loads them.

Raw deliveries can repeat a row: a re-delivered copy repeats every column of
the original, so one row per id is exactly the original data.  The bundle
offers both the raw frames (for ingest and data-quality jobs) and
deduplicated ones (for every analysis), deduplicating on the id so that a
later join or aggregation on that id reuses the same hash partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SESSIONS_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_repeat_session", T.IntegerType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("http_referer", T.StringType()),
])

PAGEVIEWS_SCHEMA = T.StructType([
    T.StructField("website_pageview_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("pageview_url", T.StringType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("primary_product_id", T.LongType()),
    T.StructField("items_purchased", T.IntegerType()),
    T.StructField("price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("is_primary_item", T.IntegerType()),
    T.StructField("price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

REFUNDS_SCHEMA = T.StructType([
    T.StructField("order_item_refund_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("refund_amount_usd", MONEY),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_url", T.StringType()),
    T.StructField("list_price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

# Table name -> (declared schema, id column that identifies copies).
TABLES: dict[str, tuple[T.StructType, str]] = {
    "website_sessions": (SESSIONS_SCHEMA, "website_session_id"),
    "website_pageviews": (PAGEVIEWS_SCHEMA, "website_pageview_id"),
    "shop_orders": (ORDERS_SCHEMA, "order_id"),
    "order_items": (ITEMS_SCHEMA, "order_item_id"),
    "order_item_refunds": (REFUNDS_SCHEMA, "order_item_refund_id"),
    "products": (PRODUCTS_SCHEMA, "product_id"),
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one raw table (``<base_path>/<name>.parquet``) with its declared schema."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """One row per id: copies repeat every column, so any row of an id is it."""
    _, key = TABLES[name]
    return df.dropDuplicates([key])


@dataclass
class ShopTables:
    """The six shop tables as raw frames, with deduplicated views on demand.

    ``unique`` says that the frames hold no copies, which saves removing them.
    """

    raw_sessions: DataFrame
    raw_pageviews: DataFrame
    raw_orders: DataFrame
    raw_items: DataFrame
    raw_refunds: DataFrame
    raw_products: DataFrame
    unique: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def _clean(self, name: str, raw: DataFrame) -> DataFrame:
        if self.unique:
            return raw
        if name not in self._cache:
            self._cache[name] = dedupe(raw, name)
        return self._cache[name]

    def _clean_where(self, name: str, raw: DataFrame, condition: Column) -> DataFrame:
        # Copies repeat every column, so a row condition holds for every copy
        # of an id or for none.  Filtering before the deduplication gives the
        # same rows, lets the condition reach the parquet scan (row-group
        # skipping on time ranges) and shuffles only the rows that are kept.
        return raw.where(condition) if self.unique else dedupe(raw.where(condition), name)

    def sessions_where(self, condition: Column) -> DataFrame:
        """Deduplicated sessions satisfying a row condition."""
        return self._clean_where("website_sessions", self.raw_sessions, condition)

    def pageviews_where(self, condition: Column) -> DataFrame:
        """Deduplicated page views satisfying a row condition."""
        return self._clean_where("website_pageviews", self.raw_pageviews, condition)

    def orders_where(self, condition: Column) -> DataFrame:
        """Deduplicated orders satisfying a row condition."""
        return self._clean_where("shop_orders", self.raw_orders, condition)

    def refunds_where(self, condition: Column) -> DataFrame:
        """Deduplicated refunds satisfying a row condition."""
        return self._clean_where("order_item_refunds", self.raw_refunds, condition)

    @property
    def sessions(self) -> DataFrame:
        return self._clean("website_sessions", self.raw_sessions)

    @property
    def pageviews(self) -> DataFrame:
        return self._clean("website_pageviews", self.raw_pageviews)

    @property
    def orders(self) -> DataFrame:
        return self._clean("shop_orders", self.raw_orders)

    @property
    def items(self) -> DataFrame:
        # Line ids are unique on delivery; no deduplication shuffle is needed.
        return self.raw_items

    @property
    def refunds(self) -> DataFrame:
        return self._clean("order_item_refunds", self.raw_refunds)

    @property
    def products(self) -> DataFrame:
        return self.raw_products

    @classmethod
    def from_frames(cls, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                    items: DataFrame, refunds: DataFrame, products: DataFrame, unique: bool = False) -> "ShopTables":
        return cls(sessions, pageviews, orders, items, refunds, products, unique)


def load_shop(spark: SparkSession, base_path: str) -> ShopTables:
    """Lazily read the six tables stored as ``<base_path>/<table>.parquet``."""
    frames = [read_table(spark, base_path, name) for name in TABLES]
    return ShopTables.from_frames(*frames)
