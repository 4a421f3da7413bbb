"""Ingest jobs: laws on the dirty copy of the tables, and re-runs."""

import pytest
from pyspark.sql import functions as F

from plushmetrics.sources import ingest
from plushmetrics.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, odd):
    return lambda name: read_table(spark, odd, name)


def _ids(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_sessions(spark, odd, raw, tmp_path):
    out = ingest.ingest_website_sessions(spark, odd, str(tmp_path))
    ids = _ids(out, "website_session_id")
    sessions = raw("website_sessions")
    valid = sessions.where("website_session_id IS NOT NULL AND created_at IS NOT NULL")
    assert len(ids) == len(set(ids)) == valid.select("website_session_id").distinct().count()
    assert out.where(F.col("utm_source") != F.lower(F.trim("utm_source"))).count() == 0
    assert out.where(F.col("utm_source") == "").count() == 0
    # Untouched columns keep their values, including case and length.
    joined = out.alias("a").join(valid.dropDuplicates(["website_session_id"]).alias("b"), "website_session_id")
    for c in ["utm_campaign", "utm_content", "device_type", "http_referer", "user_id", "is_repeat_session"]:
        assert joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0
    again = ingest.ingest_website_sessions(spark, odd, str(tmp_path))
    assert again.count() == len(ids)


def test_sessions_extra_copies_change_nothing(spark, raw):
    sessions = raw("website_sessions")
    once = ingest.split_sessions(sessions).clean
    twice = ingest.split_sessions(sessions.unionByName(sessions.limit(500))).clean
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_pageviews(spark, odd, raw, tmp_path):
    out = ingest.ingest_website_pageviews(spark, odd, str(tmp_path))
    ids = _ids(out, "website_pageview_id")
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/website_pageviews")
    distinct = raw("website_pageviews").select("website_pageview_id").distinct().count()
    assert len(ids) == len(set(ids))
    assert len(ids) + quarantined.count() == distinct
    assert out.where(F.col("page_path").contains("?") | (F.col("page_path") != F.lower("page_path"))).count() == 0
    known = raw("website_sessions").select("website_session_id")
    assert out.join(known, "website_session_id", "left_anti").count() == 0


def test_orders(spark, odd, raw, tmp_path):
    out = ingest.ingest_shop_orders(spark, odd, str(tmp_path))
    ids = _ids(out, "order_id")
    valid = raw("shop_orders").where("created_at IS NOT NULL AND price_usd >= 0 AND cogs_usd >= 0 AND items_purchased >= 1")
    assert len(ids) == len(set(ids)) == valid.select("order_id").distinct().count()


def test_items(spark, odd, raw, tmp_path):
    out = ingest.ingest_order_items(spark, odd, str(tmp_path))
    ids = _ids(out, "order_item_id")
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/order_items")
    assert len(ids) == len(set(ids))
    assert out.join(raw("shop_orders"), "order_id", "left_anti").count() == 0
    assert len(ids) + quarantined.count() == raw("order_items").select("order_item_id").distinct().count()


def test_refunds(spark, odd, raw, tmp_path):
    out = ingest.ingest_order_item_refunds(spark, odd, str(tmp_path))
    ids = _ids(out, "order_item_refund_id")
    assert len(ids) == len(set(ids))
    assert out.where(F.col("order_id").isNull()).count() == 0
    lines = raw("order_items").select("order_item_id", F.col("order_id").alias("line_order"), "price_usd")
    assert out.join(lines, "order_item_id").where(F.col("order_id") != F.col("line_order")).count() == 0
    totals = (raw("order_item_refunds").dropDuplicates(["order_item_refund_id"])
              .groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("t")).join(lines, "order_item_id")
              .select("order_item_id", (F.col("t") > F.col("price_usd")).alias("over")))
    assert out.join(totals, "order_item_id").where(F.col("over") != F.col("over_refund")).count() == 0


def test_products(spark, odd, tmp_path):
    out = ingest.ingest_products(spark, odd, str(tmp_path))
    names = _ids(out, "product_name")
    assert all(n == n.strip() for n in names)
    assert any(not n.isascii() for n in names)
