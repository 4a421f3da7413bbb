"""Filtering raw rows before deduplication gives the same rows as filtering after it."""

from pyspark.sql import functions as F

from plushmetrics.sources.tables import load_shop


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_filtered_tables_equal_filter_after_dedupe(spark, odd):
    t = load_shop(spark, odd)
    since = F.col("created_at") >= F.lit("2014-01-01").cast("timestamp_ntz")
    assert _rows(t.sessions_where(since)) == _rows(t.sessions.where(since))
    assert _rows(t.orders_where(since & F.col("user_id").isNotNull())) == \
        _rows(t.orders.where(since & F.col("user_id").isNotNull()))
    assert _rows(t.refunds_where(since)) == _rows(t.refunds.where(since))
    assert _rows(t.pageviews_where(since)) == _rows(t.pageviews.where(since))


def test_dedupe_leaves_one_row_per_id(spark, odd):
    t = load_shop(spark, odd)
    for df, key in [(t.sessions, "website_session_id"), (t.orders, "order_id"),
                    (t.refunds, "order_item_refund_id"), (t.pageviews, "website_pageview_id")]:
        assert df.count() == df.select(key).distinct().count()
