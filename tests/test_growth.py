"""Open visits, returning visitors, growth, audiences, paths and prices, with worked answers on made-up tables."""

import itertools
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import numpy as np
import pytest

from plushmetrics.functions.expressions import page_path
from plushmetrics.plans.approx import channel_audience_overlap
from plushmetrics.plans.customers import acquired_visitor_value
from plushmetrics.plans.funnels import frequent_page_paths, landing_page_revenue_interval
from plushmetrics.plans.kpis import revenue_bridge, revenue_growth_drivers
from plushmetrics.plans.products import product_price_history, refund_reserve
from plushmetrics.plans.report import dashboard_refresh
from plushmetrics.plans.traffic import visitor_return_curve
from plushmetrics.sources.sinks import publish, published
from plushmetrics.sources.tables import load_shop
from tests.test_decisions import shop


def view(i, visit, at, url="/home"):
    return dict(website_pageview_id=i, website_session_id=visit, created_at=datetime.fromisoformat(at), pageview_url=url)


def test_return_curve_allows_for_short_watching(shop):
    days = {1: [0, 1, 3], 2: [0, 4], 3: [0], 4: [8], 5: [2, 2], None: [0, 20]}
    sessions = [dict(website_session_id=100 * (u or 0) + k, user_id=u, created_at=datetime(2014, 1, 1, 12) + timedelta(days=day, hours=k))
                for u, seen in days.items() for k, day in enumerate(seen)]
    found = [tuple(r) for r in visitor_return_curve(shop(sessions=sessions)).orderBy("days").collect()]
    # Visitor 4 was never watched for a day; visitor 3 was for eight.
    assert [r[:3] for r in found] == [(0, 5, 1), (1, 3, 1), (4, 2, 1)]
    assert [r[3] for r in found] == pytest.approx([20, 100 * (1 - 4 / 5 * 2 / 3), 100 * (1 - 4 / 5 * 2 / 3 / 2)])


def test_growth_effects_add_up(shop):
    sessions = [dict(website_session_id=i, created_at=datetime(2013 + (i > 4), 2, 1)) for i in range(1, 11)]
    orders = [dict(order_id=i, website_session_id=s, price_usd=D(p)) for i, (s, p) in enumerate([(1, 50), (5, 60), (6, 60), (6, 60)])]
    before, now = (r.asDict() for r in revenue_growth_drivers(shop(sessions=sessions, orders=orders)).orderBy("year").collect())
    assert before["net_revenue"] == 50 and before["revenue_change"] is None and before["traffic_effect"] is None
    # 4 sessions, 1 order, 50 dollars; then 6, 3 and 180.
    assert [now[c] for c in ("revenue_change", "traffic_effect", "conversion_effect", "order_value_effect")] == [130, 25, 75, 30]


def test_bridge_and_published_tables(spark, sf001):
    bridge = dashboard_refresh(spark, sf001)
    edition = bridge.inputFiles()[0].split("/revenue_bridge/")[0]
    table = lambda name, amount: {(r.year, r.month): r.total for r in spark.read.parquet(f"{edition}/{name}").groupBy("year", "month")
                                  .agg({amount: "sum"}).toDF("year", "month", "total").collect()}
    marketing, executive = table("marketing_kpis", "net_revenue"), table("executive_kpis", "net_revenue")
    for r in bridge.collect():
        assert sum(r[2:7]) == r.executive_revenue
        assert r.marketing_revenue == marketing.get((r.year, r.month), 0) and r.executive_revenue == executive.get((r.year, r.month), 0)
    assert spark.read.parquet(f"{edition}/product_performance").count() and spark.read.parquet(f"{edition}/growth_summary").count()


def test_bridge_of_one_order_each(shop):
    at = lambda month: datetime(2014, month, 1)
    found = revenue_bridge(shop(
        sessions=[dict(website_session_id=1, created_at=at(1))],
        orders=[dict(order_id=1, website_session_id=1, created_at=at(2), price_usd=D(50)), dict(order_id=2, website_session_id=7, created_at=at(2), price_usd=D(9)),
                dict(order_id=3, created_at=at(3), price_usd=D(4))],
        items=[dict(order_item_id=1, order_id=1, price_usd=D(52)), dict(order_item_id=2, order_id=2, price_usd=D(9))],
        refunds=[dict(order_item_refund_id=1, order_item_id=1, refund_amount_usd=D(5))] * 2)).orderBy("month")
    assert [tuple(map(int, r)) for r in found.collect()] == [
        (2014, 1, 45, -45, 0, 0, 0, 0), (2014, 2, 0, 45, 9, 2, 0, 56), (2014, 3, 0, 0, 4, 0, -4, 0)]


def test_failed_edition_leaves_the_last_one(spark, tmp_path):
    publish(spark, str(tmp_path), {"a": spark.range(3), "b": spark.range(1)})
    with pytest.raises(Exception):
        publish(spark, str(tmp_path), {"a": spark.range(5), "b": spark.range(1).selectExpr("raise_error('made up')")})
    assert published(spark, str(tmp_path), "a").count() == 3
    publish(spark, str(tmp_path), {"a": spark.range(6)})
    assert published(spark, str(tmp_path), "a").count() == 6


def test_shared_visitors(shop):
    users = {" Search_A ": range(0, 3000), "search_a": range(100), "social": range(2000, 2600), None: [5], "idle": [None]}
    sessions = [dict(website_session_id=i, user_id=u, utm_source=source) for i, (source, u) in enumerate(
        (source, u) for source, seen in users.items() for u in seen)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in channel_audience_overlap(shop(sessions=sessions + sessions[:50])).collect()}
    assert found == {("direct", "search_a"): (1, 3000, 1), ("direct", "social"): (1, 600, 0), ("search_a", "social"): (3000, 600, 600)}


def test_paths_equal_counting_all_subsequences(shop):
    rng = np.random.default_rng(1)
    visits = [[rng.choice(["/home", "/a", "/b", "/cart"]) for _ in range(rng.integers(1, 7))] for _ in range(50)]
    views = [view(100 * v + (99 - k), v, f"2014-01-01 10:{k:02}", url + "/?x=1") for v, urls in enumerate(visits) for k, url in enumerate(urls)]
    every = Counter(path for urls in visits for path in {p for n in range(2, 8) for p in itertools.combinations(urls, n)})
    found = {r.path: (r.pages, r.visits, r.share) for r in frequent_page_paths(shop(pageviews=views + views[:9]), min_share=0.14).collect()}
    assert found == {" > ".join(p): (len(p), n, n / 50) for p, n in every.items() if n >= 7}


def test_revenue_interval(shop):
    views = [view(i, i, "2014-02-01", "/Home/" if i % 2 else "/lander-1") for i in range(2000)] + [view(9000, 9000, "2013-12-31"), view(9001, 9000, "2014-01-02")]
    orders = [dict(order_id=i, website_session_id=i, price_usd=D(40 + i % 3)) for i in range(1, 2000, 6)]
    tables = shop(pageviews=views, orders=orders)
    found = {r.landing_page: r for r in landing_page_revenue_interval(tables).collect()}
    assert tuple(found["/lander-1"])[1:] == (1000, 0.0, 0.0, 0.0)
    home, revenue = found["/home"], np.array([40 + i % 3 if i % 6 == 1 else 0 for i in range(1, 2000, 2)])
    h = 1.96 * revenue.std() / 1000 ** 0.5
    assert home.sessions == 1000 and home.revenue_per_session == pytest.approx(revenue.mean())
    assert abs(home.low - revenue.mean() + h) < h / 6 and abs(home.high - revenue.mean() - h) < h / 6
    assert [tuple(r) for r in landing_page_revenue_interval(tables).where("landing_page = '/home'").collect()] == [tuple(home)]


def test_price_periods(shop):
    prices = {1: [50, 50, 45], 2: [50], 5: [60, 50], 6: [60, 55, 55, 60], 8: [50]}
    items = [dict(order_item_id=10 * day + k, product_id=1, price_usd=D(p), created_at=datetime(2014, 11, day, k)) for day, sold in prices.items() for k, p in enumerate(sold)]
    found = [tuple(r) for r in product_price_history(shop(items=items)).orderBy("valid_from").collect()]
    assert found == [(1, date(2014, 11, 1), date(2014, 11, 4), D(50), 4, 1, D(5)), (1, date(2014, 11, 5), date(2014, 11, 7), D(60), 6, 3, D(20)),
                     (1, date(2014, 11, 8), None, D(50), 1, 0, D(0))]


def test_refunds_still_to_come(shop):
    at = lambda month, day: datetime(2014, month, day, 12)
    sold = {1: at(1, 1), 2: at(1, 31), 3: at(2, 9)}
    found = refund_reserve(shop(
        orders=[dict(order_id=i, created_at=when) for i, when in sold.items()] + [dict(order_id=4, created_at=at(2, 11))],
        items=[dict(order_item_id=i, order_id=i, price_usd=D(100)) for i in range(1, 6)],  # the last two don't count
        refunds=[dict(order_item_refund_id=1, order_item_id=1, created_at=at(1, 6), refund_amount_usd=D(30)),
                 dict(order_item_refund_id=2, order_item_id=2, created_at=at(1, 30), refund_amount_usd=D(12)),
                 dict(order_item_refund_id=3, order_item_id=5, created_at=at(2, 1), refund_amount_usd=D(50))]), as_of="2014-02-11").orderBy("month")
    # After no days 12 of 300 came back, after five 30 of 200; the sale of 9 February is two days old.
    assert [(r.month, r.sales, r.refunded) for r in found.collect()] == [(1, 200, 42), (2, 100, 0)]
    assert [x for r in found.collect() for x in r[4:]] == pytest.approx([0, 158, 15, 85])


def test_value_of_new_visitors(shop):
    start = datetime(2014, 1, 1, 12)
    seen = [(1, 0, "social"), (1, 40, None), (2, 20, "social"), (3, 35, "Social "), (None, 60, None)]
    sessions = [dict(website_session_id=i, user_id=u, utm_source=s, created_at=start + timedelta(days=d)) for i, (u, d, s) in enumerate(seen)]
    bought = [(1, 0, 40), (1, 30, 50), (1, 60, 90), (2, 19, 70), (2, 49, 20), (2, 50, 80), (3, 36, 60)]  # the last period isn't over
    orders = [dict(order_id=i, user_id=u, price_usd=D(p), created_at=start + timedelta(days=d)) for i, (u, d, p) in enumerate(bought)]
    found = acquired_visitor_value(shop(sessions=sessions, orders=orders)).orderBy("period")
    assert [tuple(r) for r in found.collect()] == [("social", 1, 2, 2, D(60), 30.0), ("social", 2, 1, 1, D(50), 80.0)]
