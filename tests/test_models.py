"""Learned models find what was planted in made-up tables."""

from datetime import datetime, timedelta
from decimal import Decimal as D
from plushmetrics.plans.models import conversion_propensity_model, customer_kmeans_segments, daily_orders_forecast, refund_risk_model
from plushmetrics.plans.report import shop_analysis_report
from tests.test_decisions import shop


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def test_conversion_follows_the_channel(shop):
    sessions = [dict(website_session_id=i, created_at=datetime(2014, 1, 1) + timedelta(hours=7 * i), device_type="mobile",
                     utm_source="good" if i % 2 else "bad", utm_campaign=f"campaign {i}") for i in range(1600)]
    orders = [dict(order_id=i, website_session_id=i) for i in range(1600) if i % 2 and i % 10 != 5 or i % 20 == 0]
    scored = {r.website_session_id: r.probability for r in conversion_propensity_model(
        shop(sessions=sessions, orders=orders), "2014-10-01").collect()}
    assert set(scored) == {s["website_session_id"] for s in sessions if s["created_at"] >= datetime(2014, 10, 1)}
    assert abs(mean(p for i, p in scored.items() if i % 2) - 0.8) < 0.1
    assert abs(mean(p for i, p in scored.items() if i % 2 == 0) - 0.1) < 0.1


def test_refund_risk_follows_the_product(shop):
    at = lambda i: datetime(2014, 1, 1) + timedelta(hours=7 * i)
    orders = [dict(order_id=i, created_at=at(i)) for i in range(1600)]
    items = [dict(order_item_id=i, order_id=i, created_at=at(i), product_id=1 + i % 2, price_usd=D(10)) for i in range(1600)]
    refunds = [dict(order_item_refund_id=i, order_item_id=i, refund_amount_usd=D(1)) for i in range(1600) if i % 2 and i % 6 != 1]
    scored = refund_risk_model(shop(orders=orders, items=items, refunds=refunds), "2014-10-01").collect()
    assert abs(mean(r.probability for r in scored if r.order_item_id % 2) - 0.67) < 0.1
    assert mean(r.probability for r in scored if r.order_item_id % 2 == 0) < 0.05
    assert all(r.refunded == (r.order_item_id % 2 and r.order_item_id % 6 != 1) for r in scored)


def test_segments_part_frequent_buyers_from_others(shop):
    orders = [dict(order_id=100 * user + k, user_id=user, price_usd=D(20 + user % 3), created_at=datetime(2014, 12 if user < 20 else 2, 1 + k))
              for user in range(60) for k in range(20 if user < 20 else 1)]
    segments = {r.user_id: r.segment for r in customer_kmeans_segments(shop(orders=orders), k=2).collect()}
    assert len(segments) == 60
    assert {segments[u] for u in range(20)}.isdisjoint({segments[u] for u in range(20, 60)})


def test_forecast_keeps_the_weekly_pattern(shop):
    days = [datetime(2013, 1, 1) + timedelta(days=d) for d in range(730)]
    usual = lambda day: 12 if day.weekday() >= 5 else 4
    orders = [dict(order_id=100 * d + k, created_at=day) for d, day in enumerate(days) for k in range(usual(day))]
    found = daily_orders_forecast(shop(orders=orders), "2015-01-01").collect()
    assert len(found) == 28
    assert all(abs(r.forecast - usual(r.date)) < 0.1 * usual(r.date) for r in found)
