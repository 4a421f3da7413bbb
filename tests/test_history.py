"""What was known at each visit, worked out on small made-up tables."""

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from plushmetrics.plans.history import visit_history_features
from plushmetrics.sources.tables import load_shop
from tests.test_decisions import shop

START = datetime(2014, 3, 9, 1, 30)  # clocks change in New York half an hour later


def at(hours):
    return START + timedelta(hours=hours)


def visit(i, hours, user=1, source=None):
    return dict(website_session_id=i, created_at=at(hours), user_id=user, utm_source=source)


def order(i, hours, visit, user=1):
    return dict(order_id=i, created_at=at(hours), user_id=user, website_session_id=visit, price_usd=D(50))


SESSIONS = [visit(1, 0, source=" Ads"), visit(2, 2, source=""), visit(3, 2, source="mail"), visit(3, 2, source="mail"),
            visit(4, 50.5), visit(5, 100), visit(6, 9, user=None), visit(7, 8, user=None)]
ORDERS = [order(1, 2, 1), order(1, 2, 1), order(2, 60, None), order(3, 9, 6, user=None)]
ITEMS = [dict(order_item_id=i, order_id=i) for i in (1, 2, 3)]
REFUNDS = [dict(order_item_refund_id=i, order_item_id=line, created_at=at(hours), refund_amount_usd=D(amount))
           for i, line, hours, amount in [(1, 1, 50.5, 5), (2, 1, 50, 7), (2, 1, 50, 7), (3, 2, 1, 20), (4, 3, 9, 1)]]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_only_earlier_events_count(spark, shop, zone):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {r[0]: tuple(r)[3:] for r in visit_history_features(
            shop(sessions=SESSIONS, orders=ORDERS, items=ITEMS, refunds=REFUNDS)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    assert found == {
        1: (0, None, None, 0, 0, True),
        2: (1, 7200, "ads", 0, 0, False),  # the order and visit 3 came at the same moment
        3: (1, 7200, "ads", 0, 0, False),
        4: (3, 174600, "mail", 1, 43, False),  # the refund of 5 came at the same moment
        5: (4, 178200, "direct", 2, 68, False),  # a refund dated before its order counts from the order
        6: (0, None, None, 0, 0, True), 7: (0, None, None, 0, 0, False)}


def test_later_events_change_nothing_but_the_label(shop):
    rows = lambda **tables: {r[0]: tuple(r)[:8] for r in visit_history_features(shop(**tables)).collect()}
    whole = rows(sessions=SESSIONS, orders=ORDERS, items=ITEMS, refunds=REFUNDS)
    until = [s for s in SESSIONS if s["created_at"] <= at(50.5)]
    earlier = rows(sessions=until, orders=[o for o in ORDERS if o["created_at"] < at(50.5)], items=ITEMS,
                   refunds=[r for r in REFUNDS if r["created_at"] < at(50.5)])
    assert earlier == {i: whole[i] for i in earlier} and len(earlier) == 6


def test_a_visit_without_a_time_only_counts_for_later_ones(shop):
    untimed = dict(visit(1, 0, source="mail"), created_at=None), dict(order(1, 0, 1), created_at=None)
    found = visit_history_features(shop(sessions=[untimed[0], visit(2, 5), visit(3, 5, user=2)], orders=[untimed[1]])).collect()
    assert {r[0]: tuple(r)[3:] for r in found} == {2: (1, None, "mail", 1, 50, False), 3: (0, None, None, 0, 0, False)}


def test_each_visit_is_sent_once(spark, sf001):
    plan = visit_history_features(load_shop(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan  # no second row for each visit
    assert plan.index("Union") < plan.index("Window") < plan.index("_ordered")  # buyers are looked up before visits are dealt out anew
