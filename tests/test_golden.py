"""The seven analyses on a tiny hand-built shop, with answers worked out by hand.

All rows below are made up for the test; each one exercises a rule (a group
without orders, an order dated the next year, refunds of several kinds, NULL
users and sources, two orders in one visit).
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from plushmetrics.plans import clauses
from plushmetrics.sources.tables import (
    ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, PRODUCTS_SCHEMA, REFUNDS_SCHEMA, SESSIONS_SCHEMA, ShopTables)


def ts(s):
    return dt.datetime.fromisoformat(s)


SESSIONS = [  # id, created_at, user, repeat flag, source
    (1, "2012-03-19 08:00", 1, 0, "search_a"), (2, "2012-03-23 09:00", 2, 0, None),
    (3, "2012-03-26 10:00", 3, 0, "search_a"), (4, "2012-12-31 23:55", 4, 0, "search_b"),
    (5, "2014-01-01 00:00", 1, 1, "search_a"), (6, "2014-01-10 23:40", 5, 0, "search_a"),
    (7, "2014-01-11 00:05", 5, 1, None), (8, "2014-02-01 10:00", 6, 0, "search_a"),
    (9, "2014-02-05 09:00", 6, 1, "search_b"), (10, "2014-02-20 12:00", 6, 1, None),
    (11, "2014-03-01 12:00", 7, 0, "social"), (12, "2014-03-02 12:00", None, 0, None),
    (13, "2014-03-03 12:00", None, 0, None),
]
ORDERS = [  # id, created_at, session, user, price
    (1, "2012-03-19 08:10", 1, 1, "50.00"), (2, "2013-01-01 00:05", 4, 4, "50.00"),
    (3, "2014-01-01 00:10", 5, 1, "50.00"), (4, "2014-01-10 23:50", 6, 5, "80.00"),
    (5, "2014-01-11 00:10", 7, 5, "50.00"), (6, "2014-02-01 10:10", 8, 6, "50.00"),
    (7, "2014-02-05 09:10", 9, 6, "80.00"), (8, "2014-03-01 12:10", 11, 7, "30.00"),
    (9, "2014-03-01 12:20", 11, 7, "30.00"),
]
ITEMS = [  # id, order, price, cost, product, refunds
    (1, 1, "50.00", "20.00", 1, []), (2, 2, "50.00", "20.00", 1, []), (3, 3, "50.00", "20.00", 1, []),
    (4, 4, "50.00", "20.00", 1, ["50.00"]), (5, 4, "30.00", "10.00", 2, ["30.00"]),
    (6, 5, "50.00", "20.00", 1, ["50.00"]), (7, 6, "50.00", "20.00", 1, ["10.00", "5.00"]),
    (8, 7, "50.00", "20.00", 1, []), (9, 7, "30.00", "10.00", 2, []), (10, 8, "30.00", "10.00", 2, []),
]


def _shop(spark, sessions=SESSIONS, orders=ORDERS):
    s = spark.createDataFrame([(i, ts(c), u, f, src, None, None, None, None) for i, c, u, f, src in sessions],
                              SESSIONS_SCHEMA)
    order_time = {i: ts(c) for i, c, *_ in orders}
    o = spark.createDataFrame([(i, ts(c), sid, u, 1, 1, D(p), D("0.00")) for i, c, sid, u, p in orders], ORDERS_SCHEMA)
    it = spark.createDataFrame([(i, order_time[oid], oid, prod, 1, D(p), D(c)) for i, oid, p, c, prod, _ in ITEMS],
                               ITEMS_SCHEMA)
    refunds = [(n, order_time[oid], i, oid, D(a)) for n, (i, oid, a) in enumerate(
        ((i, oid, a) for i, oid, _, _, _, rs in ITEMS for a in rs), start=1)]
    r = spark.createDataFrame(refunds, REFUNDS_SCHEMA)
    p = spark.createDataFrame([(1, ts("2012-03-19 00:00"), "bear", "/bear", D("50.00"), D("20.00")),
                               (2, ts("2012-03-19 00:00"), "rabbit", "/rabbit", D("30.00"), D("10.00"))],
                              PRODUCTS_SCHEMA)
    pv = spark.createDataFrame([], PAGEVIEWS_SCHEMA)
    return ShopTables.from_frames(s, pv, o, it, r, p)


def rows(df):
    return [tuple(float(v) if isinstance(v, D) else v for v in r) for r in df.collect()]


@pytest.fixture(scope="module")
def shop(spark):
    return _shop(spark)


# Buyers without a user id, and one whose only order names no visit.
UNKNOWN_BUYERS = [(10, "2014-03-02 12:10", 12, None, "20.00"), (11, "2014-03-03 12:10", 13, None, "20.00"),
                  (12, "2014-03-04 12:10", None, 8, "20.00")]


@pytest.fixture(scope="module")
def with_unknown(spark):
    return _shop(spark, orders=ORDERS + UNKNOWN_BUYERS)


def test_segments_joined_back_to_orders(with_unknown):
    new, repeat = "New Customer", "Repeat Customer"  # buyers and visits that are NULL match nothing
    assert sorted(rows(clauses.join_aggregate_back(with_unknown)), key=lambda r: r[2]) == [
        (new, 1, 3, 5, "search_a"), (repeat, 5, 4, 6, "search_a"), (repeat, 5, 5, 7, None), (repeat, 6, 6, 8, "search_a"),
        (repeat, 6, 7, 9, "search_b"), (new, 7, 8, 11, "social"), (new, 7, 9, 11, "social")]


def test_first_and_second_purchase(with_unknown):
    pairs = [(5, 6, "2014-01-10 23:50", 7, "2014-01-11 00:10", 1), (6, 8, "2014-02-01 10:10", 9, "2014-02-05 09:10", 4),
             (7, 11, "2014-03-01 12:10", 11, "2014-03-01 12:20", 0)]
    assert sorted(rows(clauses.join_self_ranked(with_unknown))) == [(u, a, ts(x), b, ts(y), n) for u, a, x, b, y, n in pairs]


def test_visits_of_returning_visitors(with_unknown):
    assert sorted(r.website_session_id for r in clauses.join_semi(with_unknown).collect()) == [6, 7, 8, 9, 10]


def test_visits_with_orders_lines_and_refunds(shop):
    found = sorted(((r[0], *r[3:]) for r in rows(clauses.join_left_chain(shop)) if r[0] in (6, 8, 10, 11)), key=str)
    assert found == sorted([(6, 4, 4, 50.0, 1, 50.0), (6, 4, 5, 30.0, 2, 30.0), (8, 6, 7, 50.0, 4, 10.0), (8, 6, 7, 50.0, 5, 5.0),
                            (10, None, None, None, None, None), (11, 8, 10, 30.0, None, None), (11, 9, None, None, None, None)], key=str)


HOURLY = [("2013-09-15 10:00", 3), ("2013-09-16 10:00", 6), ("2013-09-17 14:00", 4),
          ("2013-09-23 10:30", 5), ("2013-11-15 00:00", 1), ("2013-11-15 09:00", 2)]
