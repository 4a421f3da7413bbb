"""Behaviour of the clause queries that a row-set comparison cannot show.

The row sets themselves are compared with their SQL statements in
test_oracles.py.  Here: sort order, one row on empty input, midnight
counting, and a visitor holding most of the visits.  The small tables are
made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

from plushmetrics.plans import clauses
from plushmetrics.sources.tables import (
    ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, PRODUCTS_SCHEMA, REFUNDS_SCHEMA, SESSIONS_SCHEMA,
    ShopTables, load_shop)


def _tiny_shop(spark, sessions, orders=(), items=(), refunds=()):
    return ShopTables.from_frames(
        spark.createDataFrame(list(sessions), SESSIONS_SCHEMA),
        spark.createDataFrame([], PAGEVIEWS_SCHEMA),
        spark.createDataFrame(list(orders), ORDERS_SCHEMA),
        spark.createDataFrame(list(items), ITEMS_SCHEMA),
        spark.createDataFrame(list(refunds), REFUNDS_SCHEMA),
        spark.createDataFrame([], PRODUCTS_SCHEMA))


def _session(i, when, user, source=None, device="desktop"):
    return (i, dt.datetime.fromisoformat(when), user, 0, source, None, None, device, None)


def test_sort_ascending_is_ordered(spark, sf001):
    rows = [tuple(r) for r in clauses.sort_ascending(load_shop(spark, sf001)).collect()]
    keys = [r[:3] for r in rows]
    assert keys == sorted(keys) and len(rows) > 1


def test_sort_mixed_is_ordered(spark, sf001):
    rows = clauses.sort_mixed(load_shop(spark, sf001)).collect()
    keys = [(r["year"], -r["orders"], r["channel"]) for r in rows]
    assert keys == sorted(keys) and len(rows) > 1


def test_agg_global_gives_one_row_on_empty_input(spark, sf001):
    rows = clauses.agg_global(load_shop(spark, sf001), since_date="2999-01-01").collect()
    assert len(rows) == 1
    assert rows[0]["sessions"] == 0 and rows[0]["visitors"] == 0 and rows[0]["first_session_at"] is None


def test_day_difference_counts_midnights(spark):
    sold = dt.datetime(2014, 1, 10, 23, 50)
    shop = _tiny_shop(
        spark, [_session(1, "2014-01-10 23:40", 1)],
        orders=[(1, sold, 1, 1, 1, 1, D("50.00"), D("20.00"))],
        items=[(1, sold, 1, 1, 1, D("50.00"), D("20.00"))],
        refunds=[(1, dt.datetime(2014, 1, 11, 0, 10), 1, 1, D("50.00")),
                 (2, dt.datetime(2014, 1, 10, 23, 59), 1, 1, D("1.00"))])
    got = {r["order_item_refund_id"]: r["days_to_refund"] for r in clauses.day_difference(shop).collect()}
    assert got == {1: 1, 2: 0}


def test_window_row_number_with_one_visitor_holding_most_visits(spark):
    base = dt.datetime(2013, 12, 30)
    hot = [_session(i, (base + dt.timedelta(hours=7 * i)).isoformat(sep=" "), 42) for i in range(1, 301)]
    # Two visits at the same instant: the lower visit id comes first.
    cold = [_session(1001, "2014-01-05 10:00", 7), _session(1000, "2014-01-05 10:00", 7),
            _session(1002, "2014-01-05 11:00", None), _session(1003, "2014-01-04 11:00", None)]
    rows = clauses.window_row_number(_tiny_shop(spark, hot + cold)).collect()
    assert len(rows) == 304
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append((r["session_number"], r["created_at"], r["website_session_id"]))
    for seq in by_user.values():
        seq.sort()
        assert [n for n, *_ in seq] == list(range(1, len(seq) + 1))
        assert [(c, s) for _, c, s in seq] == sorted((c, s) for _, c, s in seq)
    assert [s for *_, s in sorted(by_user[7])] == [1000, 1001]
    assert [s for *_, s in sorted(by_user[None])] == [1003, 1002]


def test_case_no_else_leaves_non_buyers_unlabelled(spark):
    when = dt.datetime(2014, 2, 1, 10, 0)
    shop = _tiny_shop(
        spark, [_session(1, "2014-02-01 09:00", 1), _session(2, "2014-02-02 09:00", 1),
                _session(3, "2014-02-03 09:00", 2), _session(4, "2014-02-04 09:00", 3)],
        orders=[(1, when, 1, 1, 1, 1, D("50.00"), D("20.00")), (2, when, 2, 1, 1, 1, D("50.00"), D("20.00")),
                (3, when, 2, 1, 1, 1, D("50.00"), D("20.00")), (4, when, 3, 2, 1, 1, D("50.00"), D("20.00"))])
    got = {r["user_id"]: (r["purchase_sessions"], r["customer_type"]) for r in clauses.case_no_else(shop).collect()}
    assert got == {1: (2, "Repeat Customer"), 2: (1, "New Customer"), 3: (0, None)}
