"""Loading whole deliveries: the account of rows, what is set aside and why, and failed or repeated loads."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from plushmetrics.plans import warehouse
from plushmetrics.plans.warehouse import clean_table, stored, warehouse_load
from plushmetrics.sources.sinks import last_edition
from plushmetrics.sources.tables import TABLES
from tests.compare import assert_same

AT = datetime(2014, 1, 1, 10)


def deliver(spark, folder, **tables):
    """Writes made-up rows as a delivery; tables not named are empty, columns not named are NULL."""
    for name, (schema, _) in TABLES.items():
        rows = [tuple({"created_at": AT, **row}.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_and_facts(spark, request, which, tmp_path):
    path = request.getfixturevalue(which)
    account = warehouse_load(spark, path, str(tmp_path))
    assert_same(account, path, warehouse.WAREHOUSE_LOAD_SQL)
    loaded = {r.table_name: r.loaded for r in account.collect()}
    edition = last_edition(spark, str(tmp_path))
    for fact, table in (("session_fact", "website_sessions"), ("sales_fact", "order_items")):
        key = TABLES[table][1]
        ids = spark.read.parquet(f"{edition}/{fact}").select(key)
        assert ids.count() == ids.distinct().count() == loaded[table]


def test_bad_orders_take_their_lines_and_refunds(spark, tmp_path):
    order = lambda i, price=9, cost=1, items=1, visit=1: dict(
        order_id=i, price_usd=D(price), cogs_usd=D(cost), items_purchased=items, website_session_id=visit)
    line = lambda i, of, price=9: dict(order_item_id=i, order_id=of, price_usd=D(price), cogs_usd=D(1))
    refund = lambda i, of: dict(order_item_refund_id=i, order_item_id=of, refund_amount_usd=D(2))
    tables = dict(
        website_sessions=[dict(website_session_id=1)] * 3,
        website_pageviews=[dict(website_pageview_id=i, website_session_id=i, pageview_url="/") for i in (1, 2)],
        shop_orders=[order(1), order(2, price=-1), order(3, cost=-1), order(4, items=0), order(5, visit=None), order(6, visit=77), order(2, price=-1)],
        order_items=[line(1, 1), line(2, 2), line(3, 1, price=-3), line(4, 99), line(5, 5)],
        order_item_refunds=[refund(1, 1), refund(2, 2), refund(3, 3), refund(4, 98), refund(1, 1)])
    path = deliver(spark, tmp_path / "raw", **tables)
    out = str(tmp_path / "out")
    account = warehouse_load(spark, path, out)
    assert {r[0]: tuple(r)[1:] for r in account.collect()} == {
        "website_sessions": (3, 2, 0, 1), "website_pageviews": (2, 0, 1, 1), "shop_orders": (7, 1, 3, 3),
        "order_items": (5, 0, 3, 2), "order_item_refunds": (5, 1, 3, 1), "products": (0, 0, 0, 0)}
    first = last_edition(spark, out)
    assert {(r.order_item_id, r.outcome) for r in stored(spark, first, "order_items").collect()} == {
        (1, "loaded"), (5, "loaded"), (2, "not in shop_orders"), (3, "negative price"), (4, "not in shop_orders")}
    assert [r.net_revenue for r in spark.read.parquet(f"{first}/sales_fact").orderBy("order_item_id").collect()] == [7, 9]

    again = warehouse_load(spark, path, out)
    second = last_edition(spark, out)
    assert second != first and rows_of(again) == rows_of(account)
    for name in TABLES:
        assert rows_of(clean_table(spark, first, name)) == rows_of(clean_table(spark, second, name))

    more = deliver(spark, tmp_path / "more", **{name: rows + rows[:1] for name, rows in tables.items()})
    changed = {r[0]: tuple(r)[1:] for r in warehouse_load(spark, more, str(tmp_path / "other")).collect()}
    for r in account.collect():
        extra = int(r.table_name != "products")
        assert changed[r.table_name] == (r.received + extra, r.copies + extra, r.set_aside, r.loaded)


def test_failed_load_leaves_the_last_tables(spark, tmp_path, monkeypatch):
    path = deliver(spark, tmp_path / "raw", website_sessions=[dict(website_session_id=1)])
    warehouse_load(spark, path, str(tmp_path / "out"))
    before = last_edition(spark, str(tmp_path / "out"))

    def fail(shop):
        raise RuntimeError("made up")

    monkeypatch.setattr(warehouse, "sales_fact", fail)
    with pytest.raises(RuntimeError):
        warehouse_load(spark, path, str(tmp_path / "out"))
    assert last_edition(spark, str(tmp_path / "out")) == before
