"""Page tests, bid changes and product launches against hand-worked answers on small made-up tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from plushmetrics.plans.funnels import landing_page_ab_test, landing_page_bounce_rates
from plushmetrics.plans.products import product_launch_cannibalization
from plushmetrics.plans.traffic import channel_bid_sensitivity
from plushmetrics.sources.tables import ShopTables, load_shop


@pytest.fixture(scope="module")
def shop(spark, sf001):
    """Builds the shop from rows per table; tables not named are empty, columns not named are NULL."""
    real = load_shop(spark, sf001)
    names = {"sessions": real.raw_sessions, "pageviews": real.raw_pageviews, "orders": real.raw_orders,
             "items": real.raw_items, "refunds": real.raw_refunds, "products": real.raw_products}

    def build(**rows):
        return ShopTables.from_frames(*(
            spark.createDataFrame([tuple(row.get(c) for c in frame.columns) for row in rows.get(name, [])], frame.schema)
            for name, frame in names.items()))
    return build


def test_landing_pages_over_their_common_window(shop):
    def view(i, visit, day, url):
        return dict(website_pageview_id=i, website_session_id=visit, created_at=datetime(2013, 1, day), pageview_url=url)

    views = [view(1, 1, 1, "/lander-1"),  # before the other page had traffic
             view(2, 2, 2, "/lander-2/"), view(3, 3, 3, "/Lander-1?x=1"), view(3, 3, 3, "/Lander-1?x=1"),
             view(4, 4, 4, "/lander-1"), view(5, 4, 5, "/cart"), view(6, 5, 4, "/lander-2"),
             view(7, 6, 6, "/lander-1"), view(8, 7, 7, "/lander-2")]  # the last is after the window
    orders = [dict(order_id=1, website_session_id=4), dict(order_id=2, website_session_id=4)]
    found = {r.landing_page: tuple(r)[1:] for r in landing_page_ab_test(shop(pageviews=views, orders=orders)).collect()}
    # One of 3 against none of 2: (1/3 - 0) / sqrt(1/5 * 4/5 * (1/3 + 1/2)) = 0.9129
    assert found == {"/lander-1": (3, 2, Decimal("66.67"), 1, Decimal("33.33"), Decimal("0.9129")),
                     "/lander-2": (2, 2, Decimal("100.00"), 0, Decimal("0.00"), Decimal("-0.9129"))}
    alone = landing_page_ab_test(shop(pageviews=views[:1])).collect()
    assert [tuple(r)[1:] for r in alone] == [(0, 0, None, 0, None, None)] * 2


@pytest.mark.parametrize("analysis", [landing_page_ab_test, landing_page_bounce_rates])
def test_views_are_summed_up_per_visit_before_they_are_dealt_out(spark, sf001, analysis):
    plan = analysis(load_shop(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "REPARTITION" not in plan


def test_weeks_around_a_bid_change(shop):
    def visit(i, day, source, device):
        return dict(website_session_id=i, created_at=datetime(2014, 1, day, 23), utm_source=source, device_type=device)

    tables = shop(sessions=[visit(1, 7, " Ads ", "mobile"), visit(2, 8, "ads", "mobile"), visit(3, 22, "", None)],
                  orders=[dict(order_id=1, website_session_id=2)])
    found = {(r.channel, r.device_type, r.week): tuple(r)[3:] for r in channel_bid_sensitivity(tables, "2014-01-08").collect()}
    assert len(found) == 2 * 4
    assert found["ads", "mobile", -1] == (date(2014, 1, 1), 1, 0, Decimal("0.00"))
    assert found["ads", "mobile", 0] == (date(2014, 1, 8), 1, 1, Decimal("100.00"))
    assert found["ads", "mobile", 1] == (date(2014, 1, 15), 0, 0, None)
    assert found["direct", None, 2] == (date(2014, 1, 22), 1, 0, Decimal("0.00"))


def test_share_of_older_products_around_a_launch(shop):
    sales = [(1, datetime(2012, 12, 5), 1), (2, datetime(2013, 1, 5), 1), (3, datetime(2013, 1, 6), 2), (4, datetime(2013, 3, 1), 2)]
    tables = shop(orders=[dict(order_id=i, created_at=at, primary_product_id=p) for i, at, p in sales],
                  items=[dict(order_item_id=i, order_id=i, created_at=at, product_id=p) for i, at, p in sales]
                  + [dict(order_item_id=9, order_id=99, created_at=datetime(2011, 1, 1), product_id=2)])  # of no order
    found = sorted(tuple(r) for r in product_launch_cannibalization(tables).collect())
    assert found == [(2, 1, 2012, 12, -1, 1, Decimal("100.00")), (2, 1, 2013, 1, 0, 1, Decimal("50.00")),
                     (2, 1, 2013, 3, 2, 0, Decimal("0.00"))]
