"""Moves from page to page within a visit, on a small made-up table."""

from datetime import datetime

from plushmetrics.plans.funnels import page_transition_matrix
from plushmetrics.sources.tables import load_shop
from tests.test_decisions import shop


def view(i, visit, hour, url):
    return dict(website_pageview_id=i, website_session_id=visit, created_at=hour and datetime(2014, 3, 9, hour), pageview_url=url)


VIEWS = [view(2, 1, 1, "/cart"), view(1, 1, 1, "/home"), view(1, 1, 1, "/home"), view(3, 1, 9, "/home/"),  # hours apart
         view(4, 2, 5, "/home"), view(5, 2, 4, None), view(6, 2, 3, "/cart"),  # a view without a page
         view(7, 3, 5, "/cart"), view(8, 3, 6, None),
         view(9, None, 5, "/home"), view(10, None, None, "/cart")]  # without a visit, and without a time: the earliest


def test_each_view_moves_to_the_next(shop):
    found = {(r.from_page, r.to_page): (r.transitions, round(r.probability, 4)) for r in page_transition_matrix(shop(pageviews=VIEWS)).collect()}
    assert found == {("/home", "/cart"): (1, 0.25), ("/home", "(exit)"): (3, 0.75), (None, "(exit)"): (1, 1.0),
                     ("/cart", "/home"): (2, 0.5), ("/cart", None): (2, 0.5)}
    assert page_transition_matrix(shop()).count() == 0


def test_views_are_dealt_out_once(spark, sf001):
    plan = page_transition_matrix(load_shop(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("REPARTITION_BY_COL") == 1 and "Join" not in plan
