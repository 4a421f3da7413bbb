"""First and last touch on a made-up shop; Markov attribution: the solver on a hand-worked chain, and the whole job's laws."""

from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest

from plushmetrics.operators.markov import removal_effects
from plushmetrics.plans.attribution import first_last_touch_attribution, journey_transitions, markov_channel_attribution
from plushmetrics.sources.tables import load_shop
from tests.test_decisions import shop


def test_removal_effects_hand_worked():
    # Journeys: start>a>conversion, start>b>null, start>a>b>conversion.
    # P = 2/3 * 3/4 + 1/3 * 1/2 = 2/3; without a: 1/6; without b: 1/3.
    pdf = pd.DataFrame({
        "from_state": ["start", "start", "a", "a", "b", "b"],
        "to_state": ["a", "b", "conversion", "b", "null", "conversion"],
        "transitions": [2, 1, 1, 1, 1, 1],
    })
    out = removal_effects(pdf).set_index("channel")
    assert out.loc["a", "removal_effect"] == pytest.approx(0.75)
    assert out.loc["b", "removal_effect"] == pytest.approx(0.5)
    assert out.loc["a", "attributed_orders"] == pytest.approx(1.2)
    assert out.loc["b", "attributed_orders"] == pytest.approx(0.8)


def _brute_force_transitions(t):
    """Walk every visitor's journey in plain Python."""
    sessions = t.sessions.where("user_id IS NOT NULL").toPandas()
    converted = set(t.orders.where("website_session_id IS NOT NULL").toPandas()["website_session_id"])
    src = sessions["utm_source"].str.strip().str.lower()
    sessions["channel"] = src.where(src.notna() & (src != ""), "direct")
    counts = {}
    for _, g in sessions.sort_values(["created_at", "website_session_id"]).groupby("user_id"):
        prev, end = "start", "null"
        for sid, ch in zip(g["website_session_id"], g["channel"]):
            counts[(prev, ch)] = counts.get((prev, ch), 0) + 1
            prev = ch
            if sid in converted:
                end = "conversion"
                break
        counts[(prev, end)] = counts.get((prev, end), 0) + 1
    return counts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transitions_match_brute_force(spark, request, which):
    t = load_shop(spark, request.getfixturevalue(which))
    got = {(r.from_state, r.to_state): r.transitions for r in journey_transitions(t).collect()}
    assert got == _brute_force_transitions(t)


def test_attributed_orders_sum_to_conversions(spark, sf001):
    t = load_shop(spark, sf001)
    conversions = sum(r.transitions for r in journey_transitions(t).collect() if r.to_state == "conversion")
    rows = markov_channel_attribution(t).collect()
    assert rows and sum(r.attributed_orders for r in rows) == pytest.approx(conversions)
    assert all(0 <= r.removal_effect <= 1 for r in rows)


def test_touches_across_months_without_broadcasts(shop):
    visit = lambda i, user, month, source: dict(website_session_id=i, user_id=user, created_at=datetime(2014, month, 1), utm_source=source)
    order = lambda i, user, month, visit: dict(order_id=i, user_id=user, created_at=datetime(2014, month, 2), website_session_id=visit, price_usd=Decimal(10 ** i))
    found = first_last_touch_attribution(shop(
        sessions=[visit(1, 7, 1, " Ads "), visit(2, 7, 2, None), visit(2, 7, 2, None), visit(3, 7, 6, "mail"), visit(4, None, 3, "news"), visit(5, 8, 9, "ads")],
        orders=[order(0, 7, 4, None), order(0, 7, 4, None),  # the last visit before is two months older
                order(1, 7, 6, 99), order(2, 7, 7, 1), order(3, 7, 3, 4),  # an unknown visit, an old one, one without a user
                order(4, 8, 8, None), order(5, None, 8, 1)]))  # before the first visit; no user
    assert {(r.model, r.channel): (r.orders, int(r.revenue)) for r in found.collect()} == {
        ("first", "ads"): (4, 1111), ("first", "unknown"): (1, 10000), ("last", "direct"): (1, 1), ("last", "mail"): (1, 10),
        ("last", "ads"): (1, 100), ("last", "news"): (1, 1000), ("last", "unknown"): (1, 10000)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
