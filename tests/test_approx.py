"""Approximate answers checked against exact ones, and the sample's laws."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import page_path
from plushmetrics.plans import approx
from plushmetrics.sources.tables import load_shop


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(spark, request):
    return load_shop(spark, request.getfixturevalue(request.param))


def test_daily_unique_visitors_within_error(tables):
    got = {(r.period, r.period_start): r.visitors for r in approx.approx_daily_unique_visitors(tables).collect()}
    pv = tables.pageviews.where("user_id IS NOT NULL")
    exact = {("day", r.d): r.n for r in pv.groupBy(F.to_date("created_at").alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    exact.update({("month", r.d): r.n for r in pv.groupBy(F.trunc(F.to_date("created_at"), "month").alias("d"))
                  .agg(F.count_distinct("user_id").alias("n")).collect()})
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert positions, got
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_order_value_percentiles_are_close_ranks(tables):
    orders = tables.orders.select(F.year("created_at").alias("y"), F.month("created_at").alias("m"), "price_usd").collect()
    by_month = collections.defaultdict(list)
    for r in orders:
        by_month[(r.y, r.m)].append(r.price_usd)
    rows = approx.approx_order_value_percentiles(tables).collect()
    assert len(rows) == len(by_month)
    for r in rows:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_month[(r.year, r.month)], q, v)


def test_heavy_hitters_bounds(tables):
    pages = [r.p for r in tables.raw_pageviews.select(page_path().alias("p")).collect()]
    exact = collections.Counter(pages)
    n = len(pages)
    got = {r.page: r.views for r in approx.approx_heavy_hitter_pages(tables).collect()}
    for page, c in exact.items():
        if c > 0.01 * n:
            assert page in got
    for page, v in got.items():
        assert exact[page] >= 0.005 * n
        assert abs(v - exact[page]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark, tables):
    # With few counters, counts are off by up to their share of the views, on either side.
    pages = [r.p for r in tables.raw_pageviews.select(page_path().alias("p")).collect()]
    exact = collections.Counter(pages)
    n = len(pages)
    got = {r.page: r.views for r in approx.approx_heavy_hitter_pages(tables, counters=30).collect()}
    for page, c in exact.items():
        if c > 0.01 * n + n / 31:
            assert page in got
    for page, v in got.items():
        assert abs(v - exact[page]) <= n / 31 + 1


def test_stratified_sample_laws(tables):
    sample = approx.stratified_session_sample(tables, fraction=0.01, seed=7)
    rows = sample.collect()
    again = {r.website_session_id for r in approx.stratified_session_sample(tables, fraction=0.01, seed=7).collect()}
    ids = [r.website_session_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == again
    stratum = F.struct(F.year("created_at"), F.month("created_at"),
                       F.when(F.trim(F.lower("utm_source")).isNull() | (F.trim(F.lower("utm_source")) == ""),
                              "direct").otherwise(F.trim(F.lower("utm_source"))))
    sizes = {r.k: r.n for r in tables.sessions.groupBy(stratum.alias("k")).count().withColumnRenamed("count", "n").collect()}
    taken = {r.k: r.n for r in sample.groupBy(stratum.alias("k")).count().withColumnRenamed("count", "n").collect()}
    for k, n in sizes.items():
        want = max(1, math.floor(0.01 * n + 0.5))
        assert abs(taken.get(k, 0) - want) <= 1
    everything = {tuple(r) for r in tables.sessions.collect()}
    assert all(tuple(r) in everything for r in rows)
