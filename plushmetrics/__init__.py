"""Spark analytics for an online toy shop.

The package turns the shop's raw tables (website sessions, page views, orders,
order lines, refunds and products) into the reports a marketing, product and
finance team reads: seasonality, traffic patterns, refund-adjusted sales and
margin, repeat behaviour, channel mix, funnels, cohorts, attribution and KPI
tables.  Every analysis is a function from DataFrames to a lazy DataFrame built
from Spark's own operators, so the same code runs on a laptop or a cluster.
"""

from plushmetrics.sources.tables import ShopTables, load_shop

__all__ = ["ShopTables", "load_shop"]
