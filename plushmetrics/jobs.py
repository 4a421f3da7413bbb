"""Job entry points: each reads the shop tables below a folder and runs one analysis.

Every job takes ``(spark, path)``, where ``path`` holds one
``<table>.parquet`` per shop table, and returns a lazy DataFrame computed
with the analysis's default parameters.  Call the functions in
``plushmetrics.plans`` directly to pass other parameters, or tables that
come from elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plushmetrics.plans import (
    approx, attribution, clauses, models, customers, funnels, kpis, products, quality, analyses, traffic, visits)
from plushmetrics.sources.tables import ShopTables, load_shop


def on_tables(analysis: Callable[[ShopTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn an analysis of the table bundle into a job over a folder of tables."""
    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_shop(spark, path))
    job.__name__ = analysis.__name__
    job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


# The shop's original analyses and their corrected forms.
seasonality = on_tables(analyses.seasonality)
hourly_session_pattern = on_tables(analyses.hourly_session_pattern)
hourly_session_pattern_corrected = on_tables(analyses.hourly_session_pattern_corrected)
monthly_sales = on_tables(analyses.monthly_sales)
monthly_sales_corrected = on_tables(analyses.monthly_sales_corrected)
repeat_visitors = on_tables(analyses.repeat_visitors)
repeat_purchase_gap = on_tables(analyses.repeat_purchase_gap)
repeat_purchase_gap_corrected = on_tables(analyses.repeat_purchase_gap_corrected)
channel_mix = on_tables(analyses.channel_mix)
channel_mix_corrected = on_tables(analyses.channel_mix_corrected)
session_performance = on_tables(analyses.session_performance)
session_performance_corrected = on_tables(analyses.session_performance_corrected)
purchase_sequence = on_tables(analyses.purchase_sequence)
customer_order_summary = on_tables(analyses.customer_order_summary)
customer_segments = on_tables(analyses.customer_segments)
customer_channel_counts = on_tables(analyses.customer_channel_counts)
session_revenue = on_tables(analyses.session_revenue)

# KPI tables.
marketing_kpis = on_tables(kpis.marketing_kpis)
executive_kpis = on_tables(kpis.executive_kpis)
product_performance = on_tables(kpis.product_performance)
growth_summary = on_tables(kpis.growth_summary)
revenue_growth_drivers = on_tables(kpis.revenue_growth_drivers)

# Traffic reports.
daily_traffic = on_tables(traffic.daily_traffic)
weekly_traffic = on_tables(traffic.weekly_traffic)
traffic_type_mix = on_tables(traffic.traffic_type_mix)
year_over_year_growth = on_tables(traffic.year_over_year_growth)
device_conversion = on_tables(traffic.device_conversion)
channel_campaign_conversion = on_tables(traffic.channel_campaign_conversion)
channel_device_weekly = on_tables(traffic.channel_device_weekly)
channel_bid_sensitivity = on_tables(traffic.channel_bid_sensitivity)
traffic_anomalies = on_tables(traffic.traffic_anomalies)
time_to_second_session = on_tables(traffic.time_to_second_session)
visitor_return_curve = on_tables(traffic.visitor_return_curve)
repeat_return_channels = on_tables(traffic.repeat_return_channels)
repeat_flag_audit = on_tables(traffic.repeat_flag_audit)

# Website funnels.
landing_page_bounce_rates = on_tables(funnels.landing_page_bounce_rates)
landing_page_conversion = on_tables(funnels.landing_page_conversion)
top_landing_pages = on_tables(funnels.top_landing_pages)
conversion_funnel = on_tables(funnels.conversion_funnel)
billing_page_test = on_tables(funnels.billing_page_test)
landing_page_ab_test = on_tables(funnels.landing_page_ab_test)
product_page_clickthrough = on_tables(funnels.product_page_clickthrough)
product_funnel = on_tables(funnels.product_funnel)
page_transition_matrix = on_tables(funnels.page_transition_matrix)
frequent_page_paths = on_tables(funnels.frequent_page_paths)
landing_page_revenue_interval = on_tables(funnels.landing_page_revenue_interval)

# Customer reports.
customer_lifetime_value = on_tables(customers.customer_lifetime_value)
acquired_visitor_value = on_tables(customers.acquired_visitor_value)
rfm_segments = on_tables(customers.rfm_segments)
purchase_cohort_retention = on_tables(customers.purchase_cohort_retention)
visitor_cohort_retention = on_tables(customers.visitor_cohort_retention)

# Product reports.
product_cross_sell = on_tables(products.product_cross_sell)
product_refund_rates = on_tables(products.product_refund_rates)
refund_latency = on_tables(products.refund_latency)
refund_reserve = on_tables(products.refund_reserve)
order_value_trend = on_tables(products.order_value_trend)
product_launch_impact = on_tables(products.product_launch_impact)
product_launch_cannibalization = on_tables(products.product_launch_cannibalization)
top_products_by_month = on_tables(products.top_products_by_month)
product_price_history = on_tables(products.product_price_history)

# Visitor behaviour.
sessionize_pageviews = on_tables(visits.sessionize_pageviews)
bot_session_detection = on_tables(visits.bot_session_detection)
session_depth_stats = on_tables(visits.session_depth_stats)
peak_concurrent_visits = on_tables(visits.peak_concurrent_visits)

# Data quality.
data_quality_report = on_tables(quality.data_quality_report)
order_price_reconciliation = on_tables(quality.order_price_reconciliation)

# Attribution.
first_last_touch_attribution = on_tables(attribution.first_last_touch_attribution)
markov_channel_attribution = on_tables(attribution.markov_channel_attribution)

# Approximate answers and sampling.
approx_daily_unique_visitors = on_tables(approx.approx_daily_unique_visitors)
approx_order_value_percentiles = on_tables(approx.approx_order_value_percentiles)
approx_session_length_quantiles = on_tables(approx.approx_session_length_quantiles)
approx_heavy_hitter_pages = on_tables(approx.approx_heavy_hitter_pages)
stratified_session_sample = on_tables(approx.stratified_session_sample)
channel_audience_overlap = on_tables(approx.channel_audience_overlap)

# Learned models.
conversion_propensity_model = on_tables(models.conversion_propensity_model)
refund_risk_model = on_tables(models.refund_risk_model)
customer_kmeans_segments = on_tables(models.customer_kmeans_segments)
daily_orders_forecast = on_tables(models.daily_orders_forecast)

# The relational building blocks, one query per clause.
scan_orders = on_tables(clauses.scan_orders)
scan_order_items = on_tables(clauses.scan_order_items)
scan_order_item_refunds = on_tables(clauses.scan_order_item_refunds)
scan_products = on_tables(clauses.scan_products)
scan_website_sessions = on_tables(clauses.scan_website_sessions)
scan_website_pageviews = on_tables(clauses.scan_website_pageviews)
project_alias = on_tables(clauses.project_alias)
filter_year = on_tables(clauses.filter_year)
filter_since = on_tables(clauses.filter_since)
filter_between = on_tables(clauses.filter_between)
filter_excluded_dates = on_tables(clauses.filter_excluded_dates)
filter_conjunction = on_tables(clauses.filter_conjunction)
filter_having = on_tables(clauses.filter_having)
case_no_else = on_tables(clauses.case_no_else)
case_else = on_tables(clauses.case_else)
cte_chain = on_tables(clauses.cte_chain)
join_inner = on_tables(clauses.join_inner)
join_left = on_tables(clauses.join_left)
join_inner_left = on_tables(clauses.join_inner_left)
join_aggregate_back = on_tables(clauses.join_aggregate_back)
join_left_chain = on_tables(clauses.join_left_chain)
join_self_ranked = on_tables(clauses.join_self_ranked)
join_semi = on_tables(clauses.join_semi)
scalar_subquery = on_tables(clauses.scalar_subquery)
group_by_keys = on_tables(clauses.group_by_keys)
agg_global = on_tables(clauses.agg_global)
count_non_null = on_tables(clauses.count_non_null)
count_distinct = on_tables(clauses.count_distinct)
count_multi_distinct = on_tables(clauses.count_multi_distinct)
sum_expression = on_tables(clauses.sum_expression)
min_max = on_tables(clauses.min_max)
avg_integer = on_tables(clauses.avg_integer)
group_dedupe = on_tables(clauses.group_dedupe)
agg_two_level = on_tables(clauses.agg_two_level)
window_row_number = on_tables(clauses.window_row_number)
window_partition_total = on_tables(clauses.window_partition_total)
sort_ascending = on_tables(clauses.sort_ascending)
sort_mixed = on_tables(clauses.sort_mixed)
date_parts = on_tables(clauses.date_parts)
weekday_name = on_tables(clauses.weekday_name)
cast_date = on_tables(clauses.cast_date)
date_literal = on_tables(clauses.date_literal)
day_difference = on_tables(clauses.day_difference)
round_half_up = on_tables(clauses.round_half_up)
coalesce_default = on_tables(clauses.coalesce_default)
isnull_default = on_tables(clauses.isnull_default)
money_subtraction = on_tables(clauses.money_subtraction)
integer_division = on_tables(clauses.integer_division)
decimal_ratio = on_tables(clauses.decimal_ratio)
float_ratio = on_tables(clauses.float_ratio)
