"""Approximate answers with bounded error, and a reproducible stratified sample.

Distinct visitors use mergeable HyperLogLog sketches: one sketch per day,
merged into months without a second pass over the views.  Percentiles use
Spark's streaming quantile summaries, which return values present in the data.
Heavy-hitter pages use frequent-items sketches, so only a bounded number of
counters per task is shuffled.  Visitors shared between channels come from theta
sketches, which can be intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.functions.expressions import channel_or_direct, page_path
from plushmetrics.plans.visits import session_depth
from plushmetrics.sources.sinks import cut_lineage
from plushmetrics.sources.tables import ShopTables

# HyperLogLog sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Theta sketch size: 2^14 entries, about 0.8% of the two channels' visitors together.
THETA_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(t: ShopTables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct visitors per day and per month from page views.

    Copies do not change a distinct count, so the raw views are sketched
    directly, with no deduplication shuffle.  A day on which no view names a
    visitor counts 0.
    """
    daily = (t.raw_pageviews.groupBy(F.to_date("created_at").alias("period_start"))
             .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    days = daily.select(F.lit("day").alias("period"), "period_start",
                        F.hll_sketch_estimate("sketch").alias("visitors"))
    months = (daily.groupBy(F.trunc("period_start", "month").alias("period_start"))
              .agg(F.hll_union_agg("sketch").alias("sketch"))
              .select(F.lit("month").alias("period"), "period_start",
                      F.hll_sketch_estimate("sketch").alias("visitors")))
    return days.unionByName(months)


def approx_order_value_percentiles(t: ShopTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of order price per month."""
    q = F.percentile_approx("price_usd", [0.5, 0.9, 0.99], accuracy)
    return (t.orders.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            .agg(q.alias("q"))
            .select("year", "month", *[F.col("q")[i].cast("decimal(12,2)").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_session_length_quantiles(t: ShopTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: sessions and approximate quartiles of page views and of time on site."""
    probs = [0.25, 0.5, 0.75]
    per = (session_depth(t).groupBy("channel")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.percentile_approx("views", probs, accuracy).alias("v"),
                F.percentile_approx("duration_seconds", probs, accuracy).alias("d")))
    cols = [F.col("v")[i].cast("bigint").alias(f"views_p{int(p * 100)}") for i, p in enumerate(probs)]
    cols += [F.col("d")[i].cast("bigint").alias(f"duration_p{int(p * 100)}") for i, p in enumerate(probs)]
    return per.select("channel", "sessions", *cols)


# Pages counted at once: a count is too high by at most the views divided by this.
HEAVY_HITTER_COUNTERS = 10_000


def approx_heavy_hitter_pages(t: ShopTables, share: float = 0.01, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Pages with more than ``share`` of all views, from one pass with approximate counts."""
    most = int(1 / share) + 1  # no more pages can hold that share
    counted = t.raw_pageviews.select(page_path().alias("page")).agg(
        F.expr(f"approx_top_k(page, {most}, {max(most, counters)})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (counted.select("total", F.inline("top")).where(F.col("count") > share * F.col("total"))
            .select(F.col("item").alias("page"), F.col("count").cast("bigint").alias("views")))


def stratified_session_sample(t: ShopTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``fraction`` of the sessions in each (year, month, channel).

    Each session gets a pseudo-random key from a hash of its id and the seed; a
    stratum keeps its max(1, round(fraction x size)) smallest keys.  Counts per
    range of keys tell which ranges are kept whole and which one holds the
    boundary; only the sessions of that range are ranked.
    """
    sessions = t.sessions
    stratum = ["_y", "_m", "_c"]
    keyed = (sessions.select("*", F.year("created_at").alias("_y"), F.month("created_at").alias("_m"),
                             channel_or_direct().alias("_c"), F.xxhash64(F.lit(seed), "website_session_id").alias("_key"))
             .withColumn("_range", F.shiftright("_key", 52)))
    before = Window.partitionBy(*stratum).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy(*stratum, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_take", F.greatest(F.lit(1), F.round(F.sum("_n").over(Window.partitionBy(*stratum)) * fraction)))
              .withColumn("_left", F.col("_take") - F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .where("_left > 0").select(*stratum, "_range", "_n", "_left"))
    kept = keyed.join(ranges, [*stratum, "_range"])
    rank = F.row_number().over(Window.partitionBy(*stratum, "_range").orderBy("_key", "website_session_id"))
    boundary = kept.where("_n > _left").withColumn("_r", rank).where("_r <= _left").drop("_r")
    return kept.where("_n <= _left").unionByName(boundary).select(*sessions.columns)


def channel_audience_overlap(t: ShopTables, lg_k: int = THETA_LG_K) -> DataFrame:
    """Per two channels with visitors: approximate visitors of each, and of both.

    One pass makes a theta sketch per channel; copies don't change it.  The rest
    works on the sketches alone: each meets those of the later channels, which an
    array of all names lists.
    """
    sketches = (t.raw_sessions.where(F.col("user_id").isNotNull())
                .groupBy(channel_or_direct().alias("channel")).agg(F.theta_sketch_agg("user_id", lg_k).alias("sketch")))
    sketches = cut_lineage(sketches)
    names = sketches.agg(F.collect_set("channel")).scalar()
    first = sketches.select(F.col("channel").alias("channel_a"), F.col("sketch").alias("sketch_a"), F.explode(names).alias("channel_b"))
    second = sketches.select(F.col("channel").alias("channel_b"), F.col("sketch").alias("sketch_b"))
    return (first.where(F.col("channel_a") < F.col("channel_b")).join(second, "channel_b")
            .select("channel_a", "channel_b", F.theta_sketch_estimate("sketch_a").alias("visitors_a"),
                    F.theta_sketch_estimate("sketch_b").alias("visitors_b"),
                    F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared")))
