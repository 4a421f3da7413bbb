"""Jobs that compute and save several reports in one run: the seven business analyses, and the dashboards' tables."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushmetrics.plans import analyses, kpis
from plushmetrics.session import new_work_dir
from plushmetrics.sources.sinks import publish
from plushmetrics.sources.tables import load_shop

# The seven business analyses, by the name of their saved table.
ANALYSES = {
    "seasonality": analyses.seasonality,
    "hourly_session_pattern": analyses.hourly_session_pattern,
    "monthly_sales": analyses.monthly_sales,
    "repeat_visitors": analyses.repeat_visitors,
    "repeat_purchase_gap": analyses.repeat_purchase_gap,
    "channel_mix": analyses.channel_mix,
    "session_performance": analyses.session_performance,
}


def shop_analysis_report(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Load the six tables once, save every analysis under ``out_path``, and list what was saved.

    The deduplicated sessions and orders, which most analyses read, are kept
    in executor memory (spilling to disk) for the duration of the run.
    Returns one row per analysis: its name, where it was saved and its rows.
    """
    t = load_shop(spark, raw_path)
    shared = [t.sessions.persist(StorageLevel.MEMORY_AND_DISK), t.orders.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        out = publish(spark, out_path or new_work_dir(spark, "report"), {name: analysis(t) for name, analysis in ANALYSES.items()})
    finally:
        for df in shared:
            df.unpersist()
    saved = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("analysis"), F.lit(f"{out}/{name}").alias("path"), "rows")
             for name in ANALYSES]
    return reduce(DataFrame.unionByName, saved)


def dashboard_refresh(spark: SparkSession, raw_path: str, out_path: str | None = None) -> DataFrame:
    """Publish the tables behind the marketing and executive dashboards, the product analysis and the investor
    deck together, and return the monthly bridge between the two dashboards' revenues.

    All tables come from the same rows and change for their readers at once.
    """
    t = load_shop(spark, raw_path)
    reports = (kpis.marketing_kpis, kpis.executive_kpis, kpis.product_performance, kpis.growth_summary, kpis.revenue_bridge)
    edition = publish(spark, out_path or new_work_dir(spark, "dashboards"), {report.__name__: report(t) for report in reports})
    return spark.read.parquet(f"{edition}/revenue_bridge")
