"""Times without a zone mean the same in every session time zone."""

from plushmetrics.functions.expressions import minutes_start
from plushmetrics.plans import approx, products
from plushmetrics.sources.tables import load_shop


def test_durations_ignore_the_session_zone(spark, sf001):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            t = load_shop(spark, sf001)
            found.append([sorted(map(tuple, q(t).collect()), key=str)
                          for q in (approx.approx_session_length_quantiles, products.refund_latency)])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_hours_that_a_zone_skips_stay_apart(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        night = spark.sql("SELECT timestamp_ntz'2013-03-10 02:37:15.25' AS at")
        hour, ten = night.select(minutes_start("at", 60).cast("string"), minutes_start("at", 10).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (hour, ten) == ("2013-03-10 02:00:00", "2013-03-10 02:30:00")
