"""Ranking every row of a large table without a single-task window.

``rank() over (order by v)`` with no partition moves the whole table into
one task.  Here ties are first collapsed into a histogram of distinct values
(a partial aggregation), the histogram is cut into ranges at approximate
quantiles, ranks are counted within each range and offset by the sizes of
the better ranges.  The ranks are exact; only the range cuts are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RANGES = 64


def rank_by_value(df: DataFrame, value: str, higher_is_better: bool, out: str = "rank",
                  ranges: int = RANGES) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly better ``value`` (ties share a rank)."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).where(F.col(value).isNotNull())
    as_double = F.col(value).cast("double")
    cuts = hist.select(as_double.alias("_v")).approxQuantile("_v", [i / ranges for i in range(1, ranges)], 0.001)
    cuts = sorted(set(c for c in cuts if c is not None))
    # Range number: how many cuts lie below the value (0 .. len(cuts)).
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    range_id = F.size(F.filter(cut_array, lambda c: c < as_double))
    hist = hist.withColumn("_range", range_id)
    direction = F.desc if higher_is_better else F.asc
    sizes = hist.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    before = Window.orderBy(direction("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_range_n").over(before), F.lit(0))).drop("_range_n")
    within = Window.partitionBy("_range").orderBy(direction(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (hist.withColumn("_better_here", F.coalesce(F.sum("_n").over(within), F.lit(0)))
              .join(F.broadcast(offsets), "_range")
              .select(value, (F.col("_offset") + F.col("_better_here") + 1).cast("int").alias(out)))
    return df.join(ranked, value, "left")
