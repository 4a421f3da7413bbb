"""Ordering rows within a key without putting a hot key into one task.

A plain ``row_number().over(Window.partitionBy(key))`` sends every row of a key
to one task, so one visitor (a crawler, say) holding a third of the data
would stall the job.  These operators split each key by a time bucket that is
monotone in the sort order, work inside the (key, bucket) pieces, and stitch
the pieces together through a per-key summary with one row per bucket.  Only
that summary is ordered per key, and its size is bounded by the number of
buckets, not by the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def number_within(df: DataFrame, key: list[str], order: list[Column], bucket: Column,
                  out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``key`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for example the month of the
    first ordering timestamp).  Keys may be NULL; NULL is a key like any other.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*key, "_bucket").orderBy(*order)))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .drop("_n"))
    l, o = local.alias("l"), offsets.alias("o")
    joined = l.join(o, _null_safe_on(l, o, key + ["_bucket"]), "inner")
    keep = [F.col(f"l.{c}") for c in df.columns]
    return joined.select(*keep, (F.col("o._offset") + F.col("l._local")).cast("int").alias(out))


def previous_within(df: DataFrame, key: list[str], order: list[Column], bucket: Column | None,
                    values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the previous row of the same key.

    The first row of a key gets NULLs.  Works like ``lag`` over the key, but a
    key's rows are spread over its buckets, and the previous row of a bucket's
    first row comes from a per-bucket summary (the last row of each bucket).
    Where a key's rows are together in one task already, spreading them only costs
    further shuffles: ``bucket`` None leaves them there.
    """
    if bucket is None:
        whole = Window.partitionBy(*key).orderBy(*order)
        return df.select("*", *[F.lag(v).over(whole).alias(prefix + v) for v in values])
    b = df.withColumn("_bucket", bucket)
    w_local = Window.partitionBy(*key, "_bucket").orderBy(*order)
    local = b
    for v in values:
        local = local.withColumn(prefix + v, F.lag(v).over(w_local))
    local = local.withColumn("_first_in_bucket", F.row_number().over(w_local) == 1)
    # Last row of each bucket, chosen by the same ordering, as a struct.
    order_struct = F.struct(*[o for o in order])
    last_rows = (b.groupBy(*key, "_bucket")
                 .agg(F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), order_struct).alias("_last")))
    earlier = Window.partitionBy(*key).orderBy("_bucket")
    carried = last_rows.withColumn("_carry", F.lag("_last").over(earlier)).drop("_last")
    l, c = local.alias("l"), carried.alias("c")
    joined = l.join(c, _null_safe_on(l, c, key + ["_bucket"]), "inner")
    out_cols = [F.col(f"l.{col}") for col in df.columns]
    for v in values:
        out_cols.append(F.when(F.col("l._first_in_bucket"), F.col(f"c._carry.{v}"))
                        .otherwise(F.col(f"l.{prefix}{v}")).alias(prefix + v))
    return joined.select(*out_cols)


def running_sum_within(df: DataFrame, key: list[str], order: list[Column], bucket: Column,
                       value: str, out: str) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``key`` in ``order``, up to and including the row.

    Same split as ``number_within``: sums run inside (key, bucket) pieces and
    are offset by the totals of the key's earlier buckets.
    """
    b = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.sum(value).over(upto))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy(*key, "_bucket").agg(F.sum(value).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .drop("_n"))
    l, o = local.alias("l"), offsets.alias("o")
    joined = l.join(o, _null_safe_on(l, o, key + ["_bucket"]), "inner")
    keep = [F.col(f"l.{c}") for c in df.columns]
    return joined.select(*keep, (F.col("o._offset") + F.col("l._local")).alias(out))


def first_and_last(df: DataFrame, key: list[str], order: list[str], bucket: Column, value: str) -> DataFrame:
    """Add ``first_`` and ``last_`` + ``value``: its first and last non-NULL value at or before each row, per ``key`` in ``order``.

    This is an as-of lookup within a key (for example the latest session before an order, with sessions and
    orders mixed in one frame).  The scan runs per (key, bucket); what earlier buckets hold comes from a summary
    with one row per bucket.  It is merged in, never broadcast, as it grows with the keys.  Keys must not be NULL.
    """
    b = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    at = F.when(F.col(value).isNotNull(), F.struct(*order, value))
    before = (b.groupBy(*key, "_bucket").agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
              .select(*key, "_bucket", F.min("_first").over(earlier)[value].alias("_first"),
                      F.max("_last").over(earlier)[value].alias("_last")))
    local = b.select("*", F.first(value, ignorenulls=True).over(upto).alias("_first_here"),
                     F.last(value, ignorenulls=True).over(upto).alias("_last_here"))
    return (local.join(before.hint("merge"), [*key, "_bucket"])
            .select(*df.columns, F.coalesce("_first", "_first_here").alias(f"first_{value}"),
                    F.coalesce("_last_here", "_last").alias(f"last_{value}")))


def totals_so_far(df: DataFrame, key: list[str], time: str, bucket: Column, sums: list[str],
                  latest: str) -> DataFrame:
    """Add ``earlier_`` + column: the sum of each of ``sums`` and the greatest ``latest`` of the key's rows before the row's ``time``.

    Rows of the very same time don't count.  Split by bucket like the operators above; a key's
    first bucket has nothing before it, so nothing is sent to it.  Keys must not be NULL.
    """
    b = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (b.groupBy(*key, "_bucket").agg(*[F.sum(c).alias(f"_{c}") for c in sums], F.max(latest).alias(f"_{latest}"))
              .select(*key, "_bucket", *[F.sum(f"_{c}").over(earlier).alias(f"_{c}") for c in sums],
                      F.max(f"_{latest}").over(earlier).alias(f"_{latest}"), F.count(F.lit(1)).over(earlier).alias("_buckets"))
              .where(F.col("_buckets") > 0))
    here = (f"OVER (PARTITION BY {', '.join(key)}, _bucket ORDER BY {time} "
            "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    local = b.select("*", *[F.expr(f"sum({c}) {here}").alias(f"earlier_{c}") for c in sums],
                     F.expr(f"max({latest}) {here}").alias(f"earlier_{latest}"))
    return local.join(before, [*key, "_bucket"], "left").select(
        *df.columns, *[(F.coalesce(f"earlier_{c}", F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(f"earlier_{c}") for c in sums],
        F.coalesce(f"earlier_{latest}", f"_{latest}").alias(f"earlier_{latest}"))
