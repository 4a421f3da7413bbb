"""Near copies of vectors by cosine, found with cross-polytope hashing.

A random rotation (three rounds of random signs and a fast Hadamard transform) turns all vectors alike; a
vector's hash is the axis it then lies closest to, with its direction.  Close vectors mostly share it.  Two
such hashes make a bucket.  Several independent tables, and in each also the second-nearest axes as further
buckets, leave hardly a close pair without a common bucket.  All pairs of a bucket are verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved
from plushmetrics.llm.links import components, connect

PROBES = 4
#: Rows of a bucket that one task compares with as many others; larger buckets are split.
BLOCK = 2000


def unit_rows(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors scaled to length one in double precision, filled up with zeros to ``width``."""
    lengths = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    out /= np.abs(out).max(1, keepdims=True)  # squares of extreme values stay finite
    return out / np.sqrt((out ** 2).sum(1, keepdims=True))


def rotated(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a fast Hadamard transform, three times."""
    n, width = rows.shape
    for flips in signs:
        rows = rows * flips
        half = 1
        while half < width:
            pairs = rows.reshape(n, -1, 2, half)
            rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(n, width)
            half *= 2
    return rows


def buckets(rows: np.ndarray, tables: int, seed: int = 5) -> np.ndarray:
    """Bucket numbers (row, table, probe) from the two nearest axes of two rotations each."""
    n, width = rows.shape
    rng = np.random.default_rng(seed)
    out = np.empty((n, tables, PROBES), np.int64)
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = rotated(rows, rng.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            first = size.argmax(1)
            size[np.arange(n), first] = -1
            axes.append([2 * axis + (turned[np.arange(n), axis] < 0) for axis in (first, size.argmax(1))])
        for probe, (a, b) in enumerate(((0, 0), (0, 1), (1, 0), (1, 1))):
            out[:, table, probe] = (table * 2 * width + axes[0][a]) * 2 * width + axes[1][b]
    return out


def met_before(a: np.ndarray, b: np.ndarray, bucket: int) -> np.ndarray:
    """Whether rows of buckets ``a[i]`` and ``b[i]`` (pair, table, probe) share one with a smaller number."""
    met = np.zeros(len(a), bool)
    for table in range(a.shape[1]):
        rest = np.flatnonzero(~met)
        x, y = a[rest, table], b[rest, table]
        met[rest] = ((x[:, :, None] == y[:, None, :]) & (x[:, :, None] < bucket)).any((1, 2))
        if met.all() or (a[rest[:1], table] > bucket).all():
            break
    return met


def link_vectors(distinct: DataFrame, width: int, least: float, tables: int) -> DataFrame:
    """Rows (a, b, links) of ``distinct`` (id, copies, embedding): b belongs to the group of a, and has so many
    linked vectors that no other row counts.  Only pairs that share a bucket are found."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = buckets(unit_rows(batch.column("embedding"), width), tables).reshape(batch.num_rows, -1)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                             names=["id", "copies", "embedding", "buckets"])

    kind = dict(distinct.dtypes)["embedding"]
    placed = saved(distinct.select("id", "copies", "embedding").mapInArrow(
        deal, f"id long, copies long, embedding {kind}, buckets array<long>"), "buckets")
    members = placed.select("id", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (placed.withColumn("bucket", F.explode("buckets")).join(sizes, "bucket")
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "id", "copies", "embedding", "buckets"))
    dealt = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "part")

    def compare(table: pa.Table) -> pa.RecordBatch:
        bucket, low, high, part, ids, copies = (table.column(c).to_numpy() for c in ("bucket", "low", "high", "part", "id", "copies"))
        rows = unit_rows(table.column("embedding").combine_chunks(), width)
        codes = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(ids), tables, PROBES)
        parent, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        change = (np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), len(ids)]
        for start, stop in zip(edges, edges[1:]):
            if stop - start < 2:
                continue
            if low[start] == high[start]:
                a, b = np.nonzero(np.triu(rows[start:stop] @ rows[start:stop].T >= least, 1))
            else:
                middle = start + int(np.searchsorted(part[start:stop], high[start]))
                a, b = np.nonzero(rows[start:middle] @ rows[middle:stop].T >= least)
                b += middle - start
            if not len(a):
                continue
            a, b = a + start, b + start
            connect(parent, a, b)
            new = ~met_before(codes[a], codes[b], bucket[start])
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
        told = np.flatnonzero((parent != np.arange(len(ids))) | (links > 0))
        return pa.RecordBatch.from_arrays([pa.array(ids[parent[told]]), pa.array(ids[told]), pa.array(links[told])], names=["a", "b", "links"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = [held.column(c).to_numpy() for c in ("bucket", "low", "high")]
            last = np.logical_and.reduce([k == k[-1] for k in keys])
            whole = int(np.argmax(last))  # the last bucket may go on in the next batch
            if whole:
                yield compare(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield compare(held)

    return dealt.mapInArrow(link, "a long, b long, links long")


def group_near_vectors(vectors: DataFrame, least: float = 0.9, tables: int = 10) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors are linked from a cosine of ``least`` on.  n_links counts the others linked directly,
    component_id is the smallest vec_id reachable, and kept marks the row that has it.  Vectors that are null,
    zero or hold a null or non-finite number have no links.  Shorter vectors count as filled up with zeros.
    Equal vectors are compared once.
    """
    embedding = F.col("embedding")
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embedding.isNotNull() & ~F.coalesce(bad, F.lit(False)) & F.exists(embedding, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, embedding).alias("embedding"))
    distinct = saved(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    longest = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = max(2, 1 << (longest - 1).bit_length())
    found = saved(link_vectors(distinct, width, least, tables), "vector-links")
    counts = found.groupBy(F.col("b").alias("id")).agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "id", "left").join(components(found.select("a", "b")), "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
