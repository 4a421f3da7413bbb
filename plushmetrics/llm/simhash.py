"""Near copies of texts by the bits in which their SimHash fingerprints differ.

Fingerprints that differ in at most d of 64 bits agree in some choice of blocks, so comparing those with an
equal choice finds every pair.  Inside such a bucket a table of distances to reference fingerprints (pivots)
spares most comparisons: two fingerprints can't be closer to each other than their distances to any pivot
differ.  Rows are sorted by the first pivot, so each is held against a narrow band of the bucket only, and
the pairs that the other pivots leave are verified bit by bit.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved, slices, texts_of
from plushmetrics.llm.links import components, connect

PIVOTS = np.array([random.Random(7).getrandbits(64) for _ in range(12)], np.uint64)
LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """SimHash of each UTF-8 text over its shingles of ``words`` words, with A-Z in lower case.

    A bit is set if over half the shingles' XXH64 values (seed 42) have it.  Shorter texts are one shingle;
    a text without words gets 0.
    """
    from xxhash import xxh64_intdigest

    hashes, lengths = [], []
    for text in texts:
        split = text.lower().split()
        shingles = zip(*(split[k:] for k in range(words))) if len(split) >= words else [split] if split else []
        found = list(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)))
        hashes += found
        lengths.append(len(found))
    lengths = np.array(lengths)
    full = np.flatnonzero(lengths)
    out = np.zeros(len(texts), np.uint64)
    if not len(full):
        return out
    values = np.array(hashes, np.uint64)
    # Bits are added in the eight bytes of a 64-bit number at once, in runs of 255 that can't overflow.
    starts = (np.cumsum(lengths) - lengths)[full]
    runs = -(-lengths[full] // 255)
    first = np.cumsum(runs) - runs
    cuts = np.repeat(starts, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first, runs))
    for bit in range(8):
        sums = np.add.reduceat((values >> np.uint64(bit)) & LANES, cuts).view(np.uint8).reshape(-1, 8)
        often = 2 * np.add.reduceat(sums.astype(np.int64), first) > lengths[full][:, None]
        for byte in range(8):
            out[full] |= often[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def block_masks(distance: int) -> list[int]:
    """Masks of which one at least shows equal bits for fingerprints within ``distance``, of 38 bits or so."""
    blocks = distance + 3
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def close_rows(values: np.ndarray, bucket: np.ndarray, near: np.ndarray, distance: int) -> np.ndarray:
    """First row of the group that each row is linked to.  Rows are sorted by bucket and ``near``, the first pivot."""
    table = np.stack([np.bitwise_count(values ^ pivot).astype(np.int8) for pivot in PIVOTS[1:]], 1)
    parent = np.arange(len(values))
    rows, step = parent.copy(), 1
    while len(rows):
        rows = rows[rows + step < len(values)]
        other = rows + step
        rows = rows[(bucket[rows] == bucket[other]) & (near[other] - near[rows] <= distance)]
        a, b = rows, rows + step
        kept = (np.abs(table[a] - table[b]) <= distance).all(1)
        a, b = a[kept], b[kept]
        linked = np.bitwise_count(values[a] ^ values[b]) <= distance
        connect(parent, a[linked], b[linked])
        step += 1
    return parent


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all ids of ``distinct`` (fingerprint, id) within ``distance`` bits.

    They connect the same groups as all close pairs, but number fewer than the rows of each bucket.
    """
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    buckets = F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)))) for k, mask in enumerate(block_masks(distance)))))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(signed(int(PIVOTS[0])))))
    dealt = (distinct.select(buckets.alias("bucket"), near.alias("near"), "fingerprint", "id")
             .repartition("bucket").sortWithinPartitions("bucket", "near"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            # Rows that later ones may still link to are carried over from the batch before.
            bucket, near, values, ids = held = [
                np.concatenate([h, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for h, c in zip(held, batch.columns)]
            if len(ids):
                parent = close_rows(values.view(np.uint64), bucket, near, distance)
                linked = np.flatnonzero(parent != np.arange(len(parent)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[parent[linked]]), pa.array(ids[linked])], names=["a", "b"])
                open_rows = (bucket == bucket[-1]) & (near >= near[-1] - distance)
                held = [column[open_rows] for column in held]

    return dealt.mapInArrow(link, "a long, b long")


def fingerprint_texts(docs: DataFrame, words: int) -> DataFrame:
    """Per document (doc_id, text): doc_id and its fingerprint as a signed 64-bit number."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fingerprints(texts_of(batch), words).view(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def group_near_copies(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id it is linked to.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; null counts as empty.
    """
    prints = saved(fingerprint_texts(docs, words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(link_fingerprints(distinct, distance))
    named = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
