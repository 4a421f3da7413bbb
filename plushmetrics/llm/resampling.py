"""Choice of documents that resemble a target collection, by importance resampling of hashed n-grams.

Texts are reduced to lower-case words with single spaces between them.  A regular expression scans them with
overlapping matches: one for every place where an n-gram starts, whose span goes straight to the hash.  A bucket
of hashes gains by how much more common it is in the target than in the documents, and a document weighs as much
as its n-grams gain on average.  Random noise added to the weights makes the highest scores a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved, slices, texts_of

#: Lower case for A-Z; spaces for all other ASCII characters that are no letter or digit.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def scanner(n: int) -> regex.Pattern:
    """Matches ``n`` words in a row, from the start of the first one to the end of the last one."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def ngram_buckets(text: bytes, scanners: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """For each scanner, the buckets of all its n-grams in a UTF-8 text."""
    plain = b" ".join(text.translate(PLAIN).split())
    return [np.fromiter(map(crc32, map(itemgetter(0), scan.finditer(plain, overlapped=True))), np.uint32) % np.uint32(buckets)
            for scan in scanners]


def hashed_ngrams(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_features and features, the buckets of all n-grams of up to
    ``longest`` words as little-endian numbers."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = [scanner(n) for n in range(1, longest + 1)]
        for batch in slices(batches):
            found = [ngram_buckets(text, scanners, buckets) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(f[0]) for f in found], pa.int64()),
                 pa.array([sum(map(len, f)) for f in found], pa.int64()),
                 pa.array([np.concatenate(f).astype(kind).tobytes() for f in found], pa.binary())],
                names=["doc_id", "n_words", "n_features", "features"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, n_features long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows each bucket has.  Every task sends one number a bucket."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(data, kind), minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the shares of each bucket in the target and in all documents, rounded down."""
    buckets = len(all_counts)
    every, target = float(all_counts.sum() + buckets), float(target_counts.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * target)))
                     for s, t in zip(all_counts.tolist(), target_counts.tolist())], np.int64)


def weighed(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Add ``weight``, the mean gain of a row's n-grams rounded down, 0 if it has none; drops the n-grams."""
    kind = np.min_scalar_type(len(gains) - 1).newbyteorder("<")
    shared = hashed.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            found = [np.frombuffer(data, kind) for data in batch.column("features").to_pylist()]
            weights = [int(gain[f].sum()) // max(1, len(f)) for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` (text) likeliest.

    Returns every row of ``docs`` (doc_id, text) with doc_id, n_features, weight, score and rank, from 1 for the
    highest score; rank is null for documents that are not drawn.  Ties go to the smaller doc_id, rows without one
    come last.  Null texts have no words.  Each row is a document, also if doc_ids repeat; such rows share their noise.
    """
    hashed = saved(hashed_ngrams(docs, longest, buckets), "ngrams")
    wanted = hashed_ngrams(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    scored = saved(weighed(hashed, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    # Numbers in the order of the scores: each sorted part counts its own rows, and starts after all parts before it.
    enough = F.col("n_words") >= least_words
    ordered = scored.orderBy(enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.monotonically_increasing_id())
    placed = saved(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered-scores")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # one row a task
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    drawn = percent * scored.where(enough).count() // 100
    return placed.withColumn("_part", part).join(starts, "_part").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))
