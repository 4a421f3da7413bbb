"""Packing of tokenised documents into sequences of fixed length, with as few sequences as possible.

Only the number of pieces of each length matters for a packing, and there are at most as many lengths
as a sequence has tokens.  So Spark counts the lengths, the packing is worked out on that small
histogram, and Spark deals the places out to the pieces:

1. Dominance reduction after Martello and Toth.  A piece whose gap one other piece fills exactly can
   share a sequence with it in some best packing, since whatever else fills the gap could change places
   with that piece.  The same holds for the largest partner if no two pieces fit the gap together, and
   a piece that none fits stays alone.  Such sets are fixed for good, as often as both lengths occur.
2. What remains is packed by best fit, longest pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved, shuffle_partitions, slices, texts_of
from plushmetrics.llm.encoding import BATCH_BYTES, encoder

Place = tuple[int, int, int, int, int]


def reduced(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Take dominating sets out of ``counts``; returns (lengths of the set, how many such sets)."""
    fixed = []

    def fix(lengths: tuple[int, ...], n: int) -> None:
        fixed.append((lengths, n))
        for length in lengths:
            counts[length] -= n
            if not counts[length]:
                del counts[length]
                present.pop(bisect_left(present, length))

    present = sorted(counts)
    for long in sorted(counts, reverse=True):
        if long in counts and (gap := size - long) in counts:
            n = counts[long] // 2 if gap == long else min(counts[long], counts[gap])
            if n:
                fix((long, gap), n)
    while present:
        long = present[-1]
        gap = size - long
        if present[0] > gap:
            fix((long,), counts[long])
            continue
        smallest = [length for length in present[:2] for _ in range(min(2, counts[length]))][:2]
        partner = present[bisect_left(present, gap + 1) - 1]
        if len(smallest) < 2 or sum(smallest) <= gap or partner == long:
            break
        fix((long, partner), min(counts[long], counts[partner]))
    return fixed


def packed(counts: dict[int, int], size: int) -> list[Place]:
    """Places for ``counts`` pieces of each length in sequences of ``size`` tokens.

    Each place is (length, rank, n, sequence, offset): the pieces ``rank`` to ``rank + n - 1`` of that
    length go to the sequences from ``sequence`` on, one each, at ``offset``.
    """
    counts = {length: n for length, n in counts.items() if n}
    places: list[Place] = []
    used = dict.fromkeys(counts, 0)
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], n, sequence, offset))
        used[length] += n

    for lengths, n in reduced(counts, size):
        offset = 0
        for length in lengths:
            put(length, n, sequences, offset)
            offset += length
        sequences += n
    rooms: list[tuple[int, int, int]] = []  # free tokens, first sequence, number of such sequences
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, (length,))
            if at < len(rooms):
                free, first, n = rooms.pop(at)
            else:
                free, first, n = size, sequences, -(-left // (size // length))
                sequences += n
            each = min(free // length, max(1, left // n))
            n_used = min(n, left)
            for k in range(each):
                put(length, n_used, first, size - free + k * length)
            left -= each * n_used
            if n_used < n:
                insort(rooms, (free, first + n_used, n - n_used))
            if free > each * length:
                insort(rooms, (free - each * length, first, n_used))
    return places


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have ``length`` (1 to ``size``) and ``doc_id``.

    The pieces of one length are numbered in many small groups, whose starts come from their counts,
    so that a very common length isn't sorted by one task.
    """
    groups = shuffle_partitions(pieces.sparkSession)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sorted(packed(counts, size))
    lengths, ranks, _, firsts, offsets = (np.array(c, np.int64) for c in zip(*places)) if places else [np.zeros(0, np.int64)] * 5
    keys = lengths << 48 | ranks
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = (dealt.withColumn("_rank", rank).join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") - 1 + F.col("_before")).drop("_group", "_before"))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, r = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            at = np.searchsorted(keys, length << 48 | r, side="right") - 1
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(firsts[at] + r - ranks[at]), pa.array(offsets[at])],
                names=[*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in ranked.drop("_rank").dtypes)
    return ranked.mapInArrow(assign, f"{schema}, sequence_id long, offset long")


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode each text, append ``end_id`` and cut it into pieces of at most ``size`` ids.

    Only the first piece of a longer document may be shorter than ``size``.  Null counts as empty,
    which leaves the end id alone.  Returns doc_id, piece, start, length and ids_crc32.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            rows = []
            encoded = encoder(tokenizer).encode([text.decode() for text in texts_of(batch)])
            for doc, data in zip(batch.column("doc_id").to_pylist(), encoded):
                data += end
                n = len(data) // 4
                stop = n % size or size
                start = piece = 0
                while start < n:
                    rows.append((doc, piece, start, stop - start, zlib.crc32(data[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = saved(cut_pieces(docs, tokenizer, end_id, size), "pieces")
    return place_pieces(pieces, size)
