"""Token ids in patched frame-of-reference blocks, written and read by Spark.

A segment holds the ids of consecutive documents.  Its payload is one binary value:

- header: ``PFR1``, then the number of ids, blocks, exceptions and packed bytes (int64 each);
- per block of 128 ids: the minimum (uint32), the bit width (uint8), where its packed bits start
  and where its exceptions start (uint32 each);
- the packed low bits of id minus minimum, ``width`` bits each, a block padded with its last id;
- the exceptions: position in the block (uint8) and the bits above the width (uint32).

The width of a block is the one that a given share of its ids fits into; the others are exceptions.
Any block can be read alone through the two start tables.  Spark stores segments as rows of a
Parquet table, so a lost executor never leaves half a file, and any store that Spark reaches serves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushmetrics.llm.common import slices, texts_of
from plushmetrics.llm.encoding import BATCH_BYTES, encoder

BLOCK = 128
MAGIC = b"PFR1"
SEGMENT_IDS = 1 << 20

SEGMENTS = ("first_doc long, part int, part_start long, n_ids long, doc_ids array<long>, "
            "doc_tokens array<long>, payload binary")


def pack(ids: np.ndarray, share: float = 0.9) -> bytes:
    """Encode unsigned 32-bit ids; ``share`` of a block's ids fit its width."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - n)]).reshape(blocks, BLOCK)
    low = padded.min(axis=1) if n else np.zeros(0, "<u4")
    rest = padded - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    at = min(BLOCK - 1, int(np.ceil(share * BLOCK)) - 1)
    width = np.partition(bits, at, axis=1)[:, at] if n else np.zeros(0, np.uint8)
    block, position = np.nonzero(bits > width[:, None])
    high = (rest[block, position].astype(np.uint64) >> width[block].astype(np.uint64)).astype("<u4")
    packed_starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(packed_starts[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        each = np.unpackbits(rest[chosen].view(np.uint8), bitorder="little").reshape(-1, 32)[:, :w]
        there = packed_starts[chosen][:, None] + np.arange(int(w) * (BLOCK // 8))
        packed[there.ravel()] = np.packbits(each.ravel(), bitorder="little")
    exception_starts = np.searchsorted(block, np.arange(blocks + 1))
    head = np.array([n, blocks, len(block), len(packed)], "<i8")
    return b"".join([MAGIC, head.tobytes(), low.astype("<u4").tobytes(), width.tobytes(),
                     packed_starts.astype("<u4").tobytes(), exception_starts.astype("<u4").tobytes(),
                     packed.tobytes(), position.astype(np.uint8).tobytes(), high.tobytes()])


class Payload:
    """Random access to the blocks of a packed segment."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a packed token segment")
        self.n, self.blocks, exceptions, packed = (int(x) for x in np.frombuffer(data, "<i8", 4, 4))
        at = 36

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        self.low, self.width = take("<u4", self.blocks), take("u1", self.blocks)
        self.packed_starts, self.exception_starts = take("<u4", self.blocks + 1), take("<u4", self.blocks + 1)
        self.packed, self.position, self.high = take("u1", packed), take("u1", exceptions), take("<u4", exceptions)

    def read(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of blocks ``first`` up to and without ``last``."""
        last = self.blocks if last is None else last
        out = np.zeros((last - first, BLOCK), "<u4")
        width = self.width[first:last]
        for w in np.unique(width[width > 0]):
            chosen = np.flatnonzero(width == w)
            there = self.packed_starts[first:last][chosen][:, None] + np.arange(int(w) * (BLOCK // 8))
            bits = np.unpackbits(self.packed[there].ravel(), bitorder="little").reshape(-1, int(w))
            whole = np.zeros((len(bits), 32), np.uint8)
            whole[:, :w] = bits
            out[chosen] = np.packbits(whole.ravel(), bitorder="little").view("<u4").reshape(-1, BLOCK)
        span = slice(self.exception_starts[first], self.exception_starts[last])
        block = np.repeat(np.arange(last - first), np.diff(self.exception_starts[first:last + 1].astype(np.int64)))
        out[block, self.position[span]] |= self.high[span] << width[block].astype("<u4")
        out += self.low[first:last, None]
        return out.ravel()[:self.n - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write the segments to ``path``.

    Null and empty texts have only the end id.  Equal doc_ids stay separate documents, in any order.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, start = TaskContext.get().partitionId(), 0
        names, counts, ids, held = [], [], [], 0
        end = np.array([end_id], "<u4").tobytes()

        def segment() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = [names[0], part, start, held, list(names), list(counts), payload]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=t) for v, t in zip(row, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                    pa.list_(pa.int64()), pa.binary()))],
                names=["first_doc", "part", "part_start", "n_ids", "doc_ids", "doc_tokens", "payload"])

        for batch in slices(batches, limit=BATCH_BYTES):
            encoded = encoder(tokenizer).encode([t.decode() for t in texts_of(batch)])
            for doc, found in zip(batch.column("doc_id").to_pylist(), encoded):
                names.append(doc)
                counts.append(len(found) // 4 + 1)
                ids += (found, end)
                held += counts[-1]
                if held >= segment_ids:
                    yield segment()
                    start += held
                    names, counts, ids, held = [], [], [], 0
        if names:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of a segment table: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), all from the packed ids."""
    order = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.min("first_doc").alias("first_doc"), F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Payload(row["payload"]).read().tobytes()
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["part_start"] + ends - counts),
                     pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.join(F.broadcast(parts), "part")  # one row for each task that wrote
            .select("before", "part_start", "doc_ids", "doc_tokens", "payload")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
