"""Passages that repeat across documents, found by prefix-free parsing.

A rolling hash cuts texts into phrases at places that depend on the nearby bytes alone, so equal passages are
cut alike.  Here phrases overlap so far that each string of the wanted length starts in exactly one phrase.
The work then is on the dictionary of distinct phrases instead of the texts:

1. Phrases come together by their hash.  All of a phrase that an earlier document has too is repeated.
2. Of the other phrases only those matter that share half a string around their cut with another one.  Their
   suffixes, as far as the wanted length, are sorted with those of all such phrases, which brings equal
   strings together in corpus order.
3. Both give the repeated strings of each document, of which the bytes are removed.

Sorting is by hash values.  As matches have a fixed length, any order that puts equal strings side by side
does.  Tasks compare what they hold before they send it on, so a passage in very many documents costs each
receiving task one entry for each sending one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import numbered, release_shuffles, saved, shuffle_partitions, slices, texts_of

GRAM = 8
#: Phrases that a task holds before it sends them on.
HELD = 1_000_000
#: Bytes of text that a task parses at once; each takes up to a hundred bytes of memory meanwhile.
PARSED = 1 << 18
COLUMNS = {"hash": "<u8", "context": "<u8", "doc": "<i8", "first": "<u4", "strings": "<u4", "early": "<u1"}
CODES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)
ROOT = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Hashes:
    """Hashes of any substring of ``data`` from running sums."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hashes.powers) <= len(data):
            for name, root in (("powers", ROOT), ("inverse", pow(ROOT, -1, 1 << 64))):
                steps = np.full(len(data) + 1, root, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * Hashes.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * Hashes.inverse[start])


def phrases(data: np.ndarray, lengths: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Phrases of texts that lie one after the other in ``data``.

    ``doc`` is the text's number, ``first`` the place of the phrase in it, ``strings`` how many strings of
    ``size`` bytes start there, and ``context`` two short hashes of half a string before and after the cut.
    Each string has one of these halves in it: the first ``early`` ones the half before the cut.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    count = len(data) - size + 1
    if count < 1:
        return {name: np.zeros(0, kind) for name, kind in COLUMNS.items()} | {"cut": np.zeros(0, np.uint64)}
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] << np.uint64(8 * width) | grams[width:]
    grams = mixed(grams)
    # The smallest gram of each string, the first of equal ones, is its cut.
    bits = np.uint64(max(24, len(data).bit_length()))
    least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    wide, width = size - GRAM + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[:count], least[wide - width:])
    cut = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    outside = np.zeros(len(data) + 1, np.int32)  # strings that would reach into the next text
    np.add.at(outside, np.maximum(ends - size + 1, starts), 1)
    np.add.at(outside, ends, -1)
    cut[np.cumsum(outside)[:count] > 0] = -1
    edges = np.flatnonzero(np.diff(cut, prepend=-2, append=-2))
    first, after = edges[:-1], edges[1:]
    real = cut[first] >= 0
    first, after = first[real], after[real]
    cut = cut[first]
    doc = np.searchsorted(ends, first, side="right")
    hashes = Hashes(data)
    half = (size - GRAM + 1) // 2
    context = np.zeros(len(first), np.uint64)
    for start, stop, shift in ((cut - half, cut + GRAM, 32), (cut, cut + GRAM + half, 0)):
        inside = (start >= starts[doc]) & (stop <= ends[doc])
        context[inside] |= (hashes.of(start[inside], stop[inside]) >> np.uint64(32) | np.uint64(1)) << np.uint64(shift)
    return {"hash": hashes.of(first, after + size - 1), "context": context, "doc": doc, "first": first - starts[doc],
            "strings": after - first, "early": np.clip(cut - half + 1 - first, 0, after - first), "cut": grams[cut]}


def judged(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that an earlier document has too, and other rows that share the half before, or after, their cut."""
    order = np.lexsort((rows["doc"], rows["context"], rows["hash"]))
    value, context, doc = (rows[name][order] for name in ("hash", "context", "doc"))
    new = np.ones(len(order), bool)
    new[1:] = (value[1:] != value[:-1]) | (context[1:] != context[:-1])
    group = np.cumsum(new) - 1
    repeated = doc > doc[new][group]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    found = [repeated[back]]
    for part in (context >> np.uint64(32), context & np.uint64(0xFFFFFFFF)):
        shared = np.zeros(len(order), bool)
        known = np.flatnonzero(new & (part > 0))
        _, where, n = np.unique(part[known], return_inverse=True, return_counts=True)
        shared[known[n[where] > 1]] = True
        found.append((shared[new][group] & ~repeated)[back])
    return tuple(found)


def joined(doc: np.ndarray, first: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings as one."""
    order = np.lexsort((first, doc))
    doc, first, strings = doc[order], first[order].astype(np.int64), strings[order].astype(np.int64)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + strings[:-1])
    starts = np.flatnonzero(new)
    return doc[starts], first[starts], np.add.reduceat(strings, starts) if len(starts) else strings


def planes(values: np.ndarray, kind: str) -> bytes:
    """``values`` with all first bytes in front, then all second ones and so on: shuffles compress this well."""
    values = np.ascontiguousarray(values, dtype=kind)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(blobs: Iterable[bytes], kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(size, -1).T).view(kind).ravel() for blob in blobs]
    return np.concatenate([np.zeros(0, kind), *parts])


class Sender:
    """Collects rows of a task and packs them by receiving bucket, without those already judged."""

    def __init__(self, buckets: int):
        self.buckets, self.parts, self.held = buckets, [], 0

    def add(self, rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        bucket = (rows["cut"] >> np.uint64(20)) % np.uint64(self.buckets)
        self.parts.append({"bucket": bucket.astype(np.int32)} | {name: rows[name].astype(kind) for name, kind in COLUMNS.items()})
        self.held += len(bucket)
        if self.held >= HELD:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        rows = {name: np.concatenate([part.pop(name) for part in self.parts]) for name in ["bucket", *COLUMNS]}
        self.parts, self.held = [], 0
        order = np.argsort(rows["bucket"], kind="stable")
        bucket = rows["bucket"][order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        where, packed, done = [], [[] for _ in COLUMNS], []
        for a, b in zip(edges, edges[1:]):  # equal phrases have one bucket, so little memory is needed to judge them
            some = {name: rows[name][order[a:b]] for name in COLUMNS}
            repeated, *_ = judged(some)
            done.append([some[name][repeated] for name in ("doc", "first", "strings")])
            if not repeated.all():
                where.append(int(bucket[a]))
                for column, (name, kind) in zip(packed, COLUMNS.items()):
                    column.append(planes(some[name][~repeated], kind))
        done = joined(*(np.concatenate(parts) for parts in zip(*done)))
        if len(done[0]):  # what is judged travels as a row of its own, marked by having no hashes
            where.append(int(done[0][0]) % self.buckets)
            for column, values in zip(packed, (b"", b"", *(planes(v, k) for v, k in zip(done, ("<i8", "<u4", "<u4"))), b"")):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(where, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)],
                                         names=["bucket", *COLUMNS])


SENT = "bucket int, " + ", ".join(f"{name} binary" for name in COLUMNS)


def judge_sent(sent: DataFrame) -> DataFrame:
    """Rows (doc_id, first, strings, repeated) for what ``Sender`` packed: repeated for good, or still open."""

    def rows_of(blobs: list[dict]) -> Iterator[pa.RecordBatch]:
        def batch(doc, first, strings, repeated: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(doc.astype(np.int64)), pa.array(first.astype(np.int32)), pa.array(strings.astype(np.int32)),
                 pa.array(np.full(len(doc), repeated))], names=["doc_id", "first", "strings", "repeated"])

        read = lambda chosen: {n: from_planes((x[n] for x in chosen), k) for n, k in COLUMNS.items()}
        done, rows = read([x for x in blobs if not x["hash"]]), read([x for x in blobs if x["hash"]])
        yield batch(done["doc"], done["first"], done["strings"], True)
        repeated, before, after = judged(rows)
        yield batch(*(rows[n][repeated] for n in ("doc", "first", "strings")), True)
        early, all_strings, first = (rows[n].astype(np.int64) for n in ("early", "strings", "first"))
        for shared, start, strings in ((before, first, early), (after, first + early, all_strings - early)):
            shared = shared & (strings > 0)
            yield batch(rows["doc"][shared], start[shared], strings[shared], False)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if blobs and row["bucket"] != blobs[0]["bucket"]:
                    yield from rows_of(blobs)
                    blobs = []
                blobs.append(row)
        if blobs:
            yield from rows_of(blobs)

    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        judge, "doc_id long, first int, strings int, repeated boolean")


def bytes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = texts_of(batch)
    return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)


def repeated_strings(docs: DataFrame, size: int) -> DataFrame:
    """Runs (doc_id, first, strings) of strings of ``size`` bytes that a document with a smaller doc_id has too."""
    buckets = 4 * shuffle_partitions(docs.sparkSession)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(buckets)
        for batch in slices(batches, limit=PARSED):
            rows = phrases(*bytes_of(batch), size)
            rows["doc"] = batch.column("doc_id").to_numpy()[rows["doc"]]
            yield from sender.add(rows)
        yield from sender.flush()

    found = saved(judge_sent(docs.mapInArrow(parse, SENT)), "phrases")
    release_shuffles(docs.sparkSession)

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(buckets)
        for batch in slices(batches, limit=PARSED):
            data, lengths = bytes_of(batch)
            places = batch.column("places")
            doc = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            first, strings = (places.flatten().field(k).to_numpy().astype(np.int64) for k in range(2))
            row = np.repeat(np.arange(len(first)), strings)
            at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            start = (np.cumsum(lengths) - lengths)[doc[row]] + at
            value = Hashes(data).of(start, start + size)
            yield from sender.add({"hash": value, "context": np.zeros(len(row), np.uint64), "first": at, "cut": value,
                                   "doc": batch.column("doc_id").to_numpy()[doc[row]], "strings": np.ones(len(row), np.int64), "early": np.zeros(len(row), np.int64)})
        yield from sender.flush()

    places = found.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("first", "strings")).alias("places"))
    single = saved(judge_sent(docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(suffixes, SENT))
                   .where("repeated"), "suffixes")
    release_shuffles(docs.sparkSession)
    return found.where("repeated").union(single).drop("repeated")


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_bytes, kept and spans.

    Each byte goes that lies in a string of ``size`` bytes that also starts in an earlier document.  Documents
    come in the order of their doc_ids, those without one last; each row is a document, also if ids repeat.
    Texts are taken as UTF-8, null as empty.  ``kept`` has the remaining bytes, ``spans`` the removed runs
    (start, end without the last).
    """
    docs = numbered(docs.select("doc_id", "text"))
    found = repeated_strings(docs.select(F.col("_row").alias("doc_id"), "text"), size)
    runs = found.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_list(F.struct("first", "strings")).alias("runs"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, spans = [], []
            texts = texts_of(batch)
            for text, found in zip(texts, batch.column("runs").to_pylist()):
                gone: list[dict] = []
                for first, last in sorted((r["first"], r["first"] + r["strings"] - 1 + size) for r in found or ()):
                    if gone and first <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], last)
                    else:
                        gone.append({"start": first, "end": last})
                edges = [0, *(x for g in gone for x in (g["start"], g["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "n_bytes", "kept", "spans"])

    return docs.join(runs, "_row", "left").select("doc_id", "text", "runs").mapInArrow(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<start: int, end: int>>")
