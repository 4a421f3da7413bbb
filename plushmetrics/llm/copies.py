"""Exact copies of texts by Grace hash deduplication.

Texts are the same if they differ in white space only.  Each task first brings the copies it meets together, so
that a very common text leaves it once.  The distinct texts are then partitioned by hash into files of the shared
folder, and every partition goes through a hash table that compares whole texts.  A table takes texts up to a
fixed size.  What finds no room is written out and partitioned again by another hash, until nothing is left over.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved, shuffle_partitions, slices, texts_of

#: Bytes of distinct text that a task brings together before it sends them on.
HELD_BYTES = 32 << 20
#: Bytes of distinct text in the hash table of a task.
TABLE_BYTES = 192 << 20
#: What a table needs for an entry beside its text.
ENTRY_BYTES = 200


def single_spaced(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return text and b" "
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def local_groups(docs: DataFrame, held_bytes: int) -> DataFrame:
    """Groups of equal texts among the rows that a task holds at once.

    Columns: group (a unique number), doc_ids (smallest first, nulls last), digest (SHA-256) and the text itself.
    """

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, groups, held = TaskContext.get().partitionId() << 33, {}, 0

        def found() -> pa.RecordBatch:
            ids = [sorted(docs, key=lambda doc: (doc is None, doc or 0)) for docs in groups.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(first, first + len(groups)), pa.int64()), pa.array(ids, pa.list_(pa.int64())),
                 pa.array([sha256(text).digest() for text in groups], pa.binary()), pa.array(groups, pa.binary())],
                names=["group", "doc_ids", "digest", "text"])

        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), map(single_spaced, texts_of(batch))):
                if text not in groups:
                    groups[text] = []
                    held += len(text)
                groups[text].append(doc)
            if held >= held_bytes:
                yield found()
                first, groups, held = first + len(groups), {}, 0
        if groups:
            yield found()

    return docs.select("doc_id", "text").mapInArrow(gather, "group long, doc_ids array<long>, digest binary, text binary")


def matched(groups: DataFrame, table_bytes: int) -> DataFrame:
    """Each row of ``groups`` (group, least, n, hash, text) with the first group of its text, keep_id and group_size.

    Rows whose text found no room in the table of their partition come back as they were.
    """

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, int] = {}  # open addressing; equal hashes are settled by comparing whole texts
        best, sizes = [], array("q")  # of each text: (no id, smallest id, its group), and its number of rows
        groups, entries = array("q"), array("q")
        room = table_bytes
        for batch in slices(batches):
            left = []
            for at, (group, least, n, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("group", "least", "n", "text")))):
                entry = table.get(text)
                mine = (least is None, least or 0, group)
                if entry is None:
                    # Once a text was turned away no other may enter, or copies could end up in different tables.
                    if room <= 0:
                        left.append(at)
                        continue
                    entry = table[text] = len(table)
                    room -= len(text) + ENTRY_BYTES
                    best.append(mine)
                    sizes.append(0)
                elif mine < best[entry]:
                    best[entry] = mine
                sizes[entry] += n
                groups.append(group)
                entries.append(entry)
            if left:
                rows = batch.take(pa.array(left))
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.nulls(len(left), pa.int64()) for _ in range(3))], names=NAMES)
        table.clear()
        for start in range(0, len(groups), 100_000):
            part = entries[start:start + 100_000]
            firsts = [best[entry] for entry in part]
            none = pa.nulls(len(part), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups[start:start + 100_000], pa.int64()), none, none, none, pa.nulls(len(part), pa.binary()),
                 pa.array([first for *_, first in firsts], pa.int64()),
                 pa.array([None if missing else doc for missing, doc, _ in firsts], pa.int64()),
                 pa.array([sizes[entry] for entry in part], pa.int64())], names=NAMES)

    return groups.select(*NAMES[:5]).mapInArrow(
        match, "group long, least long, n long, hash long, text binary, keep_group long, keep_id long, group_size long")


NAMES = ["group", "least", "n", "hash", "text", "keep_group", "keep_id", "group_size"]


def group_copies(docs: DataFrame, held_bytes: int = HELD_BYTES, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    keep_id is the smallest doc_id with the same text, and group_size the number of such rows.  One row of each group
    is kept, also where doc_ids repeat.  Null ids come after all others; null texts count as empty.  text_sha256 is the
    digest of the text with single spaces.
    """
    groups = saved(local_groups(docs, held_bytes), "local-groups")
    left = groups.select("group", F.get("doc_ids", F.lit(0)).alias("least"), F.size("doc_ids").cast("long").alias("n"),
                         F.xxhash64("digest").alias("hash"), "text")
    found, level = None, 0
    while True:
        size = left.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0] or 0
        parts = max(shuffle_partitions(docs.sparkSession), 2 * size // table_bytes + 1)
        files = saved(matched(left.repartition(parts, F.xxhash64(F.lit(level), "hash")), table_bytes), "matched")
        settled = files.where("hash is null").select("group", "keep_group", "keep_id", "group_size")
        found = settled if found is None else found.union(settled)
        left = files.where("hash is not null").select(*NAMES[:5])
        if left.isEmpty():
            break
        level += 1
    kept = (F.col("place") == 0) & (F.col("group") == F.col("keep_group"))
    return (groups.select("group", "doc_ids", "digest").join(found, "group")
            .select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))
