"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import gc
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plushmetrics.session import new_work_dir

#: Text handled at once inside a task, in bytes; it bounds the memory of the numpy steps.
SLICE_BYTES = 1 << 20
#: Where no token of the tokenizers used here reaches over: between a small letter and a full stop or comma,
#: and after a single line end.
CUTS = re.compile(r"(?<=[a-zß-öø-ÿ])(?=[.,])|(?<=\S\n)(?=\S)")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage with files that outlive any executor, and computes ``df`` only once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a unique number ``_row`` that rises with doc_id, null ids last.

    Unique doc_ids are such numbers themselves.  Otherwise rows with equal ids follow in an order that their
    texts set, and all are saved, since numbers given anew by each scan could differ.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # The last key lets very common ids and texts be sorted by many tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.monotonically_increasing_id())
    return saved(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def with_added(docs: DataFrame, keep: Iterable[str], added: str) -> StructType:
    """The schema of the columns ``keep`` of ``docs`` followed by ``added`` ones."""
    return StructType([docs.schema[name] for name in keep] + StructType.fromDDL(added).fields)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished phases, which it does when its JVM collects
    the plans that own them.  Python's references to these plans go first."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part has about ``limit`` bytes of text and at least one row.

    Python workers go from task to task, so what earlier ones have freed is given back to the system first.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(text).cast(pa.binary())).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        start = 0
        ends = np.cumsum(sizes)
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit)))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [value or b"" for value in batch.column(text).cast(pa.binary()).to_pylist()]
