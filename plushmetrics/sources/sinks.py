"""Writing tables: partition-level overwrite, lineage cuts and a log of finished batches.

Tables are partitioned parquet.  A job that updates part of a table rewrites
only the partitions it touches (dynamic partition overwrite), after cutting
the lineage of the new rows with a reliable checkpoint, because a partition
cannot be overwritten while the plan still reads it.  Batch jobs record each
finished batch in a small log table, so a re-run of a finished batch is a
no-op and a restarted job resumes after the last finished batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushmetrics.session import checkpoint_root


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and forget how it was computed."""
    df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


class BatchLog:
    """Ids of the batches a job has finished, kept as a parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def done(self) -> set[str]:
        log = read_if_exists(self.spark, self.path)
        if log is None:
            return set()
        return {r.batch_id for r in log.select("batch_id").distinct().collect()}

    def mark(self, batch_id: str) -> None:
        (self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("finished_at"))
         .write.mode("append").parquet(self.path))


@contextmanager
def new_edition(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder below ``root`` for tables that change for their readers together.

    Readers get the edition that was completed last (``published``).  The folder is
    only entered in the list of editions once the block that fills it has ended well,
    so a failed run leaves the previous tables in use.
    """
    edition = f"{root.rstrip('/')}/edition-{uuid.uuid4().hex[:12]}"
    yield edition
    (spark.range(1).select(F.lit(edition).alias("edition"), F.current_timestamp().alias("completed_at"))
     .write.mode("append").parquet(f"{root.rstrip('/')}/editions"))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as one edition below ``root``; returns the edition's folder."""
    with new_edition(spark, root) as edition:
        for name, table in tables.items():
            table.write.parquet(f"{edition}/{name}")
    return edition


def last_edition(spark: SparkSession, root: str) -> str:
    """The folder of the edition completed last."""
    return spark.read.parquet(f"{root.rstrip('/')}/editions").agg(F.max_by("edition", "completed_at")).first()[0]


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the edition completed last."""
    return spark.read.parquet(f"{last_edition(spark, root)}/{name}")
