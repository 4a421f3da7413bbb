"""From raw documents to packed training sequences.

Each stage gets what the one before it kept and returns documents with the same columns; the last one
returns where the pieces of each document lie in the sequences.  Stages are written to the cluster's shared
folder, so a lost executor never costs more than the stage at work.

Each row counts as a document of its own, also where doc_ids repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushmetrics.llm.common import numbered, saved
from plushmetrics.llm.language import UNKNOWN, fit_languages, identify_languages
from plushmetrics.llm.queries import pack_for_training
from plushmetrics.llm.repeats import remove_repeats
from plushmetrics.llm.simhash import group_near_copies
from plushmetrics.llm.toxicity import fit_toxicity, score_toxicity


def numbered_rows(docs: DataFrame, columns: list[str]) -> DataFrame:
    """A row number as doc_id, the text, and ``columns`` as one value, where their names can't clash with others."""
    kept = F.struct(*(F.col(f"`{name}`") for name in columns)).alias("kept")
    return numbered(docs.select("doc_id", "text", kept)).select(F.col("_row").alias("doc_id"), "text", "kept")


def tagged(docs: DataFrame, tagger: Callable[..., DataFrame], model) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with what ``tagger`` finds in each text, and the names that the columns of ``docs`` have meanwhile."""
    names = {name: f"column_{k}" for k, name in enumerate(docs.columns)}
    return tagger(docs.toDF(*names.values()), model, text=names["text"], keep=tuple(names.values())), names


def identify_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop texts whose words show no language clearly, and name the main one where it was missing.

    Texts that mix languages stay.  All do if no document names its language, as nothing can be learned then.
    """
    field = fit_languages(docs)
    if field is None:
        return docs
    found, names = tagged(docs, identify_languages, field)
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= 0.4))
    return found.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")).select(*names.values()).toDF(*names)


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that are likely toxic, as learned from the labelled ones."""
    scorer = fit_toxicity(docs, spark.read.parquet(f"{path}/labels.parquet"))
    found, names = tagged(docs, score_toxicity, scorer)
    return found.where("predicted = 0").select(*names.values()).toDF(*names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    rows = numbered_rows(docs, docs.columns)
    first = group_near_copies(rows, words=3, distance=2).where("doc_id = component_id")
    return rows.join(first, "doc_id", "left_semi").select("kept.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut passages that earlier documents have, and drop documents of which nothing remains.

    A character that loses some of its bytes goes too.
    """
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    rows = numbered_rows(docs, others)
    left = remove_repeats(rows, size=50).where("octet_length(kept) > 0").select("doc_id", F.col("kept").cast("string").alias("rest"))
    whole = F.regexp_replace(F.make_valid_utf8("rest"), "�", "")
    left = left.select("doc_id", F.coalesce(F.try_validate_utf8("rest"), whole).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select("doc_id", "kept").join(left, "doc_id").select(
        *(changed[name].alias(name) if name in changed else F.col(f"kept.`{name}`") for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Places of all remaining text in sequences of 2048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents of a folder; returns the result of the last one."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, path), name)
    return STAGES[-1][1](spark, docs, path)
