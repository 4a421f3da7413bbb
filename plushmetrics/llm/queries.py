"""The jobs of this package over the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved
from plushmetrics.session import new_work_dir


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Which documents are well-formed prose, with the counts behind the verdict."""
    from plushmetrics.llm.quality import judge_quality

    return judge_quality(table(spark, path, "documents"))


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """Write the token ids of all documents to packed files, and index what the files hold."""
    from plushmetrics.llm.token_files import read_token_files, write_token_files

    files = new_work_dir(spark, "token-files")
    write_token_files(table(spark, path, "documents"), files, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark.read.parquet(files))


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens of every document, and how much of it fits a context of 4096 tokens."""
    from plushmetrics.llm.pieces import prefix_counts, within_budget

    prefixes = saved(prefix_counts(table(spark, path, "documents"), tokenizer_file("piece_bpe_32k.model")), "prefix-counts")
    return within_budget(prefixes, 4096)


def piece_codes(spark: SparkSession, path: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    from plushmetrics.llm.pieces import encode_pieces

    return encode_pieces(table(spark, path, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_for_training(table(spark, path, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    from plushmetrics.llm.packing import pack_documents

    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    from plushmetrics.llm.language import fit_languages, identify_languages

    docs = table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments")


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is toxic and where, learned from two thirds of the labelled ones."""
    from plushmetrics.llm.toxicity import fit_toxicity, score_toxicity

    docs = table(spark, path, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = score_toxicity(docs, fit_toxicity(docs, table(spark, path, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def simhash_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, at most two bits apart."""
    from plushmetrics.llm.simhash import group_near_copies

    return group_near_copies(table(spark, path, "documents"), words=3, distance=2)


def embedding_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near copies among all embeddings, from a cosine of 0.9 on."""
    from plushmetrics.llm.vectors import group_near_vectors

    return group_near_vectors(table(spark, path, "embeddings"), least=0.9)


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents have."""
    from plushmetrics.llm.repeats import remove_repeats

    found = remove_repeats(table(spark, path, "documents"), size=50)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    from plushmetrics.llm.copies import group_copies

    return group_copies(table(spark, path, "documents"))


def benchmark_like_documents(spark: SparkSession, path: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    from plushmetrics.llm.resampling import resample

    return resample(table(spark, path, "documents"), table(spark, path, "benchmark"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated phrases it has, the longest one, and digests of all runs and of the text
    without the repeats."""
    from plushmetrics.llm.periods import periodic_runs

    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
