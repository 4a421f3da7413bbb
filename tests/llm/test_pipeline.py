"""Stages of the corpus pipeline on repeated rows, missing ids and labels, and mixed languages."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.test_tagging import text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t)) for i, t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture
def rows():
    rng = random.Random(4)
    return [(i, text(rng, lang), lang) for i in range(60) for lang in [rng.choice(["aa", "bb"])]]


def contents(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_repeated_rows_do_not_multiply(spark, rows):
    docs = frame(spark, rows + rows[:20])
    assert contents(pipeline.identify_language(spark, docs, "")) == contents(docs)
    for stage in (pipeline.drop_near_copies, pipeline.drop_repeated_passages):
        assert contents(stage(spark, docs, "")) == Counter((i, t) for i, t, _ in rows)


def test_toxic_text_goes_though_a_clean_one_has_its_id(spark, rows, tmp_path):
    rng = random.Random(5)
    bad = ["grubbel" + end for end in ("", "en", "ig", "os")]  # made-up insults
    toxic = [(i, text(rng, "aa", extra=rng.choices(bad, k=3)), "aa") for i in range(100, 140)]
    spark.createDataFrame([(i, int(i >= 100)) for i, *_ in rows + toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    shared = (5, text(rng, "aa", extra=bad), "aa")
    kept = pipeline.drop_toxic(spark, frame(spark, rows + toxic + [shared]), str(tmp_path))
    assert contents(kept) == Counter((i, t) for i, t, _ in rows)


def test_texts_stay_without_known_languages(spark, rows):
    docs = frame(spark, [(i, t, None) for i, t, _ in rows])
    assert contents(pipeline.identify_language(spark, docs, "")) == contents(docs)


def test_evenly_mixed_text_stays(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["xoq", "zyx", "wuq"]}
    words = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    known = [(i, words(lang), lang) for i, lang in enumerate(list(syllables) * 30)]
    mixed = (1000, " ".join(map(words, syllables)), None)
    docs = frame(spark, [*known, mixed, (1001, "12 % 34", None)])
    assert contents(pipeline.identify_language(spark, docs, "")) == Counter((i, t) for i, t, _ in [*known, mixed])


def test_documents_without_ids_reach_the_sequences(spark, rows, tmp_path):
    docs = frame(spark, rows + [(None, t[::-1], lang) for _, t, lang in rows[:10]] + rows[:5])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    places = pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(p.doc_id for p in places) == Counter({None: 10} | {i: 1 for i, *_ in rows})
    used = sorted((p.sequence_id, p.offset, p.offset + p.length) for p in places)
    assert all(a[0] < b[0] or a[2] <= b[1] for a, b in zip(used, used[1:]))


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_clashing_columns_and_empty_tables(spark, rows, tmp_path, stage):
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["_row", "lang_pred", "score", "predicted", "component_id", "kept", "runs", "length", "column_0", "a.b"]
    docs = frame(spark, rows).select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    found = stage(spark, docs, str(tmp_path))
    if stage is not pipeline.pack_sequences:
        assert found.columns == docs.columns
        assert all(r[name] == f"{name}{r.doc_id}" for r in found.collect() for name in names)
    assert {r.doc_id for r in found.collect()} == {i for i, *_ in rows}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
