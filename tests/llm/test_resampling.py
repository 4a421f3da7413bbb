"""Resampling against a plain version, and its preference for texts like the target."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from plushmetrics.llm.resampling import resample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text, longest):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, [crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, longest, buckets, least_words, seed):
    docs = [(doc, *ngrams(text, longest)) for doc, text in rows]
    every = Counter(f % buckets for _, _, found in docs for f in found)
    wanted = Counter(f % buckets for text in target for f in ngrams(text, longest)[1])
    total, target_total = sum(every.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((every[b] + 1) * target_total))) for b in range(buckets)]
    out = []
    for doc, words, found in docs:
        weight = sum(gain[f % buckets] for f in found) // max(1, len(found))
        h = int(sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= least_words])
    able = sorted((row for row in out if row[5]), key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in out), key=str)


@pytest.mark.parametrize("settings", [(25, 2, 10_000, 20, 7), (60, 3, 50, 3, 1)])
def test_draw_equals_plain_version(spark, settings):
    rng = random.Random(5)
    vocabulary = ["Plush", "bear", "été", "x2", "İI", "don't", "under_score", "漢字", "a-b", "\x00", "..."]
    texts = [None, "", " .,; ", "one", *(rng.choice(" \n,").join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(200))]
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)] + [(9, "word " * 300_000)]
    target = [None, "the plush bear", "x2 x2 bear"]
    docs = spark.createDataFrame([(d, t, "made up") for d, t in rows], "doc_id long, text string, score string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = [tuple(r) for r in resample(docs, wanted, *settings).collect()]
    assert sorted(found, key=str) == expected(rows, target, *settings)


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(6)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=2)) for _ in range(60))
    docs = spark.createDataFrame([(i, prose("abcd" if i % 4 else "wxyz")) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([(prose("wxyz"),) for _ in range(20)], "text string")
    drawn = [r.doc_id for r in resample(docs, target).where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(doc % 4 == 0 for doc in drawn) > 60


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "word " * 20)]))
    assert resample(none, one).count() == 0
    assert resample(one, none).first().rank is None
