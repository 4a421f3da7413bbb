"""Exact copies against grouping in plain Python, with tables large and small."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from plushmetrics.llm.copies import group_copies, single_spaced

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def test_single_spaces():
    for text in ["", " ", "\t\n", "a", " a", "a\n", "\x0b a \r\n b\x0c", "a\x1cb\x85c d", "é  ü "]:
        assert single_spaced(text.encode()) == SPACES.sub(" ", text).encode()


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[SPACES.sub(" ", text or "")].append(doc)
    out = []
    for text, docs in groups.items():
        docs.sort(key=lambda d: (d is None, d or 0))
        out += [(d, docs[0], len(docs), k == 0, sha256(text.encode()).hexdigest()) for k, d in enumerate(docs)]
    return sorted(out, key=str)


@pytest.mark.parametrize("held, table, longest", [(32 << 20, 192 << 20, 2_000_000), (50, 400, 100)])
def test_groups_equal_plain_version(spark, held, table, longest):
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "same text", "same  text", "same\ttext ", "x" * longest, *("".join(rng.choices("ab ", k=5)) for _ in range(60))]
    rows = [(rng.choice([None, *range(150)]), rng.choice(texts)) for _ in range(300)]
    rows += [(1000 + i, "a very common text") for i in range(150)] + [(7, "same row")] * 3
    docs = spark.createDataFrame([(d, t, "made up") for d, t in rows], "doc_id long, text string, keep_id string").repartition(5)
    assert sorted(map(tuple, group_copies(docs, held, table).collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
