"""Runs of repeated phrases against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from plushmetrics.llm.periods import find_runs, periodic_runs


def every_run(words, repeats, least):
    """All runs by definition: for each period, the longest stretches that keep it, without those of a smaller one."""
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(s <= start and start + length <= s + long and q < period for (s, q), long in found.items())
            if end > start and length >= repeats * period and not smaller:
                found[start, period] = length
            start = end + 1
    return sorted((s, length, q) for (s, q), length in found.items() if length >= max(least, repeats * q))


@pytest.mark.parametrize("repeats, least", [(4, 6), (3, 6), (5, 1), (4, 20)])
def test_runs_equal_plain_search(repeats, least):
    rng = random.Random(repeats)
    texts = [[rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(40))] for _ in range(200)]
    for _ in range(60):  # phrases repeated up to nine times, also inside each other
        words = [rng.randrange(3) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
        texts.append([rng.randrange(9), *words[:rng.randint(1, len(words))] * rng.randint(1, 6), rng.randrange(9)])
    codes, lengths = np.array([w for t in texts for w in t]), np.array([len(t) for t in texts])
    assert find_runs(codes, lengths, repeats, least) == [every_run(t, repeats, least) for t in texts]


def test_odd_texts(spark):
    texts = [None, "", " \n ", "ho " * 6, "ho " * 5, "a b\ta  b a\nb a b c", "x " + "eins zwei drei " * 200_000, "no repeats at all here"]
    docs = spark.createDataFrame([(i % 6 or None, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = sorted(((r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect()), key=str)
    assert found == sorted([("", []), ("", []), ("", []), ("ho", [(0, 6, 1)]), ("ho ho ho ho ho", []), ("a b c", [(0, 8, 2)]),
                            ("x eins zwei drei", [(1, 600_000, 3)]), ("no repeats at all here", [])], key=str)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
