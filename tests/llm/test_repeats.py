"""Removed passages against a plain search for every string."""

import random

from plushmetrics.llm.repeats import remove_repeats


def plain_removal(texts, size):
    seen, out = {}, {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = set()
        strings = [data[i:i + size] for i in range(len(data) - size + 1)]
        for i, s in enumerate(strings):
            if seen.get(s, doc) < doc:
                gone.update(range(i, i + size))
        for s in strings:
            seen.setdefault(s, doc)
        out[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    return out


def check(spark, texts, size=50):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in remove_repeats(docs.repartition(5), size).collect()}
    expected = plain_removal(texts, size)
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    for i, r in found.items():
        assert r.n_bytes == len((texts[i] or "").encode())
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(expected[i])


def test_equals_plain_search(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    texts = {}
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(20)) for _ in range(rng.randint(1, 6))]
        texts[i * 7 - 100] = rng.choice(["", " ", "\n"]).join(parts)
        if rng.random() < 0.3:  # a piece that starts and ends anywhere
            source = rng.choice(list(texts.values()))
            at = rng.randrange(max(1, len(source)))
            texts[i * 7 - 99] = word() + source[at:at + rng.randint(40, 70)] + word()
    texts |= {2000: None, 2001: "", 2002: "short", 2003: "a" * 300, 2004: "a" * 49, 2005: "a" * 50, 2006: "b" + "a" * 60 + "c", 2007: "ab" * 60, 2008: "ba" * 40}
    check(spark, texts)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_or_with_equal_ids(spark):
    rng = random.Random(8)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=80)) for _ in range(3))
    rows = [(None, a + b), (None, c), (None, c), (3, a), (5, b), (5, b)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found)
    assert kept == sorted([(0, ""), (0, c), (0, ""), (3, a), (5, b), (5, "")])
