"""Language and toxicity tagging on invented words: held-out texts, mixed texts and odd rows."""

import random
import tracemalloc

import numpy as np
from itertools import product

from plushmetrics.llm.crf import BUCKETS, Field, Tagger, forward_backward
from plushmetrics.llm.language import fit_languages, identify_languages
from plushmetrics.llm.toxicity import fit_toxicity, score_toxicity

LETTERS = str.maketrans("0123456789", "ghijklmnop")
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ver", "ei"]}


def text(rng, lang, n=60, extra=()):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(n), word)
    return " ".join(words)


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores, steps = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    found, _ = forward_backward(np.concatenate([scores[:1], scores]), np.array([1, 0, 5]), steps)
    expected = np.zeros((5, 3))
    for path in product(range(3), repeat=5):
        weight = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        for i, k in enumerate(path):
            expected[i, k] += weight
    assert np.allclose(found[1:], expected / expected.sum(1, keepdims=True), atol=1e-4)


def test_tagging_many_new_words_takes_little_memory():
    rng = random.Random(5)
    texts = [text(rng, "aa", 1000, extra=[f"{rng.getrandbits(60):x}".translate(LETTERS) for _ in range(1000)]) for _ in range(40)]
    tagger = Tagger(Field(["aa", "bb"], {}, np.ones((BUCKETS, 2), np.float32), np.zeros((2, 2))))
    tracemalloc.start()
    try:
        found, letters, lengths = tagger.tag(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lengths.tolist() == [2000] * 40 and letters.all() and np.allclose(found, 0.5)
    assert peak < 40 * sum(map(len, texts))


def test_languages(spark):
    rng = random.Random(1)
    known = spark.createDataFrame([(i, text(rng, lang), lang) for i in range(60) for lang in [rng.choice(["aa", "bb"])]],
                                  "doc_id long, text string, lang string")
    rows = [(i, text(rng, "aa" if i % 2 else "bb")) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "12 % 34"), (103, text(rng, "aa", 30) + " " + text(rng, "bb", 20))]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), fit_languages(known)).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(40))
    assert all((found[i].lang_pred, found[i].score, found[i].segments) == ("und", 0.0, []) for i in (100, 101, 102))
    assert [(s.lang, s.first, s.words) for s in found[103].segments] == [("aa", 0, 30), ("bb", 30, 20)]
    nothing = identify_languages(known, fit_languages(known.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_toxicity(spark):
    rng = random.Random(2)
    bad = ["grubbel" + end for end in ("", "en", "ig", "os", "ar")]  # made-up insults
    make = lambda i: (i, text(rng, "aa", extra=rng.choices(bad, k=3) if i % 3 == 0 else ()), int(i % 3 == 0))
    known = spark.createDataFrame([make(i) for i in range(150)], "doc_id long, text string, toxic int")
    scorer = fit_toxicity(known.drop("toxic"), known.drop("text"))
    rows = [make(i)[:2] for i in range(300, 360)] + [(1000, None), (1001, ""), (1002, "kato grubbelum mira")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(docs, scorer).collect()}
    assert all(found[i].predicted == (i % 3 == 0) for i in range(300, 360))
    assert not found[1000].predicted and not found[1001].predicted
    assert [(s.start, s.end) for s in found[1002].spans] == [(5, 14)]
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_toxicity_with_wrong_labels(spark):
    rng = random.Random(3)
    bad = ["grubbel" + end for end in ("", "en", "ig", "os", "ar")]  # made-up insults
    make = lambda i: (i, text(rng, "aa", extra=rng.choices(bad, k=3) if i % 2 else ()))
    known = [(*make(i), int(i % 2) ^ (i % 40 in (0, 1))) for i in range(400)]  # 5 % are labelled wrongly on purpose
    known = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    scorer = fit_toxicity(known.drop("toxic"), known.drop("text"))
    found = score_toxicity(spark.createDataFrame([make(i) for i in range(1000, 1060)], "doc_id long, text string"), scorer)
    assert all(r.predicted == r.doc_id % 2 for r in found.collect())


def test_only_letters_have_a_language(spark):
    rng = random.Random(4)
    known = spark.createDataFrame([(i, text(rng, "aa"), "aa") for i in range(20)], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "½ ③ Ⅷ"), (2, "12½km")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(rows, fit_languages(known)).collect()}
    assert found == {1: ("und", 0.0), 2: ("aa", 1.0)}
