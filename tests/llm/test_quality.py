"""Quality by weak supervision: counts against a plain version, and the verdicts on planted junk."""

import random
import re
from collections import Counter

from plushmetrics.llm.quality import judge_quality, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(3, 8))) for _ in range(n))


def test_counts_equal_plain_version(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b c a b c a b c", "x\nx\n\n x\nx", "\x0b\f|\r\n#é ü z", "a a a a",
             *("\n".join(" ".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(9)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r.doc_id: tuple(r[c] for c in COUNTS) for r in text_counts(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80)) for i in range(60)]
    rows += [(100 + i, " %%% ".join(prose(rng, 80).split())) for i in range(20)]
    rows += [(200, None), (201, "short"), (202, "the same words " * 40)]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].kept for i in range(60))
    assert not any(found[100 + i].kept or found[100 + i].base_failed for i in range(20))
    assert all(found[i].base_failed and not found[i].kept for i in (200, 201, 202))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
