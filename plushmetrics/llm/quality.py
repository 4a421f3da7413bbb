"""Quality of whole texts by weak supervision.

A few rules each vote for or against a text, or abstain.  Nobody knows how reliable a rule is, so
expectation-maximisation estimates it from how the rules agree over all texts: it weighs the votes by the
present accuracies, and takes as a rule's accuracy how often it then sides with the outcome.  A text is kept
by its posterior probability of being good, not by passing every rule.

All of it is DataFrame functions.  The loop only reads the counts of vote patterns, of which there are at
most three to the power of the number of rules, however many texts there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved

BLANKS = " \t\n\x0b\f\r"


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of anything but ASCII white space; a null text has none.  n_repeat_words counts the
    words inside three-word windows that occur more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    split = docs.select(
        "doc_id", words.alias("words"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    windows = F.when(F.size("words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(3))).alias("window"), i.alias("at"))))
    counted = split.select(
        "doc_id", "n_symbols", "n_dup_lines", F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.char_length(w)).alias("word_chars"),
        F.sort_array(windows).alias("windows"))

    def repeated(window: Column, k: Column) -> Column:
        around = [F.get("windows", k + step)["window"] for step in (-1, 1)]
        return F.coalesce(window["window"] == around[0], F.lit(False)) | F.coalesce(window["window"] == around[1], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("windows", repeated), lambda window: window["at"]))
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("at")),
        lambda state, at: F.struct((state["n"] + F.least(F.lit(3), at - state["at"])).alias("n"), at.alias("at")),
        lambda state: state["n"])
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def vote(value: Column, bad_from: float, good_to: float | None = None) -> Column:
    """-1 from ``bad_from`` on, 1 up to ``good_to``, else 0: the rule abstains."""
    good = F.lit(False) if good_to is None else value <= good_to
    return F.when(value >= bad_from, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, on the columns of ``text_counts``.

    Only an absence of symbols speaks for a text.  The others know faults: that a text lacks one says little.
    """
    words, chars = (F.greatest(F.col(name), F.lit(1)) for name in ("n_words", "word_chars"))
    return {
        "symbols_by_word": vote(F.col("n_symbols") / words, 0.1, 0.02),
        "symbols_by_char": vote(F.col("n_symbols") / chars, 0.02, 0.004),
        "repeats": vote(F.col("n_repeat_words") / words, 0.3),
        "equal_lines": vote(F.col("n_dup_lines") / words, 0.03),
        "odd_word_length": vote(F.abs(F.col("word_chars") / words - 6.5), 3.5),
    }


def rule_weights(patterns: DataFrame, rules: list[str], rounds: int = 25) -> tuple[float, dict[str, float]]:
    """Log odds of a good text, and of each rule being right, by expectation-maximisation.

    ``patterns`` has a vote column per rule and ``n``, the texts that voted so.  Rules start at 80 %
    accuracy and count as no worse than a coin, so that good and bad cannot change places.
    """
    prior, right = 0.8, dict.fromkeys(rules, 0.8)
    logit = lambda p: math.log(p / (1 - p))
    for _ in range(rounds):
        odds = F.lit(logit(prior))
        for rule in rules:
            odds = odds + F.col(rule) * logit(right[rule])
        good = 1 / (1 + F.exp(-odds))
        sides = [F.sum(F.col("n") * F.when(F.col(r) > 0, good).when(F.col(r) < 0, 1 - good).otherwise(0)).alias(r) for r in rules]
        voted = [F.sum(F.col("n") * F.abs(r)).alias(f"{r}_n") for r in rules]
        row = patterns.agg(F.sum(F.col("n") * good).alias("good"), F.sum("n").alias("all"), *sides, *voted).first()
        if not row["all"]:
            break
        before = {"": prior, **right}
        # Eight right votes in ten that nobody cast keep rare rules from certainty.
        prior = min(0.99, max(0.5, (row["good"] + 8) / (row["all"] + 10)))
        right = {r: min(0.99, max(0.5, (row[r] + 8) / (row[f"{r}_n"] + 10))) for r in rules}
        if max(abs(p - before[r]) for r, p in {"": prior, **right}.items()) < 1e-4:
            break
    return logit(prior), {r: logit(p) for r, p in right.items()}


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, threshold: float = 0.5) -> DataFrame:
    """The counts of each document with base_failed, quality (0 to 1) and kept.

    A text with under ``min_words`` words, or of which over ``max_repeat_percent`` percent lie in repeated
    windows, fails for good.  All others are kept if their quality reaches ``threshold``.
    """
    counts = saved(text_counts(docs), "quality")
    votes = rule_votes()
    patterns = saved(counts.select(*(v.alias(r) for r, v in votes.items())).groupBy(*votes).agg(F.count("*").alias("n")), "votes")
    prior, weights = rule_weights(patterns, list(votes))
    odds = F.lit(prior)
    for rule, column in votes.items():
        odds = odds + column * weights[rule]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
