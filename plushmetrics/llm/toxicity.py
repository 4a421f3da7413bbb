"""Toxic passages of texts, and a score for the whole text.

Only whole documents are labelled.  Word beginnings that are far more common in toxic documents tell which of
their words are meant; with words labelled so, a conditional random field learns to tag toxic words by their
letters and neighbours.  What it expects to find in a text gives the text's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import slices, texts_of, with_added
from plushmetrics.llm.crf import Field, Tagger, fit, plain, totals
from plushmetrics.llm.language import by_id, sampled

CLEAN, TOXIC = 0, 1


def beginnings(word: str) -> list[str]:
    """Beginnings of at least four letters, the whole word marked as such."""
    return [*(word[:n] for n in range(4, min(len(word), 6) + 1)), f"{word}>"]


def telling_beginnings(texts: list[set[str]], toxic: np.ndarray, share: float = 0.015, times: float = 3) -> set[str]:
    """Beginnings in at least ``share`` of the toxic texts, and surely over ``times`` as common there as elsewhere.

    A log-likelihood ratio test at the 1 % level tells what is sure.  So rare ones must be missing elsewhere,
    while common ones may also occur in some texts that are labelled clean by mistake.
    """
    counts = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        counts[label].update({b for word in words for b in beginnings(word)})
    n = [max(1, int((toxic == label).sum())) for label in (CLEAN, TOXIC)]
    least = max(3, share * n[TOXIC])
    expected = times * n[TOXIC] / (times * n[TOXIC] + n[CLEAN])  # share of toxic texts among those with the beginning

    def sure(k: int, other: int) -> bool:
        found = k / (k + other)
        ratio = k * np.log(found / expected) + (other * np.log((1 - found) / (1 - expected)) if other else 0)
        return found > expected and 2 * ratio >= 6.63

    return {b for b, k in counts[TOXIC].items() if k >= least and sure(k, counts[CLEAN][b])}


@dataclass
class Scorer:
    """A field, and the weights (constant, expected toxic words, their share) of a text's score."""

    field: Field
    weights: np.ndarray

    def scores(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-text_features(marginals, lengths) @ self.weights))


def text_features(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: 1, the log of its expected toxic words and the log of their share.

    Chances under a half are left out: a word repeated often enough would otherwise look like toxic ones.
    """
    found = totals(np.where(marginals > 0.5, marginals, 0), lengths)
    return np.stack([np.ones(len(lengths)), np.log(found + 0.05), np.log(found / (lengths + 20) + 1e-4)], 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, size: int = 800, clean_share: int = 8, longest: int = 200_000) -> Scorer | None:
    """Learn from the documents (doc_id, text) of about ``size`` toxic and as many clean ``labels`` (doc_id, toxic).

    The labels are sampled first, so only their texts leave the scan.  Of the passages without toxic words one in
    ``clean_share`` is learned from, as most are alike; documents of over ``longest`` characters aren't learned from.
    Returns None if the documents do not show both labels or no beginnings that tell them apart.
    """
    chosen = sampled(labels.where("toxic in (0, 1)").selectExpr("doc_id", "cast(toxic as int) toxic"), "toxic", size)
    known = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    rows = sorted({row.text: row for row in sorted(known.collect(), key=by_id)}.values(), key=by_id)
    toxic = np.array([row.toxic for row in rows], int)
    if len(set(toxic)) < 2:
        return None
    shared: dict[str, str] = {}  # one string for equal words, which keeps the sample small in memory
    texts = [[shared.setdefault(w, w) for w in map(plain, row.text.split())] for row in rows]
    telling = telling_beginnings([set(words) for words in texts], toxic)
    if not telling:
        return None
    known = {word: not telling.isdisjoint(beginnings(word)) for word in set().union(*texts)}
    passages, tags = [], []
    for words, label in zip(texts, toxic):
        marks = np.array([label == TOXIC and known[w] for w in words], int)
        # Passages of 40 words.
        for k, start in enumerate(range(0, len(words), 40)):
            if marks[start:start + 40].any() or k % clean_share == 0:
                passages.append(words[start:start + 40])
                tags.append(marks[start:start + 40])
    field = fit(passages, tags, ["clean", "toxic"], {})
    tagger, x = Tagger(field), []
    for start in range(0, len(rows), 100):
        marginals, _, lengths = tagger.tag([row.text for row in rows[start:start + 100]])
        x.append(text_features(marginals[:, TOXIC], lengths))
    x, weights = np.concatenate(x), np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        weights += np.linalg.solve(bend, x.T @ (toxic - p) - 0.1 * weights)
    return Scorer(field, weights)


def score_toxicity(docs: DataFrame, scorer: Scorer | None, threshold: float = 0.7, text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, then score (0 to 1), predicted (1 from ``threshold`` on) and spans.

    spans are the offending places, runs of words more likely toxic than not: first and last character, the
    last one not included.  Null counts as empty.  If nothing could be learned, every score is 0.
    """
    added = "score double, predicted int, spans array<struct<start: int, end: int>>"
    if scorer is None:
        return docs.selectExpr(*keep, "0D score", "0 predicted", "cast(array() as array<struct<start: int, end: int>>) spans")
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # of fixed size

    def spans(text: str, toxic: np.ndarray) -> list[dict]:
        found, at, last = [], 0, -2
        words, marked = text.split(), set(np.flatnonzero(toxic).tolist())
        for k, word in enumerate(words[:max(marked) + 1]):
            at = text.index(word, at)
            if k in marked:
                if last == k - 1:
                    found[-1]["end"] = at + len(word)
                else:
                    found.append({"start": at, "end": at + len(word)})
                last = k
            at += len(word)
        return found

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value.field)
        for batch in slices(batches, text, limit=2 << 20):
            texts = [t.decode() for t in texts_of(batch, text)]
            marginals, _, lengths = tagger.tag(texts)
            toxic = marginals[:, TOXIC]
            scores = shared.value.scores(toxic, lengths)
            ends = np.cumsum(lengths)
            marked = totals((toxic > 0.5).astype(np.int64), lengths) > 0
            places = [spans(t, toxic[e - n:e] > 0.5) if m else [] for t, e, n, m in zip(texts, ends, lengths, marked)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                 pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=[*keep, "score", "predicted", "spans"])

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(score, with_added(docs, keep, added))
