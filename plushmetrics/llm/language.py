"""Language of whole texts, and of each word in texts that switch languages.

The words of a text are labelled by a conditional random field.  It learns from labelled documents whose
passages are joined at random, so that it meets changes of language and learns how rare they are.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import slices, texts_of, with_added
from plushmetrics.llm.crf import Field, Tagger, fit, plain, totals

UNKNOWN = "und"


def sampled(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, chosen by a hash of doc_id."""
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*(F.lit(x) for value, n in counts.items() for x in (value, min(1.0, 1.1 * size / n))))
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    return rows.where(chance < shares[F.col(label)])


def by_id(row) -> tuple:
    return row.doc_id is None, row.doc_id or 0, row.text


def fit_languages(docs: DataFrame, size: int = 150, seed: int = 1, longest: int = 200_000) -> Field | None:
    """Learn from about ``size`` documents (doc_id, text, lang) of each language; None if there are none.

    Documents of over ``longest`` characters are not learned from, which bounds what the driver gets.
    """
    known = docs.where("lang is not null and text is not null").where(F.length("text") <= longest)
    rows = sampled(known.select("doc_id", "lang", "text"), "lang", size).collect()
    labels = sorted({row.lang for row in rows})
    rng = random.Random(seed)
    passages, often = [], {label: Counter() for label in labels}
    for row in sorted(rows, key=by_id):
        words = [w for w in map(plain, row.text.split()) if w]
        often[row.lang].update(set(words))
        while words:
            n = rng.randint(5, 60)
            passages.append((words[:n], labels.index(row.lang)))
            words = words[n:]
    if not passages:
        return None
    # The lexicon: words in a tenth of a language's documents, grouped by the languages that use them.
    sizes = Counter(row.lang for row in rows)
    users: dict[str, int] = {}
    for k, label in enumerate(labels):
        for word, n in often[label].items():
            if n > 0.1 * sizes[label]:
                users[word] = users.get(word, 0) | 1 << k
    rng.shuffle(passages)
    joined = [passages[i:i + 3] for i in range(0, len(passages), 3)]
    return fit([[w for words, _ in text for w in words] for text in joined],
               [np.concatenate([np.full(len(words), k) for words, k in text]) for text in joined], labels, users)


def identify_languages(docs: DataFrame, field: Field | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, then lang_pred, score, certainty and segments.

    lang_pred is the language with the most words, weighted by their probabilities, and score its share.
    certainty is the mean probability of each word's likeliest language, high also in texts that mix languages.
    segments are the runs of words of one language (lang, first word from 0, words).  Texts that are null
    or have no letter get ``und``, 0, 0 and no segments, as do all texts if nothing could be learned.
    """
    added = "lang_pred string, score double, certainty double, segments array<struct<lang: string, first: int, words: int>>"
    if field is None:
        return docs.selectExpr(*keep, f"'{UNKNOWN}' lang_pred", "0D score", "0D certainty",
                               "cast(array() as array<struct<lang: string, first: int, words: int>>) segments")
    shared = docs.sparkSession.sparkContext.broadcast(field)  # of fixed size

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value)
        labels = [*shared.value.labels, UNKNOWN]
        names = pa.array(labels)
        for batch in slices(batches, text, limit=2 << 20):
            found, letters, lengths = tagger.tag([t.decode() for t in texts_of(batch, text)])
            sums = totals(found * letters[:, None], lengths)
            every = sums.sum(1)
            best = np.where(every > 0, sums.argmax(1), len(labels) - 1)
            score = np.where(every > 0, sums.max(1) / np.maximum(every, 1e-9), 0.0)
            certainty = totals(found.max(1) * letters, lengths) / np.maximum(totals(letters, lengths), 1)
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            shown = every[row] > 0
            row, place, label = row[shown], place[shown], found.argmax(1)[shown]
            change = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (label[1:] != label[:-1])])) if len(row) else np.zeros(0, int)
            runs = pa.StructArray.from_arrays(
                [names.take(pa.array(label[change])), pa.array(place[change].astype(np.int32)),
                 pa.array(np.diff(np.append(change, len(row))).astype(np.int32))], ["lang", "first", "words"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[change], minlength=len(lengths)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), names.take(pa.array(best)), pa.array(np.minimum(score, 1.0)), pa.array(np.minimum(certainty, 1.0)),
                 pa.ListArray.from_arrays(pa.array(ends), runs)], names=[*keep, "lang_pred", "score", "certainty", "segments"])

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(identify, with_added(docs, keep, added))
