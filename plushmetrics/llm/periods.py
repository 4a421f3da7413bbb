"""Stretches of a text that repeat themselves back to back, such as a phrase said again and again.

A run with a period of q words matches itself q words later.  Runs that repeat often enough overlap with themselves
so far that two neighbouring occurrences of some k-gram lie exactly q words apart.  So, for ranges of periods that
grow by half each time, this indexes the k-grams of the least overlap that all runs of the range have, takes
neighbouring occurrences in the same document as seeds, and extends them along their diagonal, which is their lag.
A table of how far each lag is covered spares the other seeds of a run.  A text of n words thus costs about n log n
steps, however often its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plushmetrics.llm.common import slices, texts_of
from plushmetrics.llm.repeats import mixed

SPREAD = np.uint64(0x9E3779B97F4A7C15)


def together(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    return mixed(left * SPREAD + right)


def seeds(codes: np.ndarray, lengths: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of k-grams that occur again in their document, the lag further on and not before.

    ``codes`` are distinct numbers for the words of documents that lie one after the other.
    """
    end = np.repeat(np.cumsum(lengths), lengths)
    at = np.arange(len(codes))  # only places whose last k-gram occurred twice can have a longer one that does
    gram, width = mixed(codes.astype(np.uint64) + np.uint64(1)), 1
    places, lags = [], []
    low, longest = 1, lengths.max(initial=0)
    while repeats * low <= longest and len(at):
        size = (repeats - 1) * low
        high = size // 2
        while 2 * width <= size:
            gram = together(gram[:-width], gram[width:])
            width *= 2
        at = at[at + size <= end[at]]
        value = together(gram[at], gram[at + size - width])
        order = np.argsort(value, kind="stable")
        value, place = value[order], at[order]
        again = (value[1:] == value[:-1]) & (end[place[1:]] == end[place[:-1]])
        lag = place[1:] - place[:-1]
        chosen = again & (lag >= low) & (lag <= high)
        places.append(place[:-1][chosen])
        lags.append(lag[chosen])
        twice = np.zeros(len(place), bool)
        twice[1:] |= again
        twice[:-1] |= again
        at = np.sort(place[twice])
        low = high + 1
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(lags)


def equal_words(codes: np.ndarray, a: int, b: int, stop: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, before ``stop``."""
    n, step = 0, 64
    while b + n < stop:
        width = min(step, stop - b - n)
        other = np.flatnonzero(codes[a + n:a + n + width] != codes[b + n:b + n + width])
        if len(other):
            return n + int(other[0])
        n, step = n + width, 2 * step
    return n


def find_runs(codes: np.ndarray, lengths: np.ndarray, repeats: int, least: int) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each document, by start and period."""
    place, lag = seeds(codes, lengths, repeats)
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    # Most seeds follow right after another one of their lag, which covers them.
    new = np.ones(len(place), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
    ends = np.cumsum(lengths)
    doc = np.searchsorted(ends, place[new], side="right")
    found: list[list[tuple[int, int, int]]] = [[] for _ in lengths]
    covered: dict[int, int] = {}
    for at, period, d in zip(place[new].tolist(), lag[new].tolist(), doc.tolist()):
        if at < covered.get(period, 0):
            continue
        # Nothing precedes the first seed of a run, as the place before would be a seed too.
        length = period + equal_words(codes, at, at + period, int(ends[d]))
        covered[period] = at + length - period
        if length >= max(least, repeats * period):
            found[d].append((at - int(ends[d] - lengths[d]), length, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that some run has after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, runs and collapsed.

    runs are all stretches (start, length, period, in words from 0) that repeat their smallest period at least ``repeats``
    times, have at least ``least`` words and can't be extended; ``repeats`` is 3 or more.  collapsed is the text with
    single spaces and without the words that a run has after its first period.  Words are what ASCII white space
    separates.  Null counts as empty.  Each row is a document, also if doc_ids repeat or are null.
    """
    if repeats < 3:
        raise ValueError("runs need at least 3 repeats")
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = [text.split() for text in texts_of(batch)]
            lengths = np.array([len(words) for words in split])
            numbers = {word: i for i, word in enumerate(set().union(*split))}
            codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
            found = find_runs(codes, lengths, repeats, least)
            flat = np.array([*chain.from_iterable(found)], np.int64).reshape(-1, 3)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            kept = [b" ".join(without_repeats(words, runs)) for words, runs in zip(split, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(run))), pa.array(kept, pa.binary()).view(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
