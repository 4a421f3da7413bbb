"""A linear-chain conditional random field over the words of a text.

The score of a label sequence is a sum of word scores and of learned transition scores.  A word's features
are its character n-grams with marks at both ends, so those that touch a mark are its affixes, the word
itself, and the group a lexicon puts it in.  Features are hashed into a table of fixed size.
Forward-backward gives each word the probability of each label given the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 17
SIZES = (2, 3, 4, 5)
#: Bytes of distinct tokens that a Python worker remembers, with what each needs beside its letters.
REMEMBERED = 100 << 20
ENTRY = 200
#: Distinct words scored at once; their features take several hundred times the memory of their letters.
SCORED = 4096


def plain(token: str) -> str:
    """The letters of a token in lower case; empty if it has none."""
    if token.isalpha():
        return token.lower()
    found = "".join(LETTERS.findall(token.lower()))
    return found if found.isascii() else "".join(filter(str.isalpha, found))  # no fractions or circled numbers


def features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of distinct plain words, and the word that each belongs to."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    found, owner = [], []
    gram = codes.copy()
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint64(0x100000001B3) + codes[size - 1:]
        inside = left[:len(gram)] >= size
        found.append(gram[inside] + np.uint64(size << 56))
        owner.append(word[:len(gram)][inside])
    place = np.repeat(np.cumsum(lengths), lengths).astype(np.uint64) - np.arange(len(codes), dtype=np.uint64)
    starts = np.cumsum(lengths) - lengths
    found.append(np.add.reduceat((codes + np.uint64(7)) * (place * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)), starts))
    owner.append(np.arange(len(words)))
    known = [(lexicon[w], i) for i, w in enumerate(words) if w in lexicon]
    found.append(np.array([group for group, _ in known], np.uint64) + np.uint64(99 << 56))
    owner.append(np.array([i for _, i in known], np.int64))
    mixed = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - 17)).astype(np.int64), np.concatenate(owner)


@dataclass
class Field:
    """A fitted model; weights are (bucket, label), steps (from label, to label)."""

    labels: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, buckets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Score of each label for ``n`` words, the mean of their features."""
        each = np.maximum(np.bincount(owner, minlength=n), 1)
        return np.stack([np.bincount(owner, self.weights[buckets, k], n) / each for k in range(len(self.labels))], 1)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray,
                     count_steps: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of the words of many texts, which lie one after the other in ``scores``.

    On demand also how often each step from label to label is expected.  All texts go forward together,
    word by word, so the work is one small matrix product for each place.
    """
    n, k = scores.shape
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    seen = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float32)
    move = np.exp(steps - steps.max()).astype(np.float32)
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    now = None
    for t, alive in enumerate(active):
        at = starts[:alive] + t
        now = seen[at] if now is None else (now[:alive] @ move) * seen[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    now = np.zeros((0, k), np.float32)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        if len(now) < len(at):
            now = np.concatenate([now, np.ones((len(at) - len(now), k), np.float32)])
        now = (now * seen[at]) @ move.T
        now /= now.sum(1, keepdims=True)
        behind[at - 1] = now
    found = ahead * behind
    found /= found.sum(1, keepdims=True)
    if not count_steps:
        return found, None
    later = np.ones(n, bool)
    later[starts[lengths[order] > 0]] = False
    later = np.flatnonzero(later)
    taken = np.einsum("ni,ij,nj->nij", ahead[later - 1], move, seen[later] * behind[later], optimize=False)
    return found, (taken / taken.sum((1, 2), keepdims=True)).sum(0)


def fit(texts: list[list[str]], tags: list[np.ndarray], labels: list[str], lexicon: dict[str, int],
        rounds: int = 40, rate: float = 0.5, shrink: float = 1e-6) -> Field:
    """Maximise the likelihood of ``tags`` (label numbers, a word each) by adaptive gradient steps."""
    ids: dict[str, int] = {}
    words = np.array([ids.setdefault(w, len(ids)) for text in texts for w in text])
    lengths, truth = np.array([len(t) for t in texts]), np.concatenate(tags)
    buckets, owner = features(list(ids), lexicon)
    each = np.maximum(np.bincount(owner), 1)
    k = len(labels)
    first = np.zeros(len(words), bool)
    first[np.cumsum(lengths) - lengths] = True
    taken = np.zeros((k, k))
    np.add.at(taken, (truth[:-1][~first[1:]], truth[1:][~first[1:]]), 1)
    told = np.stack([np.bincount(words, truth == c, len(ids)) for c in range(k)], 1)
    field = Field(labels, lexicon, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)))
    squares, step_squares = np.full((BUCKETS, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(rounds):
        found, expected = forward_backward(field.scores(buckets, owner, len(ids))[words], lengths, field.steps, True)
        missed = (told - np.stack([np.bincount(words, found[:, c], len(ids)) for c in range(k)], 1)) / each[:, None] / len(words)
        slope = np.stack([np.bincount(buckets, missed[owner, c], BUCKETS) for c in range(k)], 1) - shrink * field.weights
        squares += slope ** 2
        field.weights += (rate * 4 * slope / np.sqrt(squares)).astype(np.float32)
        slope = (taken - expected) / len(words) - 1e-4 * field.steps
        step_squares += slope ** 2
        field.steps += rate * slope / np.sqrt(step_squares)
    return field


class Tagger:
    """Applies a field to whole texts, remembering the scores of distinct tokens."""

    def __init__(self, field: Field):
        self.field, self.known = field, {}
        self._clear()

    def _clear(self) -> None:
        self.known.clear()
        self.known[""] = 0
        self.held = 0
        self.table = np.zeros((1, len(self.field.labels)), np.float32)  # row 0: tokens without letters

    def _scores(self, words: tuple[str, ...]) -> np.ndarray:
        return self.field.scores(*features(words, self.field.lexicon), len(words)).astype(np.float32)

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label probabilities of all words, which of them have letters, and the words of each text."""
        if self.held > REMEMBERED:
            self._clear()
        known, lengths, met = self.known, np.zeros(len(texts), np.int64), set()
        # Texts are split here and once more below, as the words of all at once take many times the memory of the texts.
        for k, text in enumerate(texts):
            words = text.split()
            lengths[k] = len(words)
            met.update(words)
        new = [w for w in met if w not in known]
        if new:
            distinct: dict[str, int] = {}
            for token in new:
                self.held += ENTRY + 4 * len(token)
                word = plain(token)
                known[token] = len(self.table) + distinct.setdefault(word, len(distinct)) if word else 0
            if distinct:
                self.table = np.concatenate([self.table, *map(self._scores, batched(distinct, SCORED))])
        ids = np.fromiter(map(known.__getitem__, chain.from_iterable(map(str.split, texts))), np.int64, lengths.sum())
        found, _ = forward_backward(self.table[ids], lengths, self.field.steps)
        return found, ids > 0, lengths


def totals(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (words or words x labels) by text; 0 for texts without words."""
    ends = np.cumsum(lengths)
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return sums[ends] - sums[ends - lengths]
