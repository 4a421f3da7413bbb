"""SentencePiece models as search over pieces: token counts at every prefix, encoding, decoding.

Both searches work on a lattice whose edges are vocabulary pieces.  Models of kind BPE merge symbols
in a fixed order.  Their result is the only path in which every two neighbours are what merging gives
for the two together, so exactly one edge into each position survives, and the ids equal those of the
sentencepiece library.  For unigram models the path with the highest sum of scores survives; where two
have the same sum, the library's rounding may choose the other one.

No piece reaches from another character over a word mark, so a text is encoded word by word, and each
distinct word once.  The models taken here keep white space as it is and put one space in front.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plushmetrics.llm.common import CUTS, slices, texts_of

MARK = "\u2581"
#: Pairs of neighbouring pieces, and ends of texts, that a Python worker remembers.
REMEMBERED = 1_000_000
#: Bytes of words and what was computed for them that it remembers, with what each needs beside its letters.
REMEMBERED_BYTES = 200 << 20
ENTRY = 200


class Vocabulary:
    """The pieces of a model file, and which of them may stand side by side."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int] | None, bpe: bool, unknown_id: int = 0):
        self.ids, self.scores, self.byte_ids, self.bpe, self.unknown_id = pieces, scores, byte_ids, bpe, unknown_id
        self.unknown_score = min(scores.values(), default=0.0) - 10  # as the library rates a character without a piece
        self.longest = max(map(len, pieces), default=1)
        self.whole_words = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.names = {i: piece for piece, i in pieces.items()}
        self.piece_scores = {i: scores[piece] for piece, i in pieces.items()}
        self.size = 1 + max(self.names, default=0)
        #: Each beginning of a piece, with length and id of the pieces that end where it ends, the longest first.
        self.begun = {begun: (begun, [(len(begun) - k, pieces[begun[k:]]) for k in range(len(begun)) if begun[k:] in pieces])
                      for begun in {piece[:k] for piece in pieces for k in range(len(piece) + 1)}}
        #: What ``ending`` found.
        self.endings: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        #: What ``joins`` found, by left id times ``size`` plus right id.
        self.apart: dict[int, bool] = {}
        self._halves: dict[str, tuple[str, str] | None] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        described = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            described.ParseFromString(file.read())
        kinds = {described.trainer_spec.BPE: True, described.trainer_spec.UNIGRAM: False}
        if described.trainer_spec.model_type not in kinds:
            raise ValueError("only BPE and unigram models are supported")
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kept = [i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in kept}
        scores = {model.id_to_piece(i): model.get_score(i) for i in kept}
        found = [i for i in range(model.get_piece_size()) if model.is_byte(i)]
        return cls(pieces, scores, found if len(found) == 256 else None, kinds[described.trainer_spec.model_type], model.unk_id())

    def unknown(self, char: str, follows: bool) -> list[int]:
        """A character without a piece: its UTF-8 bytes, or for models without byte pieces one id for each run of such
        characters; ``follows`` tells whether another one stands before it."""
        if self.byte_ids:
            return [self.byte_ids[b] for b in char.encode()]
        return [] if follows else [self.unknown_id]

    def ending(self, chars: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest end of ``chars`` with which a piece begins, and the pieces that end there.

        With the next character behind it, that end is all of the text that the next call needs.
        """
        if len(self.endings) > REMEMBERED:
            self.endings.clear()
        found = self.endings[chars] = next(self.begun[chars[k:]] for k in range(len(chars) + 1) if chars[k:] in self.begun)
        return found

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two symbols whose merge makes ``piece``; None for a single character."""
        if piece not in self._halves:
            parts, scores = list(piece), self.scores
            while len(parts) > 2:
                best = max(range(len(parts) - 1), key=lambda i: (scores.get(parts[i] + parts[i + 1], -np.inf), -i))
                if parts[best] + parts[best + 1] not in scores:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self._halves[piece] = (parts[0], "".join(parts[1:])) if len(parts) > 1 else None
        return self._halves[piece]

    def joins(self, left: int, right: int) -> bool:
        """Whether merging leaves the pieces ``left`` and ``right`` side by side.

        The merges inside both are undone from the last one back.  The two stay apart unless the symbols
        that then meet would have merged before the one undone; of equal merges the left one comes first.
        """
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        found = self.apart[left * self.size + right] = self._stay_apart(self.names[left], self.names[right])
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        scores = self.scores
        undone, ties = -np.inf, False
        while True:
            met = scores.get(left + right)
            if met is not None and (met > undone or ties and met == undone):
                return False
            parts_left, parts_right = self.halves(left), self.halves(right)
            if parts_left and (not parts_right or scores[left] < scores[right]):
                undone, ties, left = scores[left], False, parts_left[1]
            elif parts_right:
                undone, ties, right = scores[right], True, parts_right[0]
            else:
                return True


def words_of(text: str) -> list[str]:
    """Runs of marks, each with the other characters after it, but without its first mark; a text counts as having a
    space in front."""
    words = text.split(" ") if text else []
    if "" in words or MARK in text:
        return [word[1:] for word in re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))]
    return words


def shared_starts(words: list[str], most: int = 32) -> list[int]:
    """How many characters each word has in common with the one before it, counted up to ``most``."""
    chars = np.array(["", *words], f"U{most}").view(np.uint32).reshape(-1, most)
    differ = chars[1:] != chars[:-1]
    lengths = np.array([0, *map(len, words)])
    return np.minimum(np.where(differ.any(1), differ.argmax(1), most), np.minimum(lengths[1:], lengths[:-1])).tolist()


class WordTable:
    """What ``compute`` gives for each word of whole texts, remembered by word.

    It gets the new words of many texts at once, in order.  The value of a word is joined from those of its parts,
    where no piece reaches over a cut.
    """

    def __init__(self, vocabulary: Vocabulary, compute: Callable[[list[str]], Iterable[bytes]]):
        if not vocabulary.whole_words:
            raise ValueError("pieces of this model reach over word marks")
        self.compute, self.known, self.held = compute, {}, 0
        self.cut = not any(CUTS.search(piece) for piece in vocabulary.ids)

    def values(self, texts: list[str]) -> list[bytes]:
        """For each text, the values of its words joined."""
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        words = [words_of(text) for text in texts]
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, of_text)) for of_text in words]

    def _learn(self, words: set[str]) -> None:
        known, new, joined = self.known, {}, {}
        for word in words:
            first, *rest = CUTS.split(word) if self.cut else [word]
            new[MARK + first] = first
            if rest:  # a space tells them from words, which have a mark in front
                names = [part + " " for part in rest]
                new.update(zip(rest, names))
                joined[word] = [first, *names]
        parts = sorted(part for part, name in new.items() if name not in known)
        known.update(zip([new[part] for part in parts], self.compute(parts)))
        for word, names in joined.items():
            known[word] = b"".join([known[name] for name in names])
        self.held += ENTRY * (len(parts) + len(joined)) + 8 * (sum(map(len, parts)) + sum(map(len, joined)))


class PrefixCounts:
    """Exact token counts at every prefix of a text, by dynamic programming over its last token.

    Without its last token, the encoding of a prefix is the encoding of a shorter prefix.  So the count
    at a position is one more than at the start of the one piece that may end there.  Words that begin
    alike share the counts up to where they differ.  The counts are kept as steps from one character to
    the next, which fit a byte each and follow on from word to word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.table = WordTable(vocabulary, self.of_words)

    def of_words(self, words: list[str]) -> Iterator[bytes]:
        search, counts, steps = StreamingViterbi(self.vocabulary), [0], array("b")
        for word, shared in zip(words, shared_starts(words)):
            search.back_to(shared)
            search.extend(word[shared:])
            del counts[shared + 1:], steps[shared:]
            before = counts[shared]
            for length, piece in zip(search.lengths[shared + 1:], search.last[shared + 1:]):
                count = counts[-length] + 1 if piece >= 0 else before + len(search.unknown(len(counts)))
                counts.append(count)
                steps.append(count - before)
                before = count
            yield steps.tobytes()

    def steps(self, texts: list[str]) -> list[bytes]:
        """By how much each character changes the count; the first step is the space in front of the text."""
        return self.table.values(texts)


class StreamingViterbi:
    """Encodes a text of any length while holding little more than the longest piece.

    Each position keeps the last piece of its best path.  Later pieces can only start in a window as wide as
    the longest piece, so ids are given out up to the boundary on which all paths from that window converge.
    """

    __slots__ = ("vocabulary", "last", "lengths", "scores", "endings", "open_run")

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.open_run = False  # whether a character without a piece ends where the lists begin
        self.last = [-1]  # id of the last piece up to each position, or -1 minus an unknown character
        self.lengths = [0]
        self.scores = [0.0]
        self.endings = [""]  # as much of the text up to each position as further pieces may begin with

    def extend(self, chars: str) -> None:
        """Find the best path to each further position."""
        vocabulary, last, lengths, endings = self.vocabulary, self.last, self.lengths, self.endings
        choose = None if vocabulary.bpe else self._best
        apart, known, size = vocabulary.apart, vocabulary.endings, vocabulary.size
        ending = endings[-1]
        for char in chars:
            ending += char
            try:
                ending, pieces = known[ending]
            except KeyError:
                ending, pieces = vocabulary.ending(ending)
            endings.append(ending)
            if choose and pieces:
                pieces = choose(pieces)
            for length, piece in pieces:
                left = last[-length]
                if left < 0 or choose:
                    break
                try:
                    if apart[left * size + piece]:
                        break
                except KeyError:
                    if vocabulary.joins(left, piece):
                        break
            else:
                self._skip(char)
                continue
            last.append(piece)
            lengths.append(length)

    def _best(self, pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The one of ``pieces`` with which the sum of scores is highest, of equal ones the longest."""
        scores = [self.scores[-length] + self.vocabulary.piece_scores[piece] for length, piece in pieces]
        best = max(scores)
        self.scores.append(best)
        return [pieces[scores.index(best)]]

    def back_to(self, at: int) -> None:
        """Forget what follows position ``at``."""
        for held in (self.last, self.lengths, self.scores, self.endings):
            del held[at + 1:]

    def _skip(self, char: str) -> None:
        self.last.append(-1 - ord(char))
        self.lengths.append(1)
        if not self.vocabulary.bpe:
            self.scores.append(self.scores[-1] + self.vocabulary.unknown_score)

    def unknown(self, at: int) -> list[int]:
        """Ids of the character without a piece that ends at ``at``."""
        return self.vocabulary.unknown(chr(-1 - self.last[at]), at > 1 and self.last[at - 1] < 0 or at == 1 and self.open_run)

    def feed(self, chars: str) -> Iterator[int]:
        """Take further characters; yields the ids that have become certain."""
        longest = self.vocabulary.longest
        for start in range(0, len(chars), 4 * longest):
            self.extend(chars[start:start + 4 * longest])
            if len(self.last) > 4 * longest:
                boundary = self._boundary(len(self.last) - longest)
                yield from self._path(boundary)
                self.open_run = self.last[boundary] < 0
                for held in (self.last, self.lengths, self.scores, self.endings):
                    del held[:boundary]

    def _boundary(self, window: int) -> int:
        """The last position that the paths to ``window`` and all later positions share."""
        at = len(self.last) - 1
        ways = set(range(window, at + 1))
        while len(ways) > 1:
            if at in ways:
                ways.remove(at)
                ways.add(at - self.lengths[at])
            at -= 1
        return ways.pop()

    def _path(self, at: int) -> list[int]:
        found = []
        while at:
            piece = self.last[at]
            if piece >= 0:
                found.append(piece)
            else:
                found += reversed(self.unknown(at))
            at -= self.lengths[at]
        found.reverse()
        return found

    def finish(self) -> list[int]:
        """The ids that were still open."""
        return self._path(len(self.last) - 1)


class Codec:
    """Ids of whole texts, and texts of ids."""

    def __init__(self, vocabulary: Vocabulary, path: str | None = None):
        self.vocabulary = vocabulary
        self.table = WordTable(vocabulary, self.of_words)
        size = 1 + max([0, *vocabulary.ids.values(), *(vocabulary.byte_ids or [])])
        self.bytes = [b""] * size
        for piece, i in vocabulary.ids.items():
            self.bytes[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(vocabulary.byte_ids or []):
            self.bytes[i] = bytes([value])

    def of_words(self, words: list[str]) -> list[bytes]:
        return [self.of_word(word) for word in words]

    def of_word(self, word: str) -> bytes:
        search = StreamingViterbi(self.vocabulary)
        return array("I", [*search.feed(word), *search.finish()]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers."""
        return self.table.values(texts)

    def decode(self, ids: Iterable[int]) -> str:
        """The text without the space in front; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode(errors="replace")


@lru_cache(maxsize=2)
def _prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(Vocabulary.load(path))


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(Vocabulary.load(path))


def prefix_counts(docs: DataFrame, model: str) -> DataFrame:
    """Per document: doc_id, n_bytes and steps, from which the tokens of each of its prefixes follow.  Null counts as empty."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _prefix_counts(model)
        for batch in slices(batches):
            data = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in data], pa.int64()),
                 pa.array(counts.steps([t.decode() for t in data]), pa.binary())], names=["doc_id", "n_bytes", "steps"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, steps binary")


def within_budget(prefixes: DataFrame, budget: int) -> DataFrame:
    """Answers from ``prefix_counts``, without encoding again: doc_id, n_bytes, n_tokens, over_limit (more tokens than
    ``budget``) and fitting_chars, the length of the longest prefix within the budget."""

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "steps"):
            totals, fitting = [], []
            for steps in batch.column("steps").to_pylist():
                counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
                totals.append(int(counts[-1]) if len(counts) else 0)
                fits = np.flatnonzero(counts <= budget) if totals[-1] > budget else [len(counts) - 1]
                fitting.append(max(0, int(fits[-1])) if len(fits) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()),
                 pa.array([n > budget for n in totals], pa.bool_()), pa.array(fitting, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return prefixes.select("doc_id", "n_bytes", "steps").mapInArrow(
        answer, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Per document: doc_id, ids (array of int), n_tokens, and restored, whether decoding the ids gives
    the text back.  Null counts as empty.  A text that itself holds the word mark comes back with a space."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in slices(batches):
            texts = [t.decode() for t in texts_of(batch)]
            encoded = codec.encode(texts)
            ends = np.array([0, *accumulate(len(e) // 4 for e in encoded)], np.int32)
            ids = np.frombuffer(b"".join(encoded), np.int32)
            restored = [codec.decode(ids[a:b].tolist()) == t for t, a, b in zip(texts, ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                 pa.array(np.diff(ends).astype(np.int64)), pa.array(restored, pa.bool_())],
                names=["doc_id", "ids", "n_tokens", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, restored boolean")
