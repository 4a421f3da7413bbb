"""Token ids of whole texts by a public tokenizer file, encoding each distinct word of a batch once.

The tokenizers taken here split a text before they merge, and none of their pieces reaches from a non-blank
character over a single blank.  So a batch is split at its spaces, and only the distinct words are encoded: all
in one string, whose ids the byte lengths of the tokens then deal out to the words.  The merges are run by
tiktoken, whose ranks are the ids of the vocabulary.  Nothing is remembered between batches.

Tokenizers with word ends need one more step: their words get a space behind them, which stands for the end.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level BPE files split a text before merging, as published with their vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for files with word ends, which drop white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Text that callers best hand over at once: the more, the fewer of its words are new.
BATCH_BYTES = 8 << 20
#: Runs of white space that the pattern above would need too deep a stack for.
LONG_BLANK = re.compile(r"\s{10000}")


def byte_characters() -> dict[str, int]:
    """The characters that spell single bytes in byte-level vocabularies: visible ones themselves, others from 256 on."""
    shown = [b for b in range(33, 256) if chr(b).isprintable()]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [token["content"] for token in described["added_tokens"]]
        suffix = described["model"]["end_of_word_suffix"]
        self.word_ends = bool(suffix)
        spelled, ranks = byte_characters(), {}
        for token, i in described["model"]["vocab"].items():
            if token not in self.special:
                ends = self.word_ends and token.endswith(suffix)
                ranks[bytes(map(spelled.__getitem__, token.removesuffix(suffix) if ends else token)) + b" " * ends] = i
        self.sizes = np.zeros(1 + max(ranks.values()), np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.merges = tiktoken.Encoding(path, pat_str="[^ ]+ " if self.word_ends else SPLIT, mergeable_ranks=ranks, special_tokens={})

    def library(self, texts: list[str]) -> list[bytes]:
        """For each text, its ids as the tokenizers library gives them."""
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _odd(self, text: str) -> bool:
        """Whether only the library treats ``text`` right.

        These are texts with special tokens, with very long white space, or with the one letter whose lower case depends
        on its place.
        """
        if any(token in text for token in self.special):
            return True
        return "Σ" in text if self.word_ends else len(text) > 10_000 and bool(LONG_BLANK.search(text))

    def _prepared(self, word: str) -> str:
        """``word`` as it goes to the merges: after a space, or in lower case with a space behind each piece."""
        if not self.word_ends:
            return " " + word
        word = (word if word.isascii() else normalize("NFC", word)).lower()
        return word + " " if word.isalpha() else "".join(piece + " " for piece in WORDS.findall(word))

    def _whole(self, text: str) -> np.ndarray:
        if self._odd(text):
            return np.frombuffer(self.library([text])[0], "<u4")
        return self.merges.encode_to_numpy(text, disallowed_special=())

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        codes, words = found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()
        ends = np.cumsum(split.value_lengths().to_numpy())
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends

        alone = {}  # ids of what can't go through with the others
        whole = np.zeros(len(texts), bool)
        if not self.word_ends:
            # White space before a space belongs to it, so such texts stay whole.  First words have no space in front.
            blank = np.array([not word or word[-1].isspace() for word in words], bool)
            whole = np.logical_or.reduceat(blank[codes], starts) if len(texts) else whole
            firsts = {}
            for text, at in enumerate(starts.tolist()):
                if not whole[text]:
                    codes[at] = firsts.setdefault(words[codes[at]], len(words) + len(firsts))
            alone = {code: self._whole(word) for word, code in firsts.items()}
        odd = [code for code, word in enumerate(words) if not word.isascii() or not word.isalpha() if self._odd(word)]
        alone |= {code: np.frombuffer(ids, "<u4") for code, ids in zip(odd, self.library(
            [words[code] if self.word_ends else " " + words[code] for code in odd]))}
        prepared = list(map(self._prepared, words))
        for code in odd:
            prepared[code] = ""
        if not self.word_ends:
            prepared = ["" if none else word for none, word in zip(blank.tolist(), prepared)]
        ids = self.merges.encode_to_numpy("".join(prepared), disallowed_special=())
        sizes = np.cumsum(pc.binary_length(pa.array(prepared, pa.string())).to_numpy())
        last = np.searchsorted(np.cumsum(self.sizes[ids]), sizes, side="right")
        first = np.concatenate([[0], last[:-1]]).astype(np.int64) if len(last) else last
        count = last - first

        # The ids of words encoded alone follow those of all others.
        extra = np.zeros((2, len(words) + len(alone)), np.int64)
        extra[:, :len(words)] = first, count
        at = len(ids)
        for code, own in alone.items():
            extra[:, code] = at, len(own)
            at += len(own)
        ids = np.concatenate([ids, *alone.values()]).astype("<u4")
        first, count = extra[:, codes]
        stops = np.concatenate([[0], np.cumsum(count)])
        shift = first - stops[:-1]
        return [self._whole(text).astype("<u4").tobytes() if kept else
                ids[np.repeat(shift[a:b], count[a:b]) + np.arange(stops[a], stops[b])].tobytes()
                for text, kept, a, b in zip(texts, whole, starts.tolist(), ends.tolist())]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file, kept between tasks."""
    return Encoder(path)
