"""Exact byte-level BPE ids of whole texts, fast enough for a corpus.

A byte-level BPE tokenizer first cuts a text into words and then encodes every
word by itself. Most words of a corpus repeat, so each Python worker keeps the
ids of the words it has met and asks the tokenizer's model only for new ones.
A text with other white space than single spaces and line feeds could cut its
words elsewhere, and one that holds the name of a special token gets that
token's id; such texts go to the tokenizer as a whole. Both ways give the ids
that encoding the whole text gives.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, filterfalse

import numpy as np
import regex

# Runs of text kept by one worker; the memory they take stays near 300 MB.
CACHED_RUNS = 1_200_000
# How byte-level BPE cuts text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Byte-level vocabularies write a byte as the character of that number, and the
# bytes that have no visible character as the characters from 256 on.
HIDDEN_BYTES = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(HIDDEN_BYTES)}


def evenly_spaced(text: str) -> bool:
    """True if words are parted by one space or one line feed each, and nothing else."""
    words = text.split()
    gaps = len(words) - 1
    return (gaps == text.count(" ") + text.count("\n") == len(text) - sum(map(len, words))
            and "\0" not in text)


class TextEncoder:
    """Encodes texts with one tokenizer file, as the tokenizer itself does."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.runs: dict[str, bytes] = {}

    def by_words(self, text: str | None) -> bool:
        return bool(text) and evenly_spaced(text) and not any(name in text for name in self.added)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii() and word[1:].isalpha():
            letters = word.replace(" ", "Ġ")
        else:
            letters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _learn(self, runs: set[str]) -> None:
        """Encode each new run between spaces, word by word."""
        for run in runs:
            stem = run[:-1]
            if run[1:].isalpha() and (run[0] == " " or run[0].isalpha()):
                self.runs[run] = self._word(run)
            elif run[-1] in ".,;:!?" and stem[1:].isalpha() and (stem[0] == " " or stem[0].isalpha()):
                self.runs[run] = (self.runs.get(stem) or self._word(stem)) + self._word(run[-1])
            else:
                self.runs[run] = b"".join(map(self._word, WORDS.findall(run)))

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a NULL text has none."""
        cut = [text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
               if self.by_words(text) else None for text in texts]
        if len(self.runs) > CACHED_RUNS:
            self.runs.clear()
        self._learn(set(filterfalse(self.runs.__contains__, chain.from_iterable(filter(None, cut)))))
        ids_of = self.runs.__getitem__
        for text, runs in zip(texts, cut):
            yield b"".join(map(ids_of, runs)) if runs else self.whole(text or "")


@functools.cache
def encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_file)


def as_ids(raw: bytes) -> np.ndarray:
    """The ids behind ``encode``'s bytes."""
    return np.frombuffer(raw, dtype="<u4")
