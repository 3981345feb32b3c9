"""Word-wise encoding for byte-level BPE tokenizers.

Their split pattern always starts a new piece at a single space before a
non-space character, and after a lone line break before one. A text can therefore
be encoded word by word, and each distinct word needs the tokenizer once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# Python also counts the separators \x1c to \x1f as white space; tokenizers don't.
_BOUNDARY = re.compile(r"(?= \S)|(?<=\S[^\S \x1c-\x1f])(?=\S)")


class Irregular(Exception):
    """White space beside the word is not a single space or line break."""


class Recent(dict):
    """Values of the keys used lately. Once ``size`` are held they become the older half, and the half before is dropped."""

    def __init__(self, size: int, longest: int = 48):
        self.size, self.longest, self.older = size, longest, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value

    def compute(self, word):
        raise NotImplementedError


class WordCache(Recent):
    """Encoded form of each word, with ``prefix`` put before it."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str = "", strict: bool = True, size: int = 150_000):
        super().__init__(size)
        self.encode, self.prefix, self.strict = encode, prefix, strict
        self.marks = {mark: encode(mark) for mark in ".,;:!?"}

    def compute(self, word: str) -> bytes:
        if self.strict and (not word or word[0].isspace() or word[-1].isspace()):
            raise Irregular
        # A mark after a letter is a piece of its own.
        if word[-1:] in self.marks and word[-2:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]
        return self.encode(self.prefix + word)


class TextEncoder:
    """Encodes whole texts through a function that encodes a short piece of text to bytes."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.first, self.spaced = WordCache(encode, size=50_000), WordCache(encode, prefix=" ")
        self.any, self.newline = WordCache(encode, strict=False, size=50_000), encode("\n")

    def __call__(self, text: str) -> bytes:
        try:
            lines = []
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                lines.append(self.first[first] + b"".join(map(self.spaced.__getitem__, rest)))
            return self.newline.join(lines)
        except Irregular:
            return b"".join(map(self.any.__getitem__, _BOUNDARY.split(text)))
