"""Token ids and counts of whole texts, with the ids of repeated pieces remembered.

A text is cut where the tokenizer itself always starts a new word; the ids of the pieces,
one after the other, are then the ids of the text.  Each distinct piece is encoded once per
worker.  Where a tokenizer's file does not show that such cuts are safe, and for texts that
spell out a special token, whole texts are encoded.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable
from itertools import chain
from string import punctuation

import regex

#: Pieces that a worker remembers before it begins to forget unused ones, and the longest remembered.
MEMO_PIECES = 300_000
MEMO_CHARS = 64

#: A space in a run of white space, but neither its first nor last: the run may be one word.
_LOOSE_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")
#: The words that byte-level tokenizers merge bytes within.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_signs() -> dict[int, int]:
    """Signs of the bytes that do not stand for themselves in byte-level vocabularies."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


def _cuts(config: dict) -> str | None:
    """How texts may be cut: into byte-level ``words``, ``at`` any space, or not."""
    normalizer, pre = config.get("normalizer"), config.get("pre_tokenizer") or {}
    if normalizer is None and pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space"):
        return "words"
    steps = pre.get("pretokenizers") or [{}]
    drops_space = steps[0].get("type") == "Split" and steps[0].get("invert") and steps[0].get("behavior") == "Removed"
    known = {"NFC", "Replace", "Lowercase"}
    pattern = (steps[0].get("pattern") or {}).get("Regex", "")
    matches_space = re.search(r"\\s(?![^\[]*\])|\\S|\\W|(?<!\\)\.| ", pattern)
    if drops_space and not matches_space and {n["type"] for n in (normalizer or {}).get("normalizers", [])} <= known:
        return "at"
    return None


class Memo(dict):
    """Values of pieces met lately; ``encode`` gives that of a new one.

    When it is full its values become ``old``, and what was old is forgotten; pieces that are
    still in use return from there, so frequent ones stay.
    """

    def __init__(self, encode: Callable[[str], bytes | int]):
        super().__init__()
        self.encode, self.old = encode, {}

    def __missing__(self, piece: str) -> bytes | int:
        value = self.old.get(piece)
        if value is None:
            value = self.encode(piece)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.old = dict(self)
                self.clear()
            self[piece] = value
        return value

    def values_of(self, pieces: list[str]) -> Iterable[bytes | int]:
        """The value of every piece."""
        return map(self.__getitem__, pieces)


class Encoder:
    """Token ids as little-endian unsigned 32-bit numbers, for one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._cut, self._special = None, []
        self._memo, self._spaced = Memo(self._whole), Memo(self._after_space)
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._cut = _cuts(config)
        self._special = [t["content"] for t in config.get("added_tokens") or []]
        if self._cut == "words":
            signs = byte_signs()
            self._signs = "".join(chr(signs.get(b, b)) for b in range(256))
            self._split, self._merge = regex.compile(_BYTE_LEVEL_WORDS).findall, tokenizer.model.tokenize
            self._memo = Memo(self._word)

    @property
    def ignores_spaces(self) -> bool:
        """Whether the number of spaces between words never changes the ids."""
        return self._cut == "at"

    def _value(self, ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _join(self, values) -> bytes:
        return b"".join(values)

    def _whole(self, text: str):
        return self._value(self._encode([text])[0])

    def __call__(self, text: str | None):
        """Ids of one text; null and the empty text have none."""
        if not text:
            return self._join([])
        if self._cut is None or any(s in text for s in self._special):
            return self._whole(text)
        if self._cut == "at":
            return self._join(self._memo.values_of(text.split(" ")))
        if _LOOSE_SPACE.search(text):
            return self._join(self._memo.values_of(self._split(text)))
        # Every space starts a word: cutting there is faster than finding the words.
        first, *rest = text.split(" ")
        return self._join(chain(self._memo.values_of(self._split(first)), self._spaced.values_of(rest)))

    def _word(self, word: str):
        """Value of one byte-level word."""
        return self._value([t.id for t in self._merge(charmap_decode(word.encode(), "strict", self._signs)[0])])

    def _after_space(self, piece: str):
        """Value of a piece with a space in front."""
        # Letters are one word and the marks after them another, which is seen faster than found.
        letters = piece.rstrip(punctuation)
        if letters.isalpha():
            first, rest = " " + letters, [piece[len(letters):]] if len(letters) < len(piece) else []
        else:
            first, *rest = self._split(" " + piece)
        if not rest:
            return self._word(first)
        return self._join([self._spaced[first[1:]], *self._memo.values_of(rest)])


class Counter(Encoder):
    """Like :class:`Encoder`, but gives the number of ids."""

    def _value(self, ids: list[int]) -> int:
        return len(ids)

    def _join(self, values) -> int:
        return sum(values)


@functools.cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


@functools.cache
def counter(path: str) -> Counter:
    """The worker's counter for a tokenizer file."""
    return Counter(path)


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file: counts stored under it hold for that very file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()
