"""Encode texts with a public tokenizer, remembering the words seen before."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex

#: How byte-level tokenizers cut a text before they encode it.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: White space that such a cut may keep together over the end of a line or word.
_WIDE_GAP = re.compile(r"\s[ \n](?=\s|\Z)|\n\s")
#: Neighbours that make such a gap possible, and rarer white space that may.
_GAPS = ("  ", " \n", "\n ", "\n\n")
_RARE = tuple(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")
_PUNCTUATION = ".,;:!?()[]{}\"#$%&*+-/<=>@\\^_`|~"
#: Bytes of words that each of a process's memories may hold before it starts afresh, and
#: what an entry takes besides its letters and ids.
_REMEMBERED, _ENTRY = 128_000_000, 190


def tokenizer_text(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Contents of a tokenizer file, by default ``name`` in the folder that the
    environment variable TOKENIZER_DIR holds."""
    return (Path(path) if path else Path(os.environ["TOKENIZER_DIR"], name)).read_text()


def has_wide_gap(text: str) -> bool:
    """Does white space keep a text from being cut into lines and words?"""
    return any(gap in text for gap in (*_GAPS, *_RARE)) and _WIDE_GAP.search(text) is not None


class _Memory(dict):
    """A dictionary that empties itself when it gets too large."""

    size = 0

    def keep(self, word: str, ids: bytes) -> bytes:
        self.size += _ENTRY + len(word) + len(ids)
        if self.size > _REMEMBERED:
            self.clear()
            self.size = 0
        self[word] = ids
        return ids


class _Pieces(_Memory):
    """Ids of the pieces that the tokenizer's model encodes, each found once."""

    def __init__(self, model, spelled: dict[int, str], kind: np.dtype):
        self.model, self.spelled, self.kind = model, spelled, kind

    def __missing__(self, piece: str) -> bytes:
        found = self.model.tokenize(piece.encode().decode("latin-1").translate(self.spelled))
        return self.keep(piece, b"".join([t.id.to_bytes(self.kind.itemsize, "little") for t in found]))


class _Words(_Memory):
    """Ids of what stands between two white spaces, after ``before``."""

    def __init__(self, pieces: _Pieces, before: str):
        self.pieces, self.before = pieces, before

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        if core.isalpha():  # what the expression gives for most words
            cut = [self.before + core, word[len(core) :]] if len(core) < len(word) else [self.before + core]
        else:
            cut = _SPLIT.findall(self.before + word)
        return self.keep(word, b"".join(map(self.pieces.__getitem__, cut)))


def _spelling() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself if it is printable, else the next free one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(256 + k) for k, b in enumerate(rest)}


class Encoder:
    """Texts to token ids as little-endian bytes, of the narrowest type that fits.

    A byte-level tokenizer never joins a word with the white space after it.  So a
    text is cut into lines and words, and the tokenizer encodes each distinct word
    once.  Other tokenizers, and texts with wide gaps or the name of an added token
    such as ``<|endoftext|>``, encode whole texts.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        plan = json.loads(spec)
        cut = plan.get("pre_tokenizer") or {}
        self.by_word = (
            cut.get("type") == "ByteLevel"
            and not cut.get("add_prefix_space")
            and cut.get("use_regex", True)
            and not plan.get("normalizer")
        )
        pieces = _Pieces(self.tokenizer.model, _spelling(), self.type)
        self.first, self.later = _Words(pieces, ""), _Words(pieces, " ")
        self.line_end = pieces["\n"] if self.by_word else b""

    def _whole(self, text: str) -> bytes:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, self.type).tobytes()

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def encode(self, text: str) -> bytes:
        if not self.by_word or has_wide_gap(text) or any(name in text for name in self.added):
            return self._whole(text)
        return self.line_end.join(map(self._line, text.split("\n")))


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """One encoder for each Python process, which Spark reuses for many tasks."""
    return Encoder(spec)
