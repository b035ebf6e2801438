"""Fast word splitting on UTF-8 bytes, shared by the text operators.

Texts reach Python tasks as binary columns: splitting bytes with a translation
table is several times faster than a regular expression over ``str`` and gives
the same words, because every byte of a multi-byte character is 0x80 or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = {c: c + 32 for c in range(65, 91)}
_WORD_BYTES = {*range(48, 58), *range(97, 123), *range(128, 256)}

#: Lower-cases A-Z and turns every byte outside ``[0-9a-z]`` and 0x80-0xFF into a space.
LETTERS_AND_DIGITS = bytes(
    c if (c := _LOWER.get(b, b)) in _WORD_BYTES else 32 for b in range(256)
)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER_ASCII = bytes(_LOWER.get(b, b) for b in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(LETTERS_AND_DIGITS).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return text.translate(LOWER_ASCII).split()


def utf8(column: str) -> Column:
    """A text column as its UTF-8 bytes; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def code_points(text: bytes, offsets: list[int]) -> list[int]:
    """Byte offsets of a UTF-8 text as offsets in code points."""
    if text.isascii() or not offsets:
        return list(offsets)
    lead = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(lead)))
    return before[np.asarray(offsets)].tolist()


def byte_rows(array: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The values of a binary column one by one, without a list of copies."""
    for value in array:
        yield value.as_py() or b""
