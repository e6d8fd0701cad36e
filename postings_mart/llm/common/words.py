"""Vectorized word tokenization over UTF-8 bytes or Unicode code points."""

import sys
import unicodedata
from enum import IntFlag
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from postings_mart.llm.common.ragged import Ragged, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"

# The letters, marks and digits of all scripts are within the first four Unicode planes.
_SCRIPT_CODE_POINTS = 0x40000


class CharCategory(IntFlag):
    LETTER = 1
    MARK = 2
    DIGIT = 4


def is_byte_in(texts: Ragged, byte_set: bytes) -> np.ndarray:
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(texts.values.tobytes().translate(table), bool)


def ascii_lower(texts: Ragged) -> Ragged:
    return texts.holding(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def to_code_points(texts: list[str]) -> Ragged:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged(
        code_points, lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    )


def from_code_points(texts: Ragged) -> pa.Array:
    """Convert code points to an Arrow string array; the inverse of `to_code_points`."""
    utf8_widths = 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], texts.values)
    encoded = np.frombuffer(
        texts.values.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return (
        Ragged(encoded, lengths_to_offsets(utf8_widths)[texts.offsets])
        .to_binary()
        .cast(pa.string())
    )


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    flags = {
        "L": CharCategory.LETTER.value,
        "M": CharCategory.MARK.value,
        "N": CharCategory.DIGIT.value,
    }
    chars = "".join(map(chr, range(_SCRIPT_CODE_POINTS)))
    category_table = np.zeros(sys.maxunicode + 1, np.uint8)
    lower_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    category_table[: len(chars)] = [
        flags.get(category[0], 0) for category in map(unicodedata.category, chars)
    ]
    for upper_char in filter(str.istitle, chars):
        lower_table[ord(upper_char)] = ord(upper_char.lower()[0])
    return category_table, lower_table


def is_in_category(texts: Ragged, categories: CharCategory) -> np.ndarray:
    return (_unicode_tables()[0].take(texts.values) & categories.value) > 0


def unicode_lower(texts: Ragged) -> Ragged:
    """Lowercase each code point independently, preserving offsets."""
    return texts.holding(_unicode_tables()[1].take(texts.values))


class Words:
    """Word spans: the maximal runs of bytes or code points in each text where the `inside` mask is true.

    `starts` and `ends` are offsets into `texts.values`.
    """

    def __init__(self, texts: Ragged, inside: np.ndarray):
        self.texts = texts
        self.inside = inside
        self.starts = self._edges(texts.offsets[:-1], shift=1)
        self.by_text = Ragged(self.starts, np.searchsorted(self.starts, texts.offsets))

    def _edges(self, text_boundaries: np.ndarray, shift: int) -> np.ndarray:
        adjacent_in_word = np.roll(self.inside, shift)
        adjacent_in_word[text_boundaries[self.texts.lengths > 0]] = False
        return np.flatnonzero(self.inside > adjacent_in_word)

    @cached_property
    def ends(self) -> np.ndarray:
        return self._edges(self.texts.offsets[1:] - 1, shift=-1) + 1

    def spellings(self) -> Ragged:
        return Ragged(
            self.texts.values[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def coded(self) -> tuple[Ragged, Ragged]:
        """Return each text as a list of word IDs, along with the vocabulary they index."""
        word_ids, vocabulary = self.spellings().distinct()
        return self.by_text.holding(word_ids), vocabulary


def split_at(texts: Ragged, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on any of the separator bytes."""
    return Words(texts, ~is_byte_in(texts, separators))
