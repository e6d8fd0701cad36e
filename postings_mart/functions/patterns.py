r"""Regular expressions with consistent Unicode semantics across JVM versions.

Patterns in this package use standard syntax and are converted by `to_java_regex`. `\s` matches any Unicode
whitespace, `.` matches anything but a line feed, and `\b` is a word boundary for letters, digits and underscores.
Java's default `\s` excludes the no-break space, and its `\b` semantics changed between releases.

Possessive quantifiers (`*+`, `++`) do not affect what matches here. They prevent quadratic backtracking
on long runs of digits or spaces, where a single posting could stall its task.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"

_UNICODE_EXPANSIONS = {
    r"\b": rf"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))",
    r"\s": r"\p{IsWhite_Space}",
}
# Java lookbehinds operate on whole code points only if the pattern contains a character above U+FFFF.
_CODE_POINT_MODE_SUFFIX = "\U00010000{0}"
# Substrings with a common prefix of this length share one prefilter check.
_STEM_LENGTH = 4


def to_java_regex(pattern: str) -> str:
    expanded = re.sub(
        r"\\.", lambda match: _UNICODE_EXPANSIONS.get(match[0], match[0]), pattern
    )
    return "(?d)" + expanded + (_CODE_POINT_MODE_SUFFIX if "(?<" in expanded else "")


def whole_word_pattern(terms: Iterable[str]) -> str:
    """Build a Java regex matching any of the literal terms between word boundaries.

    The left boundary is checked after the literal so Java can skip ahead. Multiple plain terms share their boundary
    checks instead, to keep the pattern short: inside array functions Spark decodes it for every row.
    """
    terms = list(terms)
    plain_terms = [
        term
        for term in terms
        if len(terms) > 1 and re.fullmatch(r"(?a)\w(.*\w)?", term)
    ]
    grouped_patterns = (
        [
            f"{first_char_lookahead(plain_terms)}(?<!{WORD_CHAR})(?:{'|'.join(map(re.escape, plain_terms))})(?!{WORD_CHAR})"
        ]
        if plain_terms
        else []
    )
    remaining_terms = (re.escape(term) for term in terms if term not in plain_terms)
    return to_java_regex(
        "|".join(
            [
                *grouped_patterns,
                *(rf"{term}(?<=\b{term})\b" for term in remaining_terms),
            ]
        )
    )


def first_char_lookahead(patterns: Iterable[str]) -> str:
    """Build a lookahead for the patterns' possible first characters, which avoids most boundary checks."""
    first_chars = {re.match(r"(?:\\b)?(\\d|.)", pattern)[1] for pattern in patterns}
    return f"(?=[{''.join(sorted(first_chars))}])"


def has_word(text: Column, terms: Sequence[str]) -> Column:
    """Return whether any literal term occurs as a whole word, or false if `terms` is empty."""
    return text.rlike(whole_word_pattern(terms)) if terms else F.lit(False)


def has_cue(text: Column, patterns: Sequence[str]) -> Column:
    """Return whether any pattern matches between word boundaries. Each must start with a letter or digit."""
    return text.rlike(
        to_java_regex(
            rf"{first_char_lookahead(patterns)}(?<!{WORD_CHAR})(?:{'|'.join(patterns)})\b"
        )
    )


def has_substring(text: Column, substrings: Iterable[str]) -> Column:
    def contains_any(prefix: str, group: list[str]) -> Column:
        has_match = reduce(or_, map(text.contains, group))
        return text.contains(prefix) & has_match if len(group) > 1 else has_match

    return reduce(
        or_,
        (
            contains_any(prefix, list(group))
            for prefix, group in groupby(substrings, lambda s: s[:_STEM_LENGTH])
        ),
    )
