"""Heuristics for detecting descriptions truncated by the search service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.patterns import to_java_regex

# Lengths in characters: the service's truncation limit, the minimum complete length, and the minimum to skip enrichment.
SNIPPET_LENGTH = 453
MIN_COMPLETE_LENGTH = 200
ADEQUATE_LENGTH = 500

# Trailing words that suggest a link to the full description.
TEASER_WORDS = ("more", "click", "apply", "read", "view", "visit", "download")


def is_truncated(text: Column) -> Column:
    """Return whether a trimmed description is snippet-length, too short, or ends in an ellipsis or teaser word."""
    length = F.length(text)
    suffix = F.right(text, F.lit(max(map(len, TEASER_WORDS)) + 1))
    has_truncation_marker = F.lower(suffix).rlike(
        to_java_regex(rf"(\.\.\.|…|\b({'|'.join(TEASER_WORDS)}))\z")
    )
    return (
        (length == SNIPPET_LENGTH)
        | (length < MIN_COMPLETE_LENGTH)
        | has_truncation_marker
    )


def needs_detail(text: Column) -> Column:
    """Return whether a trimmed description is truncated and shorter than `ADEQUATE_LENGTH`."""
    return (F.length(text) < ADEQUATE_LENGTH) & is_truncated(text)
