"""Column expressions for cleaning and normalizing text."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ENTITY = re.compile(
    "&(?:#0*(?P<decimal>[0-9]+)|#[xX]0*(?P<hex>[0-9a-fA-F]+)|[a-zA-Z0-9]+);?"
)


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_label(label: Column | str, default: str | None = None) -> Column:
    """Trim and lowercase a label for comparison and grouping. Return `default` if it is null or blank."""
    trimmed = F.trim(label)
    return F.when(trimmed != "", F.lower(trimmed)).otherwise(default)


def first_non_empty(*texts: Column) -> Column:
    """Return the first value that is neither null nor empty, falling back to the last value unchanged."""
    return F.coalesce(*(F.when(text != "", text) for text in texts[:-1]), texts[-1])


def build_search_text(title: Column | str, description: Column | str) -> Column:
    """Concatenate and lowercase a posting's title and description for cue matching."""
    return F.lower(F.concat(or_empty(title), F.lit(" "), or_empty(description)))


def capitalized(text: Column | str) -> Column:
    """Uppercase the first character of each alphanumeric run; `initcap` does not split on hyphens or apostrophes."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    return F.array_join(
        F.transform(
            tokens, lambda token: F.overlay(token, F.upper(token.substr(1, 1)), 1, 1)
        ),
        "",
    )


def decode_entities(text: Column) -> Column:
    """Decode HTML5 named and numeric entities in one pass. Only values with an ampersand are sent to Python."""

    def decode_entity(match: re.Match) -> str:
        if not match.lastgroup:
            return html.unescape(match[0])
        # Nine digits already exceed the Unicode range. `html.unescape` drops control characters that HTML5 keeps.
        code_point = int(
            match[match.lastgroup][:9], 16 if match.lastgroup == "hex" else 10
        )
        return html.unescape(f"&#{code_point};") or chr(code_point)

    @F.arrow_udf("string")
    def unescape(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and _ENTITY.sub(decode_entity, value)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return F.coalesce(unescape(F.when(text.contains("&"), text)), text)
