"""Parse values from posting JSON and serialize postings to canonical JSON."""

import json
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from postings_mart.functions.basics import let

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted string representations of booleans.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Sentinels for the `parse_object` wrapper keys and preserved number literals, randomized to avoid input collisions.
_OUTER, _LAST, NUMBER_MARK = (f"mark{uuid4().hex[:12]}" for _ in range(3))

# Spark renders parsed numbers with Java's formatting, so only these forms round-trip unchanged.
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9]\d*+|-?\d{1,7}\.(?:0|\d{0,2}[1-9]))(?![\d.eE])"
_REFORMATTED_NUMBER = rf"(?!{_ROUND_TRIP_NUMBER})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,\]}}])"
_OTHER_TOKEN = (
    rf'(?>[^"\d-]+)|"(?:(?>[^"\\]+)|\\.)*+"|(?!{_REFORMATTED_NUMBER})[\d-][-+.eE\d]*+'
)
# Suffix of a number Spark would reformat: an exponent, long fraction, trailing zero, long integer part or negative zero.
_REFORMAT_PREFILTER = (
    r"\d(?:[eE][-+]?\d|\.(?:\d{4}|\d\d?0|(?<=\d{8}\.))|(?<=-0))\d*+\s*+[,\]}]"
)


def preserve_number_literals(text: Column | str) -> Column:
    """Replace JSON numbers that parsing would reformat, such as 1.50 or 1e3, with sentinel-prefixed strings.

    A cheap prefilter avoids the full token scan for most inputs.
    """
    text = F.col(text) if isinstance(text, str) else text
    escaped = F.regexp_replace(
        text,
        rf"(?s)\G((?:{_OTHER_TOKEN})*+)({_REFORMATTED_NUMBER})",
        f'$1"{NUMBER_MARK}$2"',
    )
    return F.when(text.rlike(_REFORMAT_PREFILTER), escaped).otherwise(text)


def numbers_restored(value: Column) -> Column:
    """Restore the original number literals in a value parsed from `preserve_number_literals` output."""
    restored = F.regexp_replace(value, rf'"?{NUMBER_MARK}([-+.eE\d]+)"?', "$1")
    return F.when(value.contains(NUMBER_MARK), restored).otherwise(value)


def parse_object(text: Column | str, schema: StructType | MapType) -> Column:
    """Parse a JSON string into a struct whose `content` is valid only when `is_object` is true.

    `from_json` alone returns partial results for truncated input and ignores anything after the closing
    brace. Wrapping the input as the first of exactly two members of an outer object detects both cases.
    """

    def validate_and_unwrap(parsed: Column) -> Column:
        members = parsed[_OUTER]
        is_complete = parsed["fault"].isNull() & F.map_keys(members).eqNullSafe(
            F.lit(["content", _LAST])
        )
        content = F.get(F.map_values(members), 0)
        return F.struct(
            content.alias("content"),
            (is_complete & content.isNotNull()).alias("is_object"),
        )

    wrapper_schema = (
        StructType()
        .add(_OUTER, MapType(StringType(), schema))
        .add("fault", StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_OUTER}":{{"content":'), text, F.lit(f',"{_LAST}":null}}}}')
    )
    return let(
        F.from_json(
            wrapped_json,
            wrapper_schema,
            STRICT_JSON | {"columnNameOfCorruptRecord": "fault"},
        ),
        validate_and_unwrap,
    )


def is_object(parsed: Column) -> Column:
    """Return whether a `parse_object` result came from exactly one complete JSON object."""
    return parsed["is_object"]


def as_integer(text: Column | str, kind: str) -> Column:
    """Parse an optionally signed integer as SQL type `kind`. Return null if invalid or out of range."""
    return F.regexp_substr(F.trim(text), F.lit(r"^[+-]?\d+\z")).try_cast(kind)


def as_amount(text: Column | str) -> Column:
    """Parse a finite number as a double, or return null. Commas, currency symbols and words are invalid."""
    number = F.regexp_substr(
        F.trim(text), F.lit(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z")
    ).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def as_flag(text: Column | str) -> Column:
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def canonical_json(posting: Column | str, patch: Column | None = None) -> Column:
    """Merge `patch` into a JSON object and serialize it with sorted keys, no whitespace and ASCII escapes.

    Equal content produces identical output regardless of input formatting. Spark's JSON writer is unsuitable: it drops
    the fractional part of 45000.0 and leaves non-ASCII text unescaped, so stored hashes would no longer match.
    """

    @F.arrow_udf("string")
    def canonicalize(postings: pa.Array, patches: pa.Array) -> pa.Array:
        encode = json.JSONEncoder(sort_keys=True, separators=(",", ":")).encode
        pairs = zip(postings.to_pylist(), patches.to_pylist())
        serialized = [
            text and encode(json.loads(text) | json.loads(patch_json or "{}"))
            for text, patch_json in pairs
        ]
        return pa.array(serialized, pa.string())

    return canonicalize(posting, F.lit("") if patch is None else patch)


def content_hash(canonical_text: Column | str) -> Column:
    return F.sha2(canonical_text, 256)
