"""Secret detection using known formats and randomness tests, implemented entirely as Spark expressions.

Any long run of key characters is a candidate for the `randomness` tests. Candidates that pass are tested against
the null hypothesis that they are words or identifiers, and the Benjamini-Hochberg (1995) procedure controls the
false discovery rate (FDR). It runs over the whole corpus, stratified by encoding and length bucket, so that large
numbers of short words do not raise the threshold for long keys.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import nested_literal, let
from postings_mart.llm import randomness
from postings_mart.llm.common.arrays import prefix_sums
from postings_mart.llm.common.documents import doc_id, sanitize_text
from postings_mart.sources.scratch import materialize


@dataclass(frozen=True)
class SecretFormat:
    """A secret regex. The full match is reported if capture group `group` has at least `min_length` characters."""

    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
FORMATS = {
    "assign": SecretFormat(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretFormat("AKIA[A-Z0-9]{16,}"),
    "hex": SecretFormat("[0-9a-f]{24,}"),
}
RANDOM = "random"
CANDIDATE = SecretFormat("[A-Za-z0-9+/_-]{20,}")

# Significance level: the fraction of truly random strings allowed to fail the randomness tests.
RANDOMNESS_TEST_ALPHA = 1e-4
# P-values are rounded up to whole decibels (-10 * log10(p)), so FDR control needs only a bounded histogram.
MAX_DECIBELS = 200


def _find_matches(text: Column, fmt: SecretFormat) -> Column:
    """Return the `start`, `end` and `value` of the leftmost non-overlapping matches.

    Spark's regex extraction returns no offsets, so they are derived from prefix sums of match and gap lengths.
    """
    pattern = F.lit(fmt.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, fmt.pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all(text, pattern, fmt.group) if fmt.group else matches
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        valid_spans = F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= fmt.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def _score_candidate(span: Column) -> Column:
    """Replace the span's `value` with its `stratum` and the evidence against natural text, in `decibels`."""

    def score_span(encoding: Column) -> Column:
        def to_decibels(scores: Column) -> Column:
            p_value = randomness.p_natural_text(scores, span["value"], encoding)
            decibels = F.floor(
                -10 * F.log10(F.greatest(p_value, F.lit(10 ** (-MAX_DECIBELS / 10))))
            )
            return F.when(
                randomness.p_random(scores) >= RANDOMNESS_TEST_ALPHA, decibels
            ).otherwise(0)

        stratum = F.concat_ws(
            "/", encoding["name"], F.floor(2 * F.log2(span["end"] - span["start"]))
        )
        decibels = F.when(
            encoding.isNotNull(),
            let(randomness.run_randomness_tests(span["value"], encoding), to_decibels),
        )
        return (
            span.dropFields("value")
            .withField("stratum", stratum)
            .withField("decibels", decibels)
        )

    return let(randomness.infer_encoding(span["value"]), score_span)


def compute_fdr_thresholds(candidates: DataFrame, target_fdr: float) -> dict[str, int]:
    """Return the minimum significant `decibels` per `stratum`, omitting strata with no discoveries.

    At most 8 encodings x 62 length buckets x 201 levels are collected to the driver.
    """
    histograms = defaultdict(dict)
    for stratum, decibels, count in (
        candidates.dropna().groupBy("stratum", "decibels").count().collect()
    ):
        histograms[stratum][decibels] = count
    thresholds = {}
    for stratum, histogram in histograms.items():
        n_tests = sum(histogram.values())
        n_discoveries = 0
        for decibels in sorted(histogram, reverse=True):
            n_discoveries += histogram[decibels]
            if 10 ** (-decibels / 10) <= target_fdr * n_discoveries / n_tests:
                thresholds[stratum] = decibels
    return thresholds


def _tag_spans(spans: Column, rank: int, kind: str) -> Column:
    def tag_span(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(
            start, F.lit(rank).alias("rank"), end, F.lit(kind).alias("kind")
        )

    return F.transform(spans, tag_span)


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, SecretFormat] = FORMATS,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return `doc_id` and `spans` per input row. A span has a `start`, an exclusive `end` (code points) and a `kind`.

    Kinds are the keys of `formats`, then 'random'. They are detected independently and may overlap. Spans are sorted
    by start, then in that kind order. Null texts have no spans, and duplicate rows are counted separately. Texts
    are read once and never shuffled, and secret values are never written to the result or to scratch storage.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError(
            f"false_discovery_rate must lie between 0 and 1, not {false_discovery_rate}"
        )

    def scan_text(text: Column) -> Column:
        known_spans = [
            _tag_spans(_find_matches(text, fmt), rank, kind)
            for rank, (kind, fmt) in enumerate(formats.items())
        ]
        candidates = F.transform(_find_matches(text, CANDIDATE), _score_candidate)
        empty_spans = nested_literal(
            [], "array<struct<start int, rank int, end int, kind string>>"
        )
        return F.struct(
            F.concat(empty_spans, *known_spans).alias("known"),
            candidates.alias("candidates"),
        )

    scan_results = materialize(
        docs.select(
            doc_id(), F.inline(F.transform(F.array(sanitize_text()), scan_text))
        )
    )
    thresholds = compute_fdr_thresholds(
        scan_results.select(F.inline("candidates")), false_discovery_rate
    )
    min_decibels = nested_literal(thresholds, "map<string, int>")
    discoveries = F.filter(
        "candidates",
        lambda span: span["decibels"]
        >= F.try_element_at(min_decibels, span["stratum"]),
    )
    spans = F.sort_array(
        F.concat("known", _tag_spans(discoveries, len(formats), RANDOM))
    )
    return scan_results.select(
        "doc_id",
        F.transform(spans, lambda span: span.dropFields("rank")).alias("spans"),
    )
