"""Infer work mode and employment terms from lowercased posting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label, let
from postings_mart.functions.patterns import has_cue, has_substring

# Patterns for each work mode. Hybrid is checked first because hybrid postings also mention home and office.
WORK_MODE_CUES = {
    "hybrid": (
        "hybrid",
        r"\d+\s*days?\s+(in|at|in the|per)\s+(the )?office",
        r"\d+\s*days?\s+(remote|home|wfh)",
        r"flexible\s+work(ing)?",
        "part.?remote",
        "combination of (remote|home) and office",
        "remotely or on.?site",
        "on.?site or remotely",
        "office and remote",
        "remote and office",
    ),
    "remote": (
        r"remote\s+(role|position|job|location|working)",
        "work from home",
        "wfh",
        "home.?based",
        "remote.?(first|only)",
        "anywhere in (the )?uk",
        "100% remote",
    ),
    "office": (
        "on.?site",
        "in.?office",
        "office.?based",
        "at our office",
        r"based\s+(in|at)\s+[a-z\s]+",
    ),
}

# Substrings for each contract type, in order of precedence, and for full-time and part-time hours.
CONTRACT_CUES = {
    "permanent": ("permanent", "perm role", "perm position", "perm basis"),
    "fixed term": ("fixed term", "fixed-term", "ftc"),
    "contract": ("contract role", "contract position", "contract basis", "on contract"),
    "temporary": ("temporary", "temp role", "temp position", "interim"),
}
FULL_TIME_CUES = ("full time", "full-time", "fulltime", "ft role")
PART_TIME_CUES = ("part time", "part-time", "parttime", "pt role")


def work_mode(wording: Column) -> Column:
    """Classify a posting as 'hybrid', 'remote', 'office' or 'unknown'."""
    return let(
        wording,
        lambda text: first_matching_label(
            {mode: has_cue(text, cues) for mode, cues in WORK_MODE_CUES.items()},
            "unknown",
        ),
    )


def infer_employment_terms(
    wording: Column, contract_type: Column, full_time: Column, part_time: Column
) -> Column:
    """Return a struct of `detected_contract`, `contract_type`, `full_time` and `part_time`.

    Terms detected in the text take precedence over the job board's fields. Defaults to permanent and full-time.
    """

    def detect_terms(text: Column) -> Column:
        contract = first_matching_label(
            {label: has_substring(text, cues) for label, cues in CONTRACT_CUES.items()}
        )
        return F.struct(
            contract.alias("contract"),
            has_substring(text, FULL_TIME_CUES).alias("full"),
            has_substring(text, PART_TIME_CUES).alias("part"),
        )

    def resolve_terms(detected: Column) -> Column:
        contract = F.coalesce(
            detected["contract"], F.lower(contract_type), F.lit("permanent")
        )
        is_part_time = detected["part"] | F.coalesce(part_time, F.lit(False))
        implies_full_time = detected["full"] | (
            (detected["contract"] == "permanent") & ~detected["part"]
        )
        is_full_time = F.coalesce(
            F.when(implies_full_time, True),
            full_time,
            (contract == "permanent") & ~is_part_time,
        )
        return F.struct(
            detected["contract"].alias("detected_contract"),
            contract.alias("contract_type"),
            is_full_time.alias("full_time"),
            is_part_time.alias("part_time"),
        )

    return let(let(wording, detect_terms), resolve_terms)


def working_pattern(full_time: Column, part_time: Column) -> Column:
    """Combine the full-time and part-time flags into one label, treating null as false."""
    conditions = {
        "full & part-time": full_time & part_time,
        "full-time": full_time,
        "part-time": part_time,
    }
    return first_matching_label(conditions, "unspecified")
