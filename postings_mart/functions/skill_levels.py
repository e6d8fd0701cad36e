"""Classify a skill's importance and required proficiency from its context in a job posting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label
from postings_mart.functions.patterns import to_java_regex

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LevelScale:
    """Cue patterns per level, ordered highest to lowest. `{gap}` in a cue matches text within one sentence."""

    longest_gap: int
    cues: Mapping[str, Sequence[str]]

    def level(self, term: Column, context: Column) -> Column:
        """Return the highest level with a cue matching `term` in `context`. Both must be lowercase.

        The term is prepended to the context and matched by backreference, so one compiled regex per level
        handles every term. A regex built from the term would be recompiled for every row.
        """
        search_text = F.concat(term, F.lit("\0"), context)

        def matches_any_cue(cues: Sequence[str]) -> Column:
            cue_pattern = "|".join(cues).format(
                skill=r"\1", gap=f"[^.]{{0,{self.longest_gap}}}"
            )
            return search_text.rlike(
                to_java_regex(rf"(?s)^([^\x00]*+)\x00.*?(?:{cue_pattern})")
            )

        return first_matching_label(
            {level: matches_any_cue(cues) for level, cues in self.cues.items()}, UNKNOWN
        )

    def strongest(self, level: Column) -> Column:
        """Return an aggregate expression for the highest level in a group."""
        return F.min_by(level, F.array_position(F.lit([*self.cues, UNKNOWN]), level))


# Patterns that indicate how important a skill is.
IMPORTANCE = LevelScale(
    100,
    {
        "essential": (
            r"essential\s+(knowledge|experience|skills?){gap}{skill}",
            r"{skill}\s+((is|are) )?(essential|required|mandatory|must have)",
            "(must|required to) (have|know|understand){gap}{skill}",
            "strong (knowledge|experience|understanding|proficiency){gap}{skill}",
            "proven (knowledge|experience|understanding){gap}{skill}",
        ),
        "preferred": (
            "(preferred|preferably|preference|ideally){gap}{skill}",
            r"{skill}\s+((is|are) )?(preferred|desirable)",
        ),
        "nice_to_have": (
            "(nice to have|bonus){gap}{skill}",
            r"{skill}\s+(would be )?(a plus|beneficial|advantageous)",
        ),
    },
)

# Patterns that indicate the required proficiency in a skill.
PROFICIENCY = LevelScale(
    50,
    {
        "expert": (
            "expert(ise)? ((in|with|using) )?{skill}",
            r"{skill}\s+expert",
            "deep (knowledge|understanding|experience) ((of|in|with) )?{skill}",
            "mastery ((of|in) )?{skill}",
        ),
        "senior": (
            "(senior|advanced){gap}{skill}",
            r"{skill}\s+(at an? )?advanced ",
            "extensive (knowledge|experience) ((of|in|with) )?{skill}",
        ),
        "intermediate": (
            "intermediate{gap}{skill}",
            "working knowledge ((of|in) )?{skill}",
            "proficien(t|cy) ((in|with) )?{skill}",
            "solid (knowledge|understanding|experience) ((of|in|with) )?{skill}",
            "strong ((skills?|knowledge|understanding) )?((in|with|of) )?{skill}",
            "experience ((with|in|using) )?{skill}",
            "knowledge of {skill}",
        ),
        "basic": (
            "(basic|fundamental){gap}{skill}",
            "familiarit(y|ies) ((with|in) )?{skill}",
            "(exposure to|understanding of) {skill}",
        ),
    },
)


def extract_term_context(term: Column, sentences: Column) -> Column:
    """Concatenate the sentences that contain `term`. Cues never span a full stop, so the rest can be dropped.

    If the term itself contains a full stop, return the whole text.
    """
    return F.array_join(
        F.filter(
            sentences, lambda sentence: sentence.contains(term) | term.contains(".")
        ),
        ".",
    )
