"""Resolve the rules for a run: apply profile overrides to the settings and load the skill dictionary."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.operators.profiles import Profile, parse_profiles
from postings_mart.operators.skills import skill_dictionary
from postings_mart.schemas import RULE_PROFILES, SKILL_ALIASES, SKILL_TERMS, ddl
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs, create_local_dataframe


class UnknownProfile(LookupError):
    """Raised when the requested rule profile does not exist."""


def apply_profile(settings: Settings, inputs: Inputs, name: str) -> Settings:
    """Return the settings overridden by a stored profile. Missing or malformed profile rules are ignored."""
    profile_row = parse_profiles(
        inputs.read(RULE_PROFILES).filter(F.col("profile_name") == name)
    ).first()
    if profile_row is None:
        raise UnknownProfile(f"{inputs.folder} has no rule profile {name!r}")
    profile = Profile.from_row(profile_row, settings)
    skill_rules = {"skill_terms": profile.skill_terms, "skill_aliases": profile.aliases}
    skill_overrides = {
        setting: rules for setting, rules in skill_rules.items() if rules is not None
    }
    return replace(
        settings, titles=profile.titles, roles=profile.roles, **skill_overrides
    )


def load_skill_dictionary(inputs: Inputs, settings: Settings) -> DataFrame:
    """Load the skill dictionary from the input tables. Terms or aliases in the settings replace the stored ones."""
    override_terms = None
    if settings.skill_terms is not None:
        override_terms = create_local_dataframe(
            inputs.spark, [(term,) for term in settings.skill_terms], "term string"
        )
    if settings.skill_aliases is None:
        aliases = inputs.read(SKILL_ALIASES)
    else:
        aliases = create_local_dataframe(
            inputs.spark, settings.skill_aliases.items(), ddl(SKILL_ALIASES.columns)
        )
    return skill_dictionary(inputs.read(SKILL_TERMS), aliases, override_terms)
