"""Parse and apply rule profiles: user-defined overrides of the title, role and skill rules."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, VariantType

from postings_mart.functions.basics import nested_literal, let
from postings_mart.functions.json_values import is_object, parse_object
from postings_mart.functions.text import stripped
from postings_mart.functions.titles import passes_title_filter, role_category
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.features import TEXT_FIELDS, has_text
from postings_mart.operators.json_fields import field, with_fields
from postings_mart.operators.skills import MIN_TERM_LENGTH, with_matches
from postings_mart.schemas import JOB_KEY, RAW_JOBS
from postings_mart.settings import Settings, TitleRules
from postings_mart.sources.inputs import create_local_dataframe

log = logging.getLogger(__name__)

JSON_SETTINGS = ("skill_groups", "role_categories")
RULE_SETTINGS = (
    "title_include",
    "title_exclude",
    "skill_patterns",
    "alias_pairs",
    *JSON_SETTINGS,
)
PROFILES_PER_SCAN = 16


def _rule(term: Column, target: Column) -> Column:
    return F.struct(term.alias("term"), target.alias("target"))


def _split_setting(setting: str) -> Column:
    return F.transform(F.split(F.lower(setting), ","), stripped)


def _deduplicate_by_field(entries: Column, name: str) -> Column:
    """Deduplicate an array of structs by the field `name`, keeping the last occurrence at the position of the first."""

    def deduplicate(all_entries: Column) -> Column:
        def get_last_entry(value: Column) -> Column:
            return F.element_at(
                F.filter(all_entries, lambda entry: entry[name] == value), -1
            )

        return F.transform(F.array_distinct(all_entries[name]), get_last_entry)

    return let(entries, deduplicate)


def _parse_term_list(setting: str) -> Column:
    return F.transform(
        F.array_distinct(F.array_remove(_split_setting(setting), "")),
        lambda term: _rule(term, F.lit("")),
    )


def _parse_alias_list(setting: str) -> Column:
    pairs = F.filter(
        F.transform(_split_setting(setting), lambda item: F.split(item, "->", 2)),
        lambda pair: F.size(pair) == 2,
    )
    return _deduplicate_by_field(
        F.transform(pairs, lambda pair: _rule(stripped(pair[0]), stripped(pair[1]))),
        "term",
    )


def _parse_term_groups(setting: str) -> Column:
    """Parse a JSON object of string arrays into rules mapping each term to its key. Return null for other input."""

    def is_string_array(values: Column) -> Column:
        return F.forall(values, lambda value: F.schema_of_variant(value) == "STRING")

    def build_group_rules(group: Column) -> Column:
        return F.transform(
            group["value"], lambda term: _rule(term.cast("string"), group["key"])
        )

    def build_rules(parsed: Column) -> Column:
        groups = _deduplicate_by_field(F.map_entries(parsed["content"]), "key")
        is_well_formed = is_object(parsed) & F.forall(groups["value"], is_string_array)
        return F.when(
            is_well_formed,
            F.array_distinct(F.flatten(F.transform(groups, build_group_rules))),
        )

    return let(
        parse_object(setting, MapType(StringType(), ArrayType(VariantType()))),
        build_rules,
    )


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """Parse each setting into an array of (term, target), or null where the default applies.

    Invalid settings are listed in `malformed`. An empty title list applies no restriction; any other empty
    setting falls back to the default.
    """
    rules = {
        "title_include": _parse_term_list("title_include"),
        "title_exclude": _parse_term_list("title_exclude"),
        "skill_patterns": F.when(
            F.col("skill_patterns") != "", _parse_term_list("skill_patterns")
        ),
        "alias_pairs": F.when(
            F.col("alias_pairs") != "", _parse_alias_list("alias_pairs")
        ),
    } | {setting: _parse_term_groups(setting) for setting in JSON_SETTINGS}
    malformed_settings = (
        F.when((F.col(setting) != "") & rules[setting].isNull(), setting)
        for setting in JSON_SETTINGS
    )
    return profiles.withColumns(
        rules | {"malformed": F.array_compact(F.array(*malformed_settings))}
    )


def rule_terms(parsed_profiles: DataFrame) -> DataFrame:
    """Return one row per profile, setting and rule. A setting left at its default gets a single `uses_default` row."""
    return parsed_profiles.unpivot(
        "profile_name", list(RULE_SETTINGS), "setting", "rules"
    ).selectExpr(
        "profile_name",
        "setting",
        "inline(coalesce(rules, array(named_struct('term', '', 'target', ''))))",
        "rules IS NULL AS uses_default",
    )


def warn_if_malformed(profile: Row) -> None:
    for setting in profile.malformed:
        log.warning(
            "profile %r: %s is malformed, so the default applies",
            profile.profile_name,
            setting,
        )


@dataclass(frozen=True)
class Profile:
    """The rules of one profile. Where `skill_terms` or `aliases` is None, the dictionary tables apply."""

    name: str
    titles: TitleRules
    roles: Mapping[str, Sequence[str]]
    skill_terms: Sequence[str] | None = None
    aliases: Mapping[str, str] | None = None

    @classmethod
    def from_row(cls, row: Row, defaults: Settings) -> "Profile":
        warn_if_malformed(row)

        def get_terms(
            setting: str, default: Sequence[str] | None
        ) -> Sequence[str] | None:
            return (
                default
                if row[setting] is None
                else [rule.term for rule in row[setting]]
            )

        roles: dict[str, list[str]] = {}
        for keyword, category in row.role_categories or ():
            roles.setdefault(category, []).append(keyword)
        fallback_terms = (
            None
            if "skill_groups" in row.malformed
            else get_terms("skill_patterns", None)
        )
        return cls(
            row.profile_name,
            TitleRules(
                get_terms("title_include", defaults.titles.include),
                get_terms("title_exclude", defaults.titles.exclude),
            ),
            defaults.roles if row.role_categories is None else roles,
            get_terms("skill_groups", fallback_terms),
            None if row.alias_pairs is None else dict(row.alias_pairs),
        )


def _scan_in_profile_batches(
    profiles: DataFrame,
    defaults: Settings,
    scan: Callable[[Sequence[Profile]], DataFrame],
) -> DataFrame:
    """Run `scan` on each batch of profiles and union the results. Batching bounds the expressions compiled per scan."""
    compiled_profiles = (
        Profile.from_row(row, defaults)
        for row in parse_profiles(profiles).toLocalIterator()
    )
    batch_results = [
        scan(batch) for batch in batched(compiled_profiles, PROFILES_PER_SCAN)
    ]
    return (
        reduce(DataFrame.union, batch_results)
        if batch_results
        else scan([Profile("", defaults.titles, defaults.roles)]).limit(0)
    )


def _combined_dictionary(
    profiles: Sequence[Profile], terms: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per distinct term, with its canonical skill in each profile (null where it is unused)."""
    custom_terms = [
        (term, False) for profile in profiles for term in profile.skill_terms or ()
    ]
    all_terms = (
        terms.select("term", F.lit(True).alias("is_default"))
        .union(
            create_local_dataframe(
                terms.sparkSession, custom_terms, "term string, is_default boolean"
            )
        )
        .groupBy("term")
        .agg(F.bool_or("is_default").alias("is_default"))
        .join(aliases.withColumnRenamed("variation", "term"), "term", "left")
    )
    term = F.col("term")

    def resolve_skill(profile: Profile) -> Column:
        is_used = (
            F.col("is_default")
            if profile.skill_terms is None
            else term.isin(*profile.skill_terms)
        )
        profile_alias = F.try_element_at(
            nested_literal(profile.aliases or {}, "map<string,string>"), term
        )
        return F.when(
            is_used,
            F.coalesce("canonical" if profile.aliases is None else profile_alias, term),
        )

    is_usable = F.length(term) >= MIN_TERM_LENGTH
    return all_terms.select(
        term,
        is_usable.alias("usable"),
        F.array(*map(resolve_skill, profiles)).alias("skills"),
    )


def restage(
    landing: DataFrame,
    profiles: DataFrame,
    terms: DataFrame,
    aliases: DataFrame,
    defaults: Settings,
) -> DataFrame:
    """Return the jobs that pass each profile's title filter, with that profile's role category and skills.

    Each job's text is searched once per batch of profiles.
    """
    jobs = with_fields(
        latest_rows(landing, RAW_JOBS, "raw_json"), "raw_json", *TEXT_FIELDS
    ).filter(has_text())
    title = field("jobTitle")

    def apply_profile(index: int, profile: Profile) -> Column:
        skills = F.array_compact(
            F.transform("matches", lambda match: match["skills"][index])
        )
        staged = F.struct(
            F.lit(profile.name).alias("profile_name"),
            role_category(title, profile.roles).alias("job_role_category"),
            F.sort_array(F.array_distinct(skills)).alias("skills"),
        )
        return F.when(passes_title_filter(title, profile.titles), staged)

    def scan_batch(batch: Sequence[Profile]) -> DataFrame:
        profile_results = F.array_compact(
            F.array(
                *(apply_profile(index, profile) for index, profile in enumerate(batch))
            )
        )
        return (
            with_matches(jobs, _combined_dictionary(batch, terms, aliases))
            .select(*JOB_KEY, title.alias("job_title"), F.inline(profile_results))
            .select(
                "profile_name", *JOB_KEY, "job_title", "job_role_category", "skills"
            )
        )

    return _scan_in_profile_batches(profiles, defaults, scan_batch)


def compare_title_filters(
    landing: DataFrame, profiles: DataFrame, defaults: Settings
) -> DataFrame:
    """Count, per profile and source, the jobs its title filter gains and loses compared with the default filter."""
    title_counts = (
        latest_rows(landing, RAW_JOBS, "title")
        .groupBy("source_name", "title")
        .agg(F.count("*").alias("jobs"))
        .withColumn("by_default", passes_title_filter("title", defaults.titles))
    )
    outcomes = {
        "kept_by_both": "by_profile AND by_default",
        "gained": "by_profile AND NOT by_default",
        "lost": "by_default AND NOT by_profile",
        "dropped_by_both": "NOT (by_profile OR by_default)",
    }

    def evaluate_title_filter(profile: Profile) -> Column:
        return F.struct(
            F.lit(profile.name).alias("profile_name"),
            passes_title_filter("title", profile.titles).alias("by_profile"),
        )

    def scan_batch(batch: Sequence[Profile]) -> DataFrame:
        return (
            title_counts.select(
                "*", F.inline(F.array(*map(evaluate_title_filter, batch)))
            )
            .groupBy("profile_name", "source_name")
            .agg(
                *(
                    F.expr(f"sum(IF({condition}, jobs, 0))").alias(name)
                    for name, condition in outcomes.items()
                )
            )
        )

    return _scan_in_profile_batches(profiles, defaults, scan_batch)
