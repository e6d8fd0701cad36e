"""Dictionary-based skill extraction from job descriptions."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postings_mart.functions.basics import nested_literal, let
from postings_mart.functions.patterns import (
    WORD_CHAR,
    to_java_regex,
    whole_word_pattern,
)
from postings_mart.functions.skill_levels import (
    IMPORTANCE,
    PROFICIENCY,
    extract_term_context,
)
from postings_mart.operators.json_fields import field
from postings_mart.operators.lookup import lookup_join, collect_if_small
from postings_mart.schemas import JOB_KEY, SKILL_KEY
from postings_mart.sources.scratch import materialize

MIN_TERM_LENGTH = 3
UNCATEGORIZED = "uncategorized"
MAX_INLINE_TERMS = 1000


def skill_dictionary(
    terms: DataFrame, aliases: DataFrame, search_terms: DataFrame | None = None
) -> DataFrame:
    """Build one row per term with its canonical `skill`, its `category` and whether it is long enough to be `usable`.

    Aliases are resolved once, not transitively. Each skill uses the category of its latest entry.
    If `search_terms` is given, it defines the terms to match and `terms` only supplies the categories.
    """
    term_categories = terms.groupBy("term").agg(
        F.max_by("category", "term_id").alias("category")
    )
    return (
        (term_categories if search_terms is None else search_terms.distinct())
        .select("term")
        .join(aliases.withColumnRenamed("variation", "term"), "term", "left")
        .select("term", F.coalesce("canonical", "term").alias("skill"))
        .join(term_categories.withColumnRenamed("term", "skill"), "skill", "left")
        .select(
            "term",
            (F.length("term") >= MIN_TERM_LENGTH).alias("usable"),
            "skill",
            F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"),
        )
    )


def _matches_by_expression(
    entries: Sequence[Row], schema: StructType, text: Column
) -> Column:
    """Match a small dictionary by inlining it in the query plan, which avoids a shuffle.

    The text is tokenized once, which is enough to match single-word terms. For other terms, the regex is
    evaluated only if the term's longest word appears in the text.
    """
    longest_words = [max(re.split(r"\W+", entry.needle), key=len) for entry in entries]
    rules = [
        {"entry": entry.asDict(), "word": word}
        for entry, word in zip(entries, longest_words)
    ]
    rules_array = nested_literal(
        rules, f"array<struct<entry:{schema.simpleString()},word:string>>"
    )
    phrases = sorted(
        {
            entry.needle
            for entry, word in zip(entries, longest_words)
            if entry.needle != word
        }
    )

    def is_full_match(rule: Column) -> Column:
        rule_term = rule["entry"]["needle"]
        return F.coalesce(
            *(
                F.when(rule_term == term, text.rlike(whole_word_pattern([term])))
                for term in phrases
            ),
            F.lit(True),
        )

    def find_matching_rules(tokens: Column) -> Column:
        return F.filter(
            F.filter(rules_array, lambda rule: F.array_contains(tokens, rule["word"])),
            is_full_match,
        )

    # The longest word of a punctuation-only term is "", so append it to ensure those terms are always checked.
    words = F.array_intersect(
        F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+"), 0), rules_array["word"]
    )
    return let(F.array_append(words, ""), find_matching_rules)["entry"]


def _matches_by_join(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Match a large dictionary by joining it to the text's n-grams, so the cost does not grow with dictionary size.

    Tokens are runs of word or non-word characters. A term matches on word boundaries if and only if it equals a
    sequence of consecutive tokens. Matches are joined back on a hash of the text, so rows need no unique id.
    """
    non_word_char = f"[^{WORD_CHAR[1:]}"
    token_count = F.regexp_count("needle", F.lit(f"{WORD_CHAR}+|{non_word_char}+"))
    ngram_lengths = F.lit(entries.agg(F.collect_set(token_count)).first()[0])

    def build_ngrams(tokens: Column) -> Column:
        def build_ngrams_of_length(length: Column) -> Column:
            return F.transform(
                tokens,
                lambda _, index: F.array_join(F.slice(tokens, index + 1, length), ""),
            )

        return F.array_distinct(
            F.flatten(F.transform(ngram_lengths, build_ngrams_of_length))
        )

    text_tokens = F.regexp_extract_all(
        "lowered",
        F.lit(
            to_java_regex(
                f"{WORD_CHAR}+|(?<={WORD_CHAR}){non_word_char}+(?={WORD_CHAR})"
            )
        ),
        0,
    )
    hashed_texts = materialize(
        texts.withColumn("digest", F.unhex(F.sha2("lowered", 256)))
    )
    candidates = hashed_texts.select(
        "digest", F.explode(let(text_tokens, build_ngrams)).alias("needle")
    )
    matched_terms = lookup_join(
        candidates, materialize(entries), ["needle"], spread_by=["digest"], how="inner"
    )
    matches = materialize(
        matched_terms.groupBy("digest").agg(
            F.collect_set(F.struct(*entries.columns)).alias("matches")
        )
    )
    joined = lookup_join(
        hashed_texts, matches, ["digest"], spread_by=[*JOB_KEY, "row_id"]
    ).drop("digest")
    return joined.withColumn("matches", F.coalesce("matches", F.array()))


def with_matches(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `lowered`, the lowercased description, and `matches`, the usable dictionary entries found in it.

    Matching is case-insensitive and on whole words. Overlapping terms all match.
    """
    texts = postings.withColumn("lowered", F.lower(field("jobDescription")))
    entries = (
        dictionary.filter("usable").drop("usable").withColumn("needle", F.lower("term"))
    )
    inline_entries = collect_if_small(entries, MAX_INLINE_TERMS)
    if inline_entries is None:
        return _matches_by_join(texts, entries)
    return texts.withColumn(
        "matches",
        let(
            F.col("lowered"),
            partial(_matches_by_expression, inline_entries, entries.schema),
        ),
    )


def extract_skills(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row for each distinct skill in each landing row's description."""
    skills = F.array_distinct(
        F.transform("matches", lambda match: match.dropFields("term", "needle"))
    )
    exploded = with_matches(postings, dictionary).select(
        "row_id", *JOB_KEY, F.inline(skills)
    )
    return exploded.select("row_id", "skill", *JOB_KEY, "category")


def skill_mentions(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per landing row and matched term, with importance and proficiency inferred from its context."""

    def add_context(sentences: Column) -> Column:
        return F.transform(
            "matches",
            lambda match: match.withField(
                "context", extract_term_context(match["needle"], sentences)
            ),
        )

    mentions = F.inline(let(F.split("lowered", r"\."), add_context))
    term, context = F.col("needle"), F.col("context")
    levels = {
        "importance_level": IMPORTANCE.level(term, context),
        "proficiency_level": PROFICIENCY.level(term, context),
    }
    exploded = with_matches(postings, dictionary).select("row_id", *JOB_KEY, mentions)
    return exploded.withColumns(levels).drop("needle", "context")


def job_skill_rows(
    postings: DataFrame, dictionary: DataFrame, now: datetime
) -> DataFrame:
    """Build one skill table row per job and skill, keeping the highest levels across its mentions."""
    return (
        skill_mentions(postings, dictionary)
        .groupBy(*SKILL_KEY, "category")
        .agg(
            IMPORTANCE.strongest(F.col("importance_level")).alias("importance_level"),
            PROFICIENCY.strongest(F.col("proficiency_level")).alias(
                "proficiency_level"
            ),
        )
        .withColumn("extracted_at", F.lit(now))
    )
