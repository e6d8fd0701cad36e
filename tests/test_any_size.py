"""Test that small-table and large-table plans return the same rows, even with duplicate or null row IDs."""

import pytest

from postings_mart.operators import dimensions, facts, features, skills
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import RAW_JOBS, SKILL_ALIASES, SKILL_TERMS, STAGED_JOBS
from tests.postings import make_landing_row, make_posting
from tests.support import make_df


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_fact_table_has_one_row_per_staged_row(request, session):
    rows = [
        {
            "staging_id": n,
            "employer_id": 7,
            "employer_name": "Firm",
            "location_name": "Town",
        }
        for n in (1, 1, None)
    ]
    jobs_df = make_df(request.getfixturevalue(session), STAGED_JOBS, rows)
    fact_df = facts.fact_jobs(
        jobs_df,
        dimensions.build_key_tables(dimensions.job_members(jobs_df, "board_a")),
        FIXED_SETTINGS,
    )
    assert sorted(fact_df.select("staging_id", "employer_key").collect(), key=str) == [
        (1, 1),
        (1, 1),
        (None, 1),
    ]


@pytest.mark.parametrize("inline_terms", [1, 1000])
def test_extracted_skills_do_not_leak_between_jobs(
    as_if_large, monkeypatch, inline_terms
):
    monkeypatch.setattr(skills, "MAX_INLINE_TERMS", inline_terms)
    descriptions = [(1, "Python"), (1, "Power BI"), (None, "Python"), (2, None)]
    rows = [
        make_landing_row(row_id, make_posting(job_id, jobDescription=text))
        for job_id, (row_id, text) in enumerate(descriptions)
    ]
    landing_df = make_df(as_if_large, RAW_JOBS, rows)
    terms_df = make_df(
        as_if_large,
        SKILL_TERMS,
        [{"term_id": 1, "term": "python"}, {"term_id": 2, "term": "power bi"}],
    )
    dictionary = skills.skill_dictionary(
        terms_df, make_df(as_if_large, SKILL_ALIASES, [])
    )
    skills_df = skills.extract_skills(
        features.eligible_postings(landing_df, FIXED_SETTINGS.titles), dictionary
    )
    assert sorted(skills_df.select("job_id", "skill").collect()) == [
        ("0", "python"),
        ("1", "power bi"),
        ("2", "python"),
    ]
