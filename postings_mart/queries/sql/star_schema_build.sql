WITH facts AS {{fact_jobs}}, members AS {{dim_labels}}
SELECT * FROM (VALUES
    ('dim_employer', (SELECT count(*) FROM {{dim_employer}}), (SELECT count(*) - count(employer_key) FROM facts)),
    ('dim_location', (SELECT count(*) FROM {{dim_location}}), (SELECT count(*) - count(location_key) FROM facts)),
    ('dim_contract', (SELECT count(*) FROM {{dim_contract}}), (SELECT count(*) - count(contract_key) FROM facts)),
    ('dim_salaryband', (SELECT count(*) FROM {{dim_salaryband}}), (SELECT count(*) - count(salaryband_key) FROM facts)),
    ('dim_source', (SELECT count(*) FROM members WHERE dimension = 'dim_source'),
     (SELECT count(*) - count(source_key) FROM facts)),
    ('dim_seniority', (SELECT count(*) FROM members WHERE dimension = 'dim_seniority'),
     (SELECT count(*) - count(seniority_key) FROM facts)),
    ('dim_salarytype', (SELECT count(*) FROM members WHERE dimension = 'dim_salarytype'),
     (SELECT count(*) - count(salarytype_key) FROM facts)),
    ('dim_ageband', 5, (SELECT count(*) - count(ageband_key) FROM facts)),
    ('dim_demandband', 5, (SELECT count(*) - count(demandband_key) FROM facts)),
    ('dim_skill', (SELECT count(*) FROM {{dim_skill}}), 0),
    ('dim_skill_importance', (SELECT count(*) FROM members WHERE dimension = 'dim_skill_importance'), 0),
    ('dim_skill_proficiency', (SELECT count(*) FROM members WHERE dimension = 'dim_skill_proficiency'), 0),
    ('dim_jobtype', (SELECT count(*) FROM {{dim_jobtype}}), NULL),
    ('dim_job_text', (SELECT count(*) FROM staged_jobs), NULL),
    ('fact_jobs', (SELECT count(*) FROM facts), NULL),
    ('fact_job_skill', (SELECT count(*) FROM {{fact_job_skill}}), NULL),
    ('bridge_job_skill', (SELECT count(*) FROM {{bridge_job_skill}}), NULL)
) summary (table_name, row_count, unmatched_fact_rows)
