"""Tests for CLI argument validation and job dispatch."""

import csv
import json

import pytest

from postings_mart.cli import main
from postings_mart.schemas import FETCH_RUNS, RULE_PROFILES, SEARCH_PAGES
from tests.postings import make_inputs, page, make_posting, run
from tests.support import write_table


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--now", "2026-03-15"], "time zone"),
        (["--title-threshold", "70"], "between 0 and 1"),
        (["--roles", '{"Analyst": "analyst"}'], "list of words"),
        (["--roles", "[]"], "invalid"),
        (["--fields", '{"job": "id"}'], "job"),
    ],
)
def test_rejects_invalid_settings(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["ingest", "--inputs", "in", "--warehouse", "out", *arguments])
    assert complaint in capsys.readouterr().err


def test_ingest_to_fact_export_end_to_end(spark, tmp_path, capsys):
    write_table(tmp_path, FETCH_RUNS, [run(1)])
    write_table(
        tmp_path,
        SEARCH_PAGES,
        [
            page(
                1,
                make_posting(
                    1, "Chef", minimumSalary=3000, jobDescription="£3,000 pcm"
                ),
                make_posting(2),
            )
        ],
    )
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--now",
        "2026-03-15T00:00Z",
    ]
    rule_args = [
        "--include",
        " Chef,cook",
        "--periods-per-year",
        '{"per month": 12}',
        "--no-monitor",
    ]

    main(["ingest", "--inputs", str(tmp_path), *common_args, *rule_args])
    assert json.loads(capsys.readouterr().out)["staged"] == 1
    main(["star", *common_args])
    assert len(json.loads(capsys.readouterr().out)) == 17
    main(
        [
            "export",
            "fact_jobs",
            *common_args,
            "--output",
            str(tmp_path / "fact"),
            "--format",
            "csv",
        ]
    )

    (row,) = (
        row
        for path in (tmp_path / "fact").glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    )
    assert (row["job_title"], row["salary_min"]) == ("Chef", "36000.0")

    main(
        [
            "sql",
            "SELECT d.salary_type FROM fact_jobs JOIN dim_salarytype d USING (salarytype_key)",
            *common_args,
        ]
    )
    assert "per month" in capsys.readouterr().out


def test_stream_reads_single_file_table(spark, tmp_path, capsys):
    write_table(tmp_path, SEARCH_PAGES, [page(1, make_posting(1, "Data Steward"))])
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["stream-pages", "--inputs", str(tmp_path), *warehouse_args])
    main(["export", "fetched_postings", *warehouse_args])
    assert "Data Steward" in capsys.readouterr().out


def test_query_applies_cli_settings(spark, tmp_path, capsys):
    write_table(
        tmp_path, SEARCH_PAGES, [page(1, make_posting(1, expirationDate="2020-01-02"))]
    )
    main(
        [
            "query",
            "posting_admission",
            "--inputs",
            str(tmp_path),
            "--now",
            "2020-01-01T00:00Z",
        ]
    )
    assert "admitted" in capsys.readouterr().out


def test_ingest_to_report_with_rule_profile(spark, tmp_path, capsys):
    make_inputs(
        spark,
        tmp_path,
        page(
            1,
            make_posting(1, "Chef", jobDescription="Pastry and Python"),
            make_posting(2),
        ),
    )
    kitchen_rules = {
        "title_include": "chef",
        "skill_patterns": "pastry",
        "alias_pairs": "pastry->baking",
    }
    write_table(tmp_path, RULE_PROFILES, [{"profile_name": "kitchen", **kitchen_rules}])
    warehouse_args = ["--warehouse", str(tmp_path / "it's a warehouse")]
    ingest_args = [
        "ingest",
        "--inputs",
        str(tmp_path),
        *warehouse_args,
        "--no-monitor",
        "--profile",
    ]

    with pytest.raises(SystemExit):
        main([*ingest_args, "garden"])
    assert "no rule profile 'garden'" in capsys.readouterr().err and not list(
        tmp_path.glob("*warehouse")
    )

    main([*ingest_args, "kitchen"])
    main(
        [
            "report",
            "skill_counts",
            "stale_skills",
            *warehouse_args,
            "--rules",
            str(tmp_path),
        ]
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "skill_counts": 1,
        "stale_skills": 1,
    }
    main(["sql", "SELECT skill FROM skill_counts", *warehouse_args])
    assert "baking" in capsys.readouterr().out
