"""Generate small input tables of edge-case rows, skewed towards one job, run and employer.

All postings, employers and malformed responses are synthetic.
"""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from postings_mart import schemas
from tests.support import parse_utc, write_table

NOW = parse_utc("2026-03-15")

SOURCES = ["board_a"] * 5 + ["board_b", "", " Board_A ", "b/c=d"]
TITLES = [
    "Data Analyst",
    "Senior Data Engineer",
    "BI Developer",
    "Head of Data",
    "data scientist",
    "Fabric Architect",
    "Graduate Data Analyst",
    "Entry-Level Data Clerk",
    "Lead XML data Modeller",
    "VP, Data & Data",
    "Data Manager",
    "Trainee Data Analyst",
    "Database Admin",
    "Big-Dataé Chef",
    "Data  Protection Lead",
    "𝐀data nurse",
    "",
    " ",
    None,
]
LOCATIONS = [
    "London",
    " london ",
    "st-orlen o'tarrow",
    "QA1 2BC",
    "qb12cd",
    "QA9",
    "Q9 9ZZ",
    "ZZ1 1AA",
    "Quay 12",
    "Work from Home",
    "\xa0Évren (hybrid)\n",
    "WFH 123",
    "a|b",
    "a",
    "",
    None,
]
PHRASES = [
    "Salary: £40,000 - £50,000",
    "£40-50k",
    "between £30k and £35K",
    "from 20000 up to 25000",
    "Pay £45 000 to £50 000",
    "up to £50000",
    "up to 25 days",
    "from 45k",
    "- £75,000",
    "/ £0k",
    "&pound;62,000",
    "&#163;61k",
    "&#xA3;9,999",
    "£80,000 in 2 weeks",
    "&amp;pound;70000",
    "£&nbsp;33,000&ndash;£34,000",
    "&poundx &unknown; R&D",
    "salary 0 - 0",
    "£12.50 per hour",
    "£6,000 per day",
    "day rate £450",
    "900pw",
    "p3,000 pcm",
    "x/month 2",
    "ph£20",
    "per annum",
    "P.A.",
    "200.5",
    "50.5",
    "GBP",
    "10+ years of experience",
    "3\xa0yrs experience",
    "1 year experience",
    "hybrid",
    "2 days in the office",
    "remote role",
    "home\nbased",
    "on-site",
    "based in 3 places",
    "based at Évren",
    "permanent",
    "part-time",
    "FTC",
    "contract role",
    "interim",
    "full time",
    "Essential\n skills: SQL and node.js",
    "python is required",
    "ideally some nosql",
    "bonus points for C++17",
    "c++ would be a plus",
    "expert in Émberflow",
    "sql tuning at an advanced",
    "working knowledge of marrow",
    "exposure to marrowdb",
    "𝐀python",
    "R and Go",
    "🚲" * 9,
    "数据组",
    "and so on " * 12,
    ".",
    ".",
]
ENDINGS = ["", "", "...", "…", " Read MORE", " already", "\xa0 "]
DATES = [
    "2026-03-20",
    "20260401",
    "1/4/2026",
    "2026-03-15T00:00Z",
    "2026-03-14 23:30-01:00",
    "2026-03-18T10:00:00.1234567+02:00",
    "2026-03-14T23:59:59",
    "10/03/2026",
    "31/02/2026",
    "2026",
    "2026-03",
    " 1/4/2026",
    "2026-03-20\n",
    "soon",
    "",
    None,
]
AMOUNTS = [
    None,
    None,
    None,
    0,
    12.5,
    400,
    5000.5,
    45000.0,
    "52000",
    " 1e3 ",
    "£9",
    "",
    -5,
    "1e999",
    True,
]
SKILLS = [
    "sql",
    "SQL",
    " sql ",
    "python",
    "Python",
    "nosql",
    "émberflow",
    "marrowdb",
    "zebra",
    "all",
    "",
    " ",
]
LEVELS = ["essential", " Essential", "basic", "unknown", "", None]
SALARIES = [None, "0", "-5", "19999", "20000", "35000.55", "48000", "549999", "600000"]


def random_description(rng: Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", " "])
    text = " ".join(rng.choices(PHRASES, k=rng.choice([1, 2, 4, 8, 30])))
    return (text * 453)[:453] if rng.random() < 0.2 else text + rng.choice(ENDINGS)


def _random_job_key(rng: Random) -> dict:
    if rng.random() < 1 / 3:
        return {"source_name": "board_a", "job_id": "7"}
    return {"source_name": rng.choice(SOURCES), "job_id": str(rng.randrange(60))}


def _random_timestamp(rng: Random, min_days: int, max_days: int):
    return NOW + timedelta(hours=6 * rng.randint(4 * min_days, 4 * max_days))


def _random_posting(rng: Random, job_id: str) -> dict:
    choices = {
        "jobId": [int(job_id)] * 8 + [job_id, None],
        "jobTitle": TITLES,
        "title": TITLES,
        "employerName": ["Orlen Ltd", "", None],
        "company": ["Tarrow", ""],
        "employerId": [12, " 13 ", "E-1", 2**63, 1.5, None],
        "locationName": LOCATIONS,
        "location": LOCATIONS,
        "minimumSalary": AMOUNTS,
        "maximumSalary": AMOUNTS,
        "applications": [3, "+4", "9+", 2**31, None],
        "datePosted": DATES,
        "expirationDate": DATES,
        "dateModified": DATES,
        "jobDescription": [random_description(rng)],
        "contractType": ["Temporary", "", None],
        "salaryType": ["per annum", " Per Day", "", None],
        "fullTime": [True, "Yes", " OFF ", 0, "maybe", None],
        "partTime": [True, False, None],
        "JobId": ["wrong case"],
        "extras": [{"z": [1, 2.50, None], "é": {"b": "\x7f\t", "a": 1e22}}],
    }
    fields = [
        (name, rng.choice(options))
        for name, options in choices.items()
        if rng.random() < 0.95
    ]
    return dict(rng.sample(fields, len(fields)))


def _as_json(rng: Random, value: object) -> str:
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_page(rng: Random, page_id: int, run_id: int, page_no: int) -> dict:
    results = [
        _random_posting(rng, _random_job_key(rng)["job_id"])
        for _ in range(rng.choice([0] + [5] * 25))
    ]
    if results and rng.random() < 0.3:
        results.insert(1, rng.choice([None, 5, [{"jobId": 1}], '{"jobId": 2}']))
    total = rng.choice([90] * 8 + ["60", "-3", -3, 8.0, "many", None])
    body = _as_json(rng, {"totalResults": total, "results": results})
    malformed_bodies = [
        body[:-1],
        body[:50],
        body + body,
        f"[{body}]",
        "",
        None,
        "<html>",
        "{}",
        '{"results": {"jobId": 1}}',
    ]
    return {
        "page_id": page_id,
        "run_id": run_id,
        "page_no": page_no,
        "source_name": rng.choice(SOURCES),
        "fetched_at": _random_timestamp(rng, -3, 0),
        "http_status": rng.choice([200] * 20 + [503, None]),
        "body_json": (
            malformed_bodies[page_id // 9 % len(malformed_bodies)]
            if page_id % 9 == 0
            else body
        ),
    }


def _random_staging_row(rng: Random, staging_id: int) -> dict:
    employer = 1 if rng.random() < 1 / 3 else rng.randrange(2, 50)
    employer_names = [
        f"Firm {employer}",
        f"Firm {employer}",
        f" FIRM {employer + 1}",
        f"firm {employer + 1}",
        "",
        None,
    ]
    salary_min, salary_max = (
        amount and Decimal(amount) for amount in rng.choices(SALARIES, k=2)
    )
    choices = {
        "job_title": TITLES,
        "employer_name": employer_names,
        "employer_id": [employer * 37 % 53] * 9 + [None],
        "location_name": LOCATIONS,
        "applications": [None, -1, 0, 12, 13, 24, 25, 77, 78],
        "posted_at": [_random_timestamp(rng, -100, 2)] * 8
        + [None, parse_utc("1969-12-31T23:00")],
        "expires_at": [_random_timestamp(rng, -2, 5)] * 8 + [None, NOW],
        "work_location_type": ["remote", " Hybrid", "office", "b|office", "", None],
        "seniority_level": ["senior", "Senior ", "mid", "all", "", None],
        "job_role_category": ["Analyst", "analyst", "Engineering", "", None],
        "contract_type": ["permanent", " Permanent", "temporary", "", None],
        "full_time": [True, False, None],
        "part_time": [True, False, None],
        "salary_type": ["per annum", "Per Day", " ", None],
    }
    base_fields = {
        "staging_id": staging_id,
        "salary_min": salary_min,
        "salary_max": salary_max,
        "job_description": random_description(rng),
    }
    timestamps = {"ingested_at": _random_timestamp(rng, -80, 0), "updated_at": NOW}
    return (
        _random_job_key(rng)
        | base_fields
        | timestamps
        | {name: rng.choice(options) for name, options in choices.items()}
    )


def _random_landing_row(rng: Random, row_id: int) -> dict:
    job_key = _random_job_key(rng)
    raw_json = _as_json(rng, _random_posting(rng, job_key["job_id"]))
    return job_key | {
        "row_id": row_id,
        "title": rng.choice(TITLES),
        "location_name": rng.choice(LOCATIONS),
        "posted_at": _random_timestamp(rng, -30, 0),
        "expires_at": rng.choice([None, NOW, _random_timestamp(rng, -5, 9)]),
        "raw_json": rng.choice(
            [raw_json] * 50
            + [raw_json[:-1], raw_json + "}", f"[{raw_json}]", "null", ""]
        ),
        "content_hash": rng.choice("aab") * 64,
        "ingested_at": _random_timestamp(rng, -9, 0),
    }


def _write_rules(folder: Path) -> None:
    def write(table: schemas.Table, rows: list[tuple]) -> None:
        write_table(folder, table, [dict(zip(table.columns, row)) for row in rows])

    terms = [
        "SQL",
        "python",
        "r",
        "c++",
        "node.js",
        "sql",
        "sql tuning",
        "nosql",
        "marrow",
        "marrowdb",
        "émberflow",
        "python",
    ]
    write(
        schemas.SKILL_TERMS,
        [(n, "languages" if n < 5 else "stores", term) for n, term in enumerate(terms)],
    )
    write(
        schemas.SKILL_ALIASES,
        [
            ("marrow", "marrowdb"),
            ("node.js", "nodejs"),
            ("nodejs", "js"),
            ("py", "python"),
        ],
    )
    write(
        schemas.POSTCODE_AREAS,
        [("Q", "Faldmouth"), ("QA", "Drovwick"), ("QA1", "Veltrum"), ("W", "Ixnmere")],
    )
    write(
        schemas.RULE_PROFILES,
        [
            ("plain", None, None, None, None, None, None),
            ("", "", " Chef,\xa0nurse ,,", "", "", "", ""),
            (
                "own",
                "DATA,(ml),data",
                " , ",
                '{"a": ["Python", "go"], "b": ["Python", "marrow"], "c": []}',
                "nosql",
                "marrow->x, no arrow,MARROW -> y->z,->w",
                '{"Last": ["engineer"], "Capital": ["Analyst"], "First": ["data"]}',
            ),
            ("listed", None, None, None, " SQL,c++,r", None, "[]"),
            (
                "broken",
                "bi",
                None,
                '{"a": ["sql"',
                "nosql",
                "no arrow",
                '{"a": ["data", 1]}',
            ),
            (
                "engineering",
                "Engineer, chef,DATA",
                "bi",
                '{"a": ["python", "marrow"]}',
                None,
                "python->py",
                '{"Builder": ["engineer"]}',
            ),
            ("hollow", None, None, "{}", "sql", None, '{"a": null}'),
        ],
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    choice = rng.choice
    runs = [
        {
            "run_id": run_id,
            "started_at": _random_timestamp(rng, -6, 0),
            "page_size": choice([None, 0, 3, 5, 5]) if run_id > 1 else 3,
            "max_results": choice([None, 0, 10, 1000]) if run_id > 1 else None,
            "posted_by_days": choice([None, 0, -1, 3]),
        }
        for run_id in range(1, 15)
    ]
    requested_pages = [(1, page_no) for page_no in range(1, 32)]
    requested_pages += [(run, page_no) for run in range(3, 16) for page_no in range(4)]
    fetched_pages = rng.sample(requested_pages, 76) + rng.choices(requested_pages, k=14)
    details = [
        _random_job_key(rng)
        | {
            "call_id": call_id,
            "fetched_at": _random_timestamp(rng, -3, 1),
            "job_description": random_description(rng),
        }
        | {
            "contract_type": choice(["Contract", None]),
            "full_time": choice([True, None]),
            "part_time": choice([True, None]),
        }
        for call_id in range(80)
    ]
    skills = [
        _random_job_key(rng)
        | {
            "skill_row_id": n,
            "skill": choice(SKILLS),
            "category": choice(["Stores", "stores ", "languages", "", None]),
        }
        | {
            "matched_pattern": choice([None, "x"]),
            "extracted_at": _random_timestamp(rng, -3, 0),
        }
        | {"importance_level": choice(LEVELS), "proficiency_level": choice(LEVELS)}
        for n in range(600)
    ]
    rejected_titles = [
        "Head Chef",
        "Nurse",
        "Data Entry Clerk",
        "Fabric Cutter in the Mill",
        "Senior Accountant",
        "",
        None,
    ]

    write_table(folder, schemas.FETCH_RUNS, runs)
    write_table(
        folder,
        schemas.SEARCH_PAGES,
        [_random_page(rng, n, *page) for n, page in enumerate(fetched_pages, 1)],
    )
    write_table(folder, schemas.JOB_DETAILS, details + details[::5])
    write_table(
        folder,
        schemas.RAW_JOBS,
        [_random_landing_row(rng, row_id) for row_id in range(-5, 450)],
    )
    write_table(
        folder,
        schemas.STAGED_JOBS,
        [_random_staging_row(rng, staging_id) for staging_id in range(-5, 300)],
    )
    write_table(folder, schemas.JOB_SKILLS, skills)
    write_table(
        folder,
        schemas.BLOCKED_JOBS,
        [{"job_id": job_id} for job_id in ("3", "3", "11", "none")],
    )
    write_table(
        folder,
        schemas.REJECTED_TITLES,
        [{"title_id": n, "title": choice(rejected_titles)} for n in range(-5, 150)],
    )
    _write_rules(folder)
