"""Tests for search page parsing. The malformed responses are synthetic."""

import json

from postings_mart.operators import pages
from postings_mart.schemas import FETCH_RUNS, SEARCH_PAGES
from postings_mart.settings import FieldNames
from tests.postings import page, make_posting, run
from tests.support import make_df


def parse_page_rows(spark, rows):
    return pages.parse_pages(make_df(spark, SEARCH_PAGES, rows), FieldNames())


def test_rejects_truncated_json_and_trailing_content(spark):
    body = json.dumps(
        {
            "totalResults": 2,
            "results": [make_posting(1, tags={"a": [1, "}"]}), make_posting(2)],
            "more": {},
        }
    )
    suffixes = (
        "}",
        "]",
        ",",
        " x",
        body,
        ',"x":1',
        ',"x":null',
        f',"content":{body}',
        '},"x":{"y":1',
        "}} x",
    )
    malformed_bodies = [body[:length] for length in range(len(body))] + [
        body + suffix for suffix in suffixes
    ]
    parsed_df = parse_page_rows(
        spark,
        [
            page(n, body_json=text)
            for n, text in enumerate([f" {body}\n", *malformed_bodies])
        ],
    )
    assert [row.page_id for row in parsed_df.filter("fault IS NULL").collect()] == [0]
    assert pages.explode_postings(parsed_df, FieldNames()).select(
        "page_id", "job_id"
    ).collect() == [(0, "1"), (0, "2")]


def test_explode_skips_non_objects_and_preserves_array_positions(spark):
    parsed_df = parse_page_rows(
        spark,
        [page(1, None, '{"jobId": 1}', [make_posting(2)], 3, {}, make_posting("04"))],
    )
    assert pages.explode_postings(parsed_df, FieldNames()).select(
        "pos", "job_id", "items"
    ).collect() == [
        (4, None, 6),
        (5, "04", 6),
    ]


def test_numbers_read_as_strings_preserve_original_format(spark):
    literals = [
        "12345678.0",
        "1.50",
        "1e3",
        "-0",
        "0.00001",
        "1e999",
        "2.5",
        "7",
        '[1.50,{"a":"1.50 \\" 1e3,"},-1E+2]',
    ]
    postings_json = ",".join(f'{{"jobId": {literal} }}' for literal in literals)
    parsed_df = parse_page_rows(
        spark,
        [page(1, body_json=f'{{"results": [{postings_json}], "totalResults": -0}}')],
    )
    rows = (
        pages.explode_postings(parsed_df, FieldNames())
        .select("job_id", "posting", "total_results")
        .collect()
    )
    assert rows == [(literal, f'{{"jobId":{literal}}}', 0) for literal in literals]


def test_number_preservation_does_not_make_malformed_json_valid(spark):
    bodies = ['{"a": 01.50}', '{"a": 1.}', "{1.50: 2}", '{"a": 1.50.0}', '{"a": +1.50}']
    assert (
        parse_page_rows(
            spark, [page(n, body_json=body) for n, body in enumerate(bodies)]
        )
        .filter("fault IS NULL")
        .isEmpty()
    )


def test_total_results_accepts_only_integers_and_digit_strings(spark):
    expected_totals = {
        "7": 7,
        '"007"': 7,
        "-7": -7,
        '"-7"': None,
        "7.0": None,
        '"many"': None,
        "9" * 30: None,
        "[7]": None,
    }
    parsed_df = parse_page_rows(
        spark,
        [
            page(n, body_json=f'{{"totalResults": {literal}}}')
            for n, literal in enumerate(expected_totals)
        ],
    )
    assert [(row.fault, row.total_results) for row in parsed_df.collect()] == [
        (None, total) for total in expected_totals.values()
    ]


def test_pagination_skips_gaps_and_stops_at_result_limit_or_empty_page(spark):
    def make_run_page(run_id: int, page_no: int, num_items: int) -> dict:
        body = json.dumps({"totalResults": 300, "results": [{}] * num_items})
        return page(
            10 * run_id + page_no, run_id=run_id, page_no=page_no, body_json=body
        )

    page_sizes_by_run = {
        1: {1: 0, 3: 2, 4: 0, 5: 2},
        2: {1: 2, 2: 2, 3: 2},
        3: {2: 2},
        4: {1: 2, 6: 2, 7: 2},
    }
    rows = [
        make_run_page(run_id, *page_spec)
        for run_id in page_sizes_by_run
        for page_spec in page_sizes_by_run[run_id].items()
    ]
    runs_df = make_df(
        spark, FETCH_RUNS, [run(1), run(2) | {"max_results": 3}, run(3), run(4)]
    )
    selected_df = pages.page_window(
        pages.page_summaries(parse_page_rows(spark, rows)), runs_df
    )
    assert dict(selected_df.select("page_id", "items_before").collect()) == {
        11: 0,
        13: 0,
        21: 0,
        22: 2,
        41: 0,
        46: 2,
    }


def test_missing_pages_are_detected_across_multiple_blocks(spark):
    num_pages = 2 * pages.PAGES_PER_BLOCK + 5
    first_page_df = parse_page_rows(
        spark, [page(1, body_json=json.dumps({"totalResults": 50 * num_pages - 49}))]
    )
    missing_df = pages.missing_pages(
        pages.page_summaries(first_page_df), make_df(spark, FETCH_RUNS, [run(1)])
    )
    stats = missing_df.selectExpr(
        "count(*)", "count(DISTINCT page_no)", "min(page_no)", "max(page_no)"
    ).first()
    assert stats == (num_pages - 1, num_pages - 1, 2, num_pages)
