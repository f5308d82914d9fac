"""Tests for parsing stored API responses. The malformed response bodies are synthetic."""

import json

import pytest

from personmonth.plans import deliveries, industries, klems, series, use_table
from personmonth.sources import answers
from tests.builders import (
    make_timestamp,
    make_df,
    industry_body,
    make_klems_records,
    series_body,
    use_records,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

RECORDS = make_klems_records("54", 2010, compensation=10, taxes=-1)
BODY = industry_body(RECORDS)
BODY_WITH_INVALID_RECORD = industry_body([*RECORDS, "stray"])
CODE_LIST_BODY = industry_body([], member="ParamValue")


def with_duplicate_key(body):
    return '{"note": 1, "note": 2, ' + body[1:]


def responses(spark, *bodies):
    """Build a DataFrame of HTTP 200 responses, each fetched one day after the previous one."""
    rows = [(n, make_timestamp(n), 200, body) for n, body in enumerate(bodies)]
    return make_df(spark, rows, "klems_responses")


def test_classifies_response_bodies_by_outcome(spark):
    bodies_by_outcome = {
        ("ok", 2): [
            BODY,
            industry_body(RECORDS, listed=True),
            json.dumps(
                {"BEAAPI": {"Results": [{"Data": RECORDS}, {"Data": RECORDS}]}},
                indent=80,
            ),
            with_duplicate_key(BODY),
            with_duplicate_key(
                industry_body(RECORDS, listed=True).replace(": [", f":{' ' * 70}[")
            ),
            '{"note": {"Results": []}, ' + BODY[1:],
        ],
        ("ok", 3): [
            BODY_WITH_INVALID_RECORD,
            with_duplicate_key(BODY_WITH_INVALID_RECORD),
        ],
        ("bad_json", 0): [
            *(
                None,
                "",
                " ",
                BODY[:-1],
                BODY + "]",
                BODY + BODY,
                f"{BODY},1",
                f'{BODY},"a":1',
            ),
            *(BODY.replace('"', "'"), BODY[:-1] + ",}", BODY[:-1] + ', "n": NaN}'),
            *(
                BODY.replace("54", "5\t4"),
                BODY.replace("54", r"5\4"),
                f'{BODY}],"a":[1',
            ),
            *(BODY + ',{"end_mark":true}]} junk', BODY + ',{"mark":0}]} junk'),
            *(f'1],"documents":[1,{BODY}', with_duplicate_key(BODY) + "}"),
        ],
        ("code_list", 0): [CODE_LIST_BODY, with_duplicate_key(CODE_LIST_BODY)],
        ("no_data", 0): [
            with_duplicate_key(industry_body([], member="Error")),
            *(json.dumps(BODY), industry_body(json.dumps(RECORDS))),
            *(
                "null",
                "3",
                f"[{BODY}]",
                industry_body([]),
                BODY.replace("Data", "data"),
            ),
            json.dumps({"BEAAPI": {"Results": [{}, {"Data": RECORDS}]}}),
            json.dumps(
                {"BEAAPI": {"Results": {"Data": RECORDS[0], "ParamValue": "none"}}}
            ),
        ],
    }
    cases = [
        (body, outcome)
        for outcome, bodies in bodies_by_outcome.items()
        for body in bodies
    ]
    responses_df = responses(spark, *(body for body, _ in cases))
    parsed_rows = answers.parse_responses(responses_df, answers.KLEMS_RECORDS).collect()
    assert [
        (cases[row.response_id][0], (row.outcome, row.n_records)) for row in parsed_rows
    ] == cases


def test_failed_request_yields_no_records_regardless_of_body(spark):
    responses_df = make_df(
        spark,
        [(1, make_timestamp(0), 500, BODY), (2, make_timestamp(0), None, BODY)],
        "klems_responses",
    )
    assert collect_rows(klems.parse_records(responses_df)) == []
    failed_df = answers.get_failed_responses(klems.deliveries(responses_df))
    assert_same_rows(failed_df, [(1, "failed_call"), (2, "failed_call")])


def test_prefilter_keeps_escaped_and_numeric_codes(spark):
    responses_df = responses(
        spark, '"5415"', '"\\u0035415"', "[5415]", '"541 \\u00e9"', '"a\\/b"'
    )
    assert collect_rows(
        answers.prefilter_by_codes(responses_df, "5415").select("response_id")
    ) == [(0,), (1,), (2,)]
    assert answers.prefilter_by_codes(responses_df, "a/b").count() == 5


@pytest.mark.parametrize(
    ("restated", "reason"),
    [
        (RECORDS + RECORDS[:1], "repeated_label"),
        (make_klems_records("54", 2010, compensation="(NA)"), "missing_value"),
        (make_klems_records("54", 2010, Services=5), None),
    ],
)
def test_unusable_restatement_supersedes_older_response(spark, restated, reason):
    current_df = klems.get_current_deliveries(
        responses(spark, BODY, industry_body(restated))
    )
    assert collect_rows(klems.build_accounts(current_df)) == []
    expected = [(2010, "54", 1, reason)] if reason else []
    assert collect_rows(deliveries.filter_rejected(current_df, klems.KEY)) == expected


def test_missing_label_is_zero_in_klems_and_null_in_use_table(spark):
    duplicated_df = responses(spark, BODY).union(responses(spark, BODY))
    ratios_df = klems.compute_ratios(
        klems.build_accounts(klems.get_current_deliveries(duplicated_df))
    )
    assert collect_rows(ratios_df) == [(2010, "54", -0.1, 0, 0, 0)]
    use_df = responses(
        spark, industry_body(use_records("54", 2010, compensation=10, taxes=-1))
    )
    assert collect_rows(use_table.ratios(use_table.current(use_df))) == [
        (2010, "54", 10, None, None, -0.1)
    ]


def test_explicit_naics_range_takes_precedence_over_recoded_industry(spark):
    records = [
        *make_klems_records("31MF", 2010, compensation=1, taxes=1),
        *make_klems_records("31MF", 2011, compensation=1, taxes=2),
        *make_klems_records("31-33", 2011, compensation=1, taxes=3),
    ]
    accounts_df = klems.build_accounts(
        klems.get_current_deliveries(responses(spark, industry_body(records)))
    )
    ratios_df = klems.compute_ratios(accounts_df, {"31MF": "31-33"}).select(
        "year", "naics", "top_coe"
    )
    assert_same_rows(ratios_df, [(2010, "31-33", 1.0), (2011, "31-33", 3.0)])


def test_benefits_multiplier_is_ratio_of_means_over_all_periods(spark):
    wages = {
        "W": [(2010, "Q01", 10), (2010, "Q05", 30), (2011, "Q01", 0), (2012, "Q01", 5)]
    }
    benefits = {
        "B": [(2010, "Q01", 10), (2011, "Q01", 1), (2012, "Q01", 1), (2012, "Q02", "-")]
    }
    current_df = series.current(
        responses(spark, series_body(benefits), series_body(wages))
    )
    assert_same_rows(
        series.benefits_multiplier(current_df, "W", "B"), [(2010, 1.5), (2011, None)]
    )


def test_code_listing_keeps_latest_entry_per_key(spark):
    older = [{"Key": "1", "Desc": "old"}, {"Key": "2", "Desc": "kept"}]
    newer = [{"Key": "1", "Desc": "new"}, {"Key": "1"}, {"Desc": "no key"}]
    responses_df = responses(
        spark,
        *(industry_body(entries, member="ParamValue") for entries in (older, newer)),
        BODY,
    )
    assert_same_rows(
        industries.build_code_listing(responses_df), [("1", None), ("2", "kept")]
    )


def test_downstream_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    responses_df = spark.read.parquet(f"{sample_dir}/use_responses.parquet")
    filtered_plan = get_physical_plan(
        use_table.benchmark_ratios(use_table.current(responses_df), "5415")
    )
    unfiltered_plan = get_physical_plan(
        answers.parse_responses(responses_df, answers.USE_RECORDS)
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")
