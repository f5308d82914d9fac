"""Explicit schemas. Schema inference is never used, because all-digit codes must remain strings."""

# A spreadsheet cell holds a number or text, never both; a blank cell is null.
CELL = "struct<number: double, text: string>"

SURVEY_ROWS = (
    "row_id bigint, path string, released_at timestamp, area_id bigint, naics string, "
    "own_code string, occ_code string, occ_title string, "
    f"tot_emp {CELL}, a_mean {CELL}, a_median {CELL}, mean_prse double"
)
RESPONSES = "response_id bigint, fetched_at timestamp, status int, body string"
INDUSTRY_LIST = "line_no bigint, industry_key string, industry_desc string"
CODE_LISTING = "Key string, Desc string"

INPUT_TABLES = {
    "survey_rows": SURVEY_ROWS,
    "survey_archives": "archive_id bigint, path string, fetched_at timestamp, content binary",
    "crosswalk_new": (
        "oes19 string, title string, soc18 string, soc18_title string, oes18 string, "
        "oes18_title string, soc10 string, soc10_title string, notes string"
    ),
    "crosswalk_old": (
        "oes10 string, oes10_title string, soc10 string, soc10_title string, "
        "soc00 string, soc00_title string"
    ),
    "crosswalk_books": "path string, content binary",
    "industry_list": INDUSTRY_LIST,
    "account_cells": (
        "book_id bigint, path string, sheet_index int, sheet string, row_no int, col_no int, "
        "text string, number double"
    ),
    "account_books": "book_id bigint, path string, content binary",
    "klems_responses": RESPONSES,
    "use_responses": RESPONSES,
    "series_responses": RESPONSES,
}

# Schemas of the CSV tables passed between jobs.
HANDOFF_TABLES = {
    "occupation_wages": "year int, naics string, tot_emp bigint, a_mean double",
    "all_occupation_wages": "target string, year int, naics string, tot_emp bigint, a_mean double",
    "compensation_factors": "year int, naics string, l_w double",
    "benefits_multiplier": "year int, salary_to_total_compensation double",
    "use_table_ratios": "year int, ti_coe double, gos_coe double, top_coe double",
    "klems_ratios": (
        "year int, naics string, top_coe double, ii_coe double, gos_coe double, enepsi_coe double"
    ),
    "monthly_costs": "year int, cost_aggregate bigint, cost_by_industry bigint",
}
