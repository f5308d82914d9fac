"""Validate, clean and deduplicate raw survey rows into a single multi-year panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from personmonth.functions import paths
from personmonth.functions.numbers import is_invalid_survey_number, parse_survey_number
from personmonth.functions.sql import optimization_barrier, is_in, named_columns
from personmonth.operators.duplicates import deduplicate
from personmonth.settings import DEFAULTS

MEASURES = ("tot_emp", "a_mean")
PANEL_COLUMNS = ("year", "occ_code", "occ_title", "naics", *MEASURES)
PANEL_SCHEMA = "year int, occ_code string, occ_title string, naics string, tot_emp bigint, a_mean bigint"
CLEAN_COLUMNS = (
    "row_id",
    "released_at",
    "area_id",
    "year",
    "naics",
    "own_code",
    "occ_code",
    "occ_title",
    *MEASURES,
    "mean_prse",
)

_REJECTION_REASON_EXPR = f"""CASE
    WHEN occ_code IS NULL THEN 'null_occ_code'
    WHEN occ_title IS NULL THEN 'null_occ_title'
    WHEN naics IS NULL THEN 'null_naics'
    WHEN {is_invalid_survey_number("tot_emp")} THEN 'bad_tot_emp'
    WHEN {is_invalid_survey_number("a_mean")} THEN 'bad_a_mean'
END"""


def summarize_file_selection(survey_rows: DataFrame) -> DataFrame:
    """Return the selection status, year and distinct row count of each ingested file."""
    files = survey_rows.groupBy("path").agg(
        *named_columns(n_rows="count(DISTINCT row_id)")
    )
    metadata_cols = named_columns(
        status=paths.survey_file_status("path"), year=paths.extract_file_year("path")
    )
    return files.select("path", *metadata_cols, "n_rows")


def selected_rows(survey_rows: DataFrame) -> DataFrame:
    """Filter to rows from survey files and add the ``year`` parsed from the file path."""
    year_expr = paths.extract_survey_year("path", "base", "digits")
    return (
        survey_rows.selectExpr("*", f"{paths.base_name('path')} AS base")
        .selectExpr("*", f"{paths.extract_year_digits('base')} AS digits")
        .selectExpr(*survey_rows.columns, f"{optimization_barrier(year_expr)} AS year")
        .filter("year IS NOT NULL")
    )


def accepted_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows matching the panel schema, with both measures as integers. Keeps duplicates."""
    other_cols = [name for name in raw_df.columns if name not in MEASURES]
    measures_sql = ", ".join(
        f"{parse_survey_number(name)} AS {name}" for name in MEASURES
    )
    valid_measures_expr = (
        f"if({_REJECTION_REASON_EXPR} IS NULL, array(struct({measures_sql})), NULL)"
    )
    return raw_df.selectExpr(*other_cols, f"inline({valid_measures_expr})")


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with the first matching ``reason``. Keeps duplicates."""
    return raw_df.selectExpr("*", f"{_REJECTION_REASON_EXPR} AS reason").filter(
        "reason IS NOT NULL"
    )


def deduplicate_rows(
    accepted_df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Deduplicate rows loaded more than once. Only ``row_id`` and ``columns`` are shuffled."""
    other_cols = [name for name in columns if name != "row_id"]
    return accepted_df.select("row_id", *other_cols).distinct()


def build_panel(
    accepted_df: DataFrame, excluded_sectors: Sequence[str] = DEFAULTS.excluded_sectors
) -> DataFrame:
    """Build the multi-year panel, deduplicating cleaned estimates on the panel columns only.

    Also supports streaming input, where every distinct row is kept in state indefinitely.
    """
    filtered_df = accepted_df.filter(f"NOT {is_in('naics', excluded_sectors)}")
    return deduplicate(filtered_df.select(*PANEL_COLUMNS))
