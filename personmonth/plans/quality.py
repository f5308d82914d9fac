"""Data quality reports on missing, suppressed, unmatched and conflicting input data."""

from functools import reduce

from pyspark.sql import DataFrame

from personmonth.functions import paths
from personmonth.functions.aggregates import sum_or_zero
from personmonth.functions.sql import literal, named_columns
from personmonth.settings import SURVEY_YEARS
from personmonth.sources import answers


def find_missing_survey_years(
    survey_rows: DataFrame, years: range = SURVEY_YEARS
) -> DataFrame:
    """Return each area's missing survey years with the expected archive, folder and file names."""
    year_expr = paths.extract_file_year("path")
    expected_years = f"sequence({years[0]}, {years[-1]})"
    available_years = (
        f"collect_set(if({paths.is_survey_file('path')}, {year_expr}, NULL))"
    )
    name_cols = named_columns(
        archive_name=paths.name_for_year(paths.ARCHIVE_NAME, "year"),
        folder_name=paths.name_for_year(paths.FOLDER_NAME, "year"),
        file_stem=paths.name_for_year(paths.FILE_STEM, "year"),
    )
    return (
        survey_rows.select("area_id", "path")
        .distinct()
        .groupBy("area_id")
        .agg(
            *named_columns(missing=f"array_except({expected_years}, {available_years})")
        )
        .selectExpr("area_id", "explode(missing) AS year")
        .select("*", *name_cols)
    )


def profile_suppression(panel: DataFrame) -> DataFrame:
    """Summarize rows and employment lost to suppressed or unparseable values by year and sector."""
    agg_exprs = named_columns(
        n_rows="count(*)",
        n_no_employment="count_if(tot_emp IS NULL)",
        n_no_wage="count_if(a_mean IS NULL)",
        kept_employment=sum_or_zero("tot_emp", where="a_mean IS NOT NULL"),
        lost_employment=sum_or_zero("tot_emp", where="a_mean IS NULL"),
    )
    return panel.groupBy("year", "naics").agg(*agg_exprs)


def find_unmapped_codes(panel: DataFrame, target_codes: DataFrame) -> DataFrame:
    """Return survey codes that map to no target, with the employment excluded as a result."""
    agg_exprs = named_columns(
        n_rows="count(*)",
        first_year="min(year)",
        last_year="max(year)",
        tot_emp=sum_or_zero("tot_emp"),
    )
    return (
        panel.groupBy("occ_code")
        .agg(*agg_exprs)
        .join(target_codes, "occ_code", "left_anti")
    )


def find_sectors_without_factors(
    wages: DataFrame, compensation_factors: DataFrame
) -> DataFrame:
    """Return year-sector pairs with no compensation factor, which the by-industry method drops."""
    sectors = wages.select("year", "naics").distinct()
    return sectors.join(compensation_factors, ["year", "naics"], "left_anti")


def response_audit(klems: DataFrame, use: DataFrame, series: DataFrame) -> DataFrame:
    """Return the ``outcome`` and record count of each stored response from the three APIs."""
    sources = {
        "klems": answers.parse_responses(klems, answers.KLEMS_RECORDS),
        "use": answers.parse_responses(use, answers.USE_RECORDS),
        "series": answers.parse_responses(series, answers.SERIES),
    }
    audits = [
        parsed.selectExpr(
            f"{literal(source)} AS source", "response_id", "outcome", "n_records"
        )
        for source, parsed in sources.items()
    ]
    return reduce(DataFrame.unionByName, audits).distinct()


def compare_compensation_sources(
    klems_accounts: DataFrame, use_ratios: DataFrame
) -> DataFrame:
    """Compare the compensation reported by KLEMS and the use table for each year and industry."""
    klems = klems_accounts.selectExpr(
        "year", "naics", "compensation AS klems_compensation", "true AS in_klems"
    )
    use = use_ratios.selectExpr(
        "year", "naics", "compensation AS use_compensation", "true AS in_use"
    )
    found_in_expr = "CASE WHEN in_klems AND in_use THEN 'both' WHEN in_klems THEN 'klems' ELSE 'use' END"
    return klems.join(use, ["year", "naics"], "full").selectExpr(
        "year",
        "naics",
        f"{found_in_expr} AS found_in",
        "klems_compensation",
        "use_compensation",
        "try_divide(use_compensation, klems_compensation) AS ratio",
    )
