"""Value cleaning and scalar transformations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from personmonth.functions import numbers, paths, text
from personmonth.functions.sql import named_columns
from personmonth.jobs.ingest import filter_conforming_rows
from personmonth.model import CostModel
from personmonth.operators.columns import apply_formula
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import accounts, klems, survey, use_table


def median_wage_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse median wages as integers, null if suppressed or invalid, and flag invalid values."""
    is_invalid = numbers.is_invalid_survey_number("a_median")
    cleaned_cols = named_columns(
        a_median=f"if({is_invalid}, NULL, {numbers.parse_survey_number('a_median')})",
        is_bad=is_invalid,
    )
    return (
        CostModel(spark, tables_dir)
        .table("survey_rows")
        .select("row_id", *cleaned_cols)
    )


def matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the non-empty cells of the accounts matrices, with null for text values."""
    return accounts.extract_value_cells(
        CostModel(spark, tables_dir).table("account_cells")
    )


def numbers_stored_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast each accounts cell's text to a number and quarantine cells with non-numeric text."""
    cells_df = CostModel(spark, tables_dir).table("account_cells")
    cell_key_schema = "book_id bigint, sheet_index int, row_no int, col_no int"
    return filter_conforming_rows(
        cells_df.withColumnRenamed("text", "text_as_number"),
        f"{cell_key_schema}, number double, text_as_number double",
        create_scratch_folder(spark),
        "text_cells",
    )


def industry_key_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the numeric code from each key in the industry list, or null if it has none."""
    industries_df = CostModel(spark, tables_dir).table("industry_list")
    return industries_df.select(
        "line_no",
        "industry_key",
        *named_columns(naics=text.extract_industry_code("industry_key")),
    )


def survey_path_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each landed file is a survey input, a lock file or a legacy .xls workbook."""
    flag_cols = named_columns(
        is_survey_file=paths.is_survey_file("path"),
        is_lock_file=f"contains({paths.base_name('path')}, '$')",
        is_legacy_format="endswith(path, '.xls')",
    )
    files_df = (
        CostModel(spark, tables_dir).table("survey_rows").select("path").distinct()
    )
    return files_df.select("path", *flag_cols)


def industry_list_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each label in the industry list with its frequency annotation removed."""
    industries_df = CostModel(spark, tables_dir).table("industry_list")
    return industries_df.select(
        "line_no", *named_columns(industry=text.format_industry_label("industry_desc"))
    )


def workbook_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each workbook row's industry label with its indentation removed."""
    return accounts.extract_industry_labels(
        CostModel(spark, tables_dir).table("account_cells")
    )


def source_archive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the expected source archive name for each selected survey file."""
    files_df = (
        CostModel(spark, tables_dir).table("survey_rows").select("path").distinct()
    )
    archive_name_cols = named_columns(
        archive_name=paths.name_for_year(paths.ARCHIVE_NAME, "year")
    )
    return survey.selected_rows(files_df).select("path", *archive_name_cols)


def survey_sector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each industry code to its survey sector code."""
    model = CostModel(spark, tables_dir)
    recoded_cols = named_columns(
        survey_naics=text.recode("naics", model.settings.sector_recodes)
    )
    return model.industry_codes.select("naics", *recoded_cols)


def cost_per_wage_dollar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fully loaded cost per dollar of wages by industry and year."""
    return CostModel(spark, tables_dir).sector_factors


def labor_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute compensation as a share of each industry's value added and of its output."""
    share_cols = named_columns(
        of_value_added="try_divide(compensation, value_added)",
        of_output="try_divide(compensation, value_added + intermediate)",
    )
    return CostModel(spark, tables_dir).klems_accounts.select(*klems.KEY, *share_cols)


def tax_ratios_without_subsidies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each industry's tax ratio floored at zero, as used in the by-industry method."""
    floored_cols = named_columns(top_coe=numbers.floor_at_zero("top_coe"))
    return CostModel(spark, tables_dir).klems_ratios.select(*klems.KEY, *floored_cols)


def taxes_in_whole_millions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round each industry's net taxes half-to-even to whole millions, the use table's unit."""
    rounded_cols = named_columns(taxes=numbers.round_half_even("taxes"))
    return CostModel(spark, tables_dir).klems_accounts.select(*klems.KEY, *rounded_cols)


def wages_as_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the panel's wages as currency strings and parse them back into numbers."""
    panel_df = CostModel(spark, tables_dir).survey_panel
    wage_cols = named_columns(wage=numbers.format_currency("a_mean"))
    formatted_df = panel_df.select("year", "occ_code", "naics", *wage_cols)
    return formatted_df.select(
        "*", *named_columns(a_mean=numbers.parse_currency("wage"))
    )


def use_table_markups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each industry's use-table markup, excluding subsidies, with NumPy in a pandas UDF."""

    @pandas_udf("double")
    def compute_markup(
        inputs: pd.Series, surplus: pd.Series, taxes: pd.Series
    ) -> pd.Series:
        return 1 + inputs + surplus + np.maximum(taxes, 0)

    ratios_df = CostModel(spark, tables_dir).use_ratios
    markup_df = apply_formula(
        ratios_df, compute_markup, list(use_table.RATIOS), "markup"
    )
    return markup_df.select(*use_table.KEY, "markup")
