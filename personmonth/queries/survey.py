"""Queries for the cleaned wage survey and its missing data."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs.exports import export_sorted
from personmonth.jobs.ingest import quarantine_survey_rows
from personmonth.model import CostModel
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import quality, survey


def survey_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which landed files are selected for the survey and why the others are skipped."""
    return survey.summarize_file_selection(
        CostModel(spark, tables_dir).table("survey_rows")
    )


def survey_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return typed, deduplicated survey rows with their file year; quarantine schema violations."""
    model = CostModel(spark, tables_dir)
    quarantine_survey_rows(model.selected_rows, create_scratch_folder(spark))
    return survey.deduplicate_rows(model.accepted_rows)


def survey_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return survey rows that fail schema validation, with the rejection reason."""
    selected_df = CostModel(spark, tables_dir).selected_rows
    rejected_df = quarantine_survey_rows(selected_df, create_scratch_folder(spark))
    return rejected_df.select("row_id", "path", "reason")


def survey_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all survey years as one cleaned, deduplicated table."""
    return CostModel(spark, tables_dir).survey_panel


def sorted_panel_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the survey panel to globally sorted CSV files."""
    return export_sorted(
        CostModel(spark, tables_dir).survey_panel,
        create_scratch_folder(spark) / "panel",
    )


def missing_survey_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each area's missing survey years with the expected file names."""
    return quality.find_missing_survey_years(
        CostModel(spark, tables_dir).table("survey_rows")
    )


def suppression_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile data loss from suppressed or unparseable values by year and sector."""
    return quality.profile_suppression(CostModel(spark, tables_dir).survey_panel)
