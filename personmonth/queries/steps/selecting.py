"""Column projections and row filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personmonth.functions.paths import extract_file_year
from personmonth.functions.sql import is_in, named_columns
from personmonth.jobs.ingest import filter_conforming_rows
from personmonth.model import CostModel
from personmonth.operators import columns
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import klems, use_table
from personmonth.sources import answers


def cell_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each accounts cell's coordinates and amount, selecting columns by position."""
    positions = {"book": 1, "tab": 4, "row_no": 5, "col_no": 6, "amount": 8}
    return columns.select_by_position(
        CostModel(spark, tables_dir).table("account_cells"), positions
    )


def panel_without_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the occupation title, the widest column, from the survey panel."""
    return CostModel(spark, tables_dir).survey_panel.drop("occ_title")


def accounts_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder the value-added panel's columns so that industry and year come first."""
    return columns.move_keys_first(
        CostModel(spark, tables_dir).value_added_panel, ["industry", "year"]
    )


def use_ratios_spelled_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the use-table ratios with descriptive column names."""
    rename_map = {
        "ti_coe": "inputs_per_pay",
        "gos_coe": "surplus_per_pay",
        "top_coe": "taxes_per_pay",
    }
    return CostModel(spark, tables_dir).use_ratios.withColumnsRenamed(rename_map)


def raw_klems_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return raw KLEMS records with the API's field names in lowercase."""
    responses_df = answers.deduplicate_responses(
        CostModel(spark, tables_dir).raw("klems_responses")
    )
    records_df = answers.drop_empty_responses(
        answers.explode_response_records(responses_df, answers.KLEMS_RECORDS)
    )
    return columns.normalize_headers(
        records_df.select("response_id", "record_no", "record.*")
    )


def input_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute energy, materials and services as shares of each industry's intermediate inputs."""
    components = klems.IDENTITIES["intermediate"]
    share_cols = {
        component: F.try_divide(component, "intermediate") for component in components
    }
    accounts_df = CostModel(spark, tables_dir).klems_accounts
    return accounts_df.withColumns(share_cols).select(*klems.KEY, *components)


def survey_row_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each survey row's year from its source file name."""
    survey_df = CostModel(spark, tables_dir).table("survey_rows")
    return survey_df.select("row_id", *named_columns(year=extract_file_year("path")))


def typed_median_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast numeric median wages to an explicit schema and quarantine rows that violate it."""
    survey_df = CostModel(spark, tables_dir).table("survey_rows")
    medians_df = survey_df.selectExpr(
        "row_id", "occ_code", "a_median.number AS a_median"
    )
    schema = "row_id bigint NOT NULL, occ_code string NOT NULL, a_median bigint"
    return filter_conforming_rows(
        medians_df, schema, create_scratch_folder(spark), "median_wages"
    )


def rows_with_target_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return panel rows matching the default occupation's current code."""
    model = CostModel(spark, tables_dir)
    return model.survey_panel.filter(
        F.col("occ_code").eqNullSafe(model.settings.target)
    )


def rows_outside_government(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter out survey rows in excluded sectors, keeping rows with a null sector."""
    model = CostModel(spark, tables_dir)
    is_included = f"NOT {is_in('naics', model.settings.excluded_sectors)}"
    return model.table("survey_rows").filter(is_included).select("row_id", "naics")


def benchmark_total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all delivered records for the benchmark industry's four totals."""
    model = CostModel(spark, tables_dir)
    records_df = use_table.parse_records(model.raw("use_responses"))
    totals_df = records_df.filter(is_in("label", use_table.LABELS.values()))
    return totals_df.filter(F.col("col_code") == model.settings.benchmark)


def negative_use_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return use-table records with a negative value."""
    return use_table.parse_records(
        CostModel(spark, tables_dir).raw("use_responses")
    ).filter("value < 0")


def complete_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return value-added panel rows in which all five measures are non-null."""
    return columns.drop_nulls(CostModel(spark, tables_dir).value_added_panel)
