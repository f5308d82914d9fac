"""Queries for industry codes, accounts workbooks and the compensation factors derived from them."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs import handoff
from personmonth.jobs.landing import Landing
from personmonth.model import CostModel
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import accounts, industries
from personmonth.schemas import INDUSTRY_LIST
from personmonth.sources.csv_tables import read_csv, write_csv
from personmonth.sources.storage import Folder


def industry_code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one label for each numeric industry code."""
    return CostModel(spark, tables_dir).industry_codes


def industry_list_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the industry list to CSV and read it back unchanged, as the downstream job would."""
    csv_dir = create_scratch_folder(spark) / "industry_list"
    write_csv(CostModel(spark, tables_dir).table("industry_list"), csv_dir)
    return read_csv(csv_dir, INDUSTRY_LIST)


def industry_label_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest an industry code for each workbook label that has no exact match."""
    model = CostModel(spark, tables_dir)
    labels = accounts.extract_industry_labels(model.table("account_cells"))
    return industries.suggest_label_matches(labels, model.industry_codes)


def sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each workbook's data sheets, with names taken from its contents sheet."""
    return accounts.sheet_catalog(CostModel(spark, tables_dir).table("account_cells"))


def account_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the workbooks' industry-by-year matrices in long format, including missing values."""
    return accounts.build_long_table(
        CostModel(spark, tables_dir).table("account_cells")
    )


def value_added_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the components of value added by workbook, industry and year."""
    return CostModel(spark, tables_dir).value_added_panel


def compensation_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the factor that converts wages to compensation for each industry and year."""
    return CostModel(spark, tables_dir).compensation_factors


def inherited_compensation_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a factor for every industry and year, falling back to a parent industry if needed."""
    model = CostModel(spark, tables_dir)
    return accounts.resolve_factors_by_prefix(
        model.value_added_panel, model.industry_codes
    )


def compensation_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job that builds a compensation factors CSV from the workbooks and industry list."""
    work_dir = create_scratch_folder(spark)
    input_tables = ["account_books", "industry_list"]
    landing = Landing(work_dir / "landing").restore(
        Folder(spark, tables_dir), input_tables
    )
    return handoff.compensation_factors(*map(landing.read, input_tables), work_dir)


def reconciled_industry_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the three industry sources into accounts that satisfy the accounting identities."""
    return CostModel(spark, tables_dir).reconciled_accounts
