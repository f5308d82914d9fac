"""Queries for the contents of archives and workbooks."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs import ingest
from personmonth.jobs.audit import audit_files
from personmonth.jobs.landing import Landing
from personmonth.model import CostModel
from personmonth.operators.staging import create_scratch_folder
from personmonth.settings import CROSSWALK_RANGES, HEADED_CROSSWALK_RANGES
from personmonth.sources.storage import Folder
from personmonth.sources.workbooks import read_ranges


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the files in each survey archive with their checksums and extracted paths."""
    work_dir = create_scratch_folder(spark)
    landing = Landing(work_dir / "landing").restore(
        Folder(spark, tables_dir), ["survey_archives"]
    )
    return ingest.list_archive_members(landing.read("survey_archives"), work_dir)


def archive_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the survey sheets of all archived workbooks by header name."""
    archives_df = CostModel(spark, tables_dir).raw("survey_archives")
    return ingest.read_archive_sheet_rows(archives_df, create_scratch_folder(spark))


def crosswalk_sheet_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read both occupation crosswalks from their cell ranges."""
    workbooks_df = CostModel(spark, tables_dir).table("crosswalk_books")
    return ingest.extract_crosswalk_rows(
        read_ranges(workbooks_df, ["path"], CROSSWALK_RANGES)
    )


def headed_sheet_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every cell of both crosswalks, labeled with its source column header."""
    workbooks_df = CostModel(spark, tables_dir).table("crosswalk_books")
    cells_df = ingest.read_range_cells(
        workbooks_df, HEADED_CROSSWALK_RANGES, create_scratch_folder(spark)
    )
    return cells_df.withColumnRenamed("range_name", "crosswalk")


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify landed files as valid, empty, unreadable or incomplete, and list what is missing."""
    work_dir = create_scratch_folder(spark)
    input_names = ["survey_archives", "account_books", "crosswalk_books"]
    landing = Landing(work_dir / "landing").restore(
        Folder(spark, tables_dir), input_names
    )
    return audit_files(*map(landing.read, input_names), work_dir)


def workbook_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all cells from the readable accounts workbooks."""
    workbooks_df = CostModel(spark, tables_dir).raw("account_books")
    return ingest.read_workbook_cells(workbooks_df, create_scratch_folder(spark))
