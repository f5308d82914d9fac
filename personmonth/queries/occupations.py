"""Queries for occupations across code vintages."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs import handoff, ingest
from personmonth.jobs.landing import Landing
from personmonth.model import CostModel
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import occupations, quality
from personmonth.sources.files import read_survey_files
from personmonth.sources.storage import Folder


def occupation_code_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each current occupation's codes across all vintages."""
    return CostModel(spark, tables_dir).code_sets


def occupation_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group codes into connected components linked by splits and merges."""
    return occupations.build_code_families(CostModel(spark, tables_dir).code_sets)


def unmapped_occupation_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find survey codes with no crosswalk mapping to a current occupation."""
    model = CostModel(spark, tables_dir)
    return quality.find_unmapped_codes(model.survey_panel, model.code_sets)


def occupation_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each occupation's employment and mean wage by year and sector."""
    return CostModel(spark, tables_dir).occupation_wages


def vintage_aware_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute occupation wages, apportioning split codes to avoid double-counting employment."""
    model = CostModel(spark, tables_dir)
    return occupations.vintage_aware_wages(model.survey_panel, model.code_links)


def occupation_wages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a CSV table of the default occupation's wages from archives and crosswalk workbooks."""
    work_dir = create_scratch_folder(spark)
    input_names = ["survey_archives", "crosswalk_books"]
    landing = Landing(work_dir / "landing").restore(
        Folder(spark, tables_dir), input_names
    )
    return handoff.occupation_wages(*map(landing.read, input_names), work_dir)


def unpacked_survey_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a CSV table of all occupations' wages from the extracted workbook files."""
    model = CostModel(spark, tables_dir)
    work_dir = create_scratch_folder(spark)
    files_df = read_survey_files(
        ingest.unpack_archives(model.raw("survey_archives"), work_dir)
    )
    return handoff.all_occupation_wages(
        files_df, model.table("crosswalk_books"), work_dir
    )
