"""Incrementally maintained tables, built by replaying the input tables as batches or streams."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs.incremental import ArchiveStore, CostStore, EstimateStore
from personmonth.model import CostModel
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import estimates
from personmonth.sources.storage import Folder
from personmonth.sources.tables import write_table
from personmonth.streaming.answers import BenefitsMultiplierStream, KlemsRatioStream
from personmonth.streaming.running import run_stream
from personmonth.streaming.survey import CostStream, PanelStream, ReleaseMonitor

# Timestamps that split a replay into an initial load and an incremental load.
SURVEY_CUTOVER = datetime(2018, 5, 1, tzinfo=UTC)
ARCHIVE_CUTOVER = datetime(2021, 6, 1, tzinfo=UTC)


def current_estimates(
    spark: SparkSession, tables_dir: str, cutover: datetime = SURVEY_CUTOVER
) -> DataFrame:
    """Run an initial load, upsert later releases and return the latest version of each estimate."""
    accepted_df = CostModel(spark, tables_dir).accepted_rows
    store = EstimateStore(create_scratch_folder(spark))
    store.upsert(accepted_df.filter(accepted_df.released_at < cutover))
    store.upsert(accepted_df.filter(accepted_df.released_at >= cutover))
    return store.read()


def estimate_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every published version of each estimate with its validity period."""
    history_df = estimates.build_revision_history(
        CostModel(spark, tables_dir).accepted_rows
    )
    return write_table(history_df, create_scratch_folder(spark) / "estimate_history")


def estimates_as_of(
    spark: SparkSession, tables_dir: str, instant: datetime = SURVEY_CUTOVER
) -> DataFrame:
    """Return a point-in-time snapshot of the estimates, including when each was superseded."""
    history_df = estimates.build_revision_history(
        CostModel(spark, tables_dir).accepted_rows
    )
    return estimates.as_of(history_df, instant)


def archive_incremental_ingest(
    spark: SparkSession, tables_dir: str, cutover: datetime = ARCHIVE_CUTOVER
) -> DataFrame:
    """Ingest archives fetched before the cutover, then all archives, and return the ledger."""
    archives = CostModel(spark, tables_dir).raw("survey_archives")
    store = ArchiveStore(create_scratch_folder(spark))
    store.ingest(archives.filter(archives.fetched_at < cutover), run_no=1)
    store.ingest(archives, run_no=2)
    return store.ledger()


def cost_year_refresh(
    spark: SparkSession, tables_dir: str, cutover: datetime = SURVEY_CUTOVER
) -> DataFrame:
    """Build the cost table as of the cutover, then refresh the years affected by later files."""
    model = CostModel(spark, tables_dir)
    accepted_df = model.accepted_rows
    store = CostStore(create_scratch_folder(spark), model.factors.stored())
    store.build(accepted_df.filter(accepted_df.released_at < cutover))
    store.refresh(accepted_df.filter(accepted_df.released_at >= cutover))
    return store.read()


def stream_survey_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the survey panel incrementally from a stream of survey rows."""
    return run_stream(
        PanelStream(create_scratch_folder(spark)), Folder(spark, tables_dir)
    )


def stream_monthly_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the costs of every occupation from a stream of survey rows."""
    model = CostModel(spark, tables_dir)
    return run_stream(
        CostStream(create_scratch_folder(spark), model.factors), model.tables
    )


def stream_release_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows, files and suppressed wages published each week with a streaming query."""
    return run_stream(
        ReleaseMonitor(create_scratch_folder(spark)), Folder(spark, tables_dir)
    )


def stream_klems_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the industry overhead ratios from a stream of API responses and restatements."""
    return run_stream(
        KlemsRatioStream(create_scratch_folder(spark)), Folder(spark, tables_dir)
    )


def stream_benefits_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update all benefits multipliers from a stream of time-series API responses."""
    return run_stream(
        BenefitsMultiplierStream(create_scratch_folder(spark)),
        Folder(spark, tables_dir),
    )
