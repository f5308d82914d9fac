"""Streaming queries over incoming survey rows."""

from dataclasses import dataclass
from functools import cache, cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from personmonth.functions.sql import is_in, named_columns
from personmonth.jobs.incremental import COST_SCHEMA
from personmonth.jobs.outputs import QUARANTINE
from personmonth.model import CostFactors
from personmonth.operators.columns import drop_nulls
from personmonth.operators.duplicates import deduplicate
from personmonth.operators.staging import run_concurrently
from personmonth.plans import occupations, survey
from personmonth.settings import DEFAULTS, CostSettings
from personmonth.sources.keyed_table import KeyedTable
from personmonth.sources.sliced_table import PartitionedTable
from personmonth.sources.storage import Folder

# Placeholders for wages that are confidential or top-coded (above the published maximum).
SUPPRESSED_WAGE_MARKERS = ("*", "#")

_WEEK_SECONDS = 7 * 24 * 60 * 60


@dataclass(frozen=True)
class PanelStream:
    """Appends deduplicated estimates to the survey panel and quarantines rejected rows.

    Deduplication uses Spark's state store, so the cost of a micro-batch does not depend on the
    size of the panel.
    """

    source: ClassVar[str] = "survey_rows"

    output: Folder
    settings: CostSettings = DEFAULTS

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        selected_df = survey.selected_rows(stream_df)
        panel_df = survey.build_panel(
            survey.accepted_rows(selected_df), self.settings.excluded_sectors
        )
        rejected_df = deduplicate(survey.get_rejected_rows(selected_df), ["row_id"])
        return {
            name: df.writeStream.format("parquet").option(
                "path", (self.output / name).path
            )
            for name, df in {
                "survey_panel": panel_df,
                f"{QUARANTINE}/survey_rows": rejected_df,
            }.items()
        }

    def read(self) -> DataFrame:
        reader = self.output.spark.read.schema(survey.PANEL_SCHEMA)
        return reader.parquet((self.output / "survey_panel").path)


@dataclass(frozen=True)
class CostStream:
    """Incrementally updates both cost measures for each occupation, using static cost factors.

    The stream deduplicates rows and keeps running totals by code, year and sector. Each micro-batch
    upserts the changed totals and recomputes costs for the affected years from the totals alone.
    """

    source: ClassVar[str] = "survey_rows"

    output: Folder
    factors: CostFactors

    @cached_property
    def _totals(self) -> PartitionedTable:
        return PartitionedTable(
            self.output / "code_totals",
            "occ_code string, year int, naics string, tot_emp bigint, wage_bill double, "
            "batch_id bigint",
        )

    @cached_property
    def _costs(self) -> PartitionedTable:
        return PartitionedTable(self.output / "occupation_costs", COST_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        get_stored_factors = cache(self.factors.stored)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
            factors, years = run_concurrently(
                self.output.spark,
                get_stored_factors,
                lambda: self._totals.merge(
                    updates_df, ["occ_code", "year", "naics"], "batch_id DESC"
                ),
            )
            self._costs.replace(factors.apply(self._totals.read(years)), years)

        complete_df = drop_nulls(
            survey.accepted_rows(survey.selected_rows(stream_df)), survey.MEASURES
        )
        panel_df = survey.build_panel(
            complete_df, self.factors.settings.excluded_sectors
        )
        totals_df = occupations.aggregate_by_code(panel_df)
        return {
            "occupation_costs": totals_df.writeStream.outputMode("update").foreachBatch(
                upsert_batch
            )
        }

    def read(self) -> DataFrame:
        return self._costs.read()


@dataclass(frozen=True)
class ReleaseMonitor:
    """Counts the rows, files and suppressed wages released each week.

    Streaming does not support exact distinct counts, so counts are stored per week and file and
    aggregated on read. Weeks are seven-day tumbling windows aligned to the Unix epoch.
    """

    source: ClassVar[str] = "survey_rows"

    output: Folder

    @cached_property
    def _files(self) -> KeyedTable:
        return KeyedTable(
            self.output / "released_files",
            "window_start timestamp, path string, n_rows bigint, n_withheld bigint, "
            "batch_id bigint",
            keys=["window_start", "path"],
            newest_first="batch_id DESC",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._files.merge(batch_df.selectExpr("*", f"{batch_id}L AS batch_id"))

        derived_cols = named_columns(
            window_start=f"window(released_at, '{_WEEK_SECONDS} seconds').start",
            withheld=is_in("a_mean.text", SUPPRESSED_WAGE_MARKERS),
        )
        counts_df = (
            deduplicate(stream_df.select("row_id", "path", *derived_cols), ["row_id"])
            .groupBy("window_start", "path")
            .agg(*named_columns(n_rows="count(*)", n_withheld="count_if(withheld)"))
        )
        return {
            "released_files": counts_df.writeStream.outputMode("update").foreachBatch(
                upsert_batch
            )
        }

    def read(self) -> DataFrame:
        aggs = named_columns(
            n_rows="sum(n_rows)", n_files="count(*)", n_withheld="sum(n_withheld)"
        )
        return self._files.read().groupBy("window_start").agg(*aggs)
