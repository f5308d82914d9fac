"""Incrementally updated tables that load new data without a rebuild. Every job is idempotent."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.jobs.ingest import MEMBER_KEYS, flatten_measures
from personmonth.jobs.outputs import QUARANTINE
from personmonth.model import CostFactors
from personmonth.operators.joins import choose_join_hint
from personmonth.operators.ranking import first_per_group
from personmonth.operators.staging import run_concurrently, materialize, stage
from personmonth.plans import estimates, occupations, survey
from personmonth.sources import workbooks
from personmonth.sources.archives import read_survey_sheets
from personmonth.sources.keyed_table import KeyedTable
from personmonth.sources.sliced_table import PartitionedTable
from personmonth.sources.storage import Folder

COST_SCHEMA = "target string, year int, cost_aggregate bigint, cost_by_industry bigint"

_FIRST_ARRIVAL_AGGS = ("min(archive_id)", "unix_micros(min(fetched_at))")


@dataclass(frozen=True)
class EstimateStore:
    """Stores the latest release of each survey estimate, with low write amplification."""

    folder: Folder

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.folder, estimates.SCHEMA, estimates.KEY, estimates.NEWEST_FIRST
        )

    def upsert(self, accepted_rows: DataFrame) -> None:
        """Upsert a batch of accepted survey rows. An older release never overwrites a newer one."""
        self._table.merge(estimates.select_candidates(accepted_rows))

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class CostStore:
    """Stores the aggregate and by-industry cost of each occupation, partitioned by year.

    ``refreshed`` flags recomputed years. The survey panel is also partitioned by year, so a
    refresh reads only the affected partitions.
    """

    folder: Folder
    factors: CostFactors

    @cached_property
    def _costs(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder / "costs", f"{COST_SCHEMA}, refreshed boolean"
        )

    @cached_property
    def _panel(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "survey_panel", survey.PANEL_SCHEMA)

    def is_built(self) -> bool:
        return self._costs.exists()

    def build(self, accepted_rows: DataFrame) -> None:
        """Compute costs for all years from scratch."""
        self._panel.replace(self._panel_of(accepted_rows), self._panel.slices())
        self._cost(self._panel.read(), self._costs.slices(), refreshed=False)

    def refresh(self, new_rows: DataFrame) -> list[int]:
        """Add newly accepted rows, recompute the affected years and return those years."""
        new_rows = stage(new_rows.select(*survey.PANEL_COLUMNS))
        if years := self._panel.slices_of(new_rows):
            self._panel.replace(
                self._panel_of(self._panel.read(years).union(new_rows)), years
            )
            self._cost(self._panel.read(years), years, refreshed=True)
        return years

    def read(self) -> DataFrame:
        return self._costs.read()

    def _panel_of(self, rows: DataFrame) -> DataFrame:
        return survey.build_panel(rows, self.factors.settings.excluded_sectors)

    def _cost(self, panel: DataFrame, years: list[int], refreshed: bool) -> None:
        costs = self.factors.apply(occupations.aggregate_by_code(panel))
        self._costs.replace(costs.selectExpr("*", f"{refreshed} AS refreshed"), years)


@dataclass(frozen=True)
class ArchiveStore:
    """Stores the sheet rows of all loaded archives and a ledger of every processed archive.

    A run commits by writing its ledger entries last. Uncommitted rows are not visible to readers,
    so after an interruption the next run simply reloads the same archives.
    """

    folder: Folder

    @property
    def _ledger(self) -> PartitionedTable:
        columns = "archive_id bigint, status string, n_rows bigint, path string, sha256 string"
        return self._by_run(self.folder / "ledger", columns)

    @property
    def _rows(self) -> PartitionedTable:
        return self._by_run(
            self.folder / "sheet_rows",
            "archive_id bigint, member string, row_no int, year int, occ_code string, "
            "occ_title string, naics string, tot_emp_number double, tot_emp_text string, "
            "a_mean_number double, a_mean_text string",
        )

    @property
    def _refused(self) -> PartitionedTable:
        columns = "archive_id bigint, path string, member string, reason string"
        return self._by_run(self.folder / QUARANTINE, columns)

    @staticmethod
    def _by_run(folder: Folder, columns: str) -> PartitionedTable:
        return PartitionedTable(folder, f"{columns}, run_no int", "run_no")

    def ledger(self) -> DataFrame:
        """Return each archive's run, row count and status (loaded, duplicate or unreadable)."""
        return self._ledger.read().select("archive_id", "run_no", "status", "n_rows")

    def sheet_rows(self) -> DataFrame:
        """Return the sheet rows of all committed runs."""
        return self._rows.read(self._ledger.slices())

    def refused_files(self) -> DataFrame:
        """Return the unreadable archives and workbooks of committed runs, with failure reasons."""
        return self._refused.read(self._ledger.slices())

    def ingest(self, archives: DataFrame, run_no: int = 1) -> None:
        """Load archives that are not yet in the ledger. Duplicates are never decoded.

        Uses ``run_no``, or the last committed run number plus one if that is higher.
        """
        ledger = self._ledger.read()
        unprocessed = materialize(
            archives.select("archive_id", "fetched_at").join(
                ledger, "archive_id", "left_anti"
            )
        )
        min_id, min_fetched_at = unprocessed.selectExpr(*_FIRST_ARRIVAL_AGGS).first()
        if min_id is None:
            return
        run_no = max(run_no, max(self._ledger.slices(), default=0) + 1)
        # Predicate pushdown lets the scan skip the content of older, already processed archives.
        recent = archives.filter(
            f"archive_id >= {min_id} AND fetched_at >= timestamp_micros({min_fetched_at})"
        )
        apply_hint = choose_join_hint(unprocessed)

        def with_content(selected: DataFrame) -> DataFrame:
            return recent.join(
                apply_hint(selected.select("archive_id")), "archive_id", "left_semi"
            )

        hashed = with_content(unprocessed).select(
            "*", *named_columns(sha256="sha2(content, 256)")
        )
        arrivals = materialize(hashed.drop("content"))
        deduped = materialize(_deduplicate_arrivals(ledger, arrivals))
        sheets = stage(read_survey_sheets(with_content(deduped)))

        def write_run(table: PartitionedTable, rows: DataFrame) -> None:
            table.put(run_no, rows.selectExpr("*", f"{run_no} AS run_no"))

        run_concurrently(
            self.folder.spark,
            lambda: write_run(
                self._rows, flatten_measures(workbooks.get_decoded_rows(sheets))
            ),
            lambda: write_run(
                self._refused, workbooks.get_unreadable_files(sheets, MEMBER_KEYS)
            ),
        )
        write_run(self._ledger, _build_ledger_entries(arrivals, deduped, sheets))


def _deduplicate_arrivals(ledger: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the earliest arrival for each path and content hash not already in the ledger."""
    existing = ledger.selectExpr("archive_id", "path", "sha256", "false AS is_new")
    combined = arrivals.selectExpr("*", "true AS is_new").unionByName(
        existing, allowMissingColumns=True
    )
    earliest = first_per_group(
        combined, ["path", "sha256"], "is_new, fetched_at, archive_id"
    )
    return earliest.filter("is_new").select("archive_id", "is_new")


def _build_ledger_entries(
    arrivals: DataFrame, deduped: DataFrame, sheets: DataFrame
) -> DataFrame:
    sheet_aggs = named_columns(
        unreadable="bool_or(problem IS NOT NULL AND member IS NULL)",
        found="count_if(problem IS NULL)",
    )
    status = "CASE WHEN is_new IS NULL THEN 'duplicate' WHEN unreadable THEN 'unreadable' END"
    return (
        arrivals.join(deduped, "archive_id", "left")
        .join(sheets.groupBy("archive_id").agg(*sheet_aggs), "archive_id", "left")
        .select(
            "*",
            *named_columns(
                status=f"coalesce({status}, 'loaded')", n_rows="coalesce(found, 0)"
            ),
        )
    )
