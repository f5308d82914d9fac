"""End-to-end cost pipeline over a directory of input tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from personmonth.functions.sql import literal
from personmonth.operators.joins import prepare_lookup, filter_by_keys
from personmonth.operators.staging import run_concurrently
from personmonth.plans import (
    accounts,
    costs,
    deliveries,
    estimates,
    industries,
    klems,
    occupations,
    reconciliation,
    series,
    survey,
    use_table,
)
from personmonth.settings import DEFAULTS, CostSettings
from personmonth.sources.answers import prefilter_by_codes
from personmonth.sources.storage import Folder
from personmonth.sources.tables import read_for_decoding, read_table


@dataclass(frozen=True)
class CostFactors:
    """All inputs to the cost calculation other than the survey."""

    code_sets: DataFrame
    yearly: DataFrame
    sectors: DataFrame
    settings: CostSettings = DEFAULTS

    def stored(self) -> "CostFactors":
        """Return the factors materialized with known sizes, for repeated or very large joins."""
        tables = run_concurrently(
            self.code_sets.sparkSession,
            lambda: prepare_lookup(self.code_sets),
            lambda: prepare_lookup(self.yearly),
            lambda: prepare_lookup(self.sectors),
        )
        return CostFactors(*tables, self.settings)

    def apply(self, code_totals: DataFrame) -> DataFrame:
        """Compute aggregate and by-industry costs per target and year from survey totals by code."""
        wages = occupations.compute_wages_from_totals(code_totals, self.code_sets)
        return costs.compute_costs(wages, self.yearly, self.sectors, self.settings)


@dataclass(frozen=True)
class CostModel:
    """Pipeline from input tables to costs, exposing each stage as a lazily built DataFrame.

    >>> model = CostModel(spark, "s3a://bucket/tables")
    >>> model.occupation_costs.where("year = 2019").show()
    """

    spark: SparkSession
    tables_dir: str
    settings: CostSettings = DEFAULTS

    @cached_property
    def tables(self) -> Folder:
        return Folder(self.spark, self.tables_dir)

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_table(self.tables, name)

    def raw(self, name: str) -> DataFrame:
        """Read an input table for downstream decoding or cleaning."""
        return read_for_decoding(self.tables, name)

    def _together(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build independent branches concurrently, since plan building mostly waits on the JVM."""
        return run_concurrently(self.spark, *builders)

    @cached_property
    def selected_rows(self) -> DataFrame:
        """Raw rows from the survey's source files, with their year."""
        return survey.selected_rows(self.raw("survey_rows"))

    @cached_property
    def accepted_rows(self) -> DataFrame:
        """Selected rows that pass schema validation, cleaned but not yet deduplicated."""
        return survey.accepted_rows(self.selected_rows)

    @cached_property
    def survey_panel(self) -> DataFrame:
        """Deduplicated estimates for all years, without the area column."""
        return survey.build_panel(self.accepted_rows, self.settings.excluded_sectors)

    @cached_property
    def current_estimates(self) -> DataFrame:
        """Latest release of each area's estimates."""
        return estimates.get_latest_estimates(self.accepted_rows)

    @cached_property
    def usable_estimates(self) -> DataFrame:
        """Current estimates that are valid for aggregation."""
        return self.current_estimates.filter("usable")

    @cached_property
    def code_links(self) -> DataFrame:
        """Each target's crosswalk mappings across occupation code vintages."""
        return occupations.code_links(
            self.table("crosswalk_new"), self.table("crosswalk_old")
        )

    @cached_property
    def code_sets(self) -> DataFrame:
        """All occupation codes for each target."""
        return occupations.code_sets(self.code_links)

    @cached_property
    def occupation_wages(self) -> DataFrame:
        """Employment and mean wage by target, year and sector."""
        return occupations.wages(self.survey_panel, self.code_sets)

    @cached_property
    def target_codes(self) -> DataFrame:
        """Occupation codes for the configured target."""
        return self.code_sets.filter(f"target = {literal(self.settings.target)}")

    @cached_property
    def target_panel(self) -> DataFrame:
        """Survey panel filtered to the target's codes, using predicate pushdown."""
        return filter_by_keys(self.survey_panel, self.target_codes, "occ_code")

    @cached_property
    def target_wages(self) -> DataFrame:
        """The target's employment and mean wage by year and sector."""
        return occupations.compute_pooled_wages(self.target_panel)

    @cached_property
    def industry_codes(self) -> DataFrame:
        """Mapping from industry code to label."""
        return industries.build_code_map(
            self.table("industry_list"), self.settings.preferred_keys
        )

    @cached_property
    def value_added_panel(self) -> DataFrame:
        """Value-added accounts by workbook, industry and year."""
        return accounts.value_added_panel(
            self.table("account_cells"), self.settings.layout
        )

    @cached_property
    def compensation_factors(self) -> DataFrame:
        """Compensation per dollar of wages by year and industry."""
        return accounts.compensation_factors(
            self.value_added_panel, self.industry_codes, self.settings.sector_recodes
        )

    @cached_property
    def klems_deliveries(self) -> DataFrame:
        """Latest KLEMS costs per year and industry, including invalid records."""
        return klems.get_current_deliveries(self.raw("klems_responses"))

    @cached_property
    def klems_accounts(self) -> DataFrame:
        """Valid KLEMS industry costs."""
        return klems.build_accounts(self.klems_deliveries)

    @cached_property
    def klems_ratios(self) -> DataFrame:
        """Overhead per dollar of compensation by year and industry."""
        return klems.compute_ratios(self.klems_accounts, self.settings.klems_recodes)

    @cached_property
    def use_deliveries(self) -> DataFrame:
        """Latest use-table totals per year and industry, including invalid records."""
        return use_table.current(self.raw("use_responses"))

    @cached_property
    def use_ratios(self) -> DataFrame:
        """Use-table overhead ratios by year and industry."""
        return use_table.ratios(self.use_deliveries)

    @cached_property
    def benchmark_ratios(self) -> DataFrame:
        """Use-table ratios for the benchmark. Responses are prefiltered by code before parsing."""
        benchmark = self.settings.benchmark
        responses = prefilter_by_codes(self.table("use_responses"), benchmark)
        return use_table.benchmark_ratios(use_table.current(responses), benchmark)

    @cached_property
    def reconciled_accounts(self) -> DataFrame:
        """The three industry sources reconciled into one set of accounts."""
        key_map = industries.build_key_map(self.table("industry_list"))
        return reconciliation.reconcile(
            accounts.map_accounts_to_naics(self.value_added_panel, key_map),
            deliveries.filter_accepted(self.klems_deliveries),
            deliveries.filter_accepted(self.use_deliveries),
        )

    @cached_property
    def series_deliveries(self) -> DataFrame:
        """Latest means per series and year, including invalid records."""
        return series.current(self.raw("series_responses"))

    @cached_property
    def benefits_multiplier(self) -> DataFrame:
        """Compensation per dollar of wages by year. Only responses for its series are parsed."""
        series_ids = self.settings.wage_series, self.settings.benefit_series
        responses = prefilter_by_codes(self.table("series_responses"), *series_ids)
        return series.benefits_multiplier(series.current(responses), *series_ids)

    @cached_property
    def yearly_factors(self) -> DataFrame:
        """Cost factors for the aggregate method."""
        inputs = self._together(
            lambda: self.benefits_multiplier, lambda: self.benchmark_ratios
        )
        return costs.yearly_factors(*inputs)

    @cached_property
    def sector_factors(self) -> DataFrame:
        """Cost factors for the by-industry method."""
        inputs = self._together(
            lambda: self.compensation_factors, lambda: self.klems_ratios
        )
        return costs.sector_factors(*inputs)

    @cached_property
    def factors(self) -> CostFactors:
        """Code sets and cost factors for both methods."""
        inputs = self._together(
            lambda: self.code_sets,
            lambda: self.yearly_factors,
            lambda: self.sector_factors,
        )
        return CostFactors(*inputs, self.settings)

    @cached_property
    def aggregate_costs(self) -> DataFrame:
        """Unrounded aggregate cost per target and year."""
        return costs.aggregate_costs(
            self.occupation_wages, self.yearly_factors, self.settings
        )

    @cached_property
    def industry_costs(self) -> DataFrame:
        """Unrounded by-industry cost per target and year."""
        return costs.industry_costs(
            self.occupation_wages, self.sector_factors, self.settings
        )

    @cached_property
    def occupation_costs(self) -> DataFrame:
        """Aggregate and by-industry costs per target and year, in whole dollars."""
        return self.factors.apply(occupations.aggregate_by_code(self.survey_panel))

    @cached_property
    def area_costs(self) -> DataFrame:
        """Aggregate and by-industry costs per target, area and year.

        Area-level wages have nearly as many rows as the survey, so the factors are first filtered
        to the survey's sectors and materialized. With known sizes, they join without a shuffle.
        """
        survey_sectors = self.table("survey_rows").select("naics").distinct()
        sectors = self.factors.sectors.join(survey_sectors, "naics")
        factors = replace(self.factors, sectors=sectors).stored()
        wages = occupations.compute_area_wages(self.usable_estimates, factors.code_sets)
        return costs.compute_costs_with_employment(
            wages, factors.yearly, factors.sectors, self.settings
        )
