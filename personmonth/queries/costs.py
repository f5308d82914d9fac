"""Queries for the cost of a person-month by method, area and year."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs import exports, full_run
from personmonth.jobs.decode import decode_deliveries
from personmonth.jobs.landing import Landing
from personmonth.model import CostModel
from personmonth.operators.staging import run_concurrently, create_scratch_folder, stage
from personmonth.plans import (
    cost_analysis,
    cost_history,
    costs,
    quality,
    reconciliation,
)
from personmonth.settings import FULL_COVERAGE
from personmonth.sources.storage import Folder
from personmonth.sources.tables import write_table


def monthly_cost_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the main result: the default occupation's monthly cost per year, by both methods."""
    output_dir = create_scratch_folder(spark).path
    return full_run.run_from_tables(
        spark, tables_dir, output_dir, with_quarantine=False
    )


def monthly_cost_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all six jobs on raw archives, workbooks and JSON responses and return the main result."""
    work_dir = create_scratch_folder(spark)
    landing = Landing(work_dir / "landing").restore(Folder(spark, tables_dir))
    return full_run.run_from_raw_files(
        spark, landing.folder.path, (work_dir / "output").path
    )


def monthly_cost_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each occupation's unrounded cost using the aggregate method."""
    aggregate_df = CostModel(spark, tables_dir).aggregate_costs
    return aggregate_df.select("target", "year", "mean_wage", "cost_aggregate")


def monthly_cost_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each occupation's unrounded cost using the by-industry method."""
    return CostModel(spark, tables_dir).industry_costs


def cost_by_industry_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return by-industry costs with no sector dropped by a code mismatch or costed at zero."""
    return CostModel(spark, tables_dir, FULL_COVERAGE).industry_costs


def all_occupation_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both methods' costs per occupation and year to a table, in whole dollars."""
    table_dir = create_scratch_folder(spark) / "occupation_costs"
    return write_table(CostModel(spark, tables_dir).occupation_costs, table_dir)


def all_occupation_costs_from_raw_files(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Decode archives and workbooks to tables and compute both methods' costs per occupation."""
    decoded_dir = create_scratch_folder(spark)
    decode_deliveries(CostModel(spark, tables_dir).raw, decoded_dir)
    return CostModel(spark, decoded_dir.path).occupation_costs


def reconciled_monthly_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both methods' costs per occupation from the reconciled accounts."""
    model = CostModel(spark, tables_dir)
    return reconciliation.compute_reconciled_costs(
        model.occupation_wages, model.benefits_multiplier, model.reconciled_accounts
    )


def published_cost_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all costs to CSV as currency strings and parse them back into numbers."""
    output_dir = create_scratch_folder(spark) / "published_costs"
    exports.publish_costs(CostModel(spark, tables_dir).occupation_costs, output_dir)
    return exports.read_published_costs(output_dir)


def sector_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down the by-industry method's annual dollar costs by sector and component."""
    model = CostModel(spark, tables_dir)
    return costs.compute_sector_breakdown(
        model.occupation_wages, model.compensation_factors, model.klems_ratios
    )


def employment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of each occupation's employment covered by the by-industry method."""
    model = CostModel(spark, tables_dir)
    return costs.compute_coverage(model.occupation_wages, model.sector_factors)


def sectors_without_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sector-years that have wages but no compensation factor."""
    model = CostModel(spark, tables_dir)
    return quality.find_sectors_without_factors(
        model.occupation_wages, model.compensation_factors
    )


def area_monthly_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both methods' costs per occupation, area and year."""
    return CostModel(spark, tables_dir).area_costs


def costliest_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five areas by cost for each occupation and year."""
    return cost_analysis.rank_areas_by_cost(CostModel(spark, tables_dir).area_costs)


def method_gap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten occupations per year with the largest gap between the two methods."""
    return cost_analysis.rank_method_gaps(CostModel(spark, tables_dir).occupation_costs)


def method_gap_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose the cost gap between the methods into coverage, benefits and overhead effects."""
    model = CostModel(spark, tables_dir)
    factor_dfs = run_concurrently(
        spark,
        lambda: stage(model.benefits_multiplier),
        lambda: stage(model.benchmark_ratios),
        lambda: stage(model.compensation_factors),
        lambda: stage(model.klems_ratios),
    )
    return costs.compute_method_bridge(model.occupation_wages, *factor_dfs)


def cost_release_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each occupation's first computable costs and their revisions by release."""
    model = CostModel(spark, tables_dir)
    factors = model.factors.stored()
    return cost_history.build_release_history(
        model.accepted_rows, factors.code_sets, factors.yearly, factors.sectors
    )


def cost_growth_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each occupation's cost index over time and its year-over-year ratios."""
    return cost_analysis.compute_growth_index(
        CostModel(spark, tables_dir).occupation_costs
    )


def cost_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each occupation's cost trend one year past its last survey."""
    return cost_analysis.forecast_cost_trend(
        CostModel(spark, tables_dir).aggregate_costs
    )


def benchmark_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the sensitivity of the aggregate cost to the choice of benchmark industry."""
    model = CostModel(spark, tables_dir)
    return cost_analysis.compute_benchmark_sensitivity(
        model.aggregate_costs, model.use_ratios
    )


def cost_bootstrap_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each occupation's aggregate cost."""
    model = CostModel(spark, tables_dir)
    return cost_analysis.compute_bootstrap_intervals(
        model.survey_panel, model.code_sets, model.aggregate_costs
    )
