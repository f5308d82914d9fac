"""Queries for wage levels, distributions, sampling errors and trends."""

import logging

from pyspark.sql import DataFrame, SparkSession

from personmonth.model import CostModel
from personmonth.operators.apply import transform_groups
from personmonth.operators.columns import drop_nulls
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import wage_analysis, wage_models
from personmonth.sources.tables import write_table

log = logging.getLogger(__name__)


def overall_mean_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the default occupation's mean wage across years, with and without incomplete rows."""
    model = CostModel(spark, tables_dir)
    return wage_analysis.compute_overall_mean_wage(
        model.survey_panel, model.settings.target
    )


def wage_matrix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot mean wages by occupation and sector into one column per year."""
    return wage_analysis.pivot_by_year(CostModel(spark, tables_dir).occupation_wages)


def wage_gap_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing years in each wage series by linear interpolation."""
    observed_df = drop_nulls(
        CostModel(spark, tables_dir).occupation_wages.drop("tot_emp")
    )
    return transform_groups(
        observed_df, ["target", "naics"], wage_analysis.interpolate_years
    )


def wage_change_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each yearly wage change into within-sector and between-sector effects."""
    return wage_analysis.decompose_wage_change(
        CostModel(spark, tables_dir).occupation_wages
    )


def wage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up employment and mean wage by year, sector and major occupation group."""
    return wage_analysis.compute_rollup(CostModel(spark, tables_dir).usable_estimates)


def weighted_wage_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact employment-weighted wage percentiles for each occupation."""
    return wage_analysis.compute_percentiles(
        CostModel(spark, tables_dir).usable_estimates
    )


def wage_standard_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the standard error of each occupation's yearly mean wage."""
    return wage_analysis.compute_standard_errors(
        CostModel(spark, tables_dir).usable_estimates
    )


def wage_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find wage outliers within each occupation, such as values with a missing digit."""
    return wage_analysis.find_outliers(CostModel(spark, tables_dir).usable_estimates)


def location_quotients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the relative concentration of each occupation in each area."""
    return wage_analysis.compute_location_quotients(
        CostModel(spark, tables_dir).usable_estimates
    )


def approx_wage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate wage quantiles by year and sector."""
    return wage_analysis.approximate_quantiles(
        CostModel(spark, tables_dir).accepted_rows
    )


def approx_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of areas publishing a wage for each occupation, by year and overall."""
    return wage_analysis.approximate_area_counts(
        CostModel(spark, tables_dir).accepted_rows
    )


def employment_raking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reweight each survey year to a constant mix of areas and sectors."""
    return wage_models.rake_employment(CostModel(spark, tables_dir).usable_estimates)


def area_wage_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each area's wage level, controlling for its occupation mix."""
    return wage_models.compute_area_wage_levels(
        CostModel(spark, tables_dir).usable_estimates
    )


def suppressed_wage_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute suppressed wages, then write and log the model's error on held-out wages."""
    imputation = wage_models.impute_wages(
        CostModel(spark, tables_dir).current_estimates
    )
    report_dir = create_scratch_folder(spark) / "held_out_error"
    error = write_table(imputation.held_out_error, report_dir).first()
    log.info(
        "Wage imputation on held-out wages: %s, stored in %s",
        error.asDict(),
        report_dir.path,
    )
    return imputation.wages


def wage_imputation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the imputation model's error on held-out published wages."""
    return wage_models.impute_wages(
        CostModel(spark, tables_dir).current_estimates
    ).held_out_error
