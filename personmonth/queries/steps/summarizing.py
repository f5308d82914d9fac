"""Aggregating, reshaping and ranking."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from personmonth.functions.aggregates import strict_mean, strict_sum, weighted_mean
from personmonth.functions.sql import named_columns
from personmonth.model import CostModel
from personmonth.operators import ranking, reshape
from personmonth.operators.apply import apply_per_group
from personmonth.operators.columns import drop_nulls
from personmonth.plans import deliveries, klems, survey, use_table

# Maps pivot column names to the survey's ownership codes.
OWNERS = {f"owner_{code.lower()}": code for code in "PNLS"}

_WAGE_AGGS = {"tot_emp": "sum(tot_emp)", "a_mean": weighted_mean("a_mean", "tot_emp")}


def employment_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum known employment by year and code, with a total that is null if any is suppressed."""
    agg_cols = named_columns(known_emp="sum(tot_emp)", total_emp=strict_sum("tot_emp"))
    return (
        CostModel(spark, tables_dir)
        .survey_panel.groupBy("year", "occ_code")
        .agg(*agg_cols)
    )


def mean_compensation_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average each industry's compensation factor across years."""
    factors_df = CostModel(spark, tables_dir).compensation_factors
    return factors_df.groupBy("naics").agg(*named_columns(l_w=strict_mean("l_w")))


def use_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count use-table records by label."""
    records_df = use_table.parse_records(
        CostModel(spark, tables_dir).raw("use_responses")
    )
    return records_df.groupBy("label").agg(*named_columns(n_records="count(*)"))


def first_line_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the industry list by key, keeping the first line."""
    industries_df = CostModel(spark, tables_dir).table("industry_list")
    return ranking.first_per_group(industries_df, ["industry_key"], "line_no")


def occupation_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct survey titles for each occupation code."""
    survey_df = CostModel(spark, tables_dir).table("survey_rows")
    return survey_df.select("occ_code", "occ_title").distinct()


def sector_mean_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute employment and the employment-weighted mean wage by year and sector."""
    complete_df = drop_nulls(CostModel(spark, tables_dir).survey_panel, survey.MEASURES)
    return complete_df.groupBy("year", "naics").agg(*named_columns(**_WAGE_AGGS))


def survey_mean_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute panel-wide employment and mean wage, both propagating and skipping nulls."""
    wage_bill_expr = "double(tot_emp) * a_mean"
    known_emp_expr = f"sum(tot_emp) FILTER (WHERE {wage_bill_expr} IS NOT NULL)"
    agg_cols = named_columns(
        tot_emp=strict_sum("tot_emp"),
        a_mean=weighted_mean("a_mean", "tot_emp"),
        known_emp=known_emp_expr,
        known_mean=f"try_divide(sum({wage_bill_expr}), {known_emp_expr})",
    )
    return CostModel(spark, tables_dir).survey_panel.agg(*agg_cols)


def use_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the four totals per buyer and year as columns, with null for missing totals."""
    current_df = deliveries.filter_accepted(CostModel(spark, tables_dir).use_deliveries)
    return current_df.select(*use_table.KEY, *use_table.LABELS)


def employment_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot the usable employment estimates by ownership type, filling missing values with 0."""
    key_cols = ["area_id", "year", "naics", "occ_code"]
    estimates_df = CostModel(spark, tables_dir).usable_estimates
    return reshape.pivot(estimates_df, key_cols, "own_code", "tot_emp", OWNERS, fill=0)


def klems_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot current industry costs to one row per component, with null for unreported values."""
    current_df = deliveries.filter_accepted(
        CostModel(spark, tables_dir).klems_deliveries
    )
    return reshape.unpivot(current_df, klems.KEY, "label", "value", klems.LABELS)


def sorted_compensation_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the compensation factors by year, code and value, with nulls last."""
    return ranking.sort_rows(CostModel(spark, tables_dir).compensation_factors)


def commonest_use_rows(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Return the ``k`` most frequent use-table row codes (the totals and main suppliers)."""
    records_df = use_table.parse_records(
        CostModel(spark, tables_dir).raw("use_responses")
    )
    return ranking.most_frequent(records_df, "row_code", k).withColumnRenamed(
        "count", "n_records"
    )


def compensation_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return compensation and its running maximum per industry, using a grouped pandas function."""

    def add_running_max(industry_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = industry_pdf.sort_values("year")
        return sorted_pdf.assign(peak=sorted_pdf["compensation"].cummax())

    compensation_df = CostModel(spark, tables_dir).klems_accounts.select(
        *klems.KEY, "compensation"
    )
    return apply_per_group(
        compensation_df,
        ["naics"],
        add_running_max,
        "year int, compensation double, peak double",
    )
