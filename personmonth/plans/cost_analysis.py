"""Rankings, trends and uncertainty estimates for monthly costs."""

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.bootstrap import weighted_mean_intervals
from personmonth.operators.columns import drop_nulls
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.quantiles import range_and_median
from personmonth.operators.ranking import top_k_per_group
from personmonth.operators.reshape import unpivot
from personmonth.plans.costs import BENCHMARK_MARKUP, aggregate_cost_expr
from personmonth.plans.survey import MEASURES, PANEL_COLUMNS
from personmonth.settings import DEFAULTS, CostSettings

METHODS = {"cost_aggregate": "aggregate", "cost_by_industry": "by_industry"}


def rank_areas_by_cost(area_costs: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` areas with the highest aggregate cost per target and year."""
    non_null_costs = drop_nulls(area_costs, ["cost_aggregate"])
    top_k = top_k_per_group(
        non_null_costs, ["target", "year"], "cost_aggregate DESC, area_id", k
    )
    return top_k.select("target", "year", "position", "area_id", "cost_aggregate")


def rank_method_gaps(costs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` targets per year with the largest absolute difference between methods."""
    gaps = drop_nulls(costs, list(METHODS)).selectExpr(
        "*", "cost_by_industry - cost_aggregate AS gap"
    )
    top_k = top_k_per_group(gaps, ["year"], "abs(gap) DESC, target", k)
    return top_k.select("year", "position", "target", *METHODS, "gap")


def compute_growth_index(costs: DataFrame) -> DataFrame:
    """Compute an index (first year = 100) and a year-over-year ratio for positive costs."""
    series = unpivot(costs, ["target", "year"], "method", "cost", METHODS).filter(
        "cost > 0"
    )
    window = "OVER (PARTITION BY target, method ORDER BY year)"
    growth_cols = named_columns(
        cost_index=f"100D * cost / first(cost) {window}",
        yearly_ratio=f"if(lag(year) {window} = year - 1, cost / lag(cost) {window}, NULL)",
    )
    return series.select("target", "method", "year", "cost", *growth_cols)


def forecast_cost_trend(aggregate_costs: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a log-linear trend to each target's costs and forecast one year ahead."""
    slope = "regr_slope(ln(cost_aggregate), year)"
    trend_aggs = named_columns(
        n_years="count(*)",
        growth_factor=f"exp({slope})",
        forecast_year="max(year) + 1",
        forecast_cost=f"exp(avg(ln(cost_aggregate)) + {slope} * (max(year) + 1 - avg(year)))",
    )
    trends = (
        aggregate_costs.filter("cost_aggregate > 0").groupBy("target").agg(*trend_aggs)
    )
    return trends.filter(f"n_years >= {min_years}")


def compute_benchmark_sensitivity(
    aggregate_costs: DataFrame, use_ratios: DataFrame, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Compute the range and median of each aggregate cost across possible benchmark industries.

    Cost is proportional to the benchmark markup, so markups are summarised once per year and then
    scaled. This avoids a cross join of occupations and industries.
    """
    markup_stats = range_and_median(use_ratios, ["year"], BENCHMARK_MARKUP)
    cost_at_min, cost_at_median, cost_at_max = (
        aggregate_cost_expr(settings, markup=markup)
        for markup in ("lowest", "middle", "highest")
    )
    cost_cols = named_columns(
        n_benchmarks="total",
        min_cost=f"least({cost_at_min}, {cost_at_max})",
        median_cost=cost_at_median,
        max_cost=f"greatest({cost_at_min}, {cost_at_max})",
    )
    non_null_costs = drop_nulls(aggregate_costs, ["cost_aggregate"])
    return non_null_costs.join(markup_stats, "year").select(
        "target", "year", *cost_cols
    )


def compute_bootstrap_intervals(
    panel: DataFrame,
    occupation_sets: DataFrame,
    aggregate_costs: DataFrame,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Compute a 95% confidence interval for each aggregate cost by resampling its survey rows."""
    survey_rows = drop_nulls(panel, MEASURES).join(
        prepare_lookup(occupation_sets), "occ_code"
    )
    intervals = weighted_mean_intervals(
        survey_rows, ["target", "year"], "a_mean", "tot_emp", identity=PANEL_COLUMNS
    )
    bound_exprs = ", ".join(
        aggregate_cost_expr(settings, wage) for wage in ("low", "high")
    )
    is_degenerate = "n_rows = 1 OR low IS NULL"
    bound_cols = named_columns(
        cost_low=f"if({is_degenerate}, cost_aggregate, least({bound_exprs}))",
        cost_high=f"if({is_degenerate}, cost_aggregate, greatest({bound_exprs}))",
    )
    return (
        drop_nulls(aggregate_costs, ["cost_aggregate"])
        .join(intervals, ["target", "year"])
        .select("target", "year", "n_rows", "cost_aggregate", *bound_cols)
    )
