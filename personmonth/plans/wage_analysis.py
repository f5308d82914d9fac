"""Reports on wage levels, dispersion, precision and change over time.

``wages`` is keyed by target, year and sector. ``usable_estimates`` holds current estimates only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personmonth.functions.aggregates import weighted_mean
from personmonth.functions.sql import literal, named_columns
from personmonth.operators.columns import drop_nulls
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.quantiles import exact_median, weighted_percentiles
from personmonth.operators.staging import materialize, stage
from personmonth.plans.survey import MEASURES, deduplicate_rows
from personmonth.settings import SURVEY_YEARS

PERCENTILES = (10, 50, 90)

_MEAN_WAGE_EXPR = weighted_mean("a_mean", "tot_emp")
_OCCUPATION_YEAR_KEYS = ["year", "occ_code"]


def compute_overall_mean_wage(panel: DataFrame, occ_code: str) -> DataFrame:
    """Compute a code's mean wage over complete rows, and a strict mean that requires no nulls."""
    is_complete = "tot_emp IS NOT NULL AND a_mean IS NOT NULL"
    agg_exprs = named_columns(
        n_rows="count(*)",
        n_complete=f"count_if({is_complete})",
        mean_complete=f"try_divide(sum(double(tot_emp) * a_mean), sum(if({is_complete}, tot_emp, 0)))",
        mean_strict=_MEAN_WAGE_EXPR,
    )
    return panel.filter(f"occ_code = {literal(occ_code)}").agg(*agg_exprs)


def pivot_by_year(wages: DataFrame, years: range = SURVEY_YEARS) -> DataFrame:
    """Pivot mean wages to one column per year, such as ``y2008``."""
    pivot_exprs = {
        f"y{year}": f"max(if(year = {year}, a_mean, NULL))" for year in years
    }
    return wages.groupBy("target", "naics").agg(*named_columns(**pivot_exprs))


def interpolate_years(series: Column) -> Column:
    """Linearly interpolate missing years in a group's sorted array of ``(year, a_mean)`` structs."""

    def interpolate_segment(start: Column, index: Column) -> Column:
        end = F.get(series, index + 1)

        def interpolate_point(year: Column) -> Column:
            delta = (
                (end.a_mean - start.a_mean)
                * (year - start.year)
                / (end.year - start.year)
            )
            return F.struct(
                year.alias("year"),
                (start.a_mean + F.coalesce(delta, F.lit(0.0))).alias("a_mean"),
                (year > start.year).alias("interpolated"),
            )

        return F.transform(
            F.sequence(start.year, F.coalesce(end.year - 1, start.year)),
            interpolate_point,
        )

    return F.flatten(F.transform(series, interpolate_segment))


def decompose_wage_change(wages: DataFrame) -> DataFrame:
    """Decompose year-over-year wage change into within-sector pay and employment mix factors."""
    year_window = "OVER (PARTITION BY target, naics ORDER BY year)"
    lag_exprs = {
        f"{name}_before": f"lag({name}) {year_window}" for name in ("year", *MEASURES)
    }
    prev_mean_expr = weighted_mean("a_mean_before", "tot_emp_before")
    agg_exprs = named_columns(
        n_sectors="count(*)",
        total_ratio=f"{_MEAN_WAGE_EXPR} / {prev_mean_expr}",
        pay_ratio=f"{weighted_mean('a_mean', 'tot_emp_before')} / {prev_mean_expr}",
    )
    return (
        wages.filter("tot_emp > 0 AND a_mean > 0")
        .select("*", *named_columns(**lag_exprs))
        .filter("year_before = year - 1")
        .groupBy("target", "year")
        .agg(*agg_exprs)
        .selectExpr("*", "total_ratio / pay_ratio AS mix_ratio")
    )


def compute_rollup(usable_estimates: DataFrame) -> DataFrame:
    """Roll up yearly employment and mean wage by sector and major group. Nulls mark subtotals.

    Pre-aggregating at the finest grain limits the rows replicated for each grouping set.
    """
    base_totals = usable_estimates.groupBy(
        "year", "naics", *named_columns(major_group="left(occ_code, 2)")
    ).agg(
        *named_columns(
            tot_emp="sum(tot_emp)", wage_bill="sum(double(tot_emp) * a_mean)"
        )
    )
    grouping_sets = [
        ["year", *by]
        for by in (["naics", "major_group"], ["naics"], ["major_group"], [])
    ]
    return base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *named_columns(tot_emp="sum(tot_emp)", a_mean="sum(wage_bill) / sum(tot_emp)")
    )


def compute_percentiles(
    usable_estimates: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact employment-weighted wage percentiles for each occupation and year."""
    result = weighted_percentiles(
        usable_estimates, _OCCUPATION_YEAR_KEYS, "a_mean", "tot_emp", percentiles
    )
    return result.withColumnRenamed("total", "tot_emp")


def compute_standard_errors(usable_estimates: DataFrame) -> DataFrame:
    """Compute the standard error of each occupation's mean wage, assuming independent estimates."""
    agg_exprs = named_columns(
        n_estimates="count(*)",
        a_mean=_MEAN_WAGE_EXPR,
        standard_error="sqrt(sum(pow(mean_prse / 100 * tot_emp * a_mean, 2))) / sum(tot_emp)",
    )
    # Spark sorts NaN above infinity, so the upper bound removes both.
    with_valid_prse = usable_estimates.filter(
        "mean_prse >= 0 AND mean_prse < double('inf')"
    )
    return with_valid_prse.groupBy(*_OCCUPATION_YEAR_KEYS).agg(*agg_exprs)


def find_outliers(usable_estimates: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return estimates more than ``threshold`` median absolute deviations from the group median."""
    wage_estimates = stage(
        usable_estimates.select("row_id", *_OCCUPATION_YEAR_KEYS, "a_mean")
    )
    counts = materialize(
        wage_estimates.groupBy(*_OCCUPATION_YEAR_KEYS, "a_mean").count()
    )
    medians = prepare_lookup(
        exact_median(counts, _OCCUPATION_YEAR_KEYS, "a_mean", "median_wage", "count")
    )
    abs_deviation_expr = "abs(a_mean - median_wage)"
    with_medians = counts.join(medians, _OCCUPATION_YEAR_KEYS)
    deviations = exact_median(
        with_medians, _OCCUPATION_YEAR_KEYS, abs_deviation_expr, "deviation", "count"
    )
    return (
        wage_estimates.join(medians, _OCCUPATION_YEAR_KEYS)
        .join(prepare_lookup(deviations), _OCCUPATION_YEAR_KEYS)
        .filter(
            f"deviation > 0 AND {abs_deviation_expr} > {literal(threshold)} * deviation"
        )
        .select(*wage_estimates.columns, "median_wage", "deviation")
    )


def compute_location_quotients(usable_estimates: DataFrame) -> DataFrame:
    """Divide each occupation's share of an area's employment by its share across all areas."""
    cells = stage(
        usable_estimates.groupBy("year", "area_id", "occ_code").agg(
            *named_columns(tot_emp="sum(tot_emp)")
        )
    )
    area_totals = cells.groupBy("year", "area_id").agg(
        *named_columns(in_area="sum(tot_emp)")
    )
    occupation_totals = cells.groupBy(*_OCCUPATION_YEAR_KEYS).agg(
        *named_columns(in_occupation="sum(tot_emp)")
    )
    year_totals = occupation_totals.groupBy("year").agg(
        *named_columns(in_year="sum(in_occupation)")
    )
    return (
        cells.join(
            prepare_lookup(occupation_totals.join(year_totals, "year")),
            _OCCUPATION_YEAR_KEYS,
        )
        .join(area_totals, ["year", "area_id"])
        .select(
            *cells.columns,
            *named_columns(quotient="(tot_emp / in_area) / (in_occupation / in_year)"),
        )
    )


def approximate_quantiles(
    accepted_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate unweighted wage quantiles by year and sector using fixed-size mergeable sketches."""
    deduplicated = deduplicate_rows(
        drop_nulls(accepted_df, ["a_mean"]), ["year", "naics", "a_mean"]
    )
    fractions_sql = ", ".join(literal(percentile / 100) for percentile in percentiles)
    sketch_expr = (
        f"percentile_approx(a_mean, array({fractions_sql}), {round(1 / rank_error)})"
    )
    quantile_exprs = {
        f"p{percentile}": f"{sketch_expr}[{i}]"
        for i, percentile in enumerate(percentiles)
    }
    return deduplicated.groupBy("year", "naics").agg(
        *named_columns(n_rows="count(*)", **quantile_exprs)
    )


def approximate_area_counts(
    accepted_df: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate how many areas report a wage for each occupation, by year and over ``all`` years.

    The yearly HyperLogLog sketches are merged for the total, so rows are read once. The default
    sketch size has a standard error below 1 percent.
    """
    deduplicated = deduplicate_rows(
        drop_nulls(accepted_df, ["a_mean"]), ["occ_code", "year", "area_id"]
    )
    yearly_exprs = named_columns(
        n_rows="count(*)", areas=f"hll_sketch_agg(area_id, {log2_registers})"
    )
    merge_exprs = named_columns(
        n_rows="sum(n_rows)", n_areas="hll_sketch_estimate(hll_union_agg(areas))"
    )
    return (
        deduplicated.groupBy("occ_code", "year")
        .agg(*yearly_exprs)
        .selectExpr("*", "explode(array(string(year), 'all')) AS period")
        .groupBy("occ_code", "period")
        .agg(*merge_exprs)
    )
