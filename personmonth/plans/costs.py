"""Two methods for computing the fully loaded cost of a person-month from wages.

The *aggregate* method marks up an occupation's overall mean wage by economy-wide benefits and the
overhead of one benchmark industry. The *by-industry* method marks up each sector's wage bill by
that sector's own factors. It counts only energy and purchased services as inputs, and treats net
subsidies as zero taxes rather than negative taxes.

The ``wages`` input has ``year``, ``naics``, ``tot_emp`` and ``a_mean`` columns. Any other column,
such as ``target`` or ``area_id``, is treated as an additional grouping key.
"""

from pyspark.sql import DataFrame

from personmonth.functions.aggregates import strict_sum, sum_or_zero, weighted_mean
from personmonth.functions.numbers import floor_at_zero, round_half_even
from personmonth.functions.sql import named_columns
from personmonth.settings import DEFAULTS, CostSettings

BENCHMARK_MARKUP = "(1 + ti_coe + gos_coe + top_coe)"
SECTOR_MARKUP = f"(1 + gos_coe + enepsi_coe + {floor_at_zero('top_coe')})"

# Cost per dollar of wages as aggregate factors are replaced by sector factors, one at a time.
BRIDGE_STEPS = {
    "after_coverage": "salary_to_total_compensation * (1 + ti_coe + shared_gos + shared_top)",
    "after_benefits": "l_w * (1 + ti_coe + shared_gos + shared_top)",
    "after_surplus": "l_w * (1 + ti_coe + gos_coe + shared_top)",
    "after_taxes": f"l_w * (1 + ti_coe + gos_coe + {floor_at_zero('top_coe')})",
    "after_inputs": f"l_w * {SECTOR_MARKUP}",
}

_SECTOR_KEYS = ["year", "naics"]
_MEAN_WAGE_AGG = {"mean_wage": weighted_mean("a_mean", "tot_emp")}


def yearly_factors(multipliers: DataFrame, benchmark_ratios: DataFrame) -> DataFrame:
    """Return the aggregate method's benefits ``multiplier`` and ``markup`` for each year."""
    return multipliers.join(benchmark_ratios, "year").select(
        "year",
        *named_columns(
            multiplier="salary_to_total_compensation", markup=BENCHMARK_MARKUP
        ),
    )


def sector_factors(
    compensation_factors: DataFrame, klems_ratios: DataFrame
) -> DataFrame:
    """Aggregate the by-industry method's factors to one row per year and sector.

    A sector's workers are counted once per compensation factor (``n_matches``). Matches that also
    have overhead ratios are costed (``n_costed``) and summed into ``cost_per_wage``.
    Pre-aggregating repeated factors avoids fan-out when joining to the much larger wages table.
    """
    markups = klems_ratios.select(
        *_SECTOR_KEYS, *named_columns(markup=SECTOR_MARKUP, costed="true")
    )
    factor_aggs = named_columns(
        n_matches="count(*)",
        n_costed="count(costed)",
        cost_per_wage=strict_sum("l_w * markup", where="costed IS NOT NULL"),
    )
    return (
        compensation_factors.join(markups, _SECTOR_KEYS, "left")
        .groupBy(*_SECTOR_KEYS)
        .agg(*factor_aggs)
    )


def aggregate_cost_expr(
    settings: CostSettings, wage: str = "mean_wage", markup: str = "markup"
) -> str:
    """Build the aggregate cost SQL expression for rows joined to their yearly factors."""
    return f"{wage} * multiplier * {markup} / {settings.periods_per_year}"


def employment_denominator_expr(settings: CostSettings) -> str:
    """Build the by-industry denominator SQL expression for wages joined to their sector factors."""
    return f"sum(tot_emp * {'n_costed' if settings.denominator == 'costed' else 'n_matches'})"


def aggregate_costs(
    wages: DataFrame, year_factors: DataFrame, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Compute ``mean_wage`` and unrounded ``cost_aggregate``, keeping the yearly factor columns."""
    mean_wages = wages.groupBy(*_get_group_keys(wages)).agg(
        *named_columns(**_MEAN_WAGE_AGG)
    )
    return mean_wages.join(year_factors, "year").select(
        *_get_group_keys(wages),
        "mean_wage",
        *named_columns(cost_aggregate=aggregate_cost_expr(settings)),
        "multiplier",
        "markup",
    )


def industry_costs(
    wages: DataFrame, sectors: DataFrame, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Compute ``employment`` and unrounded ``cost_by_industry`` for groups with a costed sector."""
    return _sum_over_sectors(wages, sectors, settings).drop("mean_wage")


def compute_costs(
    wages: DataFrame,
    year_factors: DataFrame,
    sectors: DataFrame,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Compute both costs in whole dollars for years both methods cover, in one pass over wages."""
    return compute_costs_with_employment(wages, year_factors, sectors, settings).drop(
        "tot_emp"
    )


def compute_costs_with_employment(
    wages: DataFrame,
    year_factors: DataFrame,
    sectors: DataFrame,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Compute the same costs as :func:`compute_costs`, plus ``tot_emp`` summed over all sectors."""
    cost_cols = named_columns(
        cost_aggregate=round_half_even(aggregate_cost_expr(settings)),
        cost_by_industry=round_half_even("cost_by_industry"),
    )
    totals = _sum_over_sectors(wages, sectors, settings, tot_emp="sum(tot_emp)")
    return totals.join(year_factors, "year").select(
        *_get_group_keys(wages), "tot_emp", *cost_cols
    )


def compute_sector_breakdown(
    wages: DataFrame, compensation_factors: DataFrame, klems_ratios: DataFrame
) -> DataFrame:
    """Break down each costed sector's annual by-industry cost into components, in dollars."""
    compensation_expr = "tot_emp * a_mean * l_w"
    component_cols = named_columns(
        wage_bill="tot_emp * a_mean",
        compensation=compensation_expr,
        surplus=f"{compensation_expr} * gos_coe",
        taxes=f"{compensation_expr} * {floor_at_zero('top_coe')}",
        inputs=f"{compensation_expr} * enepsi_coe",
    )
    return (
        wages.join(compensation_factors.join(klems_ratios, _SECTOR_KEYS), _SECTOR_KEYS)
        .select(*_get_group_keys(wages), "naics", *component_cols)
        .selectExpr("*", "compensation + surplus + taxes + inputs AS total_cost")
    )


def compute_method_bridge(
    wages: DataFrame,
    multipliers: DataFrame,
    benchmark_ratios: DataFrame,
    compensation_factors: DataFrame,
    klems_ratios: DataFrame,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Reconcile the two unrounded costs through :data:`BRIDGE_STEPS`, where both are non-null.

    Each step is an employment-weighted mean over costed sectors, so the first step shows the effect
    of excluding the other sectors. All steps are computed in one pass over the wages.
    """
    shared_ratios = benchmark_ratios.withColumnsRenamed(
        {"gos_coe": "shared_gos", "top_coe": "shared_top"}
    )
    year_factors = multipliers.join(shared_ratios, "year")
    joined_factors = compensation_factors.join(klems_ratios, _SECTOR_KEYS).join(
        year_factors, "year"
    )
    step_aggs = {step: f"sum({factor})" for step, factor in BRIDGE_STEPS.items()}
    step_factors = joined_factors.groupBy(*_SECTOR_KEYS).agg(
        *named_columns(**step_aggs)
    )
    sectors = sector_factors(compensation_factors, klems_ratios).join(
        step_factors, _SECTOR_KEYS, "left"
    )
    denominator_expr = f"sum(tot_emp * n_costed) * {settings.periods_per_year}D"
    mean_aggs = {
        step: f"try_divide(sum(tot_emp * a_mean * {step}), {denominator_expr})"
        for step in step_aggs
    }
    return (
        _sum_over_sectors(wages, sectors, settings, **mean_aggs)
        .join(yearly_factors(multipliers, benchmark_ratios), "year")
        .select(
            *_get_group_keys(wages),
            *named_columns(cost_aggregate=aggregate_cost_expr(settings)),
            *BRIDGE_STEPS,
            "cost_by_industry",
        )
        .filter("cost_aggregate IS NOT NULL AND cost_by_industry IS NOT NULL")
    )


def compute_coverage(wages: DataFrame, sectors: DataFrame) -> DataFrame:
    """Count the workers that the by-industry method drops, includes at zero cost, or costs."""
    coverage_aggs = named_columns(
        total_emp="sum(tot_emp)",
        dropped_emp=sum_or_zero("tot_emp", where="n_matches IS NULL"),
        uncosted_emp=sum_or_zero("tot_emp", where="n_costed = 0"),
        costed_emp=sum_or_zero("tot_emp", where="n_costed > 0"),
    )
    return (
        wages.join(sectors, _SECTOR_KEYS, "left")
        .groupBy(*_get_group_keys(wages))
        .agg(*coverage_aggs)
        .selectExpr("*", "try_divide(costed_emp, total_emp) AS costed_share")
    )


def _get_group_keys(wages: DataFrame) -> list[str]:
    return [
        name for name in wages.columns if name not in ("naics", "tot_emp", "a_mean")
    ]


def _sum_over_sectors(
    wages: DataFrame, sectors: DataFrame, settings: CostSettings, **extra_aggs: str
) -> DataFrame:
    employment_expr = employment_denominator_expr(settings)
    yearly_cost_expr = strict_sum(
        "tot_emp * a_mean * cost_per_wage", where="n_costed > 0"
    )
    aggs = named_columns(
        employment=employment_expr,
        cost_by_industry=f"try_divide({yearly_cost_expr}, {employment_expr}) / {settings.periods_per_year}",
        any_costed="bool_or(n_costed > 0)",
        **_MEAN_WAGE_AGG,
        **extra_aggs,
    )
    totals = (
        wages.join(sectors, _SECTOR_KEYS, "left")
        .groupBy(*_get_group_keys(wages))
        .agg(*aggs)
    )
    return totals.filter("any_costed").drop("any_costed")
