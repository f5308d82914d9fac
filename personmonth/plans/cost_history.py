"""History of each occupation's costs across survey releases.

Both costs are ratios of sums, so each release day is aggregated into increments to those sums.
Running totals then give the costs for all days in one pass, without a full recompute per day.
"""

from pyspark.sql import DataFrame

from personmonth.functions.aggregates import sum_or_zero
from personmonth.functions.numbers import round_half_even
from personmonth.functions.sql import is_in, named_columns
from personmonth.plans import costs, occupations
from personmonth.plans.survey import PANEL_COLUMNS
from personmonth.settings import DEFAULTS, CostSettings

_UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(released_at) / 86400)))"
_DAY_KEYS = ("target", "year", "release_day")
_CUMULATIVE_WINDOW = "OVER (PARTITION BY target, year ORDER BY release_day)"
_SECTOR_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY target, year, naics ORDER BY release_day)"
)


def build_release_history(
    accepted_rows: DataFrame,
    occupation_sets: DataFrame,
    year_factors: DataFrame,
    sectors: DataFrame,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Return both costs in whole dollars for each UTC ``release_day`` that set or changed them.

    A survey row is included from its earliest release. ``version`` numbers the days from 1.
    """
    included_rows = accepted_rows.filter(
        f"NOT {is_in('naics', settings.excluded_sectors)}"
    )
    panel = included_rows.groupBy(*PANEL_COLUMNS).agg(
        *named_columns(release_day=f"min({_UTC_DAY_EXPR})")
    )
    by_code = occupations.aggregate_by_code(panel, by=["release_day"])
    running_totals = _compute_running_totals(
        by_code.join(occupation_sets, "occ_code"), sectors, settings
    )
    aggregate_expr = costs.aggregate_cost_expr(
        settings, wage="try_divide(wage_bill, tot_emp)"
    )
    by_industry_expr = (
        f"try_divide(yearly_cost, employment) / {settings.periods_per_year}"
    )
    cost_cols = named_columns(
        cost_aggregate=f"if(n_unknown = 0, {round_half_even(aggregate_expr)}, NULL)",
        cost_by_industry=f"if(n_unknown_costs = 0, {round_half_even(by_industry_expr)}, NULL)",
    )
    cost_struct = "struct(cost_aggregate, cost_by_industry)"
    return (
        running_totals.filter("n_costed > 0")
        .join(year_factors, "year")
        .select(*_DAY_KEYS, *cost_cols)
        .selectExpr(
            "*",
            f"{cost_struct} <=> lag({cost_struct}) {_CUMULATIVE_WINDOW} AS unchanged",
        )
        .filter("NOT unchanged")
        .select("*", *named_columns(version=f"row_number() {_CUMULATIVE_WINDOW}"))
        .select(*_DAY_KEYS, "version", "cost_aggregate", "cost_by_industry")
    )


def _compute_running_totals(
    releases: DataFrame, sectors: DataFrame, settings: CostSettings
) -> DataFrame:
    """Compute cumulative sums for both costs by release day, with counts of their unknown terms."""
    sector_aggs = named_columns(tot_emp="sum(tot_emp)", wage_bill="sum(wage_bill)")
    # A sector's mean wage is undefined while its cumulative employment is 0. The delta is +1 on
    # entering that state and -1 on leaving it.
    running_emp = f"sum(tot_emp) {_SECTOR_CUMULATIVE_WINDOW}"
    is_first = f"row_number() {_SECTOR_CUMULATIVE_WINDOW} = 1"
    unknown_delta = f"int({running_emp} = 0) - int({running_emp} = tot_emp AND NOT {is_first}) AS unknown"
    daily_aggs = {
        "tot_emp": "sum(tot_emp)",
        "wage_bill": "sum(wage_bill)",
        "n_unknown": "sum(unknown)",
        "n_costed": "sum(n_costed)",
        "employment": costs.employment_denominator_expr(settings),
        "yearly_cost": sum_or_zero("wage_bill * cost_per_wage"),
        "n_unknown_costs": sum_or_zero(
            "unknown + int(cost_per_wage IS NULL)", "n_costed > 0"
        ),
    }
    return (
        releases.groupBy(*_DAY_KEYS, "naics")
        .agg(*sector_aggs)
        .selectExpr("*", unknown_delta)
        .join(sectors, ["year", "naics"], "left")
        .groupBy(*_DAY_KEYS)
        .agg(*named_columns(**daily_aggs))
        .selectExpr(
            *_DAY_KEYS,
            *(f"sum({name}) {_CUMULATIVE_WINDOW} AS {name}" for name in daily_aggs),
        )
    )
