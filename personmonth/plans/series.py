"""Time series of hourly employer costs for wages and benefits."""

from pyspark.sql import DataFrame

from personmonth.functions.aggregates import strict_mean
from personmonth.functions.numbers import parse_decimal, parse_year
from personmonth.functions.sql import is_in, literal, named_columns
from personmonth.operators.columns import drop_nulls
from personmonth.operators.reshape import unpivot
from personmonth.plans.deliveries import RESPONSE_COLUMNS, get_latest_deliveries
from personmonth.settings import DEFAULTS
from personmonth.sources.answers import (
    SERIES,
    explode_response_records,
    adjust_counts_for_duplicates,
    deduplicate_responses,
)

KEY = ("series_id", "year")

# A series ID is one of these prefixes followed by a worker group ID.
WAGE_PREFIX = "CMU202"
BENEFIT_PREFIX = "CMU203"
WORKER_GROUP = f"substr(series_id, {len(WAGE_PREFIX) + 1})"

_QUARTERS = {f"quarter_{number}": number for number in range(1, 5)}


def _parse_series(responses: DataFrame) -> DataFrame:
    return (
        explode_response_records(responses, SERIES)
        .selectExpr(
            *RESPONSE_COLUMNS,
            "record_no AS series_no",
            "record.seriesID AS series_id",
            "record.data AS observations",
        )
        .selectExpr("*", "posexplode_outer(observations) AS (offset, observation)")
        .selectExpr(
            "response_id",
            "series_no",
            "offset + 1 AS observation_no",
            "fetched_at",
            "outcome",
            "series_id",
            f"{parse_year('observation.year')} AS year",
            "observation.period",
            f"{parse_decimal('observation.value')} AS value",
        )
    )


def parse_observations(responses: DataFrame) -> DataFrame:
    """Parse typed observations from all valid responses, including restated observations."""
    return (
        _parse_series(deduplicate_responses(responses))
        .filter("observation_no IS NOT NULL")
        .drop("outcome")
    )


def deliveries(responses: DataFrame) -> DataFrame:
    """Return one row per response, series and year, with annual and quarterly means.

    The annual mean covers every period, including the API's own annual average. Duplicate responses
    do not affect the means, so rows are aggregated map-side without deduplicating first.
    """
    quarter_exprs = {
        name: f"avg(if(period = 'Q0{n}', value, NULL))" for name, n in _QUARTERS.items()
    }
    agg_exprs = named_columns(
        n_observations="count(*)",
        mean_value=strict_mean("value"),
        problem="if(bool_or(value IS NULL), 'missing_value', NULL)",
        **quarter_exprs,
    )
    aggregated = (
        _parse_series(responses).groupBy(*RESPONSE_COLUMNS, *KEY).agg(*agg_exprs)
    )
    return adjust_counts_for_duplicates(aggregated, "n_observations", responses)


def current(responses: DataFrame) -> DataFrame:
    """Return the latest delivery for each series and year, even if it is invalid."""
    return get_latest_deliveries(deliveries(responses), KEY)


def filter_by_series(df: DataFrame, *series_ids: str) -> DataFrame:
    """Filter rows to the given series IDs."""
    return df.filter(is_in("series_id", series_ids))


def compute_annual_means(current_deliveries: DataFrame) -> DataFrame:
    """Return the mean for each series and year, or null if any of its values failed to parse."""
    return current_deliveries.select(*KEY, "n_observations", "mean_value")


def benefits_multiplier(
    annual_means: DataFrame,
    wage_series: str = DEFAULTS.wage_series,
    benefit_series: str = DEFAULTS.benefit_series,
) -> DataFrame:
    """Compute total compensation per dollar of wages for the years covered by both series."""
    return _compute_multipliers(
        filter_by_series(annual_means, wage_series, benefit_series),
        ["year"],
        is_wage=f"series_id = {literal(wage_series)}",
        is_benefit=f"series_id = {literal(benefit_series)}",
    )


def all_benefits_multipliers(annual_means: DataFrame) -> DataFrame:
    """Compute :func:`benefits_multiplier` for every ``worker_group`` that has both series."""
    return _compute_multipliers(
        annual_means.select("*", *named_columns(worker_group=WORKER_GROUP)),
        ["worker_group", "year"],
        is_wage=f"startswith(series_id, '{WAGE_PREFIX}')",
        is_benefit=f"startswith(series_id, '{BENEFIT_PREFIX}')",
    )


def _compute_multipliers(
    annual_means: DataFrame, keys: list[str], is_wage: str, is_benefit: str
) -> DataFrame:
    pivot_exprs = named_columns(
        wages=f"max(if({is_wage}, mean_value, NULL))",
        benefits=f"max(if({is_benefit}, mean_value, NULL))",
    )
    pivoted = drop_nulls(
        annual_means.groupBy(*keys).agg(*pivot_exprs), ["wages", "benefits"]
    )
    return pivoted.select(
        *keys,
        *named_columns(
            salary_to_total_compensation="try_divide(wages + benefits, wages)"
        ),
    )


def compute_quarterly_growth(current_deliveries: DataFrame) -> DataFrame:
    """Return each quarter's value, year-over-year ratio and trailing four-quarter mean.

    The window frames range over calendar quarters rather than rows, so an older row never replaces
    a missing quarter. Each series has at most one row per quarter here, which bounds partition size.
    """
    quarterly_values = drop_nulls(
        unpivot(current_deliveries, KEY, "quarter", "value", _QUARTERS)
    )
    window_spec = "PARTITION BY series_id ORDER BY year * 4 + quarter"
    prev_year_window = f"OVER ({window_spec} RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING)"
    trailing_window = f"OVER ({window_spec} RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)"
    growth_cols = named_columns(
        yearly_ratio=f"try_divide(value, max(value) {prev_year_window})",
        trailing_mean=f"if(count(*) {trailing_window} = 4, avg(value) {trailing_window}, NULL)",
    )
    return quarterly_values.select("*", *growth_cols)
