"""Industry costs split into capital, labour, energy, materials and services (KLEMS)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personmonth.functions.numbers import parse_decimal, parse_year
from personmonth.functions.sql import named_columns
from personmonth.functions.text import recode
from personmonth.operators.clustering import k_means, standardize
from personmonth.operators.columns import drop_nulls
from personmonth.operators.ranking import first_per_group
from personmonth.operators.reshape import pivot_with_validation
from personmonth.operators.staging import materialize
from personmonth.plans.deliveries import (
    RESPONSE_COLUMNS,
    filter_accepted,
    get_latest_deliveries,
)
from personmonth.sources.answers import (
    KLEMS_RECORDS,
    explode_response_records,
    adjust_counts_for_duplicates,
    deduplicate_responses,
    drop_empty_responses,
)

KEY = ("year", "naics")

# Maps each cost component to its record label.
LABELS = {
    "compensation": "Compensation of employees",
    "energy": "Energy inputs",
    "surplus": "Gross operating surplus",
    "intermediate": "Intermediate inputs",
    "materials": "Materials inputs",
    "services": "Purchased-services inputs",
    "taxes": "Taxes on production and imports less subsidies",
    "value_added": "Value added",
}

RATIOS = {
    "top_coe": "try_divide(taxes, compensation)",
    "ii_coe": "try_divide(intermediate, compensation)",
    "gos_coe": "try_divide(surplus, compensation)",
    "enepsi_coe": "try_divide(energy + services, compensation)",
}

# Accounting identities: each total must equal the sum of its components.
IDENTITIES = {
    "value_added": ("compensation", "taxes", "surplus"),
    "intermediate": ("energy", "materials", "services"),
}


def typed_lines(responses: DataFrame) -> DataFrame:
    """Parse each record's year and value, keeping a placeholder row for each empty response."""
    return explode_response_records(responses, KLEMS_RECORDS).selectExpr(
        "response_id",
        "record_no",
        "fetched_at",
        "outcome",
        f"{parse_year('record.Year')} AS year",
        "record.Industry AS industry",
        "record.IndustrYDescription AS label",
        f"{parse_decimal('record.DataValue')} AS value",
    )


def parse_records(responses: DataFrame) -> DataFrame:
    """Return typed records from all valid responses, including restated records."""
    return drop_empty_responses(typed_lines(deduplicate_responses(responses)))


def count_labels(responses: DataFrame) -> DataFrame:
    """Return the record ``count`` per ``label`` in each valid response."""
    counts = (
        drop_empty_responses(typed_lines(responses))
        .groupBy("response_id", "label")
        .count()
    )
    return adjust_counts_for_duplicates(counts, "count", responses)


def deliveries(responses: DataFrame) -> DataFrame:
    """Pivot components to columns by response, year and industry; missing components are null."""
    records = typed_lines(responses).withColumnRenamed("industry", "naics")
    return pivot_with_validation(
        records,
        [*RESPONSE_COLUMNS, *KEY],
        "label",
        "value",
        LABELS,
        record_no="record_no",
    )


def get_current_deliveries(responses: DataFrame) -> DataFrame:
    """Return the latest delivery per year and industry, whether or not it is valid."""
    return get_latest_deliveries(deliveries(responses), KEY)


def build_accounts(
    current_deliveries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return components by year and industry in millions of dollars, with 0 for missing ones."""
    component_exprs = {name: f"coalesce({name}, 0)" for name in LABELS}
    return filter_accepted(current_deliveries).select(
        *KEY, *keep, *named_columns(**component_exprs)
    )


def compute_ratios(
    industry_accounts: DataFrame, recodes: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each overhead-to-compensation ratio, or null where compensation is zero.

    Codes in ``recodes`` are remapped, and dropped in years where the new code already has a row.
    """
    if recodes:
        recoded = industry_accounts.withColumnRenamed("naics", "delivered_as").select(
            "*", *named_columns(naics=recode("delivered_as", recodes))
        )
        industry_accounts = first_per_group(
            recoded, KEY, "delivered_as != naics, delivered_as"
        )
    return industry_accounts.select("*", *named_columns(**RATIOS)).drop(
        "delivered_as", *LABELS
    )


def all_inputs_markup(surplus: Column, inputs: Column, taxes: Column) -> Column:
    """Compute a compensation markup including all intermediate inputs, ignoring net subsidies."""
    return 1 + surplus + inputs + F.when(taxes < 0, 0.0).otherwise(taxes)


def find_net_subsidies(industry_accounts: DataFrame) -> DataFrame:
    """Find industry-years where subsidies exceed taxes."""
    return industry_accounts.filter("taxes < 0").select(*KEY, "taxes")


def find_identity_violations(
    industry_accounts: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Find totals that differ from their component sum by more than the rounding ``tolerance``."""
    stack_args = ", ".join(
        f"'{total}', {total}, {' + '.join(components)}"
        for total, components in IDENTITIES.items()
    )
    return industry_accounts.selectExpr(
        *KEY,
        f"stack({len(IDENTITIES)}, {stack_args}) AS (identity_name, reported, computed)",
    ).filter(F.abs(F.col("reported") - F.col("computed")) > tolerance)


def find_revisions(responses: DataFrame) -> DataFrame:
    """Find values that differ between their earliest and latest responses."""
    group_keys = ["year", "industry", "label"]
    response_order = "struct(fetched_at, response_id)"
    per_response = (
        drop_nulls(typed_lines(responses), [*group_keys, "value"])
        .groupBy(*group_keys, "fetched_at", "response_id")
        .agg(
            *named_columns(
                opening="min_by(value, record_no)", closing="max_by(value, record_no)"
            )
        )
    )
    revision_aggs = named_columns(
        n_responses="count(*)",
        first_value=f"min_by(opening, {response_order})",
        last_value=f"max_by(closing, {response_order})",
    )
    summary = per_response.groupBy(*group_keys).agg(*revision_aggs)
    return summary.filter("n_responses >= 2 AND `first_value` != `last_value`")


def cluster_industries(industry_ratios: DataFrame, k: int = 5) -> DataFrame:
    """Cluster industries with k-means on mean overhead ratios, standardized for equal weight."""
    feature_aggs = named_columns(
        n_years="count(*)", **{name: f"avg({name})" for name in RATIOS}
    )
    features = materialize(
        drop_nulls(industry_ratios).groupBy("naics").agg(*feature_aggs)
    )
    clustered = k_means(standardize(features, list(RATIOS)), list(RATIOS), k)
    return clustered.select("naics", "n_years", "cluster", "distance")
