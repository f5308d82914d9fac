"""The input-output use table: inter-industry purchases and value-added components."""

from pyspark.sql import DataFrame

from personmonth.functions.numbers import parse_integer, parse_year
from personmonth.functions.sql import literal, named_columns
from personmonth.operators.columns import drop_nulls
from personmonth.operators.propagation import propagate
from personmonth.operators.reshape import pivot_with_validation
from personmonth.operators.staging import stage
from personmonth.plans.deliveries import (
    RESPONSE_COLUMNS,
    filter_accepted,
    get_latest_deliveries,
)
from personmonth.sources.answers import (
    USE_RECORDS,
    explode_response_records,
    deduplicate_responses,
    drop_empty_responses,
)

KEY = ("year", "naics")

# Maps each total in a purchasing industry's column to its source record label.
LABELS = {
    "intermediate": "Total Intermediate",
    "compensation": "Compensation of employees",
    "surplus": "Gross operating surplus",
    "taxes": "Other taxes on production",
}

RATIOS = {
    "ti_coe": "try_divide(intermediate, compensation)",
    "gos_coe": "try_divide(surplus, compensation)",
    "top_coe": "try_divide(taxes, compensation)",
}


def typed_lines(responses: DataFrame) -> DataFrame:
    """Parse each record's year and value, keeping a placeholder row for each empty response."""
    return explode_response_records(responses, USE_RECORDS).selectExpr(
        "response_id",
        "record_no",
        "fetched_at",
        "outcome",
        f"{parse_year('record.Year')} AS year",
        "record.RowCode AS row_code",
        "record.RowDescr AS label",
        "record.ColCode AS col_code",
        f"{parse_integer('record.DataValue')} AS value",
    )


def _totals(records: DataFrame) -> DataFrame:
    buyers = records.withColumnRenamed("col_code", "naics")
    return pivot_with_validation(
        buyers,
        [*RESPONSE_COLUMNS, *KEY],
        "label",
        "value",
        LABELS,
        record_no="record_no",
    )


def parse_records(responses: DataFrame) -> DataFrame:
    """Parse typed records from all valid responses, including restated records."""
    return drop_empty_responses(typed_lines(deduplicate_responses(responses)))


def deliveries(responses: DataFrame) -> DataFrame:
    """Pivot totals to one row per response, year and purchasing industry. Missing totals are null."""
    return _totals(typed_lines(responses))


def current(responses: DataFrame) -> DataFrame:
    """Return the latest delivery for each year and purchasing industry, even if it is invalid."""
    return get_latest_deliveries(deliveries(responses), KEY)


def filter_by_industry(df: DataFrame, naics: str) -> DataFrame:
    """Filter rows to the given purchasing industry."""
    return df.filter(f"naics = {literal(naics)}")


def ratios(current_deliveries: DataFrame) -> DataFrame:
    """Return each industry's compensation and overhead-to-compensation ratios."""
    return filter_accepted(current_deliveries).select(
        *KEY, "compensation", *named_columns(**RATIOS)
    )


def benchmark_ratios(current_deliveries: DataFrame, benchmark: str) -> DataFrame:
    """Return yearly overhead ratios for the benchmark industry, a proxy for all employers."""
    return ratios(filter_by_industry(current_deliveries, benchmark)).select(
        "year", *RATIOS
    )


def compute_supply_chain_labor_share(
    responses: DataFrame, tiers: int = 10
) -> DataFrame:
    """Compute each industry's labor share of output, both direct and including its suppliers.

    Codes are resolved once, so each tier processes only numeric IDs and inter-industry purchases.
    The industries table grows with the purchases table, so a sort-merge join is used at any size.
    """
    records = stage(typed_lines(deduplicate_responses(responses)))
    industries = stage(
        filter_accepted(get_latest_deliveries(_totals(records), KEY))
        .selectExpr(
            "*", "double(intermediate) + compensation + surplus + taxes AS output"
        )
        .filter("compensation != 0 AND output > 0")
        .selectExpr(
            *KEY, "response_id", "output", "compensation / output AS direct_share"
        )
        .selectExpr("*", "monotonically_increasing_id() AS id")
    )
    suppliers = industries.selectExpr("year", "naics AS row_code", "id AS source")
    buyers = industries.selectExpr(
        "response_id", "year", "naics AS col_code", "id AS target", "output"
    )
    purchases = stage(
        drop_nulls(records, ["row_code", "value"])
        .join(suppliers.hint("merge"), ["year", "row_code"])
        .join(buyers.hint("merge"), ["response_id", "year", "col_code"])
        .selectExpr("source", "target", "value / output AS coefficient")
    )
    shares = propagate(industries, purchases, "direct_share", tiers)
    return shares.selectExpr(*KEY, "direct_share", "total AS total_share")
