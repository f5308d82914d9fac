"""Tests for reconciling industry accounts across the three sources."""

import pytest

from personmonth.model import CostModel
from personmonth.plans import klems
from personmonth.plans.reconciliation import (
    ITEMS,
    NON_NEGATIVE_ITEMS,
    reconcile,
    compute_reconciled_costs,
)
from personmonth.queries import costs
from personmonth.settings import SECTOR_RANGE_KEYS
from tests.builders import make_df
from tests.comparing import run_reference_sql, collect_rows

SOURCE_SCHEMA = "year int, naics string, wages double, " + ", ".join(
    f"{item} double" for item in ITEMS
)
CONSISTENT_ACCOUNTS = {
    "compensation": 60.0,
    "surplus": 30.0,
    "taxes": 10.0,
    "value_added": 100.0,
    "energy": 5.0,
    "materials": 15.0,
    "services": 30.0,
    "intermediate": 50.0,
}


def reconcile_industry(spark, *sources: dict | None) -> dict:
    """Reconcile one industry's accounts from its workbook, KLEMS and use table values."""
    key = {"year": 2010, "naics": "31MF"}
    [row] = reconcile(
        *(make_df(spark, [key | s] if s else [], SOURCE_SCHEMA) for s in sources)
    ).collect()
    return row.asDict()


def items(row: dict) -> dict:
    return {item: row[item] for item in ITEMS}


def test_consistent_sources_are_not_adjusted(spark):
    row = reconcile_industry(
        spark,
        CONSISTENT_ACCOUNTS | {"wages": 48.0},
        CONSISTENT_ACCOUNTS,
        CONSISTENT_ACCOUNTS | {"taxes": 7.0},
    )
    assert items(row) == CONSISTENT_ACCOUNTS
    assert (row["naics"], row["sources"]) == ("31-33", "accounts,klems,use")
    assert (row["wages"], row["gross_output"], row["largest_adjustment"]) == (
        48,
        150,
        0,
    )


@pytest.mark.parametrize("stray", [0.0, 600.0])
def test_single_outlier_is_overridden_and_reported(spark, stray):
    row = reconcile_industry(
        spark,
        CONSISTENT_ACCOUNTS,
        CONSISTENT_ACCOUNTS | {"compensation": stray},
        CONSISTENT_ACCOUNTS,
    )
    assert items(row) == CONSISTENT_ACCOUNTS
    assert row["largest_adjustment"] == abs(stray - 60)


def test_accounting_identity_residual_is_allocated_proportionally(spark):
    row = reconcile_industry(
        spark, None, CONSISTENT_ACCOUNTS | {"value_added": 150.0}, None
    )
    adjusted = {
        "compensation": 72.0,
        "surplus": 36.0,
        "taxes": 12.0,
        "value_added": 120.0,
    }
    assert items(row) == pytest.approx(CONSISTENT_ACCOUNTS | adjusted)


def test_single_missing_item_is_derived_and_multiple_stay_null(spark):
    incomplete = CONSISTENT_ACCOUNTS | {"energy": None, "value_added": None}
    assert (
        items(reconcile_industry(spark, None, incomplete, None)) == CONSISTENT_ACCOUNTS
    )
    populated = {
        item
        for item, value in items(
            reconcile_industry(spark, None, None, CONSISTENT_ACCOUNTS)
        ).items()
        if value
    }
    assert populated == {"compensation", "surplus", "intermediate"}


def test_negative_input_is_clamped_to_zero_and_residual_is_reallocated(spark):
    row = reconcile_industry(
        spark, None, CONSISTENT_ACCOUNTS | {"energy": None, "intermediate": 30.0}, None
    )
    adjusted = {
        "energy": 0.0,
        "materials": 12.0,
        "services": 24.0,
        "intermediate": 36.0,
    }
    assert items(row) == pytest.approx(CONSISTENT_ACCOUNTS | adjusted)


def test_both_reconciled_costs_match_manual_calculation(spark):
    accounts = [
        CONSISTENT_ACCOUNTS | {"naics": "5415", "wages": 50.0},
        CONSISTENT_ACCOUNTS | {"naics": "54", "wages": 48.0},
        CONSISTENT_ACCOUNTS
        | {"naics": "51", "wages": 40.0, "taxes": -6.0, "surplus": 25.0},
        CONSISTENT_ACCOUNTS | {"naics": "52"},
    ]
    wages = [
        (2010, "54", 30, 96_000.0),
        (2010, "51", 10, 48_000.0),
        (2010, "52", 40, 60_000.0),
    ]
    result = compute_reconciled_costs(
        make_df(spark, wages, "year int, naics string, tot_emp bigint, a_mean double"),
        make_df(spark, [(2010, 1.5)], "year int, salary_to_total_compensation double"),
        make_df(spark, [row | {"year": 2010} for row in accounts], SOURCE_SCHEMA),
    )
    aggregate = 6000 * 1.5 * (1 + 90 / 60)
    by_industry = (
        30 * 8000 * 1.25 * (1 + 75 / 60) + 10 * 4000 * 1.5 * (1 + 60 / 60)
    ) / 40
    assert (
        collect_rows(result)
        == [(2010, aggregate, by_industry)]
        == [(2010, 22_500, 19_875)]
    )


def test_sample_accounts_balance_and_match_sources_within_tolerance(spark, sample_dir):
    reconciled = CostModel(spark, sample_dir).reconciled_accounts.toPandas()
    reconciled = reconciled.set_index(list(klems.KEY))
    assert reconciled.index.is_unique
    assert reconciled[list(NON_NEGATIVE_ITEMS)].min(axis=None) >= 0
    for total, components in klems.IDENTITIES.items():
        residual = (
            reconciled[list(components)].sum(axis=1, skipna=False) - reconciled[total]
        )
        assert residual.abs().max() < 1e-8
    for source in ("klems_accounts", "use_totals"):
        reported = run_reference_sql(source, sample_dir).to_pandas()
        reported = reported.replace({"naics": SECTOR_RANGE_KEYS}).set_index(
            list(klems.KEY)
        )
        relative_diff = (
            reconciled.compensation[reported.index] / reported.compensation - 1
        )
        assert relative_diff.abs().quantile(0.9) < 0.02


def test_reconciled_costs_match_corrected_costs_within_tolerance(spark, sample_dir):
    reconciled = costs.reconciled_monthly_costs(spark, sample_dir).toPandas()
    reference = run_reference_sql("cost_by_industry_corrected", sample_dir).to_pandas()
    merged = reconciled.merge(reference, on=["target", "year"]).dropna()
    assert len(merged) > 0.8 * len(reference)
    assert (
        merged.cost_by_industry_x / merged.cost_by_industry_y - 1
    ).abs().median() < 0.01
