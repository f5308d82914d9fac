"""Tests for labor share across supplier tiers, using synthetic API responses."""

import re

import pytest

from personmonth.plans.use_table import compute_supply_chain_labor_share
from tests.builders import make_timestamp, make_df, industry_body, use_records
from tests.comparing import assert_same_rows, get_physical_plan


def column(buyer, purchases=(), year=2010, pay=50):
    """Build the use table records for a purchasing industry with a gross output of 100."""
    totals = {"intermediate": 100 - pay, "compensation": pay, "surplus": 0, "taxes": 0}
    return use_records(buyer, year, purchases, **totals)


def make_use_responses_df(spark, *columns):
    rows = [
        (n, make_timestamp(n), 200, industry_body(records))
        for n, records in enumerate(columns)
    ]
    return make_df(spark, rows, "use_responses")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is checkpointed or written."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


def test_purchases_are_not_reshuffled_per_tier(spark, either_join, stored_plans):
    responses_df = make_use_responses_df(
        spark, column("1", [("2", 50)]), column("2", [("1", 50)])
    )
    shares_df = compute_supply_chain_labor_share(responses_df, tiers=3)
    assert_same_rows(shares_df, [(2010, "1", 0.5, 0.9375), (2010, "2", 0.5, 0.9375)])
    shuffle_pattern = r"\) Exchange\nInput .*coefficient.*\nArguments: .*\), (\w+),"
    shuffle_origins = re.findall(shuffle_pattern, "".join(stored_plans))
    assert shuffle_origins and "ENSURE_REQUIREMENTS" not in shuffle_origins
    assert sum("InMemoryTableScan" in plan for plan in stored_plans) == 3


def test_uses_only_latest_purchases_between_industries_in_same_year(spark):
    purchases = [
        ("2", 30),
        ("2", 30),
        ("2", -20),
        ("2", "(NA)"),
        ("3", 9),
        ("4", 9),
        (None, 9),
    ]
    responses_df = make_use_responses_df(
        spark,
        column("1", [("2", 99)]),
        column("1", purchases),
        column("2", pay=25),
        column("3", [("2", 10)], year=2011),
        column("4", [("2", 10)], pay=0),
    )
    expected = [(2010, "1", 0.5, 0.6), (2010, "2", 0.25, 0.25), (2011, "3", 0.5, 0.5)]
    assert_same_rows(
        compute_supply_chain_labor_share(responses_df.union(responses_df), tiers=2),
        expected,
    )
