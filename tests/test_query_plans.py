"""Physical plan tests for query scalability."""

import re

import pytest

from personmonth.model import CostModel
from personmonth.operators.joins import BROADCAST_LIMIT_SETTING, prepare_lookup
from personmonth.queries.catalog import QUERIES
from personmonth.sources import tables
from tests.comparing import get_physical_plan

LAZY_QUERIES = (
    "cost_growth_index",
    "cost_by_industry_corrected",
    "method_gap_ranking",
    "vintage_aware_wages",
    "wage_gap_interpolation",
    "weighted_wage_percentiles",
    "estimates_as_of",
    "account_values",
    "inherited_compensation_factors",
    "reconciled_industry_accounts",
    "quarterly_series_growth",
)


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES_PER_CORE", 0)


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_are_lazy_distributed_and_jvm_only(spark, sample_dir, name):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup(name, "building a plan")
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)
    assert get_job_ids(name) == []


def test_both_cost_methods_share_one_pruned_survey_scan(spark, sample_dir):
    plan = get_physical_plan(CostModel(spark, sample_dir).occupation_costs)
    [read_schema] = re.findall(
        r"survey_rows\.parquet.*?ReadSchema: (.*?)\n", plan, re.DOTALL
    )
    assert not re.search("row_id|area_id|a_median|mean_prse", read_schema)


def test_target_code_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(CostModel(spark, sample_dir).target_wages)
    assert re.search(r"PushedFilters: .*In\(occ_code, \[15-1256", plan)


def test_cell_range_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(CostModel(spark, sample_dir).value_added_panel)
    filters = re.findall("PushedFilters: (.*)", plan)
    assert len(filters) == 3
    assert all("GreaterThanOrEqual(row_no" in pushed for pushed in filters)


def test_estimates_apply_window_group_limit_before_single_shuffle(spark, sample_dir):
    operators = get_plan_operators(CostModel(spark, sample_dir).current_estimates)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_response_records_are_aggregated_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(CostModel(spark, sample_dir).klems_ratios)
    assert (
        operators.index("Generate")
        < operators.index("HashAggregate")
        < operators.index("Exchange")
    )


@pytest.mark.parametrize(
    "name",
    [
        "series_annual_means",
        "all_benefits_multipliers",
        "quarterly_series_growth",
        "frequent_klems_labels",
        "yearly_factors",
    ],
)
def test_deduplication_does_not_shuffle_response_bodies(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


def test_series_observations_shuffle_only_duplicate_responses(spark, sample_dir):
    operators = get_plan_operators(QUERIES["series_observations"](spark, sample_dir))
    assert operators.count("Exchange") == 1
    assert operators[: operators.index("Exchange")].count("BroadcastHashJoin") == 2


def test_area_costs_shuffle_only_to_aggregate(spark, odd_dir):
    operators = get_plan_operators(CostModel(spark, odd_dir).area_costs)
    assert (operators.count("Exchange"), operators.count("BroadcastHashJoin")) == (3, 3)


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).selectExpr(
        "if(id % 4 = 0, id % 1000, 0) AS id", "id AS number"
    )
    joined_df = df.join(prepare_lookup(df.groupBy("id").count()), "id")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)
