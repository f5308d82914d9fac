"""Tests for both costing methods and their code mappings, using hand-calculated results."""

from dataclasses import replace

import pytest

from personmonth.model import CostModel
from personmonth.operators.staging import materialize
from personmonth.plans import cost_analysis, costs, industries, occupations
from personmonth.settings import DEFAULTS, CostSettings
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows

WAGES_SCHEMA = "year int, naics string, tot_emp bigint, a_mean double"
MULTIPLIERS_SCHEMA = "year int, salary_to_total_compensation double"
BENCHMARK_SCHEMA = "year int, ti_coe double, gos_coe double, top_coe double"
FACTORS_SCHEMA = "year int, naics string, l_w double"
RATIOS_SCHEMA = (
    "year int, naics string, top_coe double, gos_coe double, enepsi_coe double"
)

# Synthetic inputs small enough to verify by hand. The aggregate cost is an exact rounding tie.
MINIMAL_INPUTS = {
    "wages": [
        (1, "54", 60, 120_000.0),
        (1, "31-33", 30, 96_000.0),
        (1, "48-49", 10, 72_000.0),
    ],
    "multipliers": [(1, 1.5)],
    "benchmark": [(1, 0.5, 0.25, 0.125)],
    "factors": [(1, "54", 1.25), (1, "31-33", 1.5)],
    "ratios": [(1, "54", -0.125, 0.25, 0.5), (1, "31MF", 0.125, 0.5, 0.375)],
}


def compute_minimal_costs(
    spark, settings: CostSettings = DEFAULTS, **overrides
) -> list[tuple]:
    schemas = (
        WAGES_SCHEMA,
        MULTIPLIERS_SCHEMA,
        BENCHMARK_SCHEMA,
        FACTORS_SCHEMA,
        RATIOS_SCHEMA,
    )
    wages_df, multipliers_df, benchmark_df, factors_df, ratios_df = (
        make_df(spark, rows, schema)
        for rows, schema in zip((MINIMAL_INPUTS | overrides).values(), schemas)
    )
    yearly_factors_df = costs.yearly_factors(multipliers_df, benchmark_df)
    sector_factors_df = costs.sector_factors(factors_df, ratios_df)
    return collect_rows(
        costs.compute_costs(
            wages_df, yearly_factors_df, sector_factors_df, settings
        ).drop("year")
    )


def test_official_software_developer_data_reproduces_known_costs(spark):
    # US totals for 2008 and 2019, with the factors for those years.
    wages = [
        (2008, "all", 860_400, 78_389_841_900 / 860_400),
        (2019, "all", 1_386_150, 155_181_792_700 / 1_386_150),
    ]
    multipliers = [(2008, 1.3920630018529958), (2019, 1.4300918593601522)]
    benchmark = [
        (2008, 0.6723882093442952, 0.18707974065904687, 0.00931755898669875),
        (2019, 0.3711816720257235, 0.19792422985167513, 0.006738797842547453),
    ]
    yearly_factors_df = costs.yearly_factors(
        make_df(spark, multipliers, MULTIPLIERS_SCHEMA),
        make_df(spark, benchmark, BENCHMARK_SCHEMA),
    )
    result_rows = costs.aggregate_costs(
        make_df(spark, wages, WAGES_SCHEMA), yearly_factors_df
    ).collect()
    assert {row.year: round(row.cost_aggregate) for row in result_rows} == {
        2008: 19_751,
        2019: 21_025,
    }


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        pytest.param({}, [(25_312, 14_583)], id="defaults"),
        pytest.param(
            {"settings": replace(DEFAULTS, denominator="costed")},
            [(25_312, 21_875)],
            id="costed workers only",
        ),
        pytest.param(
            {"ratios": [*MINIMAL_INPUTS["ratios"], (1, "31-33", 0.125, 0.5, 0.375)]},
            [(25_312, 22_583)],
            id="manufacturing recoded",
        ),
        pytest.param(
            {"settings": replace(DEFAULTS, periods_per_year=1)},
            [(303_750, 175_000)],
            id="yearly",
        ),
        pytest.param(
            {"factors": [*MINIMAL_INPUTS["factors"], (1, "54", 1.0)]},
            [(25_312, 15_750)],
            id="repeated factor",
        ),
        pytest.param(
            {"benchmark": [(1, 0.5, 0.25, -0.75)]}, [(13_500, 14_583)], id="subsidy"
        ),
        pytest.param(
            {"benchmark": [(1, None, 0.25, 0.0)]}, [(None, 14_583)], id="null ratio"
        ),
        pytest.param(
            {"factors": [*MINIMAL_INPUTS["factors"], (1, "54", None)]},
            [(25_312, None)],
            id="null factor",
        ),
        pytest.param(
            {"factors": [(1, "54", 1.25), (1, "31-33", None)]},
            [(25_312, 14_583)],
            id="null factor of an uncosted sector",
        ),
        pytest.param(
            {"wages": [*MINIMAL_INPUTS["wages"], (1, "22", 0, None)]},
            [(None, 14_583)],
            id="null wage",
        ),
        pytest.param({"multipliers": [(2, 1.5)]}, [], id="year without multiplier"),
        pytest.param({"ratios": []}, [], id="nothing costed"),
    ],
)
def test_both_costing_methods_on_minimal_inputs(spark, changes, expected):
    assert compute_minimal_costs(spark, **changes) == expected


def test_doubling_wages_doubles_both_costs(spark, odd_dir):
    model = CostModel(spark, odd_dir)
    factors = model.factors.stored()
    wages_df = materialize(model.occupation_wages)

    def compute_unrounded_costs(df, scale: int):
        costs_df = costs.aggregate_costs(df, factors.yearly).join(
            costs.industry_costs(df, factors.sectors), ["target", "year"]
        )
        scaled_cols = costs_df.cost_aggregate * scale, costs_df.cost_by_industry * scale
        return costs_df.select("target", "year", *scaled_cols)

    doubled_df = wages_df.withColumn("a_mean", wages_df.a_mean * 2)
    assert_same_rows(
        compute_unrounded_costs(doubled_df, 1), compute_unrounded_costs(wages_df, 2)
    )


def test_code_sets_follow_soc10_links_for_one_hop(spark):
    new_crosswalk = [
        {"oes19": "T", "oes18": "a", "soc10": "b", "soc18": "ignored"},
        {"oes19": "U", "oes18": "a"},
        {"oes18": "orphan", "soc10": "b"},
    ]
    old_crosswalk = [
        {"soc10": "b", "oes10": "c", "soc00": "d"},
        {"soc10": "d", "soc00": "e"},
        {"oes10": "f"},
    ]
    links_df = occupations.code_links(
        make_df(spark, new_crosswalk, "crosswalk_new"),
        make_df(spark, old_crosswalk, "crosswalk_old"),
    )
    assert_same_rows(
        occupations.code_sets(links_df), [*zip("TTTTT", "Tabcd"), *zip("UU", "Ua")]
    )


def test_code_map_keeps_first_line_per_code_unless_key_is_preferred(spark):
    rows = [(2, "48TX", "Transport (A,Q)"), (1, "48B", "Tours"), (0, "48", None)]
    industry_list_df = make_df(spark, rows, "industry_list")
    assert collect_rows(industries.build_code_map(industry_list_df)) == [
        ("48", "Tours")
    ]
    assert collect_rows(industries.build_code_map(industry_list_df, ["48TX"])) == [
        ("48", "Transport")
    ]


def test_negative_wage_swaps_benchmark_sensitivity_bounds(spark):
    aggregate_df = make_df(
        spark,
        [("T", 1, -12.0, 1.0, -2.0)],
        "target string, year int, mean_wage double, multiplier double, cost_aggregate double",
    )
    ratios_df = make_df(
        spark,
        [(1, ti_coe, 0.0, 0.0) for ti_coe in (0.0, 1.0, 2.0, 9.0, None)],
        BENCHMARK_SCHEMA,
    )
    result_df = cost_analysis.compute_benchmark_sensitivity(aggregate_df, ratios_df)
    assert collect_rows(result_df) == [("T", 1, 4, -10, -2.5, -1)]


@pytest.mark.parametrize("change", [{"denominator": "some"}, {"periods_per_year": 0}])
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        CostSettings(**change)
