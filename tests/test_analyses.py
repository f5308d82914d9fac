"""Tests for queries with no SQL equivalent, using brute-force references or accuracy bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from personmonth.model import CostModel
from personmonth.plans import klems, use_table, wage_models
from personmonth.queries import accounts, costs, overhead, wages
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def get_reference_result(name: str, tables: str) -> pd.DataFrame:
    return run_reference_sql(name, tables).to_pandas()


def get_usable_estimates(tables: str) -> pd.DataFrame:
    return (
        get_reference_result("current_estimates", tables)
        .query("usable")
        .astype({"tot_emp": int})
    )


def test_raking_matches_brute_force(spark, tables):
    cells = (
        get_usable_estimates(tables)
        .groupby(["year", "area_id", "naics"])
        .tot_emp.sum()
        .to_dict()
    )
    expected = [
        (*key, cells[key], value)
        for key, value in brute_force.rake_cells(cells).items()
    ]
    assert_same_rows(wages.employment_raking(spark, tables), expected)


def test_area_wage_levels_match_dense_least_squares(spark, tables):
    expected = []
    for year, group in get_usable_estimates(tables).groupby("year"):
        observations = list(
            zip(group.area_id, group.occ_code, np.log(group.a_mean), group.tot_emp)
        )
        expected += [
            (int(year), area_id, weight, math.exp(effect))
            for area_id, weight, effect in brute_force.unit_effects(observations)
        ]
    assert_same_rows(wages.area_wage_levels(spark, tables), expected, tolerance=1e-8)


def test_supply_chain_labor_share_matches_naive_iteration(spark, tables, either_join):
    records = defaultdict(lambda: defaultdict(list))
    for response_id, _, timestamp, year, *record in collect_rows(
        run_reference_sql("use_records", tables)
    ):
        supplier, label, buyer, value = record
        records[year, buyer][timestamp, response_id].append((supplier, label, value))
    totals = (
        get_reference_result("use_totals", tables).set_index(["year", "naics"]).dropna()
    )
    totals["output"] = totals[list(use_table.LABELS)].sum(axis=1)
    totals = totals.query("compensation != 0 and output > 0")
    output = totals.output.to_dict()
    direct_shares = shares = (totals.compensation / totals.output).to_dict()
    for _ in range(10):
        shares = {
            key: direct_shares[key]
            + sum(
                value / output[key] * shares[key[0], supplier]
                for supplier, _, value in records[key][max(records[key])]
                if value is not None and (key[0], supplier) in shares
            )
            for key in direct_shares
        }
    expected = [(*key, direct_shares[key], shares[key]) for key in direct_shares]
    assert_same_rows(overhead.supply_chain_labor_share(spark, tables), expected)


def test_label_suggestions_match_brute_force(spark, tables):
    codes = (
        get_reference_result("industry_code_map", tables)
        .groupby("industry")
        .naics.min()
        .to_dict()
    )
    unmatched_labels = set(
        get_reference_result("value_added_panel", tables).industry
    ) - set(codes)
    expected = {label: (None, None, None) for label in unmatched_labels}
    pairs = brute_force.close_pairs(unmatched_labels, codes)
    for label, match, distance in sorted(
        pairs, key=lambda p: (p[2], codes[p[1]]), reverse=True
    ):
        expected[label] = match, codes[match], distance
    assert pairs
    result_df = accounts.industry_label_suggestions(spark, tables)
    assert_same_rows(
        result_df, [(label, *suggestion) for label, suggestion in expected.items()]
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, tables):
    survey_pdf = get_reference_result("survey_clean_rows", tables).dropna(
        subset="a_mean"
    )
    groups = {
        key: sorted(group.a_mean)
        for key, group in survey_pdf.groupby(["year", "naics"])
    }
    result_rows = collect_rows(wages.approx_wage_quantiles(spark, tables))
    assert {row[:2]: row[2] for row in result_rows} == {
        key: len(group) for key, group in groups.items()
    }
    for year, naics, n_rows, *quantiles in result_rows:
        assert quantiles == sorted(quantiles)
        for probability, wage in zip((0.1, 0.5, 0.9), quantiles):
            left, right = (
                bisect_fn(groups[year, naics], wage)
                for bisect_fn in (bisect_left, bisect_right)
            )
            rank_tolerance = 0.002 * n_rows + 1
            assert left < right
            assert (
                left + 1 - rank_tolerance
                <= probability * n_rows
                <= right + rank_tolerance
            )


def test_approximate_area_counts_are_within_three_percent(spark, tables):
    survey_pdf = get_reference_result("survey_clean_rows", tables).dropna(
        subset="a_mean"
    )
    periods_pdf = pd.concat(
        [
            survey_pdf.assign(period=survey_pdf.year.astype(str)),
            survey_pdf.assign(period="all"),
        ]
    )
    exact_counts = periods_pdf.groupby(["occ_code", "period"]).area_id.agg(
        ["size", "nunique"]
    )
    result_pdf = (
        wages.approx_area_counts(spark, tables)
        .toPandas()
        .set_index(["occ_code", "period"])
    )
    assert result_pdf.n_rows.to_dict() == exact_counts["size"].to_dict()
    assert result_pdf.n_areas.to_dict() == pytest.approx(
        exact_counts["nunique"].to_dict(), rel=0.03
    )


def test_industry_cluster_inertia_is_near_optimal(spark, tables):
    ratios = (
        get_reference_result("klems_ratios", tables)
        .dropna()
        .groupby("naics")[list(klems.RATIOS)]
    )
    points = (ratios.mean() - ratios.mean().mean()) / ratios.mean().std(ddof=0)
    result_pdf = overhead.industry_cost_clusters(spark, tables).toPandas()
    result_pdf = result_pdf.set_index("naics").sort_index()
    centroids = points.groupby(result_pdf.cluster).mean()
    centroid_distances = np.linalg.norm(
        points.values[:, None] - centroids.values, axis=2
    )
    assert result_pdf.n_years.to_dict() == ratios.size().to_dict()
    assert list(centroids.index) == list(range(5))
    assert result_pdf.distance.values == pytest.approx(
        centroid_distances[range(len(result_pdf)), result_pdf.cluster], abs=1e-9
    )
    assert (centroid_distances.argmin(1) == result_pdf.cluster).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 1.1 * brute_force.min_kmeans_inertia(
        points.values, 5
    )


def test_every_cost_estimate_has_valid_bootstrap_interval(spark, odd_dir):
    result_df = costs.cost_bootstrap_intervals(spark, odd_dir)
    estimates_pdf = get_reference_result("monthly_cost_aggregate", odd_dir).dropna()
    expected = zip(
        estimates_pdf.target,
        estimates_pdf.year,
        estimates_pdf.cost_aggregate,
        [True] * len(estimates_pdf),
    )
    is_valid_expr = "cost_low <= cost_high AND cost_high < double('inf')"
    assert_same_rows(
        result_df.selectExpr("target", "year", "cost_aggregate", is_valid_expr),
        expected,
    )


def test_bootstrap_intervals_approximate_brute_force_resampling(spark, sample_dir):
    panel_pdf = get_reference_result("survey_panel", sample_dir).dropna()
    groups = panel_pdf.merge(
        get_reference_result("occupation_code_sets", sample_dir)
    ).groupby(["target", "year"])
    sizes, within_tolerance = groups.size(), Counter()
    for row in costs.cost_bootstrap_intervals(spark, sample_dir).collect():
        assert row.n_rows == sizes[row.target, row.year]
        if row.n_rows == 1:
            assert row.cost_low == row.cost_aggregate == row.cost_high
        if row.n_rows >= 30:
            group = groups.get_group((row.target, row.year))
            weights = group.tot_emp.values
            values = group.a_mean.values
            cost_factor = row.cost_aggregate / np.average(values, weights=weights)
            low, high = cost_factor * brute_force.bootstrap_interval(weights, values)
            within_tolerance[
                max(abs(row.cost_low - low), abs(row.cost_high - high))
                <= (high - low) / 4
            ] += 1
    assert within_tolerance[True] >= 0.98 * within_tolerance.total() > 10


def test_imputation_outperforms_occupation_mean_baseline_on_masked_wages(
    spark, sample_dir
):
    estimates_df = CostModel(spark, sample_dir).current_estimates
    masked_df = estimates_df.withColumn(
        "a_mean", F.expr("if(row_id % 10 = 3, NULL, a_mean)")
    )
    imputation = wage_models.impute_wages(masked_df)
    wages_pdf = get_reference_result("current_estimates", sample_dir).query(
        "a_mean > 0"
    )
    wages_pdf = wages_pdf.merge(imputation.wages.drop("a_mean").toPandas()).eval(
        "truth = log(a_mean)"
    )
    observed_pdf = wages_pdf.query("not imputed")
    occupation_means = observed_pdf.groupby("occ_code").truth.mean()
    baseline = wages_pdf.occ_code.map(occupation_means).fillna(
        observed_pdf.truth.mean()
    )
    predictions_pdf = pd.DataFrame(
        {"model": np.log(wages_pdf.predicted_wage), "baseline": baseline}
    )
    rmse = (predictions_pdf.sub(wages_pdf.truth, axis=0) ** 2).groupby(
        wages_pdf.imputed
    ).mean() ** 0.5
    assert (rmse.model < 0.95 * rmse.baseline).all(), rmse
    holdout_metrics = imputation.held_out_error.first()
    assert holdout_metrics.n_held_out == pytest.approx(len(observed_pdf) / 10, rel=0.1)
    assert holdout_metrics.log_wage_rmse == pytest.approx(rmse.model[True], rel=0.3)


def test_imputation_fills_only_missing_wages(spark, odd_dir):
    result_rows = wages.suppressed_wage_imputation(spark, odd_dir).collect()
    expected = run_reference_sql("current_estimates", odd_dir).select(
        ["row_id", "a_mean"]
    )
    assert_same_rows([row[:2] for row in result_rows], expected)
    for _, wage, is_imputed, predicted_wage, filled_wage in result_rows:
        assert 0 < predicted_wage < math.inf
        assert (is_imputed, filled_wage) == (
            (True, predicted_wage) if wage is None else (False, wage)
        )
