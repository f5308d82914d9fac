"""Tests for the distributed algorithms against brute-force references on adversarial inputs."""

import math
import statistics
from collections import defaultdict
from itertools import accumulate, groupby, product
from random import Random

import numpy as np
import pytest

from personmonth.operators import bootstrap, clustering, quantiles
from personmonth.operators.additive_model import fit_and_predict
from personmonth.operators.components import connected_components
from personmonth.operators.fixed_effects import fit_unit_effects
from personmonth.operators.fuzzy import find_fuzzy_matches
from personmonth.operators.history import build_scd2_history
from personmonth.operators.propagation import propagate
from tests import brute_force
from tests.builders import make_timestamp, make_df
from tests.comparing import assert_same_rows, collect_rows


def test_quantiles_are_exact_across_distributions(spark, either_join):
    rng = Random(1)
    groups = {
        "wide": [(-1) ** i * rng.randrange(2 ** rng.randrange(50)) for i in range(400)],
        "narrow": [10**9 + rng.randrange(30) for _ in range(301)],
        "equal": [7] * 10,
        "pair": [-1, 1],
        "single": [0],
    }
    rows = [
        (key, value, rng.choice([1, 1, 5, 10**15]))
        for key in groups
        for value in groups[key]
    ]
    df = make_df(spark, [*rows, ("pair", None, 1)], "key string, n bigint, w bigint")

    def compute_expected_percentiles(key: str) -> tuple:
        values, weights = zip(*sorted(row[1:] for row in rows if row[0] == key))
        cumulative = list(zip(values, accumulate(weights)))
        total = sum(weights)
        percentiles = [
            min(v for v, w in cumulative if 100 * w >= p * total)
            for p in (0, 10, 50, 100)
        ]
        return key, total, *percentiles

    result_df = quantiles.weighted_percentiles(df, ["key"], "n", "w", [0, 10, 50, 100])
    assert_same_rows(result_df, map(compute_expected_percentiles, groups))
    medians = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        quantiles.exact_median(df, ["key"], "n", "middle"), medians, tolerance=0
    )


def test_dense_band_is_refined_to_max_sorted_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 10)
    values = [
        1.99,
        *(2 + i * 1e-11 for i in range(3000)),
        2.01,
        -5.0,
        0.0,
        math.inf,
        7.0,
    ]
    df = make_df(spark, [(1, value) for value in values], "g int, x double")
    result_df = quantiles.range_and_median(df, ["g"], "x")
    assert collect_rows(result_df) == [
        (1, 3006, -5.0, statistics.median(values), math.inf)
    ]
    band_counts_df = (
        spark.read.parquet(*result_df.inputFiles())
        .groupBy("outer_passed", "band")
        .count()
    )
    assert band_counts_df.filter("count > 10").isEmpty()


def test_scd2_versions_span_day_boundaries(spark, either_join):
    rng = Random(2)
    rows = [
        (
            key,
            make_timestamp(rng.randrange(-8, 40) / 4, 1970),
            seq,
            rng.choice([1, 1, 1, 2, None]),
        )
        for seq, key in enumerate(
            rng.choices([None, *range(12)], [40, *range(1, 13)], k=500)
        )
    ]
    timelines, expected = defaultdict(dict), []
    for key, timestamp, seq, value in rows:
        timelines[key][timestamp] = seq, value
    for key, timeline in timelines.items():
        changes = [
            next(run)
            for _, run in groupby(sorted(timeline.items()), lambda event: event[1][1])
        ]
        end_times = [timestamp for timestamp, _ in changes[1:]] + [None]
        expected += [
            (key, *record, version, valid_from, valid_to)
            for version, ((valid_from, record), valid_to) in enumerate(
                zip(changes, end_times), 1
            )
        ]
    df = make_df(
        spark, rows + rows[:50], "key int, seen timestamp, number int, value int"
    )
    assert_same_rows(
        build_scd2_history(df, ["key"], "seen", "number", ["value"]), expected
    )


@pytest.mark.parametrize("edges_per_chunk", [1, 10_000])
def test_connected_components_on_chains_stars_and_cycles(spark, edges_per_chunk):
    chain = Random(3).sample(range(200), 200)
    graphs = {
        1: [*zip(chain, chain[1:]), (300, 300)],
        2: [
            *((500, leaf) for leaf in range(100, 400)),
            (1, 2),
            (2, 3),
            (3, 1),
            (2, 1),
            (8, 9),
        ],
    }
    edges_df = make_df(
        spark, [(g, *edge) for g in graphs for edge in graphs[g]], "g int, a int, b int"
    )
    expected = [
        (g, node, component_id)
        for g in graphs
        for node, component_id in brute_force.find_connected_components(
            graphs[g]
        ).items()
        if node != component_id
    ]
    assert_same_rows(connected_components(edges_df, ["g"], edges_per_chunk), expected)


@pytest.mark.parametrize("max_pairs_per_bucket", [2, 4096])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(
    spark, max_pairs_per_bucket
):
    rng = Random(4)

    def generate_labels() -> set[str]:
        alphabet = "ab é\U0001f600"
        words = {"".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(130)}
        return {
            template % word
            for word in words
            for template in ("%s", "%s services", "Other %s, n.e.s.")
        }

    unmatched_labels = generate_labels()
    reference_labels = generate_labels()
    result_df = find_fuzzy_matches(
        make_df(spark, zip(unmatched_labels), "a string"),
        make_df(spark, zip(reference_labels), "b string"),
        max_pairs_per_bucket,
    )
    assert_same_rows(
        result_df, brute_force.close_pairs(unmatched_labels, reference_labels)
    )


def test_fuzzy_matching_handles_edits_in_long_common_prefixes_and_suffixes(spark):
    rng = Random(9)

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", "e", "\U0001f600"])
            + text[pos + rng.randrange(2) :]
        )

    reference_labels = [
        f"Other \U0001f600 makers {i} and their services" for i in range(70, 130)
    ]
    unmatched_labels = {mutate(mutate(text)) for text in reference_labels * 3} | {
        mutate(mutate(mutate(reference_labels[0])))
    }
    result_df = find_fuzzy_matches(
        make_df(spark, zip(unmatched_labels), "a string"),
        make_df(spark, zip(reference_labels), "b string"),
        20,
    )
    assert_same_rows(
        result_df, brute_force.close_pairs(unmatched_labels, reference_labels)
    )


def test_unit_effects_on_chains_disconnected_components_and_isolated_units(
    spark, either_join
):
    rng = Random(5)
    edges_by_period = {
        1: [(unit, f"c{unit + step}") for unit in range(7) for step in (0, 1)],
        2: [
            *product(range(3), "abc"),
            *product(range(3, 6), "de"),
            (0, "a"),
            (6, "y"),
            (6, "z"),
        ],
        3: [(0, "a")],
    }
    rows_by_period = {
        period: [
            (*edge, rng.gauss(11, 0.4), rng.choice([1, 30, 5000])) for edge in edges
        ]
        for period, edges in edges_by_period.items()
    }
    df = make_df(
        spark,
        [(period, *row) for period in rows_by_period for row in rows_by_period[period]],
        "period int, unit int, item string, value double, weight bigint",
    )
    expected = [
        (period, unit, weight, math.exp(effect))
        for period in rows_by_period
        for unit, weight, effect in brute_force.unit_effects(rows_by_period[period])
    ]
    result_df = fit_unit_effects(df).selectExpr(
        "period", "unit", "weight", "exp(effect)"
    )
    assert_same_rows(result_df, expected, tolerance=1e-7)


def test_long_chain_attached_to_dense_core_is_solved_by_elimination(spark):
    rng = Random(6)
    chain = [(unit, unit + step) for unit in range(400) for step in (0, 1)]
    edges = [*chain, *product(range(400, 406), repeat=2), (500, 500)]
    rows = [(*edge, rng.gauss(11, 0.1), rng.choice([1, 30, 5000])) for edge in edges]
    df = make_df(spark, rows, "unit int, item int, value double, weight bigint")
    result_df = fit_unit_effects(df.selectExpr("1 AS period", "*"), patience=2)
    expected = [
        (*unit_and_weight, math.exp(effect))
        for *unit_and_weight, effect in brute_force.unit_effects(rows)
    ]
    assert_same_rows(
        result_df.selectExpr("unit", "weight", "exp(effect)"), expected, tolerance=1e-7
    )


def test_additive_model_fits_effects_and_predicts_mean_for_unseen_levels(spark):
    effects = {"x": 0.0, "y": 4.0, None: 8.0}
    train_rows = [(a, b, effects[a] + b) for a, b in product(effects, range(3))] * 100
    df = make_df(
        spark,
        [*train_rows, ("y", 2, None), ("new", 9, None)],
        "a string, b int, value double",
    )
    scored_df = fit_and_predict(
        df, {"fit": "value", "blind": "double(NULL)"}, [["a"], ["b"]]
    )
    unlabeled_df = scored_df.filter("value IS NULL").select("a", "fit", "blind")
    assert_same_rows(
        unlabeled_df, [("y", 6.0, None), ("new", 5.0, None)], tolerance=0.01
    )


def cluster(spark, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    standardized_df = clustering.standardize(
        make_df(spark, points.tolist(), "x double, y double"), ["x", "y"]
    )
    result = np.array(collect_rows(clustering.k_means(standardized_df, ["x", "y"], 5)))
    return result[:, :2], result[:, 2].astype(int), result[:, 3]


@pytest.mark.parametrize("shape", ["even", "heavy_tails", "one_far_point"])
def test_k_means_inertia_is_near_optimal(spark, shape):
    rng = np.random.default_rng(6)
    raw_points = {
        "even": rng.random((600, 2)),
        "heavy_tails": rng.standard_cauchy((600, 2)),
        "one_far_point": np.vstack([rng.normal(size=(600, 2)), [1e7, 1e7]]),
    }[shape]
    points, cluster_ids, distances = cluster(spark, raw_points)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), cluster_ids], abs=1e-9
    )
    assert (centroid_distances.argmin(1) == cluster_ids).mean() >= 0.98
    assert (distances**2).sum() <= 1.1 * brute_force.min_kmeans_inertia(
        points, 5, starts=50
    )


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark):
    raw_points = np.array([(0.1, 0.1)] * 3 + [(0.1000001, 0.1), (9.0, 0.1), (9.0, 0.1)])
    points, cluster_ids, distances = cluster(spark, raw_points)
    assert sorted(set(cluster_ids)) == [0, 1, 2]
    assert not points[:, 1].any()
    assert distances == pytest.approx(0, abs=1e-12)


def test_bootstrap_resamples_small_groups_row_by_row(spark):
    pairs_df = spark.range(6000).selectExpr("id div 2 AS key", "id", "id % 2 AS v")
    result_df = bootstrap.weighted_mean_intervals(pairs_df, ["key"], "v", "1", ["id"])
    assert collect_rows(result_df.groupBy("low", "high").count()) == [(0, 1, 3000)]


@pytest.mark.parametrize("chunk_size", [30, 4096])
def test_bootstrap_intervals_are_accurate_and_deterministic(
    spark, configure, chunk_size
):
    rng = np.random.default_rng(8)
    groups = {
        key: (rng.integers(1, 500, size), rng.integers(20_000, 90_000, size))
        for key, size in {"one": 1, "small": 40, "large": 5000}.items()
    }
    rows = [
        (key, n, w, v) for key in groups for n, (w, v) in enumerate(zip(*groups[key]))
    ]
    df = make_df(
        spark, [*rows, ("weightless", 0, 0, 5)], "key string, n int, w bigint, v bigint"
    )

    def compute_intervals(input_df):
        columns = ["key"], "v", "w", ["key", "n"]
        return collect_rows(
            bootstrap.weighted_mean_intervals(input_df, *columns, chunk_size=chunk_size)
        )

    intervals = compute_intervals(df)
    assert ("weightless", 1, None, None) in intervals
    for key, n_rows, low, high in (row for row in intervals if row[0] in groups):
        expected = brute_force.bootstrap_interval(*groups[key], draws=2000)
        assert n_rows == len(groups[key][0])
        assert [low, high] == pytest.approx(
            expected, abs=(expected[1] - expected[0]) / 5 + 1e-9
        )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(compute_intervals(df.repartition(5)), intervals, tolerance=0)


@pytest.mark.parametrize(("rounds", "links_per_lot"), [(0, 7), (3, 7), (3, 1000)])
def test_propagation_matches_matrix_products_regardless_of_hub_splitting(
    spark, rounds, links_per_lot
):
    rng = Random(1)
    base_values = np.array([rng.random() for _ in range(60)])
    pairs = [(0, node) for node in range(50)] + [
        rng.choices(range(55), k=2) for _ in range(90)
    ]
    edges = [(*pair, rng.uniform(-0.5, 0.5)) for pair in pairs + pairs[:5]]
    matrix, totals = np.zeros((60, 60)), base_values
    for source, target, coefficient in edges:
        matrix[target, source] += coefficient
    for _ in range(rounds):
        totals = base_values + matrix @ totals
    result_df = propagate(
        make_df(spark, enumerate(base_values), "id long, own double"),
        make_df(spark, edges, "source long, target long, coefficient double"),
        "own",
        rounds,
        links_per_lot,
    )
    assert_same_rows(
        result_df, list(zip(range(60), base_values.tolist(), totals.tolist()))
    )
