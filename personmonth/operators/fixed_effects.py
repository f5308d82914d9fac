"""Weighted least squares with two-way fixed effects: value = unit effect + item effect.

Given the item effects, each unit effect is a mean. That leaves a linear system in the item effects,
which the conjugate gradient method solves in a few iterations, even where alternating updates
converge slowly. Cells stay partitioned by unit, and each iteration shuffles only per-item sums.

If a period's units are connected only through long chains, the iteration count grows with chain
length. When a period does not converge early, its chains are eliminated exactly before continuing.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, Row

from personmonth.functions.sql import is_in, literal, named_columns
from personmonth.operators.components import connected_components
from personmonth.operators.elimination import solve_by_elimination
from personmonth.operators.joins import prepare_lookup, choose_join_hint
from personmonth.operators.staging import cached, run_concurrently, materialize

TOLERANCE = 1e-10

# Elimination costs about as much as this many iterations.
PASSES_BEFORE_ELIMINATION = 80

# A step that changes no effect by more than this is lost to floating-point rounding.
_STAGNATION_THRESHOLD = 1e-16

_UNIT_KEYS = ["period", "unit"]
_ITEM_KEYS = ["period", "item"]
_UNIT_WINDOW = "OVER (PARTITION BY period, unit)"


def fit_unit_effects(
    df: DataFrame,
    tolerance: float = TOLERANCE,
    patience: int = PASSES_BEFORE_ELIMINATION,
) -> DataFrame:
    """Return the ``weight`` and ``effect`` of each ``unit``, fitted separately per ``period``.

    The input has ``period`` (a low-cardinality integer), ``unit``, ``item``, ``value`` and a
    positive ``weight``. Effects are comparable only among units connected through shared items, so
    they are centered to a weighted mean of 0 within each connected component.
    """
    cell_aggs = named_columns(
        weight="sum(weight)", value="sum(weight * value) / sum(weight)"
    )
    with cached(
        _partition_by_unit(df.groupBy(*_UNIT_KEYS, "item").agg(*cell_aggs))
    ) as cells_df:
        edges_df = cells_df.selectExpr(
            "period", "item AS a", f"min(item) {_UNIT_WINDOW} AS b"
        )
        item_effects_df, components_df = run_concurrently(
            df.sparkSession,
            lambda: _fit_item_effects(cells_df, tolerance, patience),
            lambda: connected_components(edges_df, by=["period"]),
        )
        unit_aggs = named_columns(
            weight="sum(weight)",
            effect="sum(weight * (value - effect)) / sum(weight)",
            node="min(item)",
        )
        units_df = materialize(
            cells_df.join(item_effects_df, _ITEM_KEYS)
            .groupBy(*_UNIT_KEYS)
            .agg(*unit_aggs)
            .join(components_df, ["period", "node"], "left")
            .selectExpr(
                *_UNIT_KEYS,
                "weight",
                "effect",
                "coalesce(component, node) AS component",
            )
        )
    mean_effect = named_columns(centre="sum(weight * effect) / sum(weight)")
    component_means_df = prepare_lookup(
        units_df.groupBy("period", "component").agg(*mean_effect)
    )
    return units_df.join(component_means_df, ["period", "component"]).selectExpr(
        *_UNIT_KEYS, "weight", "effect - centre AS effect"
    )


def _partition_by_unit(cells_df: DataFrame) -> DataFrame:
    return cells_df.repartition(*_UNIT_KEYS).sortWithinPartitions(*_UNIT_KEYS)


def _fit_item_effects(
    cells_df: DataFrame, tolerance: float, patience: int
) -> DataFrame:
    effects_df, unconverged_periods = _fit_by_conjugate_gradients(
        cells_df, tolerance, patience
    )
    if unconverged_periods:
        is_unconverged = is_in("period", unconverged_periods)
        effects_df = effects_df.filter(f"NOT {is_unconverged}").union(
            _fit_by_elimination(cells_df.filter(is_unconverged), tolerance)
        )
    return prepare_lookup(effects_df)


def _fit_by_elimination(cells_df: DataFrame, tolerance: float) -> DataFrame:
    """Fit item effects, treating cells as edges between item effects and negated unit effects."""

    def solve_reduced(edges_df: DataFrame) -> DataFrame:
        # An edge is equivalent to a unit with one cell for each endpoint.
        edge_key = "struct(least(node, other) AS low, greatest(node, other) AS high)"
        cell_cols = named_columns(
            unit=edge_key, item="node", value="gap / 2", weight="2 * weight"
        )
        endpoints_df = edges_df.select("period", *cell_cols)
        with cached(_partition_by_unit(endpoints_df)) as reduced_df:
            return _fit_by_conjugate_gradients(reduced_df, tolerance)[0].toDF(
                "period", "node", "value"
            )

    item_node = "struct(true AS is_item, if(false, unit, NULL) AS unit, item)"
    unit_node = "struct(false AS is_item, unit, if(false, item, NULL) AS item)"
    bidirectional_edges = f"stack(2, {item_node}, {unit_node}, value, {unit_node}, {item_node}, -value) AS (node, other, gap)"
    edges_df = cells_df.selectExpr(
        "period", "double(weight) AS weight", bidirectional_edges
    )
    values_df = solve_by_elimination(edges_df, ["period"], solve_reduced)
    item_values_df = values_df.filter("node.is_item").select(
        "period", "node.item", "value"
    )
    items_df = (
        cells_df.select(*_ITEM_KEYS).distinct().join(item_values_df, _ITEM_KEYS, "left")
    )
    return items_df.selectExpr(*_ITEM_KEYS, "coalesce(value, 0) AS effect")


def _fit_by_conjugate_gradients(
    cells_df: DataFrame, tolerance: float, patience: int | None = None
) -> tuple[DataFrame, list[int]]:
    """Return the item effects and the periods still unconverged after ``patience`` iterations.

    Uses item weights as the preconditioner. Periods stop updating once they converge or stagnate.
    """
    initial_state_aggs = named_columns(
        mass="double(sum(weight))",
        effect="0D",
        residual="sum(pull)",
        direction="sum(pull) / sum(weight)",
    )
    period_aggs = named_columns(
        worst="max(abs(residual) / mass)",
        size="sum(residual * residual / mass)",
        curvature="sum(direction * response)",
        response_size="sum(response * response / mass)",
        reach="max(abs(direction))",
    )
    is_active = f"worst > {tolerance} AND try_divide(size * reach, curvature) > {_STAGNATION_THRESHOLD}"
    state_df = materialize(
        _demean_by_unit(cells_df, "value").groupBy(*_ITEM_KEYS).agg(*initial_state_aggs)
    )
    apply_hint = choose_join_hint(state_df)
    active_cells_df = cells_df
    for iteration in count():
        state_df = materialize(_with_response(state_df, active_cells_df, apply_hint))
        period_stats = (
            state_df.groupBy("period").agg(*period_aggs).filter(is_active).collect()
        )
        active_periods = [row.period for row in period_stats]
        if not period_stats or iteration == patience:
            return state_df.select(*_ITEM_KEYS, "effect"), active_periods
        state_df = _conjugate_gradient_step(state_df, period_stats)
        active_cells_df = cells_df.filter(is_in("period", active_periods))


def _conjugate_gradient_step(
    state_df: DataFrame, period_stats: Sequence[Row]
) -> DataFrame:
    """Apply each period's optimal step and compute the next conjugate search direction."""
    alpha = _lookup_by_period(
        {row.period: row.size / row.curvature for row in period_stats}
    )
    beta = _lookup_by_period(
        {
            row.period: row.size * row.response_size / row.curvature**2 - 1
            for row in period_stats
        }
    )
    residual = f"residual - {alpha} * response"
    updated_cols = named_columns(
        effect=f"effect + {alpha} * direction",
        residual=residual,
        direction=f"({residual}) / mass + {beta} * direction",
    )
    return state_df.select(*_ITEM_KEYS, "mass", *updated_cols)


def _demean_by_unit(cells_df: DataFrame, value_col: str) -> DataFrame:
    """Return each cell's weighted deviation from its unit's weighted mean, as ``pull``."""
    unit_mean = f"sum(weight * {value_col}) {_UNIT_WINDOW} / sum(weight) {_UNIT_WINDOW}"
    return cells_df.selectExpr(
        *_ITEM_KEYS, "weight", f"weight * ({value_col} - {unit_mean}) AS pull"
    )


def _with_response(
    state_df: DataFrame,
    cells_df: DataFrame,
    apply_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``response``: the decrease in each residual per unit step along the search direction."""
    joined_df = cells_df.join(
        apply_hint(state_df.select(*_ITEM_KEYS, "direction")), _ITEM_KEYS
    )
    passthrough_aggs = {
        name: f"max({name})" for name in ("mass", "effect", "residual", "direction")
    }
    return (
        state_df.unionByName(
            _demean_by_unit(joined_df, "direction"), allowMissingColumns=True
        )
        .groupBy(*_ITEM_KEYS)
        .agg(*named_columns(**passthrough_aggs, response="coalesce(sum(pull), 0)"))
    )


def _lookup_by_period(values: Mapping[int, float]) -> str:
    entries = ", ".join(
        f"{period}, {literal(value)}" for period, value in values.items()
    )
    return f"coalesce(try_element_at(map({entries}), period), 0)"
