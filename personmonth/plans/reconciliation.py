"""Reconcile the workbooks, KLEMS and the use table into one consistent set of industry accounts.

The sources overlap but never match exactly, so part of the difference between the two costing
methods comes from their inputs. Reconciliation removes that part in two steps:

1. Compute a consensus for each item: the median of its source values, ignoring zeros unless no
   source reports a nonzero value.
2. Enforce each accounting identity with a weighted least-squares adjustment (Stone, Champernowne
   and Meade, 1942). Larger items are adjusted more, and items reported by several sources less.
   An unreported item is imputed if it is the only one missing from its identity. A negative
   imputed input is floored at 0, and the difference is distributed across the other items.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from personmonth.functions.numbers import floor_at_zero
from personmonth.functions.sql import named_columns
from personmonth.functions.text import recode
from personmonth.operators.columns import drop_nulls
from personmonth.operators.staging import materialize
from personmonth.plans import costs, use_table
from personmonth.plans.klems import IDENTITIES, KEY, LABELS, RATIOS
from personmonth.settings import DEFAULTS, SECTOR_RANGE_KEYS, CostSettings

ITEMS = tuple(LABELS)

# Purchased inputs cannot be negative. Value added and its components can, due to losses and subsidies.
NON_NEGATIVE_ITEMS = ("energy", "materials", "services", "intermediate")

# Items reported by each source. The use table's taxes exclude taxes on products and subsidies, so
# they are not comparable with the other sources.
SOURCE_ITEMS = {
    "accounts": ("compensation", "surplus", "taxes", "value_added"),
    "klems": ITEMS,
    "use": ("compensation", "surplus", "intermediate"),
}


def reconcile(
    workbook_accounts: DataFrame,
    klems_deliveries: DataFrame,
    use_deliveries: DataFrame,
    recodes: Mapping[str, str] = SECTOR_RANGE_KEYS,
) -> DataFrame:
    """Return balanced accounts for every year and industry covered by any source.

    The inputs are keyed by year and full industry key, with nulls for unreported items.
    ``wages`` preserves the workbooks' wage share of compensation. ``largest_adjustment`` is the
    maximum absolute difference between a source value and its balanced value, in millions of dollars.
    """
    with_wage_share = workbook_accounts.select(
        "*", *named_columns(wage_share="try_divide(wages, compensation)")
    )
    source_values = (
        _normalize_source(with_wage_share, "accounts", recodes, "wage_share")
        .unionByName(
            _normalize_source(klems_deliveries, "klems", recodes),
            allowMissingColumns=True,
        )
        .unionByName(
            _normalize_source(use_deliveries, "use", recodes), allowMissingColumns=True
        )
    )
    measure_cols = [
        name for name in source_values.columns if name not in (*KEY, "source")
    ]
    source_names_sql = ", ".join(
        f"if(bool_or(source = '{name}'), '{name}', NULL)" for name in SOURCE_ITEMS
    )
    merged = source_values.groupBy(*KEY).agg(
        *named_columns(
            sources=f"concat_ws(',', {source_names_sql})",
            **{name: f"avg({name})" for name in measure_cols},
        )
    )
    nonzero_cols = named_columns(
        **{f"{item}_readings": _sorted_nonzero_values_expr(item) for item in ITEMS}
    )
    consensus_cols = named_columns(
        **{f"{item}_agreed": _consensus_expr(item) for item in ITEMS}
    )
    with_consensus = merged.select("*", *nonzero_cols).select("*", *consensus_cols)
    imputed_exprs, balanced_exprs = {}, {}
    for total, components in IDENTITIES.items():
        signs = {total: -1} | dict.fromkeys(components, 1)
        imputed_exprs |= {
            f"{item}_filled": _imputed_item_expr(item, signs) for item in signs
        }
        balanced_exprs |= {item: _balanced_item_expr(item, signs) for item in signs}
    imputed = with_consensus.select("*", *named_columns(**imputed_exprs))
    adjustments_sql = ", ".join(
        f"abs({item} - {column})"
        for item in ITEMS
        for column in _get_source_columns(item)
    )
    return imputed.select("*", *named_columns(**balanced_exprs)).select(
        *KEY,
        "sources",
        *named_columns(wages="compensation * wage_share"),
        *ITEMS,
        *named_columns(
            gross_output="value_added + intermediate",
            largest_adjustment=f"greatest({adjustments_sql})",
        ),
    )


def compute_reconciled_costs(
    wages: DataFrame,
    multipliers: DataFrame,
    balanced_accounts: DataFrame,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Compute both cost estimates from the balanced accounts, so they differ only by method.

    Sectors with any missing factor are excluded, along with their employment.
    """
    ratio_exprs = {
        **use_table.RATIOS,
        **RATIOS,
        "l_w": "try_divide(compensation, wages)",
    }
    factors = materialize(balanced_accounts.select(*KEY, *named_columns(**ratio_exprs)))
    yearly_factors = costs.yearly_factors(
        multipliers, use_table.filter_by_industry(factors, settings.benchmark)
    )
    complete_factors = drop_nulls(factors)
    sector_factors = costs.sector_factors(
        complete_factors.select(*KEY, "l_w"), complete_factors
    )
    return costs.compute_costs(
        wages, yearly_factors, sector_factors, replace(settings, denominator="costed")
    )


def _normalize_source(
    df: DataFrame, source: str, recodes: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    item_exprs = {
        f"{source}_{item}": f"double({item})" for item in SOURCE_ITEMS[source]
    }
    return df.select(
        "year",
        *named_columns(
            naics=recode("naics", recodes), source=f"'{source}'", **item_exprs
        ),
        *extra_cols,
    )


def _get_source_columns(item: str) -> list[str]:
    return [
        f"{source}_{item}" for source, items in SOURCE_ITEMS.items() if item in items
    ]


def _sorted_nonzero_values_expr(item: str) -> str:
    """Build SQL for an array of an item's nonzero source values in ascending order."""
    return f"sort_array(filter(array({', '.join(_get_source_columns(item))}), reading -> reading != 0))"


def _consensus_expr(item: str) -> str:
    values_col = f"{item}_readings"
    lower_median = f"get({values_col}, int((size({values_col}) - 1) / 2))"
    upper_median = f"get({values_col}, int(size({values_col}) / 2))"
    return f"coalesce(({lower_median} + {upper_median}) / 2, {', '.join(_get_source_columns(item))})"


def _imputed_item_expr(item: str, signs: Mapping[str, int]) -> str:
    """Build SQL for an item's consensus, falling back to the value implied by its identity."""
    other_items_sum = " + ".join(
        f"{sign} * {name}_agreed" for name, sign in signs.items() if name != item
    )
    value_expr = f"coalesce({item}_agreed, {-signs[item]} * ({other_items_sum}))"
    return floor_at_zero(value_expr) if item in NON_NEGATIVE_ITEMS else value_expr


def _balanced_item_expr(item: str, signs: Mapping[str, int]) -> str:
    """Build SQL that adjusts an item by its share of the residual (components minus total)."""
    variances = {
        name: f"abs({name}_filled) / greatest(size({name}_readings), 1)"
        for name in signs
    }
    residual = " + ".join(f"{sign} * {name}_filled" for name, sign in signs.items())
    share = f"try_divide({variances[item]}, {' + '.join(variances.values())})"
    value_expr = f"{item}_filled + coalesce({-signs[item]} * ({residual}) * {share}, 0)"
    return floor_at_zero(value_expr) if item in NON_NEGATIVE_ITEMS else value_expr
