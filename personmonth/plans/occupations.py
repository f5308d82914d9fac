"""Map occupation codes across classification vintages and reconstruct their wages.

A *target* is an occupation in the latest vintage. A code that was split maps to several targets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.columns import drop_nulls
from personmonth.operators.components import connected_components
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.reshape import unpivot, distinct_values_across_columns
from personmonth.operators.staging import materialize
from personmonth.plans.survey import MEASURES

# Crosswalk columns from oldest to newest, and the last survey year of each superseded vintage.
VINTAGES = ("soc00", "oes10", "soc10", "oes18", "oes19")
VINTAGE_LAST_YEARS = (2009, 2011, 2016, 2018)


def code_links(new_crosswalk: DataFrame, old_crosswalk: DataFrame) -> DataFrame:
    """Join the crosswalks on ``soc10``, returning one row per target and mapping path."""
    new_links = (
        new_crosswalk.filter("oes19 IS NOT NULL")
        .select("oes19", "oes18", "soc10")
        .distinct()
    )
    old_links = old_crosswalk.select("soc10", "oes10", "soc00").distinct()
    return new_links.join(old_links, "soc10", "left").selectExpr(
        "oes19 AS target", *VINTAGES
    )


def code_sets(links: DataFrame) -> DataFrame:
    """Return the distinct ``(target, occ_code)`` pairs across all vintages."""
    return distinct_values_across_columns(links, VINTAGES, "occ_code", keys=["target"])


def aggregate_by_code(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum employment and wage bill by code, year and sector, skipping rows with a null measure.

    Pre-aggregating keeps a dominant occupation from skewing the later join to targets.
    """
    agg_exprs = named_columns(tot_emp="sum(tot_emp)", wage_bill="sum(wage_bill)")
    return (
        _with_wage_bill(panel).groupBy(*by, "occ_code", "year", "naics").agg(*agg_exprs)
    )


def compute_wages_from_totals(
    totals: DataFrame, target_codes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute employment and mean wage per target, year, sector and any ``by`` columns."""
    return _sum_wages(totals.join(target_codes, "occ_code"), [*by, "target"])


def wages(panel: DataFrame, target_codes: DataFrame) -> DataFrame:
    """Compute employment and employment-weighted mean wage by target, year and sector.

    Each of a target's codes is counted in full in every year, so summing employment across targets
    double-counts it. Use :func:`vintage_aware_wages` for additive totals.
    """
    return compute_wages_from_totals(aggregate_by_code(panel), target_codes)


def compute_pooled_wages(panel: DataFrame) -> DataFrame:
    """Compute :func:`wages` for a panel already filtered to a single target's codes."""
    return _sum_wages(_with_wage_bill(panel), [])


def compute_area_wages(
    usable_estimates: DataFrame, target_codes: DataFrame
) -> DataFrame:
    """Compute :func:`wages` separately for each area."""
    return compute_wages_from_totals(
        _with_wage_bill(usable_estimates), target_codes, by=["area_id"]
    )


def _with_wage_bill(df: DataFrame) -> DataFrame:
    return drop_nulls(df, MEASURES).selectExpr(
        "*", "double(tot_emp) * a_mean AS wage_bill"
    )


def _sum_wages(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = named_columns(
        tot_emp="sum(tot_emp)", a_mean="try_divide(sum(wage_bill), sum(tot_emp))"
    )
    return totals.groupBy(*keys, "year", "naics").agg(*agg_exprs)


def vintage_aware_wages(panel: DataFrame, links: DataFrame) -> DataFrame:
    """Compute wages from each year's vintage only, allocating split codes equally among targets."""
    by_vintage = unpivot(
        links, ["target"], "vintage", "occ_code", {v: v for v in VINTAGES}
    )
    mappings = by_vintage.filter("occ_code IS NOT NULL").distinct()
    target_counts = mappings.groupBy("vintage", "occ_code").agg(
        *named_columns(n_targets="count(*)")
    )
    when_clauses = (
        f"WHEN year <= {last_year} THEN '{v}'"
        for v, last_year in zip(VINTAGES, VINTAGE_LAST_YEARS)
    )
    vintage_expr = f"CASE {' '.join(when_clauses)} ELSE '{VINTAGES[-1]}' END"
    employment_expr = "sum(tot_emp / n_targets)"
    mean_wage_expr = f"try_divide(sum(wage_bill / n_targets), {employment_expr})"
    return (
        aggregate_by_code(panel)
        .select("*", *named_columns(vintage=vintage_expr))
        .join(target_counts, ["vintage", "occ_code"])
        .join(mappings, ["vintage", "occ_code"])
        .groupBy("target", "year", "naics")
        .agg(*named_columns(tot_emp=employment_expr, a_mean=mean_wage_expr))
    )


def build_code_families(target_codes: DataFrame) -> DataFrame:
    """Group codes connected by splits and merges into families, identified by their smallest code.

    A family covers the same work in every vintage, so its totals are comparable across years.
    """
    target_codes = materialize(target_codes)
    components = connected_components(
        target_codes.selectExpr("target AS a", "occ_code AS b")
    )
    codes = materialize(
        target_codes.groupBy("occ_code")
        .agg(*named_columns(is_target="bool_or(target = occ_code)"))
        .join(components.withColumnRenamed("node", "occ_code"), "occ_code", "left")
        .selectExpr("occ_code", "is_target", "coalesce(component, occ_code) AS family")
    )
    family_sizes = codes.groupBy("family").agg(
        *named_columns(n_codes="count(*)", n_targets="count_if(is_target)")
    )
    with_sizes = codes.join(prepare_lookup(family_sizes), "family")
    return with_sizes.select("occ_code", "family", "n_codes", "n_targets")
