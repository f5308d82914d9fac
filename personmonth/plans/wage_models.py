"""Wage models that control for changes in survey coverage."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.additive_model import fit_and_predict
from personmonth.operators.fixed_effects import fit_unit_effects
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.raking import rake
from personmonth.operators.staging import stage
from personmonth.plans import estimates

# Terms of the log-wage model, in fitting order. Occupation is refitted last because its initial
# means are confounded with year, area and sector effects.
WAGE_MODEL_TERMS = (
    ("occ_code",),
    ("year", "naics", "own_code"),
    ("area_id",),
    ("occ_code",),
)

HOLDOUT_PERCENT = 10


class ImputationResult(NamedTuple):
    """Estimates with missing wages imputed, and a single row of holdout error metrics."""

    wages: DataFrame
    held_out_error: DataFrame


def rake_employment(usable_estimates: DataFrame, iterations: int = 10) -> DataFrame:
    """Rake each year's employment towards the mean annual totals of each area and sector."""
    cells = stage(
        usable_estimates.groupBy("year", "area_id", "naics").agg(
            *named_columns(tot_emp="sum(tot_emp)")
        )
    )
    yearly_mean_expr = "sum(tot_emp) / count(DISTINCT year)"
    sector_margins = cells.groupBy("naics").agg(
        *named_columns(column_total=yearly_mean_expr)
    )
    area_margins = cells.groupBy("area_id").agg(
        *named_columns(row_total=yearly_mean_expr)
    )
    with_margins = cells.join(prepare_lookup(sector_margins), "naics").join(
        area_margins, "area_id"
    )
    raked = rake(with_margins, "year", "area_id", "naics", "tot_emp", iterations)
    return raked.selectExpr(*cells.columns, "raked AS raked_emp")


def compute_area_wage_levels(usable_estimates: DataFrame) -> DataFrame:
    """Compute each area's wage index, controlling for occupation, where 1 is the year's average."""
    model_cols = named_columns(
        period="year",
        unit="area_id",
        item="occ_code",
        value="ln(a_mean)",
        weight="tot_emp",
    )
    return fit_unit_effects(usable_estimates.select(*model_cols)).select(
        *named_columns(
            year="period", area_id="unit", tot_emp="weight", wage_level="exp(effect)"
        )
    )


def impute_wages(current_estimates: DataFrame) -> ImputationResult:
    """Predict each estimate's wage from its key columns and impute suppressed wages.

    The model is trained on all published wages. A validation model, fitted in the same passes,
    excludes a 10% holdout set and is evaluated on it.
    """
    model_input = stage(current_estimates.select("row_id", *estimates.KEY, "a_mean"))
    log_wage_expr = "if(a_mean > 0, ln(a_mean), NULL)"
    is_holdout = f"pmod(xxhash64({', '.join(estimates.KEY)}), 100) < {HOLDOUT_PERCENT}"
    targets = {
        "fit": log_wage_expr,
        "blind_fit": f"if({is_holdout}, NULL, {log_wage_expr})",
    }
    predictions = fit_and_predict(model_input, targets, WAGE_MODEL_TERMS)
    imputation_cols = named_columns(
        imputed="a_mean IS NULL",
        predicted_wage="exp(fit)",
        filled_wage="coalesce(double(a_mean), exp(fit))",
    )
    error_metrics = named_columns(
        n_held_out=f"count({log_wage_expr})",
        log_wage_rmse=f"sqrt(avg(pow({log_wage_expr} - blind_fit, 2)))",
        log_wage_spread=f"stddev_pop({log_wage_expr})",
    )
    wages = predictions.select("row_id", "a_mean", *imputation_cols)
    return ImputationResult(wages, predictions.filter(is_holdout).agg(*error_metrics))
