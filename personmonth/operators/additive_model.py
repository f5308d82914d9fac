"""Additive regression on categorical features, fitted by backfitting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import literal, named_columns
from personmonth.operators.joins import prepare_lookup


def fit_and_predict(
    df: DataFrame,
    targets: Mapping[str, str],
    terms: Sequence[Sequence[str]],
    shrinkage: float = 2.0,
) -> DataFrame:
    """Add one prediction column per entry of ``targets``, fitted where its expression is not null.

    Each term is a set of columns, and terms are fitted in order. The effect of each level (a
    combination of column values) is its mean residual after the earlier terms, regularized by
    ``shrinkage`` pseudo-observations with zero residual. The first term is not shrunk, so the fit
    is never worse than that term's group means. Unseen levels have zero effect.

    Each term takes one aggregation over ``df``, shared by all targets, so ``df`` should be
    materialized.
    """
    means = df.agg(
        *named_columns(**{name: f"avg({expr})" for name, expr in targets.items()})
    ).first()
    predictions = {
        name: "double(NULL)" if means[name] is None else literal(means[name])
        for name in targets
    }
    scored_df = df
    for step, term in enumerate(terms):
        level_col = f"level_{step}"
        hash_args = ", ".join(f"{column}, {column} IS NULL" for column in term)
        scored_df = scored_df.selectExpr("*", f"xxhash64({hash_args}) AS {level_col}")
        prior_weight = shrinkage if step else 0.0
        effects = {
            f"{name}_{step}": _shrunk_effect(
                targets[name], predictions[name], prior_weight
            )
            for name in targets
        }
        scored_df = scored_df.join(
            prepare_lookup(scored_df.groupBy(level_col).agg(*named_columns(**effects))),
            level_col,
        )
        predictions = {
            name: f"{expr} + {name}_{step}" for name, expr in predictions.items()
        }
    return scored_df.select(*df.columns, *named_columns(**predictions))


def _shrunk_effect(target: str, prediction: str, prior_weight: float) -> str:
    return f"coalesce(try_divide(sum({target} - ({prediction})), count({target}) + {literal(prior_weight)}), 0)"
