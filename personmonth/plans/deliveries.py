"""Transformations shared by the three statistics APIs.

A *delivery* is one response's data for one subject and year, aggregated to a single row whose
``problem`` column is null if the values are valid. Responses with no records also get a row, so
results, rejected records and failed calls can all be derived from one deliveries table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from personmonth.operators.columns import drop_nulls
from personmonth.operators.ranking import first_per_group
from personmonth.sources.answers import NEWEST_FIRST

RESPONSE_COLUMNS = ("response_id", "fetched_at", "outcome")


def get_latest_deliveries(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest delivery per key. It supersedes older ones even if it is invalid."""
    return first_per_group(drop_nulls(deliveries, keys), keys, NEWEST_FIRST).drop(
        "outcome"
    )


def filter_accepted(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation."""
    return deliveries.filter("problem IS NULL")


def filter_rejected(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return invalid deliveries with a ``reason``, excluding those with no expected labels."""
    return deliveries.filter("problem != 'no_labels'").selectExpr(
        *keys, "response_id", "problem AS reason"
    )
