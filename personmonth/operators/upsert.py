"""Upserts into a table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.operators.joins import fits_broadcast
from personmonth.operators.ranking import first_per_group


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the latest row per key across both tables, using null-safe key equality.

    ``order_by`` must sort the latest row first. If ``updates`` is small enough to broadcast, only
    the target rows with matching keys are shuffled. ``updates`` is read several times and should
    be materialized.
    """
    if not fits_broadcast(updates):
        return first_per_group(target.unionByName(updates), keys, order_by)
    update_keys = F.broadcast(updates.select(F.struct(*keys).alias("changed_key")))
    join_condition = F.struct(*keys) == F.col("changed_key")
    candidates = target.join(update_keys, join_condition, "left_semi").unionByName(
        updates
    )
    unchanged = target.join(update_keys, join_condition, "left_anti")
    return unchanged.unionByName(first_per_group(candidates, keys, order_by))
