"""Survey estimates by area and their revision history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.operators.history import build_scd2_history
from personmonth.operators.ranking import first_per_group
from personmonth.plans.survey import MEASURES

KEY = ("area_id", "year", "naics", "own_code", "occ_code")
NEWEST_FIRST = "released_at DESC, row_id DESC"
SCHEMA = (
    "row_id bigint, area_id bigint, year int, naics string, own_code string, occ_code string, "
    "released_at timestamp, tot_emp bigint, a_mean bigint, mean_prse double, usable boolean"
)

# Government rows and occupation group subtotals would distort any sum over estimates.
_USABLE_CONDITION = (
    "tot_emp > 0 AND a_mean > 0 AND naics != '99' AND NOT endswith(occ_code, '0000')"
)


def select_candidates(accepted_rows: DataFrame) -> DataFrame:
    """Project accepted survey rows to :data:`SCHEMA`, keeping revisions and duplicates."""
    usable_expr = f"coalesce({_USABLE_CONDITION}, false) AS usable"
    return accepted_rows.selectExpr(
        "row_id", *KEY, "released_at", *MEASURES, "mean_prse", usable_expr
    )


def get_latest_estimates(accepted_rows: DataFrame) -> DataFrame:
    """Return the latest release of each estimate, even if its values are suppressed."""
    return first_per_group(select_candidates(accepted_rows), KEY, NEWEST_FIRST)


def build_revision_history(accepted_rows: DataFrame) -> DataFrame:
    """Build each estimate's SCD Type 2 history, with a new version whenever a measure changes."""
    releases = accepted_rows.select("row_id", *KEY, "released_at", *MEASURES)
    history = build_scd2_history(releases, KEY, "released_at", "row_id", MEASURES)
    return history.select(
        "row_id", *KEY, "version", *MEASURES, "valid_from", "valid_to"
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``, for reproducing point-in-time results."""
    has_started = F.col("valid_from") <= timestamp
    return history.filter(
        has_started & (F.col("valid_to").isNull() | (F.col("valid_to") > timestamp))
    )
