"""Build slowly changing dimension (SCD Type 2) history from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.ranking import first_per_group

_INTRADAY_WINDOW = "PARTITION BY subject, day ORDER BY valid_from"
_FULL_DAY_WINDOW = (
    f"{_INTRADAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_CROSS_DAY_WINDOW = "PARTITION BY subject ORDER BY day"


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return rows that change a tracked column, with ``version``, ``valid_from`` and ``valid_to``.

    Keys and values use null-safe equality. Among rows with the same key and timestamp, the one
    with the greatest ``tiebreak_col`` is kept.

    Windows are partitioned by day to limit skew from hot keys. Changes are detected within each
    day, then one row per day carries version numbers and values across days.
    """
    observations_df = first_per_group(
        df, [*keys, timestamp_col], f"{tiebreak_col} DESC"
    ).select(
        *named_columns(
            subject=f"struct({', '.join(keys)})",
            day=f"coalesce(unix_seconds({timestamp_col}) div 86400, 0)",
            valid_from=timestamp_col,
            state=f"struct({', '.join(tracked_cols)})",
            origin=tiebreak_col,
        )
    )
    changes_df = (
        observations_df.selectExpr(
            "*", f"state <=> lag(state) OVER ({_INTRADAY_WINDOW}) AS unchanged"
        )
        .filter("NOT unchanged")
        .selectExpr(
            "subject",
            "day",
            f"""struct(
                origin, state, valid_from,
                row_number() OVER ({_INTRADAY_WINDOW}) - 1 AS step,
                lead(valid_from) OVER ({_INTRADAY_WINDOW}) AS replaced_at
            ) AS change""",
            f"count(*) OVER ({_FULL_DAY_WINDOW}) - 1 AS n_later",
            f"last(state) OVER ({_FULL_DAY_WINDOW}) AS closing",
        )
    )
    is_new_version = f"NOT change.state <=> lag(closing) OVER ({_CROSS_DAY_WINDOW})"
    first_change_time = "if(opens, change.valid_from, change.replaced_at)"
    cross_day_cols = named_columns(
        opening_version=f"sum(int(opens) + n_later) OVER ({_CROSS_DAY_WINDOW}) - n_later",
        next_change=f"lead({first_change_time}) IGNORE NULLS OVER ({_CROSS_DAY_WINDOW})",
    )
    daily_df = (
        changes_df.filter("change.step = 0")
        .select("*", *named_columns(opens=is_new_version))
        .select("*", *cross_day_cols)
    )
    intraday_df = changes_df.filter("n_later > 0").selectExpr(
        "subject", "day", "change AS one_of_many"
    )
    return (
        daily_df.join(intraday_df, ["subject", "day"], "left")
        .selectExpr("*", "coalesce(one_of_many, change) AS entry")
        .filter("opens OR entry.step > 0")
        .selectExpr(
            "subject.*",
            f"entry.origin AS {tiebreak_col}",
            "entry.state.*",
            "int(opening_version + entry.step) AS version",
            "entry.valid_from",
            "coalesce(entry.replaced_at, next_change) AS valid_to",
        )
    )
