"""Join helpers that avoid shuffling the large side when the other side's measured size is small.

Above the size limits they fall back to shuffle joins, where adaptive query execution handles skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from personmonth.functions.sql import identifier, is_in
from personmonth.operators.staging import materialize

BROADCAST_LIMIT_SETTING = "spark.personmonth.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
MAX_IN_LIST_KEYS = 1000


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in a single scan."""
    return df.selectExpr(
        f"coalesce(sum({_struct_size_expr('', df.schema)}), 0)"
    ).first()[0]


def _struct_size_expr(prefix: str, schema: StructType) -> str:
    variable_sizes = (
        _variable_size_expr(prefix + identifier(f.name), f.dataType)
        for f in schema.fields
    )
    return " + ".join(
        [f"{8 * (len(schema.fields) + 1)}L", *filter(None, variable_sizes)]
    )


def _variable_size_expr(expr: str, data_type: DataType) -> str | None:
    """Return SQL for a value's size beyond the fixed 8 bytes per field or array element, if any."""
    match data_type:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({expr}), 0)"
        case StructType():
            return _struct_size_expr(f"{expr}.", data_type)
        case ArrayType(elementType=element_type):
            element_size = _variable_size_expr("item", element_type) or "0"
            return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + 8 + {element_size}), 0)"
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            return _variable_size_expr(f"map_entries({expr})", ArrayType(entry_type))
    return None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return estimate_size_bytes(df) <= int(limit)


def choose_join_hint(reference_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies a broadcast or merge hint based on ``reference_df``'s size.

    This lets a loop measure a fixed-size lookup table once and reuse the hint in every iteration.
    """
    hint = "broadcast" if fits_broadcast(reference_df) else "merge"
    return lambda lookup_df: lookup_df.hint(hint)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if it is small enough.

    Materializing also helps large tables: Spark cannot apply skew join optimization when the other
    side of the join comes directly from an aggregation on the join key.
    """
    materialized_df = materialize(df)
    return choose_join_hint(materialized_df)(materialized_df)


def filter_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_in_list_keys: int = MAX_IN_LIST_KEYS,
) -> DataFrame:
    """Return the rows whose ``key`` (a code or an integer) appears in ``lookup_df``.

    Short key lists become an IN filter pushed down to the file scan; longer ones use a semi join.
    """
    keys_df = lookup_df.select(key).dropna()
    key_rows = keys_df.take(max_in_list_keys + 1)
    if len(key_rows) > max_in_list_keys:
        return df.join(keys_df.distinct(), key, "left_semi").select(*df.columns)
    return df.filter(is_in(key, sorted({row[0] for row in key_rows})))
