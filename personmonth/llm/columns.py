"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import DataFrame

from personmonth.functions.sql import identifier

# Identity and sort key for documents: the id (nulls last), then a hash of the text.
# Duplicate rows with the same id and text therefore count as one document.
DOCUMENT_KEY = (
    f"named_struct('id', coalesce(bigint(doc_id), {2**63 - 1}L), "
    "'variant', int(shiftright(xxhash64(text), 32)))"
)


def stash_columns(rows: DataFrame, **working_exprs: str) -> DataFrame:
    """Rename the input columns to positional placeholders and append the given SQL expressions."""
    placeholders = [f"given_{index}" for index in range(len(rows.columns))]
    return rows.selectExpr("*", *working_exprs.values()).toDF(
        *placeholders, *working_exprs
    )


def restore_columns(
    rows: DataFrame, original: DataFrame, /, **results: str
) -> DataFrame:
    """Undo :func:`stash_columns`. Each result replaces the same-named column or is appended."""
    names = [name.lower() for name in original.columns]
    restored = [
        f"{results.get(name.lower(), f'given_{index}')} AS {identifier(name)}"
        for index, name in enumerate(original.columns)
    ]
    added = [
        f"{sql} AS {identifier(name)}"
        for name, sql in results.items()
        if name not in names
    ]
    return rows.selectExpr(*restored, *added)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
