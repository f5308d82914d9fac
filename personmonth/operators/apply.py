"""Apply user-defined functions to rows or groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches for input and output."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for output_rows in batched(func(input_rows), rows_per_batch):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def expand_rows(
    df: DataFrame,
    keys: Sequence[str],
    input_exprs: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Flat-map each row to zero or more rows, for example a file to its records.

    ``func`` receives the values of ``input_exprs`` and yields tuples matching ``schema``. The input
    row's ``keys`` are prepended to each output row.
    """
    n_keys = len(keys)

    def expand_partition(input_rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in input_rows:
            key = row[:n_keys]
            for output_row in func(*row[n_keys:]):
                yield key + output_row

    dtypes = dict(df.dtypes)
    argument_exprs = [f"{expr} AS argument_{i}" for i, expr in enumerate(input_exprs)]
    output_schema = ", ".join([*(f"{key} {dtypes[key]}" for key in keys), schema])
    return map_rows(
        df.selectExpr(*keys, *argument_exprs),
        expand_partition,
        output_schema,
        rows_per_batch,
    )


def transform_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each group with the rows produced by ``func``, evaluated entirely in the JVM.

    ``func`` receives the group's non-key columns as a sorted array of structs and returns an array
    of structs. Each group is collected into a single value, so the keys must bound the group size,
    as they do for a yearly time series.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias("rows")
    )
    return grouped_df.select(*keys, F.inline(func(F.col("rows"))))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Like :func:`transform_groups`, but apply a pandas function whose output matches ``schema``."""
    key_names = list(keys)

    def apply_to_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return func(group.drop(columns=key_names)).assign(**dict(zip(key_names, key)))

    output_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    # Cost scales with the number of groups, so prevent AQE from coalescing partitions by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(apply_to_group, output_schema)
    )
