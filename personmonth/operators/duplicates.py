"""Skew-tolerant deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return one row per distinct combination of ``keys`` (all columns by default).

    In batch queries Spark partially deduplicates before the shuffle. In streaming queries it sends
    every duplicate to the task holding that key's state, so each Arrow batch is deduplicated first.
    """
    key_cols = list(keys or df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "#", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("#", "min")]
            )
            yield batch.take(first_indices["#_min"].combine_chunks())

    prefiltered_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return prefiltered_df.dropDuplicates(key_cols)
