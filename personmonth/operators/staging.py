"""Checkpointing and staging of intermediate results so that they survive executor loss."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from personmonth.session import get_shared_folder
from personmonth.sources.storage import Folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty subfolder of the shared folder that lasts until the application ends."""
    return Folder(spark, get_shared_folder(spark)).temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitions and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Prefer this to :func:`materialize` for large tables that benefit from column pruning or
    predicate pushdown. It also gives the planner the actual size. A checkpoint keeps the size
    estimate, which grows with iterative self-joins until it can no longer be computed.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for iterative use, keeping its partitioning; unpersist on exit."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no writes are left running.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
