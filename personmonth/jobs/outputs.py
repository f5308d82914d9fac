"""Job output layout: one subfolder per table, with rejected rows under ``quarantine``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from personmonth.operators.columns import enforce_schema
from personmonth.operators.staging import run_concurrently
from personmonth.schemas import HANDOFF_TABLES
from personmonth.sources.csv_tables import read_csv, write_csv
from personmonth.sources.storage import Folder
from personmonth.sources.tables import write_table

QUARANTINE = "quarantine"


def write_quarantine(output: Folder, **rejects: DataFrame) -> None:
    """Write rejected rows to one Parquet table per keyword, overwriting any existing table."""
    run_concurrently(output.spark, *_build_quarantine_writers(output, rejects))


def read_quarantine(output: Folder, name: str) -> DataFrame:
    """Read the rejected rows that a job quarantined under ``name``."""
    return output.spark.read.parquet((output / QUARANTINE / name).path)


def write_handoff(
    output: Folder, name: str, rows: DataFrame, sort: bool = False, **rejects: DataFrame
) -> DataFrame:
    """Write a CSV handoff table for downstream jobs, quarantine its rejects and read it back.

    A table keyed by year is written as a single sorted file. A table keyed by year and industry
    may span multiple files and is sorted only if ``sort`` is true.
    """
    table = enforce_schema(rows, HANDOFF_TABLES[name])
    keys = [key for key in ("year", "naics") if key in table.columns]
    is_yearly = keys == ["year"]
    writer = partial(
        write_csv, table, output / name, keys if sort or is_yearly else (), is_yearly
    )
    run_concurrently(output.spark, writer, *_build_quarantine_writers(output, rejects))
    return read_handoff(output, name)


def read_handoff(folder: Folder, name: str) -> DataFrame:
    """Read a CSV handoff table with its declared schema."""
    return read_csv(folder / name, HANDOFF_TABLES[name])


def _build_quarantine_writers(
    output: Folder, rejects: dict[str, DataFrame]
) -> list[Callable]:
    folder = output / QUARANTINE
    return [partial(write_table, rows, folder / name) for name, rows in rejects.items()]
