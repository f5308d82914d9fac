"""Readers and writers for the Parquet tables used by the jobs."""

import re

from pyspark.sql import DataFrame, DataFrameWriter

from personmonth.schemas import INPUT_TABLES
from personmonth.sources.storage import Folder

# Below this many bytes per core, a table has fewer row groups than there are cores.
SMALL_TABLE_BYTES_PER_CORE = 4 * 1024 * 1024
_MAX_REPARTITION_BYTES = 128 * 1024 * 1024
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# Small tables are repartitioned by ID, or by keys that avoid a shuffle in the next aggregation.
_REPARTITION_KEYS = {"survey_rows": ("occ_code", "naics")}

# Marker file indicating that a job finished writing a table and all accompanying outputs.
COMPLETION_MARKER = "_COMPLETE"

# Matches the entry names expected in an output table's folder.
_OUTPUT_FILE_PATTERN = re.compile(
    rf"\.?(part-[0-9]+-|_SUCCESS|_temporary|{COMPLETION_MARKER}).*"
)


def get_table_folder(tables: Folder, name: str) -> Folder:
    """Return the location of an input table: a single Parquet file or a folder of them."""
    return tables / f"{name}.parquet"


def read_table(tables: Folder, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return tables.spark.read.schema(INPUT_TABLES[name]).parquet(
        get_table_folder(tables, name).path
    )


def read_for_decoding(tables: Folder, name: str) -> DataFrame:
    """Read an input table that is expensive to decode, partitioned to use all cores."""
    return repartition_if_small(read_table(tables, name), tables, name)


def read_stream(
    tables: Folder, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream.

    Each micro-batch reads whole files up to ``bytes_per_batch``, by default one full task per core.
    """
    spark = tables.spark
    max_bytes = (
        bytes_per_batch or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    stream_df = spark.readStream.load(
        # The file source treats a plain path as a folder. A glob also matches a single file.
        get_table_folder(tables, f"{{{name}}}").path,
        format="parquet",
        schema=INPUT_TABLES[name],
        maxBytesPerTrigger=max_bytes,
        # By default, Spark skips files last modified more than a week before the newest one.
        maxFileAge="36500d",
    )
    return repartition_if_small(stream_df, tables, name)


def repartition_if_small(rows: DataFrame, tables: Folder, name: str) -> DataFrame:
    """Repartition a small table so that expensive downstream work does not run in a single task.

    Larger tables keep their scan partitioning to avoid a shuffle before aggregation.
    """
    cores = tables.spark.sparkContext.defaultParallelism
    n_files, n_bytes = get_table_folder(tables, name).usage()
    if n_files < cores and n_bytes < min(
        cores * SMALL_TABLE_BYTES_PER_CORE, _MAX_REPARTITION_BYTES
    ):
        return rows.repartition(cores, *_REPARTITION_KEYS.get(name, rows.columns[:1]))
    return rows


def create_overwrite_writer(rows: DataFrame, folder: Folder) -> DataFrameWriter:
    """Return an overwrite-mode writer, failing if the folder has anything but previous output."""
    if not all(map(_OUTPUT_FILE_PATTERN.fullmatch, folder.names())):
        raise FileExistsError(
            f"{folder.path} holds something other than earlier output"
        )
    return rows.write.mode("overwrite")


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and read the table back."""
    create_overwrite_writer(rows, folder).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
