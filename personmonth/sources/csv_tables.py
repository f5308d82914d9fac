"""Read and write CSV tables with lossless round trips.

Spark's defaults would trim whitespace, escape quotes with a backslash, split records at quoted line
breaks and read empty strings as null.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from personmonth.operators.ranking import sort_rows
from personmonth.sources.storage import Folder
from personmonth.sources.tables import create_overwrite_writer

# Multiline CSV files are not splittable, so cap the file size to limit the work per task.
MAX_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    folder: Folder,
    sort_by: Sequence[str] = (),
    single_file: bool = False,
    quote_all: bool = False,
) -> None:
    """Write CSV files with headers, overwriting any existing output.

    With ``sort_by``, the rows are globally sorted when the files are read in filename order.
    ``single_file`` uses one task and is meant for tables with a row per year. With ``quote_all``,
    nulls and empty strings are indistinguishable in the output.
    """
    if single_file:
        rows = rows.repartition(1)
    if sort_by:
        rows = sort_rows(rows, sort_by, within_partitions=single_file)
    writer = create_overwrite_writer(rows, folder).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    writer.csv(folder.path, quoteAll=quote_all, lineSep="\n", **_CSV_OPTIONS)


def read_csv(folder: Folder, schema: str) -> DataFrame:
    """Read a CSV file or folder, failing on a header mismatch or a malformed record."""
    return folder.spark.read.csv(
        folder.path,
        schema=schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        # Use a sentinel that matches no real value, not even "". Unquoted empty fields stay null.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
