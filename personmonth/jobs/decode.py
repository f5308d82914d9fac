"""Decode the raw files in a landing folder into the input tables used by all queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from personmonth.functions.sql import named_columns
from personmonth.jobs.ingest import (
    BOOK_KEYS,
    MEMBER_KEYS,
    extract_crosswalk_rows,
    filter_readable_rows,
    find_missing_crosswalks,
)
from personmonth.jobs.landing import RESPONSE_INPUTS
from personmonth.jobs.outputs import write_quarantine
from personmonth.operators.ranking import add_global_row_number
from personmonth.operators.staging import run_concurrently
from personmonth.schemas import INPUT_TABLES
from personmonth.settings import DEFAULTS, CostSettings
from personmonth.sources import archives, workbooks
from personmonth.sources.storage import Folder
from personmonth.sources.tables import get_table_folder

# Survey columns that are missing from some years' workbooks.
OPTIONAL_SURVEY_COLUMNS = ("own_code", "a_median", "mean_prse")

# Default area id for archives whose path has no area folder, such as "area-12".
NATIONAL_AREA = 0


def decode_deliveries(
    read_input: Callable[[str], DataFrame],
    tables: Folder,
    settings: CostSettings = DEFAULTS,
) -> None:
    """Write the decoded input tables, which must not already exist, and their quarantine tables.

    ``read_input`` loads a raw input by name, like :meth:`Landing.read`. A survey row's
    ``released_at`` is the time its archive was fetched.
    """

    def write_input_table(name: str, df: DataFrame) -> None:
        conformed_df = df.to(StructType.fromDDL(INPUT_TABLES[name]))
        conformed_df.write.parquet(get_table_folder(tables, name).path)

    def decode_survey() -> None:
        sheets_df = archives.read_survey_sheets(
            read_input("survey_archives"), OPTIONAL_SURVEY_COLUMNS
        )
        readable_df = filter_readable_rows(
            sheets_df, MEMBER_KEYS, tables, "survey_files"
        )
        write_input_table("survey_rows", _build_survey_rows(readable_df))

    def decode_crosswalks() -> None:
        ranges_df = workbooks.read_ranges(
            read_input("crosswalk_books"), ["path"], settings.crosswalks
        )
        readable_df = filter_readable_rows(
            ranges_df, ["path"], tables, "crosswalk_books"
        )
        write_quarantine(
            tables,
            crosswalk_sheets=find_missing_crosswalks(readable_df, settings.crosswalks),
        )
        crosswalks_df = extract_crosswalk_rows(readable_df, settings.crosswalks)
        for name in ("new", "old"):
            write_input_table(
                f"crosswalk_{name}", crosswalks_df.filter(f"crosswalk = '{name}'")
            )

    def decode_accounts() -> None:
        cells_df = workbooks.read_cells(read_input("account_books"), BOOK_KEYS)
        write_input_table(
            "account_cells",
            filter_readable_rows(cells_df, BOOK_KEYS, tables, "account_books"),
        )

    copy_jobs = [
        partial(write_input_table, name, read_input(name))
        for name in ("industry_list", *RESPONSE_INPUTS)
    ]
    run_concurrently(
        tables.spark, decode_survey, decode_crosswalks, decode_accounts, *copy_jobs
    )


def _build_survey_rows(sheets_df: DataFrame) -> DataFrame:
    area_id_expr = (
        "try_cast(regexp_extract(path, '(?:^|/)area-([0-9]+)/', 1) AS bigint)"
    )
    derived_cols = named_columns(
        path=f"concat(regexp_replace(path, '[^/]*$', ''), {archives.UNPACKED_PATH})",
        released_at="fetched_at",
        area_id=f"coalesce({area_id_expr}, {NATIONAL_AREA})",
        own_code="coalesce(own_code.text, string(try_cast(own_code.number AS bigint)))",
        mean_prse="mean_prse.number",
    )
    numbered_df = add_global_row_number(
        sheets_df, "row_id", ["archive_id", "member", "row_no"]
    )
    return numbered_df.select(
        "row_id", *archives.SURVEY_COLUMNS, "a_median", *derived_cols
    )
