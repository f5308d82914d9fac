"""The landing zone for raw input files."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from personmonth.operators.ranking import add_global_row_number
from personmonth.operators.staging import run_concurrently
from personmonth.schemas import CODE_LISTING, INDUSTRY_LIST
from personmonth.sources.answers import (
    read_response_documents,
    read_response_log,
    write_response_log,
)
from personmonth.sources.csv_tables import read_csv, write_csv
from personmonth.sources.files import (
    fingerprint_folder,
    read_files_with_ids,
    read_survey_files,
    write_files_with_ids,
)
from personmonth.sources.storage import Folder
from personmonth.sources.tables import read_table

# Maps each whole-file input to its id column.
FILE_INPUTS = {
    "survey_archives": "archive_id",
    "crosswalk_books": "book_id",
    "account_books": "book_id",
}
RESPONSE_INPUTS = ("series_responses", "use_responses", "klems_responses")
RAW_INPUTS = (*FILE_INPUTS, "industry_list", *RESPONSE_INPUTS)

# Subfolder for already unpacked survey files, supplied alongside or instead of the archives.
SURVEY_FOLDERS = "survey_folders"


@dataclass(frozen=True)
class Landing:
    """A landing folder with one subfolder for each of :data:`RAW_INPUTS`.

    Archives and workbooks may be nested at any depth. API responses are stored under ``log`` as
    JSON Lines with their status, under ``documents`` as one raw body per ``.json`` file, or both.
    The industry list is CSV, under ``lines`` with line numbers or under ``codes`` as ``Key,Desc``
    ordered by key.
    """

    folder: Folder

    def read(self, name: str) -> DataFrame:
        """Read one input, with the same columns as the input table of that name."""
        source = self.folder / name
        if name == "survey_archives" and (self.folder / SURVEY_FOLDERS).exists():
            return _read_archives_and_folders(source, self.folder / SURVEY_FOLDERS)
        if name in FILE_INPUTS:
            return read_files_with_ids(source, FILE_INPUTS[name])
        return (
            _read_responses(source)
            if name in RESPONSE_INPUTS
            else _read_industry_list(source)
        )

    def fingerprints(self, name: str) -> dict[str, tuple]:
        """Return per-folder fingerprints that change whenever one of the input's files changes."""
        subfolders = (name, SURVEY_FOLDERS) if name == "survey_archives" else (name,)
        sources = [self.folder / subfolder for subfolder in subfolders]
        return {
            source.uri: fingerprint_folder(source)
            for source in sources
            if source.exists()
        }

    def restore(self, tables: Folder, names: Iterable[str] = RAW_INPUTS) -> "Landing":
        """Restore the landing folder, byte for byte, from the tables of archived raw inputs."""
        run_concurrently(
            tables.spark, *(partial(self._restore, tables, name) for name in names)
        )
        return self

    def _restore(self, tables: Folder, name: str) -> None:
        rows = read_table(tables, name)
        target = self.folder / name
        if name in FILE_INPUTS:
            id_col = FILE_INPUTS[name]
            write_files_with_ids(
                rows, target, id_col if id_col in rows.columns else "xxhash64(path)"
            )
        elif name in RESPONSE_INPUTS:
            write_response_log(rows, target / "log")
        else:
            write_csv(rows, target / "lines")


def _read_archives_and_folders(archives: Folder, folders: Folder) -> DataFrame:
    unpacked = read_survey_files(folders)
    if not archives.exists():
        return unpacked
    return read_files_with_ids(archives, "archive_id").unionByName(
        unpacked, allowMissingColumns=True
    )


def _read_responses(source: Folder) -> DataFrame:
    log = source / "log"
    documents = source / "documents"
    if not documents.exists():
        return read_response_log(log)
    responses = read_response_documents(documents)
    return responses.unionByName(read_response_log(log)) if log.exists() else responses


def _read_industry_list(source: Folder) -> DataFrame:
    if not (source / "codes").exists():
        return read_csv(source / "lines", INDUSTRY_LIST)
    codes = read_csv(source / "codes", CODE_LISTING).toDF(
        "industry_key", "industry_desc"
    )
    return add_global_row_number(codes, "line_no")
