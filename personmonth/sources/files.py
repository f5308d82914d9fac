"""Read and write binary files, with one DataFrame row per file."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame

from personmonth.functions.paths import base_name, is_survey_file
from personmonth.functions.sql import literal
from personmonth.operators.apply import expand_rows
from personmonth.operators.joins import prepare_lookup
from personmonth.sources.storage import Folder, get_input_paths

DELIVERIES_PER_FOLDER = 10_000

# A manifest stored alongside the written files records each one's original path and timestamp.
_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "place string, given_path string, given_time timestamp"
_TEMP_FOLDER = "_temporary"
_INTERNAL_PATH_PATTERN = re.compile(
    rf".*/({_MANIFEST}|{_TEMP_FOLDER}|_SUCCESS|[^/]*\.crc)", re.DOTALL
)

# Names that are valid on every file system and not hidden by Spark. Other names are hashed.
_SAFE_NAME_PATTERN = r"\A(?![._])[A-Za-z0-9 ._~$()-]{1,255}\z"
_DIGEST_MARKER = "@"


def read_files(folder: Folder, pattern: str = "*", wanted: str = "true") -> DataFrame:
    """Recursively read the ``path``, ``fetched_at`` and ``content`` of files matching a glob.

    Spark's reader skips empty files and names that start with a dot or an underscore. To allow
    reporting both, empty files are returned with empty content and hidden entries with null.

    Files from :func:`write_files` keep their original path and timestamp; ``location`` is the
    physical path. Files whose ``location`` fails the ``wanted`` SQL predicate are never opened.
    """
    scan_df = _scan_binary_files(folder, pattern)
    location = _decode_uri("_metadata.file_path")
    loaded_df = scan_df.selectExpr(
        f"{location} AS location", "modificationTime AS fetched_at", "content"
    )
    paths_df = get_input_paths(scan_df).selectExpr(f"{_decode_uri('path')} AS location")
    skipped_df = paths_df.join(loaded_df, "location", "left_anti").selectExpr(
        "*", "X'' AS content"
    )
    if hidden_paths := _find_hidden_entries(folder):
        hidden_df = folder.spark.createDataFrame(zip(hidden_paths), "location string")
        skipped_df = skipped_df.unionByName(hidden_df, allowMissingColumns=True)
    placeholder_df = skipped_df.selectExpr("*", "timestamp_seconds(0) AS fetched_at")
    files = loaded_df.unionByName(placeholder_df).filter(wanted)
    if not (folder / _MANIFEST).exists():
        return files.selectExpr("location AS path", "fetched_at", "content", "location")
    manifest = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / _MANIFEST).path
    )
    manifest = manifest.selectExpr(
        f"concat({literal(folder.uri)}, '/', place) AS location", "*"
    )
    return files.join(
        prepare_lookup(manifest.drop("place")), "location", "left"
    ).selectExpr(
        "coalesce(given_path, location) AS path",
        "coalesce(given_time, fetched_at) AS fetched_at",
        "content",
        "location",
    )


def _scan_binary_files(folder: Folder, pattern: str = "*") -> DataFrame:
    return folder.spark.read.load(
        folder.path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )


def _decode_uri(uri: str) -> str:
    """Build SQL that decodes a percent-encoded URI to the format of :attr:`Folder.uri`."""
    return (
        f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^([^/]*:)///', '$1/')"
    )


def _find_hidden_entries(folder: Folder) -> list[str]:
    """List hidden entries, skipping the search if Spark's listing accounts for every file."""
    internal_dirs = [
        folder / name for name in (_MANIFEST, _TEMP_FOLDER) if (folder / name).exists()
    ]
    n_files = folder.usage()[0] - sum(subdir.usage()[0] for subdir in internal_dirs)
    if n_files == get_input_paths(_scan_binary_files(folder)).count():
        return []
    return [
        path
        for path in folder.hidden_entries()
        if not _INTERNAL_PATH_PATTERN.fullmatch(path)
    ]


def read_files_with_ids(
    folder: Folder, id_column: str, pattern: str = "*", wanted: str = "true"
) -> DataFrame:
    """Read files like :func:`read_files`, adding an ID that increases with arrival order.

    The ID is parsed from a filename prefix, as in ``17--accounts.xlsx``. Otherwise it combines the
    modification time in seconds (high bits) with a hash of the path (low bits).
    """
    prefix_id = f"try_cast(regexp_extract({base_name('location')}, '^(-?[0-9]+)--', 1) AS bigint)"
    fallback_id = (
        f"shiftleft(unix_seconds(fetched_at), 31) + pmod(xxhash64(path), {2**31})"
    )
    return read_files(folder, pattern, wanted).selectExpr(
        f"coalesce({prefix_id}, {fallback_id}) AS {id_column}",
        "path",
        "fetched_at",
        "content",
    )


def read_survey_files(folder: Folder) -> DataFrame:
    """Read sector workbooks from unpacked survey folders as rows compatible with archive rows.

    Files that can be ruled out by name are never opened.
    """
    is_candidate = (
        f"{is_survey_file('location')} OR contains(location, '/{_DIGEST_MARKER}')"
    )
    files = read_files_with_ids(folder, "archive_id", wanted=is_candidate)
    return files.filter(is_survey_file("path")).selectExpr("*", "true AS unpacked")


def fingerprint_folder(folder: Folder) -> tuple[int, ...]:
    """Return a fingerprint that changes when any file is added, removed, renamed or modified."""
    hash_df = _scan_binary_files(folder).selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return *folder.usage(), hash_df.first()[0] or 0


def write_files_with_ids(files: DataFrame, folder: Folder, id_expr: str) -> None:
    """Write files with ``id_expr`` as a filename prefix that :func:`read_files_with_ids` parses."""
    path_expr = (
        f"concat(({id_expr}) div {DELIVERIES_PER_FOLDER}, '/', {id_expr}, '--delivery')"
    )
    write_files(files, folder, path_expr)


def write_files(files: DataFrame, folder: Folder, path_expr: str = "path") -> None:
    """Write each row's ``content`` from the executors to ``path_expr``, relative to a new folder.

    A manifest records the full ``path`` and, if present, ``fetched_at``. Names are sanitized to
    prevent path traversal and collisions. Each file is written to a hidden temporary path and then
    renamed, so a failed or retried task never exposes a partial file to readers.
    """
    folder.create()
    # Arrow accesses the same object stores as Hadoop, but uses s3: instead of s3a: or s3n:.
    uri = re.sub("^s3[an]:", "s3:", quote(folder.uri, safe="/:@"))
    file_system, root = fs.FileSystem.from_uri(uri)
    file_system.create_dir(posixpath.join(root, _TEMP_FOLDER))

    def write_file(relative_path: str, content: bytes) -> Iterator[tuple[str]]:
        target_path = f"{root}/{relative_path}"
        temp_path = f"{root}/{_TEMP_FOLDER}/{uuid.uuid4().hex}"
        file_system.create_dir(posixpath.dirname(target_path))
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, target_path)
        yield (relative_path,)

    safe_name = f"if(name RLIKE {literal(_SAFE_NAME_PATTERN)}, name, concat('{_DIGEST_MARKER}', sha2(name, 256)))"
    safe_path = (
        f"array_join(transform(split({path_expr}, '/'), name -> {safe_name}), '/')"
    )
    timestamp_expr = (
        "fetched_at" if "fetched_at" in files.columns else "timestamp(NULL)"
    )
    source_df = files.selectExpr(
        "*", "path AS given_path", f"{timestamp_expr} AS given_time"
    )
    keys = ["given_path", "given_time"]
    inputs = [safe_path, "content"]
    manifest = expand_rows(source_df, keys, inputs, write_file, "place string")
    manifest.write.parquet((folder / _MANIFEST).path)
