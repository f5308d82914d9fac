"""Expressions that extract metadata from the paths of landed survey files."""

from personmonth.functions.sql import literal

# Name templates for each year's archive, folder and sector workbook; %s is the two-digit year.
ARCHIVE_NAME = "oews_%s.zip"
FOLDER_NAME = "oesm%sin4"
FILE_STEM = "natsector_M20%s_dl"

_YEAR_FOLDER_PATTERN = "/" + FOLDER_NAME % "([0-9]{2})" + "/"
_SURVEY_FILE_PATTERN = _YEAR_FOLDER_PATTERN + "(?:[^/]*+/)*+[^/]*?" + FILE_STEM % r"\1"


def base_name(path: str) -> str:
    """Return the part of the path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def extract_file_year(path: str) -> str:
    """Extract the year from the first four consecutive digits of the base name.

    Folder names are ignored because they often contain unrelated numbers.
    """
    year_digits = f"regexp_extract({base_name(path)}, '[0-9]{{4}}', 0)"
    return f"try_cast({year_digits} AS int)"


def is_survey_file(path: str) -> str:
    """Check whether the path is a sector workbook in its year's folder, excluding lock files."""
    return f"({_path_matches(path, _SURVEY_FILE_PATTERN)} AND NOT contains({base_name(path)}, '$'))"


def extract_survey_year(path: str, file_name: str, year_digits: str) -> str:
    """Return :func:`extract_file_year` for a survey file, or null for any other file.

    This runs on every survey row, so standard paths take a fast path of string comparisons and
    only the rest fall back to regex matching. ``file_name`` and ``year_digits`` are columns
    precomputed with :func:`base_name` and :func:`extract_year_digits`.
    """
    stem, folder = (
        _fill_template(name, year_digits) for name in (FILE_STEM, f"/{FOLDER_NAME}/")
    )
    year = f"try_cast(concat('20', {year_digits}) AS int)"
    is_standard_path = f"startswith({file_name}, {stem}) AND contains({path}, {folder}) AND {year} >= 2000"
    return f"""CASE
        WHEN contains({file_name}, '$') THEN NULL
        WHEN {is_standard_path} THEN {year}
        WHEN {_path_matches(path, _SURVEY_FILE_PATTERN)} THEN {extract_file_year(file_name)}
    END"""


def extract_year_digits(file_name: str) -> str:
    """Extract the two-digit year, assuming the file name starts with :data:`FILE_STEM`."""
    return f"substr({file_name}, {FILE_STEM.index('%s') + 1}, 2)"


def survey_file_status(path: str) -> str:
    """Return ``selected`` or the reason the file is skipped."""
    return f"""CASE
        WHEN {is_survey_file(path)} THEN 'selected'
        WHEN {_path_matches(path, _SURVEY_FILE_PATTERN)} THEN 'lock_file'
        WHEN {_path_matches(path, _YEAR_FOLDER_PATTERN)} THEN 'other_file'
        ELSE 'other_folder'
    END"""


def name_for_year(template: str, year: str) -> str:
    """Format a name template with the last two digits of the year."""
    return f"format_string({literal(template % '%02d')}, pmod({year}, 100))"


def _fill_template(template: str, year_digits: str) -> str:
    prefix, suffix = map(literal, template.split("%s"))
    return f"concat({prefix}, {year_digits}, {suffix})"


def _path_matches(path: str, pattern: str) -> str:
    return f"concat('/', {path}) RLIKE {literal(pattern)}"
