"""Compare queries over the raw sample files against a simple, independent reference parser."""

import hashlib
import html
import io
import re
from collections import Counter, defaultdict
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from personmonth.queries import accounts, costs, files, occupations
from personmonth.queries.steps import reading
from tests.builders import SURVEY_HEADER, append_input_file, survey_row
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)

CROSSWALK_COLUMNS = ("oes19", "title", "oes18", "soc10", "oes10", "soc00")


def table(tables_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{tables_dir}/{name}.parquet"))


def unzip(content: bytes) -> dict[str, bytes]:
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return {
                name: archive.read(name)
                for name in archive.namelist()
                if name[-1] != "/"
            }
    except BadZipFile:
        return {}


def parse_sheets_with_regex(
    content: bytes,
) -> dict[str, dict[int, dict[int, str | float]]]:
    """Parse cell values with regular expressions, keyed by sheet name, row and column."""
    parts = defaultdict(
        str, {name: xml.decode() for name, xml in unzip(content).items()}
    )

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = re.findall("(?s)<si>(.*?)</si>", parts["xl/sharedStrings.xml"])
    rels = re.findall(
        'Id="(.*?)".*?Target="(?:/xl/)?(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        rows = sheets[extract_text(name)] = defaultdict(dict)
        pattern = r'(?s)<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        for letters, row_no, cell_type, xml in re.findall(
            pattern, parts[f"xl/{dict(rels)[rel_id]}"]
        ):
            col_no = sum(
                26**n * (ord(letter) - 64) for n, letter in enumerate(letters[::-1])
            )
            value = extract_text(
                shared_strings[int(extract_text(xml))] if cell_type == "s" else xml
            )
            rows[int(row_no)][col_no] = value if cell_type else float(value)
    return sheets


def text(value) -> str | None:
    return value if isinstance(value, str) else None


def to_number(value) -> float | None:
    return value if isinstance(value, float) else None


@pytest.fixture(scope="module")
def book_cells(sample_dir) -> list[tuple]:
    return [
        (book_id, index, row_no, col_no, name, text(value), to_number(value))
        for book_id, _, content in table(sample_dir, "account_books")
        for index, (name, rows) in enumerate(
            parse_sheets_with_regex(content).items(), 1
        )
        for row_no, row in rows.items()
        for col_no, value in row.items()
    ]


@pytest.fixture(scope="module")
def survey_books(sample_dir) -> list[tuple]:
    return [
        (archive_id, member, 2000 + int(path[-6:-4]), workbook)
        for archive_id, path, _, content in table(sample_dir, "survey_archives")
        for member, workbook in unzip(content).items()
        if f"natsector_M20{path[-6:-4]}_dl" in member and "$" not in member
    ]


@pytest.fixture(scope="module")
def sheet_rows(survey_books) -> list[tuple]:
    records = []
    for archive_id, member, year, workbook in survey_books:
        rows = next(iter(parse_sheets_with_regex(workbook).values()), {})
        header = {title.lower(): col_no for col_no, title in rows.pop(1, {}).items()}
        if set(SURVEY_HEADER) <= set(header):
            for row_no, row in rows.items():
                values = [row.get(header[name]) for name in SURVEY_HEADER]
                if any(value is not None for value in values):
                    records.append((archive_id, member, row_no, year, *values))
    return records


@pytest.fixture(scope="module")
def crosswalk_rows(sample_dir) -> list[tuple]:
    layouts = {
        "OES2019 Hybrid": ("new", range(7, 875), (1, 2, 5, 7, None, None)),
        "OES use of combined SOC data.": (
            "old",
            range(12, 839),
            (None, None, None, 3, 1, 5),
        ),
    }
    records = []
    for path, content in table(sample_dir, "crosswalk_books"):
        for name, rows in parse_sheets_with_regex(content).items():
            kind, row_range, columns = layouts.get(name, (None, (), ()))
            records += [
                (path, kind, n, *(text(rows[n].get(col)) for col in columns))
                for n in row_range
            ]
    return [row for row in records if row[3:] != (None,) * 6]


@pytest.fixture(scope="module")
def decoded_dir(
    spark, sample_dir, book_cells, sheet_rows, crosswalk_rows, tmp_path_factory
) -> str:
    """Write the parsed raw files as input tables so the reference SQL can query them."""
    folder = tmp_path_factory.mktemp("decoded")
    for name in (
        "industry_list",
        "klems_responses",
        "use_responses",
        "series_responses",
    ):
        append_input_file(folder, name, table(sample_dir, name))
    for kind in ("new", "old"):
        mappings = [
            dict(zip(CROSSWALK_COLUMNS, row[3:]))
            for row in crosswalk_rows
            if row[1] == kind
        ]
        append_input_file(folder, f"crosswalk_{kind}", mappings)
    columns = ("book_id", "sheet_index", "row_no", "col_no", "sheet", "text", "number")
    append_input_file(
        folder, "account_cells", [dict(zip(columns, cell)) for cell in book_cells]
    )
    survey_rows = [
        survey_row(
            row_id, row[3], **dict(zip(SURVEY_HEADER, [*map(text, row[4:7]), *row[7:]]))
        )
        for row_id, row in enumerate(sheet_rows)
    ]
    append_input_file(folder, "survey_rows", survey_rows)
    return str(folder)


def test_workbook_cells(spark, sample_dir, book_cells):
    assert_same_rows(files.workbook_cells(spark, sample_dir), book_cells)
    sizes_df = reading.workbook_sheet_sizes(spark, sample_dir)
    counts = Counter((cell[0], cell[1], cell[4]) for cell in book_cells)
    assert_same_rows(sizes_df, [(*sheet, count) for sheet, count in counts.items()])


def test_workbook_ranges_and_titles(spark, sample_dir, book_cells, decoded_dir):
    rows = defaultdict(lambda: dict.fromkeys([2, 14, 25], (None, None)))
    for book_id, index, row_no, col_no, _, *value in book_cells:
        if index == 2 and 11 <= row_no <= 96 and col_no in (2, 14, 25):
            rows[book_id, row_no][col_no] = tuple(reversed(value))
    expected = [sum(cells.values(), row_key) for row_key, cells in rows.items()]
    assert_same_rows(reading.first_measure_range(spark, sample_dir), expected)
    catalog_df = reading.workbook_sheet_catalog(spark, sample_dir)
    assert_matches_reference_sql(catalog_df, "sheet_catalog", decoded_dir)


def test_crosswalk_ranges(spark, sample_dir, crosswalk_rows):
    assert_same_rows(files.crosswalk_sheet_ranges(spark, sample_dir), crosswalk_rows)


def test_archive_members(spark, sample_dir, survey_books):
    members = [
        (
            archive_id,
            member,
            len(member_bytes),
            hashlib.sha256(member_bytes).hexdigest(),
        )
        for archive_id, _, _, content in table(sample_dir, "survey_archives")
        for member, member_bytes in unzip(content).items()
    ]
    assert_same_rows(
        files.archive_members(spark, sample_dir).drop("unpacked_path"), members
    )
    expected_files = [
        (member.split("/")[-1], year, len(workbook))
        for _, member, year, workbook in survey_books
    ]
    assert_same_rows(reading.unpacked_survey_files(spark, sample_dir), expected_files)


def test_archive_sheet_rows(spark, sample_dir, sheet_rows):
    expected = [
        (
            *row[:4],
            *map(text, row[4:7]),
            to_number(row[7]),
            text(row[7]),
            to_number(row[8]),
            text(row[8]),
        )
        for row in sheet_rows
    ]
    assert_same_rows(files.archive_sheet_rows(spark, sample_dir), expected)


def test_archived_workbooks_and_wage_columns(spark, sample_dir):
    workbooks = [
        (archive_id, member, workbook)
        for archive_id, _, _, content in table(sample_dir, "survey_archives")
        for member, workbook in unzip(content).items()
        if member.endswith((".xls", ".xlsx"))
    ]
    assert_same_rows(reading.archived_workbooks(spark, sample_dir), workbooks)
    expected = []
    for *member_key, workbook in workbooks:
        rows = next(iter(parse_sheets_with_regex(workbook).values()), {})
        header = {title.lower(): col_no for col_no, title in rows.pop(1, {}).items()}
        for row_no, row in (
            rows.items() if {"occ_code", "a_mean"} <= set(header) else ()
        ):
            code = row.get(header["occ_code"])
            wage = row.get(header["a_mean"])
            if (code, wage) != (None, None):
                cells = to_number(code), text(code), to_number(wage), text(wage)
                expected.append((*member_key, row_no, *cells))
    assert_same_rows(reading.archived_wage_columns(spark, sample_dir), expected)


def test_sheet_ranges_with_headers(spark, sample_dir):
    layouts = {
        "OES2019 Hybrid": ("new", 6, 874, 9, str.strip),
        "OES use of combined SOC data.": ("old", 11, 838, 6, str),
    }
    expected = []
    for path, content in table(sample_dir, "crosswalk_books"):
        for name, rows in parse_sheets_with_regex(content).items():
            kind, header_row, last_row, num_cols, normalize = layouts.get(
                name, (None, 0, 0, 0, None)
            )
            expected += [
                (
                    path,
                    kind,
                    row_no,
                    col_no,
                    normalize(rows[header_row][col_no]),
                    text(value),
                    to_number(value),
                )
                for row_no in range(header_row + 1, last_row + 1)
                for col_no, value in rows[row_no].items()
                if col_no <= num_cols
            ]
    assert_same_rows(files.headed_sheet_ranges(spark, sample_dir), expected)


def test_landed_file_audit(spark, sample_dir, decoded_dir, sheet_rows, crosswalk_rows):
    sources = {
        "survey": ("survey_archives", sheet_rows),
        "accounts": (
            "account_books",
            collect_rows(run_reference_sql("value_added_panel", decoded_dir)),
        ),
        "crosswalk": ("crosswalk_books", crosswalk_rows),
    }
    expected = [
        (
            source,
            str(file[0]),
            file[source != "crosswalk"],
            sum(row[0] == file[0] for row in rows),
        )
        for source, (name, rows) in sources.items()
        for file in table(sample_dir, name)
    ]
    assert_same_rows(
        files.landed_file_audit(spark, sample_dir).drop("status"), expected
    )


def test_unpacked_survey_wages(spark, sample_dir, decoded_dir):
    wages_df = occupations.unpacked_survey_wages(spark, sample_dir)
    assert_matches_reference_sql(wages_df, "occupation_wages", decoded_dir)


def test_occupation_wages_job(spark, sample_dir, decoded_dir):
    all_targets = collect_rows(run_reference_sql("occupation_wages", decoded_dir))
    expected = [row[1:] for row in all_targets if row[0] == "15-1256"]
    assert expected
    assert_same_rows(occupations.occupation_wages_job(spark, sample_dir), expected)


def test_compensation_factors_job(spark, sample_dir, decoded_dir):
    factors_df = accounts.compensation_factors_job(spark, sample_dir)
    assert_matches_reference_sql(factors_df, "compensation_factors", decoded_dir)


def test_all_occupation_costs_from_raw_files(spark, sample_dir, decoded_dir):
    result = costs.all_occupation_costs_from_raw_files(spark, sample_dir)
    assert_matches_reference_sql(result, "all_occupation_costs", decoded_dir)


def test_monthly_cost_from_raw_files(spark, sample_dir, decoded_dir):
    result = costs.monthly_cost_from_raw_files(spark, sample_dir)
    assert result.count() > 6
    assert_matches_reference_sql(result, "monthly_cost_comparison", decoded_dir)
