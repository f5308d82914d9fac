"""Tests for workbook and archive ingestion. All corrupt files are synthetic."""

import hashlib
from random import Random
from zipfile import ZIP_STORED

import pytest

from personmonth.jobs import ingest
from personmonth.jobs.outputs import read_quarantine
from personmonth.settings import CROSSWALK_RANGES, CellRange, SheetRange
from personmonth.sources import archives, workbooks
from personmonth.sources.files import read_survey_files
from personmonth.sources.xlsx import UnreadableFileError, read_workbook
from tests.builders import (
    LEGACY_XLS,
    SURVEY_HEADER,
    make_timestamp,
    make_df,
    make_cells,
    make_workbook_from_xml,
    make_survey_archive,
    make_workbook,
    make_zip,
)
from tests.comparing import assert_same_rows, collect_rows

ROW = ("15-1256", "Developers", "54", 120, "*")


def test_decodes_all_cell_types():
    shared_strings = "<si><t> a&amp;b </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"
    rows_xml = """
        <row r="2">
            <c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"/>
            <c r="D2"><f>1+1</f><v>2</v></c><c r="E2"><f>1+1</f></c>
            <c r="F2" t="str"><f>""</f><v></v></c><c r="G2" t="e"><v>#N/A</v></c>
            <c r="AA2" t="inlineStr"><is><t>12</t></is></c><c t="b"><v>1</v></c>
        </row>
        <row>
            <c><v>-1.5E3</v></c>
            <c t="inlineStr"><is><t>_x000D__x005F_x0041_ _xD83D__xDE00_</t></is></c>
        </row>"""
    sheets = read_workbook(
        make_workbook_from_xml({"R&D": rows_xml, "Blank": ""}, shared_strings)
    )
    second_row = {1: " a&b ", 2: "rich", 4: 2.0, 6: "", 7: "#N/A", 27: "12", 28: "1"}
    expected_cells = {(2, col_no): value for col_no, value in second_row.items()}
    expected_cells |= {(3, 1): -1500.0, (3, 2): "\r_x0041_ \U0001f600"}
    assert sheets == [("R&D", expected_cells), ("Blank", {})]


def test_corrupt_workbook_reads_correctly_or_raises_unreadable_error():
    valid_workbook = make_workbook({"One": make_cells([ROW]), "Two": make_cells([ROW])})
    rng = Random(1)
    for _ in range(3000):
        corrupted = bytearray(valid_workbook)
        corrupted[rng.randrange(len(valid_workbook))] = rng.randrange(256)
        try:
            assert read_workbook(bytes(corrupted)) == read_workbook(valid_workbook)
        except UnreadableFileError as exc:
            assert str(exc) == "unreadable_workbook"


def test_unreadable_workbooks_yield_no_cells_and_are_quarantined(spark, folder):
    valid_workbook = make_workbook({"One": {(1, 1): 0, (1, 2): ""}})
    malformed_workbook = make_workbook_from_xml(
        {"One": "<row><c><v>1</v></c></row>", "Two": "<row>"}
    )
    contents = [
        valid_workbook,
        valid_workbook[:-30],
        LEGACY_XLS,
        malformed_workbook,
        b"",
    ]
    workbooks_df = make_df(spark, zip(range(5), "abcde", contents), "account_books")
    cells_df = ingest.read_workbook_cells(workbooks_df, folder)
    assert_same_rows(
        cells_df, [(0, 1, 1, 1, "One", None, 0.0), (0, 1, 1, 2, "One", "", None)]
    )
    reasons = dict(collect_rows(read_quarantine(folder, "account_books").drop("path")))
    unreadable_reasons = dict.fromkeys([1, 3], "unreadable_workbook")
    assert reasons == unreadable_reasons | {2: "legacy_xls", 4: "empty_file"}


def test_extracts_crosswalk_rows_only_from_configured_ranges(spark):
    new_cells = make_cells(
        [["head"], ["a ", "Title", "x", "x", 18, "x", "c"], [None, None, "x"], [19]],
        top=6,
    )
    old_cells = make_cells([["d", "x", "c", "x", ""], ["withdrawn"]], top=838)
    sheet_names = [sheet_range.sheet for sheet_range in CROSSWALK_RANGES.values()]
    workbook = make_workbook(
        {"Notes": new_cells, sheet_names[1]: old_cells, sheet_names[0]: new_cells}
    )
    workbooks_df = make_df(
        spark, [("p", workbook), ("old", LEGACY_XLS)], "crosswalk_books"
    )
    assert_same_rows(
        ingest.extract_crosswalk_rows(
            workbooks.read_ranges(workbooks_df, ["path"], CROSSWALK_RANGES)
        ),
        [
            ("p", "new", 7, "a ", "Title", None, "c", None, None),
            ("p", "old", 838, None, None, None, "c", "d", ""),
        ],
    )


def test_range_selects_sheet_by_position(spark):
    workbook = make_workbook(
        {"A": make_cells(["xyz"] * 3), "B": make_cells(["abc"] * 3)}
    )
    workbooks_df = make_df(spark, [("p", workbook)], "crosswalk_books")
    sheet_range = SheetRange(2, CellRange.parse("B2:C2"), {"last": 2})
    rows_df = workbooks.get_decoded_rows(
        workbooks.read_ranges(workbooks_df, [], {"r": sheet_range})
    )
    assert_same_rows(rows_df.select("row_no", "last.text"), [(2, "c")])


def test_range_reads_headers_from_first_row_or_separate_range(spark, folder):
    cells = make_cells([["\u00a0code\t", 7, "code"], ["x ", "y", None], ["a", 1, "b"]])
    workbooks_df = make_df(
        spark, [("p", make_workbook({"A": cells}))], "crosswalk_books"
    )
    ranges = {
        "apart": SheetRange(
            "A", CellRange.parse("B3:C3"), {"c": "code"}, CellRange.parse("A1:B1"), True
        ),
        "first": SheetRange("A", CellRange.parse("A2:C3"), {"c": "x "}, "first_row"),
        "none": SheetRange("A", CellRange.parse("C3:C3"), {"c": 1}),
        "lost": SheetRange("B", CellRange.parse("A1:A1")),
    }
    cells_df = ingest.read_range_cells(workbooks_df, ranges, folder).drop(
        "path", "row_no"
    )
    assert_same_rows(
        cells_df,
        [
            ("apart", 2, "code", None, 1.0),
            ("apart", 3, None, "b", None),
            ("first", 1, "x ", "a", None),
            ("first", 2, "y", None, 1.0),
            ("first", 3, None, "b", None),
            ("none", 3, None, "b", None),
        ],
    )
    assert collect_rows(read_quarantine(folder, "sheets")) == [("B", "missing_sheet")]
    rows_df = workbooks.read_ranges(workbooks_df, [], ranges).select(
        "range_name", "c.*"
    )
    assert_same_rows(
        rows_df, [("apart", 1.0, None), ("first", None, "a"), ("none", None, "b")]
    )


def test_unselected_sheets_are_validated_but_not_loaded():
    workbook = make_workbook({"A": make_cells("a"), "B": make_cells("b")})
    assert read_workbook(workbook, ["B"]) == [("A", {}), ("B", make_cells("b"))]
    with pytest.raises(UnreadableFileError):
        read_workbook(make_workbook_from_xml({"One": "", "Two": "<row>"}), [1])


@pytest.mark.parametrize("text", ["A1", "B2:A2", "a1:b2", "AAAA1:AAAA2"])
def test_rejects_malformed_ranges(text):
    with pytest.raises(ValueError):
        CellRange.parse(text)


def make_archives_df(spark, contents: dict[str, bytes]):
    rows = [
        (n, path, make_timestamp(n), content)
        for n, (path, content) in enumerate(contents.items())
    ]
    return make_df(spark, rows, "survey_archives")


def test_lists_members_consistently_for_flat_and_nested_layouts(spark, folder):
    bad_checksum_zip = make_zip(
        {"fine": b"1", "spoilt": b"payload"}, ZIP_STORED
    ).replace(b"pay", b"day")
    archives_df = make_archives_df(
        spark,
        {
            "a/oews_11.zip": make_zip([("notes", b"old"), ("notes", b"newer")]),
            "a/oews_12.zip": make_zip({"oesm12in4/": b"", "oesm12in4/notes": b""}),
            "a/oews_11.zip.bak": make_zip({"notes": b"newer"}),
            "a/oews_13.zip": bad_checksum_zip,
        },
    )
    newer_hash, empty_hash = (
        hashlib.sha256(content).hexdigest() for content in (b"newer", b"")
    )
    assert_same_rows(
        ingest.list_archive_members(archives_df, folder),
        [
            (0, "notes", "oesm11in4/notes", 5, newer_hash),
            (1, "oesm12in4/notes", "oesm12in4/notes", 0, empty_hash),
            (2, "notes", "notes", 5, newer_hash),
        ],
    )
    quarantined_df = read_quarantine(folder, "survey_archives")
    assert_same_rows(
        quarantined_df, [(3, "a/oews_13.zip", archives.UNREADABLE_ARCHIVE)]
    )


def test_aligns_survey_columns_by_header(spark, folder):
    reordered_cells = make_cells(
        [[name.upper() for name in SURVEY_HEADER[::-1]], ROW[::-1]], left=25
    )
    reordered_cells |= {(3, 1): "footnote outside the columns", (5, 27): 54}
    members = {
        "x/natsector_M2012_dl.xlsx": make_workbook(
            {"Data": reordered_cells, "More": reordered_cells}
        ),
        "x/~$natsector_M2012_dl.xlsx": b"lock",
        "x/natsector_M2013_dl.xlsx": make_workbook({"Data": reordered_cells}),
        "natsector_M2012_dl/notes.xlsx": make_workbook({"Data": reordered_cells}),
        "natsector_M2012_dl.xls": LEGACY_XLS,
        "natsector_M2012_dl (1).xlsx": make_workbook(
            {"Data": make_cells([SURVEY_HEADER[:4], ROW])}
        ),
        "natsector_M2012_dl (2).xlsx": make_workbook(
            {"Data": make_cells([(*SURVEY_HEADER, "Naics"), ROW])}
        ),
    }
    archives_df = make_archives_df(
        spark, {"oews_12.zip": make_zip(members), "other.zip": make_zip(members)}
    )
    member_key = 0, "x/natsector_M2012_dl.xlsx"
    assert_same_rows(
        ingest.read_archive_sheet_rows(archives_df, folder),
        [
            (*member_key, 2, 2012, *ROW[:3], 120.0, None, None, "*"),
            (*member_key, 5, 2012, *[None] * 7),
        ],
    )
    expected_reasons = [
        "legacy_xls",
        "missing_column: a_mean",
        "repeated_column: naics",
    ]
    assert_same_rows(
        read_quarantine(folder, "survey_files").select("reason"), zip(expected_reasons)
    )


def test_unpack_archives_writes_readable_files_and_prevents_path_traversal(
    spark, folder, tmp_path
):
    ignored_members = [
        "../../../escaped",
        "~$natsector_M2009_dl.xlsx",
        "natsector_M2008_dl.xlsx",
    ]
    archives_df = make_archives_df(
        spark,
        {
            "oews_08.zip": make_survey_archive(2008, [ROW]),
            "oews_12.zip": make_survey_archive(2012, [ROW, ROW]),
            "oews_09.zip": make_zip(dict.fromkeys(ignored_members, b"x")),
        },
    )
    workbooks_df = read_survey_files(
        ingest.unpack_archives(archives_df, folder / "my output")
    )
    rows_df = workbooks.read_first_sheets(workbooks_df, ["path"], ["naics"])
    assert_same_rows(rows_df.select("naics.text", "problem"), [("54", None)] * 3)
    [extracted_path] = tmp_path.rglob("escaped")
    assert extracted_path.is_relative_to(tmp_path / "my output" / "unpacked" / "2")
