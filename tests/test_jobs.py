"""Tests for the batch jobs, using synthetic raw files with hand-calculated expected costs."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from personmonth.cli import main
from personmonth.jobs import exports, full_run, handoff, ingest
from personmonth.jobs.landing import Landing
from personmonth.jobs.outputs import read_handoff, read_quarantine
from personmonth.model import CostModel
from personmonth.plans import industries, klems
from personmonth.plans.accounts import MEASURE_TITLES
from personmonth.settings import CROSSWALK_RANGES, DEFAULTS, AccountsLayout, CellRange
from tests import builders
from tests.builders import make_timestamp, make_df, make_cells, make_workbook
from tests.comparing import assert_same_rows, collect_rows

YEARS = (2008, 2019)
EXPECTED = [(year, 25_312, 14_583) for year in YEARS]

SURVEY = [
    ("15-1256", "Developers", "54", 20, 130_000),
    ("15-1031", "Engineers", "54", "40", "115000"),
    ("15-1031", "Engineers", "54", 40, 115_000),
    ("15-1256", "Developers", "31-33", 30, 96_000),
    ("15-1256", "Developers", "48-49", 10, 72_000),
    ("15-1256", "Developers", "99", 500, 10_000),
    ("15-1256", "Developers", "54", 700, "*"),
    ("15-1256", "Developers", "54", 12.5, 50_000),
    ("29-1141", "Nurses", "54", 10, 48_000),
]


def make_accounts_workbook(
    factors: dict[str, float], layout: AccountsLayout = DEFAULTS.layout
) -> bytes:
    def make_cells_at(cell_range: CellRange, rows) -> dict:
        return make_cells(rows, cell_range.first_row, cell_range.first_col)

    sheets = {"Contents": make_cells_at(layout.titles, zip(MEASURE_TITLES.values()))}
    for measure in MEASURE_TITLES:
        amounts = [
            100 * factor if measure == "compensation" else 100
            for factor in factors.values()
        ]
        sheets[measure] = make_cells_at(layout.labels, zip(factors))
        sheets[measure] |= make_cells_at(
            layout.values, [[amount] * layout.values.width for amount in amounts]
        )
    return make_workbook(sheets)


def make_raw_tables() -> dict[str, list]:
    def make_response_rows(body: str) -> list[tuple]:
        return [
            (1, make_timestamp(1), 200, body),
            (2, make_timestamp(2), 200, body[:-9]),
            (3, make_timestamp(3), 503, None),
        ] * 2

    archives = [
        (
            f"area-7/{'x' * 300}/oews_{year % 100:02d}.zip",
            builders.make_survey_archive(year, SURVEY),
        )
        for year in YEARS
    ]
    new_crosswalk = make_cells(
        [["15-1256", *[None] * 5, "15-1132"], ["29-1141"]], top=7
    )
    old_crosswalk = make_cells([["15-1132", None, "15-1132", None, "15-1031"]], top=12)
    components = {
        "54": {"compensation": 8, "taxes": -1, "surplus": 2, "services": 4},
        "31MF": {"compensation": 8, "taxes": 1, "surplus": 4, "energy": 3},
        "22": {"compensation": "(NA)"},
    }
    totals = {"compensation": 8, "intermediate": 4, "surplus": 2, "taxes": 1}
    klems_records, use_records = [], []
    for year in YEARS:
        use_records += builders.use_records("5415", year, **totals)
        for industry, amounts in components.items():
            klems_records += builders.make_klems_records(industry, year, **amounts)
    use_records += builders.use_records("5415", 2010, compensation=8) * 2
    hourly_series = {
        DEFAULTS.wage_series: [(year, "Q01", 40) for year in YEARS]
        + [(2010, "Q01", "-")],
        DEFAULTS.benefit_series: [(year, "Q01", 20) for year in YEARS],
    }
    return {
        "survey_archives": [
            (n, path, make_timestamp(n), content)
            for n, (path, content) in enumerate(
                [*archives, *archives, ("b/oews_09.zip", b"cut")]
            )
        ],
        "crosswalk_books": [
            ("new.xlsx", make_workbook({CROSSWALK_RANGES["new"].sheet: new_crosswalk})),
            ("old.xlsx", make_workbook({CROSSWALK_RANGES["old"].sheet: old_crosswalk})),
        ],
        "account_books": [
            (
                9,
                "z.xlsx",
                make_accounts_workbook(
                    {"Services": 9.0, "Manufacturing": 1.5, "Transport": 1.0}
                ),
            ),
            (10, "a.xlsx", make_accounts_workbook({"\tServices": 1.25})),
            (11, "b.xls", builders.LEGACY_XLS),
        ],
        "industry_list": [
            (1, "31MF", "Manufacturing (A,Q)"),
            (2, "48B", "Sightseeing (A,Q)"),
            (3, "48TX", "Transport (A,Q)"),
            (4, "54", "Services (A,Q)"),
        ],
        "klems_responses": make_response_rows(
            builders.industry_body(klems_records, listed=True)
        ),
        "use_responses": make_response_rows(builders.industry_body(use_records)),
        "series_responses": make_response_rows(builders.series_body(hourly_series)),
    }


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("raw")
    for name, rows in make_raw_tables().items():
        builders.append_input_file(root, name, rows)
    main(["restore", "--tables", str(root), "--landing", str(root / "landing")])
    return str(root / "landing")


def list_csv_files(output_dir: Path) -> dict[str, list[str]]:
    table_dirs = {file.parent for file in output_dir.glob("*/*.csv")}
    return {
        table_dir.name: sorted(file.name for file in table_dir.glob("*.csv"))
        for table_dir in table_dirs
    }


def test_full_run_computes_costs_and_quarantines_rejects_with_reasons(
    spark, landing, folder
):
    assert (
        collect_rows(full_run.run_from_raw_files(spark, landing, folder.path))
        == EXPECTED
    )
    assert collect_rows(read_handoff(folder, "occupation_wages"))[:3] == [
        (2008, "31-33", 30, 96_000),
        (2008, "48-49", 10, 72_000),
        (2008, "54", 60, 120_000),
    ]
    response_errors = ["bad_json", "failed_call"]
    expected_reasons = {
        "survey_files": ["unreadable_archive"],
        "survey_sheet_rows": ["bad_tot_emp"] * 4,
        "crosswalk_books": [],
        "crosswalk_sheets": [],
        "account_books": ["legacy_xls"],
        "series_answers": response_errors,
        "series_years": ["missing_value"],
        "use_answers": response_errors,
        "use_years": ["repeated_label"],
        "klems_answers": response_errors,
        "klems_years": ["missing_value"] * 2,
    }
    for name, expected in expected_reasons.items():
        assert_same_rows(read_quarantine(folder, name).select("reason"), zip(expected))


def test_resumed_run_reruns_only_incomplete_stages(
    spark, landing, tmp_path, monkeypatch
):
    def fail_after_write(responses_df, output, settings):
        handoff.klems_ratios(responses_df.limit(0), output, settings)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            full_run.STAGES, "klems_ratios", (fail_after_write, ("klems_responses",))
        )
        full_run.run_from_raw_files(spark, landing, str(tmp_path))
    interrupted_files = list_csv_files(tmp_path)

    assert (
        collect_rows(full_run.run_from_raw_files(spark, landing, str(tmp_path)))
        == EXPECTED
    )
    resumed_files = list_csv_files(tmp_path)
    assert {
        t for t in resumed_files if resumed_files[t] != interrupted_files.get(t)
    } == {"klems_ratios", "monthly_costs"}

    assert (
        collect_rows(full_run.run_from_raw_files(spark, landing, str(tmp_path)))
        == EXPECTED
    )
    assert list_csv_files(tmp_path) == resumed_files


def test_same_size_input_edit_reruns_affected_and_final_stages(
    spark, landing, tmp_path
):
    landing_copy = str(shutil.copytree(landing, tmp_path / "landing"))
    output_dir = tmp_path / "output"
    full_run.run_from_raw_files(spark, landing_copy, str(output_dir))
    files_before = list_csv_files(output_dir)
    for file in Path(landing_copy, "series_responses", "log").glob("*.json"):
        file.write_text(file.read_text().replace('\\"20\\"', '\\"40\\"'))
        file.with_name(f".{file.name}.crc").unlink()
    assert collect_rows(
        full_run.run_from_raw_files(spark, landing_copy, str(output_dir))
    )[0] == (2008, 33_750, 14_583)
    changed_tables = {
        table
        for table, names in list_csv_files(output_dir).items()
        if names != files_before[table]
    }
    assert changed_tables == {"benefits_multiplier", "monthly_costs"}


def test_accepts_extracted_directories_instead_of_archives(
    spark, landing, folder, tmp_path
):
    shutil.copytree(
        landing, tmp_path / "landing", ignore=shutil.ignore_patterns("survey_archives")
    )
    archives_df = make_df(
        spark, make_raw_tables()["survey_archives"], "survey_archives"
    )
    extracted_dir = ingest.unpack_archives(archives_df, folder)
    for subdir in ("first", "second/nested/deeper"):
        target_dir = tmp_path / "landing" / "survey_folders" / subdir
        shutil.copytree(
            extracted_dir.path, target_dir, ignore=shutil.ignore_patterns("_*")
        )
    costs_df = full_run.run_from_raw_files(
        spark, (folder / "landing").path, folder.path
    )
    assert collect_rows(costs_df) == EXPECTED
    main(
        [
            "decode",
            "--landing",
            (folder / "landing").path,
            "--tables",
            (folder / "tables").path,
        ]
    )
    assert CostModel(spark, (folder / "tables").path).target_wages.count() == 3 * len(
        YEARS
    )


def test_audit_reports_empty_unreadable_and_incomplete_files(spark, folder, tmp_path):
    workbook = make_workbook({"Table": make_cells([builders.SURVEY_HEADER, SURVEY[0]])})
    landed_files = {
        "survey_archives/1--oews_08.zip": b"",
        "survey_archives/2--oews_08.zip": b"cut",
        "survey_archives/3--oews_08.zip": builders.make_zip({"notes": b""}),
        "survey_archives/4--oews_08.zip": builders.make_survey_archive(2008, SURVEY),
        "survey_archives/5--oews_08.zip": builders.make_zip(
            {"natsector_M2008_dl.xlsx": workbook, "natsector_M2008_dl (1).xlsx": b""}
        ),
        "account_books/6--a.xlsx": b"",
        "account_books/7--a.xlsx": make_workbook(
            {"Contents": {}, "Data": {(11, 2): "Farms"}}
        ),
        "account_books/8--a.xlsx": make_accounts_workbook({"Farms": 1.0}),
        "crosswalk_books/new.xlsx": make_raw_tables()["crosswalk_books"][0][1],
        "crosswalk_books/old.xlsx": make_workbook(
            {"Renamed": make_cells(["abc"], top=12)}
        ),
        "crosswalk_books/_old.xlsx": b"unseen",
    }
    for name, content in landed_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    main(["audit", "--landing", folder.path, "--output", folder.path])
    report_df = read_quarantine(folder, "landed_files")
    assert_same_rows(
        report_df.selectExpr(
            "substring_index(item, '/', -1)", "status", "n_rows", "reason"
        ),
        [
            ("1", "empty", 0, "empty_file"),
            ("2", "unreadable", 0, "unreadable_archive"),
            ("3", "incomplete", 0, "no_rows"),
            ("5", "incomplete", 1, "empty_file in natsector_M2008_dl (1).xlsx"),
            ("6", "empty", 0, "empty_file"),
            ("7", "incomplete", 12, "missing_title: Wages and salaries"),
            ("old.xlsx", "incomplete", 0, "no_rows"),
            ("_old.xlsx", "unreadable", 0, "hidden_name"),
            (CROSSWALK_RANGES["old"].sheet, "missing", 0, "missing_sheet"),
        ],
    )


def test_empty_response_file_is_quarantined_as_bad_json(folder, tmp_path):
    (tmp_path / "use_responses" / "documents").mkdir(parents=True)
    (tmp_path / "use_responses" / "documents" / "4--answer.json").touch()
    handoff.use_table_ratios(Landing(folder).read("use_responses"), folder)
    assert collect_rows(read_quarantine(folder, "use_answers")) == [(4, "bad_json")]


def test_changed_settings_invalidate_completed_run(landing, folder):
    command = ["run", "--landing", landing, "--output", folder.path]
    main([*command, "--target", "29-1141"])
    assert collect_rows(read_handoff(folder, "monthly_costs"))[0] == (
        2008,
        11_250,
        8_750,
    )
    main([*command, "--full-coverage"])
    assert collect_rows(read_handoff(folder, "monthly_costs"))[0] == (
        2008,
        25_312,
        22_583,
    )


def test_jobs_can_run_individually(landing, folder, capsys):
    for name in full_run.STAGES:
        main(["job", name, "--landing", landing, "--output", folder.path])
    main(["combine", "--inputs", folder.path, "--output", (folder / "result").path])
    assert collect_rows(read_handoff(folder / "result", "monthly_costs")) == EXPECTED
    assert "25312" in capsys.readouterr().out


def test_decoded_tables_cover_all_occupations_and_areas(spark, landing, folder):
    main(["decode", "--landing", landing, "--tables", folder.path])
    model = CostModel(spark, folder.path)
    nurse_costs = [("29-1141", year, 11_250, 8_750) for year in YEARS]
    assert_same_rows(
        model.occupation_costs, [("15-1256", *row) for row in EXPECTED] + nurse_costs
    )
    survey_df = model.table("survey_rows").select("row_id", "area_id")
    assert_same_rows(survey_df, [(row_id + 1, 7) for row_id in range(4 * len(SURVEY))])

    output_dir = folder / "output"
    options = (
        "--klems-recodes 31MF=31-33 --preferred-keys 48TX --denominator costed".split()
    )
    main(["cost", "--tables", folder.path, "--output", output_dir.path, *options])
    assert collect_rows(read_handoff(output_dir, "monthly_costs"))[0] == (
        2008,
        25_312,
        22_583,
    )
    assert read_quarantine(output_dir, "survey_rows").count() == 4
    assert read_quarantine(output_dir, "use_answers").count() == 2


def test_reads_workbooks_with_custom_layout(spark, folder):
    layout = AccountsLayout(
        *map(CellRange.parse, ["A1:A5", "A2:A3", "AA2:AB3"]), first_year=2020
    )
    factors_df = handoff.compensation_factors(
        make_df(
            spark,
            [(1, "a", make_accounts_workbook({"Services": 1.5}, layout))],
            "account_books",
        ),
        make_df(spark, [(1, "54", "Services")], "industry_list"),
        folder,
        replace(DEFAULTS, layout=layout, sector_recodes={"54": "54-56"}),
    )
    assert_same_rows(factors_df, [(2020, "54-56", 1.5), (2021, "54-56", 1.5)])


def test_raw_response_files_are_ordered_by_modification_time(folder, tmp_path):
    documents_dir = tmp_path / "klems_responses" / "documents"
    documents_dir.mkdir(parents=True)
    for name, mtime in {"a.json": 2_000_000_002, "b.json": 2_000_000_001}.items():
        records = builders.make_klems_records("54", 2010, compensation=mtime % 10)
        (documents_dir / name).write_text(builders.industry_body(records))
        os.utime(documents_dir / name, (mtime, mtime))
    current_df = klems.get_current_deliveries(Landing(folder).read("klems_responses"))
    assert collect_rows(current_df.select("compensation")) == [(2,)]


def test_exported_code_listing_can_be_read_as_industry_list(spark, folder, tmp_path):
    listing_df = make_df(
        spark, [("48TX", "Transport"), ("48B", "Tours")], "key string, text string"
    )
    exports.export_code_listing(listing_df, folder / "industry_list" / "codes")
    [file] = tmp_path.rglob("*.csv")
    assert file.read_text() == "Key,Desc\n48B,Tours\n48TX,Transport\n"
    assert collect_rows(
        industries.build_code_map(Landing(folder).read("industry_list"))
    ) == [("48", "Tours")]


def test_quarantines_schema_violations_and_casts_valid_rows(spark, folder):
    rows = [("-1.5", 2.0), (None, 3.0), ("(D)", 1.0), ("7", 0.5), ("7", None)]
    df = make_df(spark, rows, "x string, n double")
    schema = "x double, n int NOT NULL"
    assert_same_rows(
        ingest.filter_conforming_rows(df, schema, folder, "odd"), [(-1.5, 2), (None, 3)]
    )
    expected_reasons = ["cannot read as double: (D)", "n is not whole", "n is null"]
    assert_same_rows(
        read_quarantine(folder, "odd").select("reason"), zip(expected_reasons)
    )


def test_published_amounts_are_quoted_and_padded(spark, folder, tmp_path):
    schema = "target string, year int, cost_aggregate bigint, cost_by_industry bigint"
    exports.publish_costs(
        make_df(spark, [("", 1, 950, None), (" b", 2, -1200, 0)], schema), folder
    )
    assert '" $950 "' in "".join(file.read_text() for file in tmp_path.glob("*.csv"))
    assert_same_rows(
        exports.read_published_costs(folder),
        [("", 1, "$950", None, 950, None), (" b", 2, "-$1,200", "$0", -1200, 0)],
    )


def test_export_sorted_preserves_global_order_across_files(
    spark, folder, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exports.export_sorted(spark.range(1000).selectExpr("id * 7919 % 1000 AS n"), folder)
    files = sorted(tmp_path.glob("*.csv"))
    assert len(files) > 1
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert lines == [f"{n + 1},{n}" for n in range(1000)]
