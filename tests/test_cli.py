"""End-to-end tests for the CLI."""

from argparse import ArgumentParser

import pytest

from personmonth.cli import main
from personmonth.cli_settings import add_settings_arguments, read_settings
from personmonth.jobs.incremental import ArchiveStore, EstimateStore
from personmonth.queries.catalog import QUERIES
from personmonth.settings import DEFAULTS, CellRange
from personmonth.sources.csv_tables import read_csv
from tests.builders import make_survey_archive
from tests.comparing import assert_matches_reference_sql, assert_same_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_result_is_written_under_query_name(odd_dir, folder):
    query_name = "industry_code_map"
    main(
        [
            "query",
            query_name,
            "--tables",
            odd_dir,
            "--output",
            folder.path,
            "--format",
            "csv",
        ]
    )
    result_df = read_csv(folder / query_name, "naics string, industry string")
    assert_matches_reference_sql(result_df, query_name, odd_dir)


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--tables", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_options_configure_keys_recodes_and_cell_ranges():
    add_settings_arguments(parser := ArgumentParser())
    assert read_settings(parser.parse_args([])) == DEFAULTS
    options = ["--full-coverage", "--klems-recodes", "4A0=44-45", "--sector-recodes"]
    options += ["--old-crosswalk", "Links!!B2:G9"]
    options += ["--account-values", "C11:D96", "--first-year", "2020"]
    settings = read_settings(parser.parse_args(options))
    assert {("4A0", "44-45"), ("31G", "31-33")} < settings.klems_recodes.items()
    assert "48TW" in settings.preferred_keys and settings.sector_recodes == {}
    old_crosswalk = settings.crosswalks["old"]
    assert (old_crosswalk.sheet, old_crosswalk.cells) == (
        "Links!",
        CellRange(2, 9, 2, 7),
    )
    assert settings.layout.years == range(2020, 2022)


def test_ingests_archives_incrementally(folder, tmp_path):
    archive_dir = tmp_path / "survey_archives"
    archive_dir.mkdir()
    for year in (2011, 2012):
        content = make_survey_archive(
            year, [("15-1256", "Developers", "54", 10, 90_000)]
        )
        (archive_dir / f"oews_{year % 100}.zip").write_bytes(content)
        main(
            [
                "ingest-archives",
                "--landing",
                folder.path,
                "--output",
                (folder / "out").path,
            ]
        )
    sheet_rows_df = ArchiveStore(folder / "out").sheet_rows()
    assert_same_rows(sheet_rows_df.select("year", "run_no"), [(2011, 1), (2012, 2)])


def test_estimates_are_upserted(odd_dir, folder):
    main(["upsert-estimates", "--tables", odd_dir, "--output", folder.path])
    assert_matches_reference_sql(
        EstimateStore(folder).read(), "current_estimates", odd_dir
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["publish"], "$"),
        (["refresh-costs", "--since", "2012-01-01"], "true"),
        (["stream", "benefits_multipliers"], "2012"),
    ],
)
def test_commands_print_results(odd_dir, folder, capsys, command, shown):
    main([*command, "--tables", odd_dir, "--output", folder.path])
    assert shown in capsys.readouterr().out
