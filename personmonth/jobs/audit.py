"""Audit every landed archive and workbook so that no required input is silently dropped."""

from functools import reduce

from pyspark.sql import DataFrame

from personmonth.functions.sql import literal, named_columns
from personmonth.jobs.ingest import extract_crosswalk_rows, find_missing_crosswalks
from personmonth.jobs.outputs import write_quarantine
from personmonth.operators.staging import run_concurrently, materialize, stage
from personmonth.plans import accounts
from personmonth.settings import DEFAULTS, AccountsLayout, CostSettings
from personmonth.sources import workbooks
from personmonth.sources.archives import read_survey_sheets
from personmonth.sources.storage import Folder
from personmonth.sources.xlsx import EMPTY_FILE

# ``refusal`` is a file-level read error; ``flaw`` describes what is missing from a readable file.
_STATUS_EXPR = f"""CASE
    WHEN refusal = '{EMPTY_FILE}' THEN 'empty'
    WHEN refusal IS NOT NULL THEN 'unreadable'
    WHEN flaw IS NOT NULL OR n_rows = 0 THEN 'incomplete'
    ELSE 'ok'
END"""


def audit_files(
    survey_archives: DataFrame,
    account_books: DataFrame,
    crosswalk_books: DataFrame,
    output: Folder,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Return each file's ``status`` and usable ``n_rows``, plus a row per missing crosswalk.

    A file's status is ``ok``, ``empty``, ``unreadable`` or ``incomplete``. Rows that are not ``ok``
    are written to the ``landed_files`` quarantine table with a reason.
    """
    layout = settings.layout
    crosswalks = settings.crosswalks
    required_ranges = [layout.labels, layout.titles]
    cells_df, ranges_df = run_concurrently(
        output.spark,
        lambda: stage(
            workbooks.read_cells(account_books, ["book_id"], required_ranges)
        ),
        lambda: materialize(
            workbooks.read_ranges(crosswalk_books, ["path"], crosswalks)
        ),
    )
    sheets_df = read_survey_sheets(survey_archives).selectExpr(
        "archive_id",
        "int(problem IS NULL) AS n_rows",
        "if(member IS NULL, problem, NULL) AS refusal",
        "concat(problem, ' in ', member) AS flaw",
    )
    crosswalks_df = extract_crosswalk_rows(ranges_df, crosswalks).selectExpr(
        "path", "1 AS n_rows"
    )
    missing_df = find_missing_crosswalks(ranges_df, crosswalks).selectExpr(
        "'crosswalk_sheet' source",
        "sheet item",
        "'missing' status",
        "0 n_rows",
        "reason",
    )
    audit_df = materialize(
        _union_all(
            _build_file_report("survey", survey_archives, "archive_id", sheets_df),
            _build_file_report(
                "accounts",
                account_books,
                "book_id",
                *_audit_account_books(cells_df, layout),
            ),
            _build_file_report(
                "crosswalk",
                crosswalk_books,
                "path",
                crosswalks_df,
                _get_read_errors(ranges_df, "path"),
            ),
            missing_df,
        )
    )
    write_quarantine(output, landed_files=audit_df.filter("status != 'ok'"))
    return audit_df.drop("reason")


def _audit_account_books(
    cells_df: DataFrame, layout: AccountsLayout
) -> list[DataFrame]:
    required_titles = ", ".join(map(literal, accounts.MEASURE_TITLES.values()))
    missing_title = (
        f"get(array_except(array({required_titles}), collect_set(title)), 0)"
    )
    headers_df = _union_all(
        accounts.extract_industry_labels(cells_df, layout),
        accounts.extract_sheet_titles(cells_df, layout),
    )
    agg_cols = named_columns(
        n_rows=f"count(industry) * {len(layout.years)}",
        flaw=f"concat('missing_title: ', {missing_title})",
    )
    return [
        headers_df.groupBy("book_id").agg(*agg_cols),
        _get_read_errors(cells_df, "book_id"),
    ]


def _get_read_errors(decoded_df: DataFrame, key: str) -> DataFrame:
    unreadable_df = workbooks.get_unreadable_files(decoded_df, [key])
    return unreadable_df.selectExpr(key, "reason AS refusal", "string(NULL) AS flaw")


def _build_file_report(
    source: str, files_df: DataFrame, key: str, *audit_dfs: DataFrame
) -> DataFrame:
    """Aggregate audit results to one row per file, including files that produced no rows."""
    agg_cols = named_columns(
        path="max(path)",
        n_rows="coalesce(sum(n_rows), 0)",
        refusal="min(refusal)",
        flaw="min(flaw)",
    )
    combined_df = _union_all(files_df.drop("content"), *audit_dfs)
    return (
        combined_df.groupBy(*named_columns(item=f"string({key})"))
        .agg(*agg_cols)
        .selectExpr(
            f"'{source}' AS source",
            "item",
            "path",
            f"{_STATUS_EXPR} AS status",
            "n_rows",
            "coalesce(refusal, flaw, 'no_rows') AS reason",
        )
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
