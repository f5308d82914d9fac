"""Six jobs that compute an occupation's cost: five write a CSV table and the sixth combines them.

Each job decodes its raw input once, reuses it for the result and quarantine tables, and returns
the result as read back from storage.
"""

from pyspark.sql import DataFrame

from personmonth.functions.sql import is_in, literal
from personmonth.jobs.ingest import (
    BOOK_KEYS,
    MEMBER_KEYS,
    extract_crosswalk_rows,
    find_missing_crosswalks,
)
from personmonth.jobs.outputs import read_handoff, write_handoff
from personmonth.operators.joins import filter_by_keys
from personmonth.operators.staging import run_concurrently, materialize, stage
from personmonth.plans import (
    accounts,
    costs,
    deliveries,
    industries,
    klems,
    occupations,
    series,
    survey,
    use_table,
)
from personmonth.settings import DEFAULTS, CostSettings
from personmonth.sources import workbooks
from personmonth.sources.answers import get_failed_responses
from personmonth.sources.archives import read_survey_sheets
from personmonth.sources.storage import Folder


def occupation_wages(
    survey_archives: DataFrame,
    crosswalk_books: DataFrame,
    output: Folder,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Write the target's employment and mean wage by year and sector from the survey workbooks."""
    panel_df, code_sets_df, quarantine_dfs = _decode_survey(
        survey_archives, crosswalk_books, settings
    )
    target_codes_df = code_sets_df.filter(f"target = {literal(settings.target)}")
    wages_df = occupations.compute_pooled_wages(
        filter_by_keys(panel_df, target_codes_df, "occ_code")
    )
    return write_handoff(
        output, "occupation_wages", wages_df, sort=True, **quarantine_dfs
    )


def all_occupation_wages(
    survey_archives: DataFrame,
    crosswalk_books: DataFrame,
    output: Folder,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Write the same measures as :func:`occupation_wages` for every target occupation."""
    panel_df, code_sets_df, quarantine_dfs = _decode_survey(
        survey_archives, crosswalk_books, settings
    )
    return write_handoff(
        output,
        "all_occupation_wages",
        occupations.wages(panel_df, code_sets_df),
        **quarantine_dfs,
    )


def _decode_survey(
    survey_archives: DataFrame, crosswalk_books: DataFrame, settings: CostSettings
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Return the survey panel, the code sets and the quarantine DataFrames keyed by table name."""
    sheets_df, ranges_df = run_concurrently(
        survey_archives.sparkSession,
        lambda: stage(read_survey_sheets(survey_archives)),
        lambda: materialize(
            workbooks.read_ranges(crosswalk_books, ["path"], settings.crosswalks)
        ),
    )
    crosswalks_df = extract_crosswalk_rows(ranges_df, settings.crosswalks)
    new_df, old_df = (
        crosswalks_df.filter(f"crosswalk = '{name}'") for name in ("new", "old")
    )
    code_links_df = occupations.code_links(new_df, old_df)
    raw_df = workbooks.get_decoded_rows(sheets_df)
    quarantine_dfs = {
        "survey_files": workbooks.get_unreadable_files(sheets_df, MEMBER_KEYS),
        "survey_sheet_rows": survey.get_rejected_rows(raw_df),
        "crosswalk_books": workbooks.get_unreadable_files(ranges_df, ["path"]),
        "crosswalk_sheets": find_missing_crosswalks(ranges_df, settings.crosswalks),
    }
    panel_df = survey.build_panel(
        survey.accepted_rows(raw_df), settings.excluded_sectors
    )
    return panel_df, occupations.code_sets(code_links_df), quarantine_dfs


def compensation_factors(
    account_books: DataFrame,
    industry_list: DataFrame,
    output: Folder,
    settings: CostSettings = DEFAULTS,
) -> DataFrame:
    """Write compensation-to-wage ratios by year and industry from the accounts workbooks."""
    layout = settings.layout
    cell_ranges = [layout.values, layout.labels, layout.titles]
    cells_df = stage(workbooks.read_cells(account_books, BOOK_KEYS, cell_ranges))
    factors_df = accounts.compensation_factors(
        accounts.value_added_panel(workbooks.get_decoded_rows(cells_df), layout),
        industries.build_code_map(industry_list, settings.preferred_keys),
        settings.sector_recodes,
    )
    unreadable_df = workbooks.get_unreadable_files(cells_df, BOOK_KEYS)
    return write_handoff(
        output, "compensation_factors", factors_df, account_books=unreadable_df
    )


def benefits_multiplier(
    series_responses: DataFrame, output: Folder, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Write the yearly multiplier that converts wages to total compensation."""
    series_ids = settings.wage_series, settings.benefit_series
    predicate = f"outcome != 'ok' OR {is_in('series_id', series_ids)}"
    deliveries_df = materialize(series.deliveries(series_responses).filter(predicate))
    latest_df = deliveries.get_latest_deliveries(deliveries_df, series.KEY)
    return write_handoff(
        output,
        "benefits_multiplier",
        series.benefits_multiplier(latest_df, *series_ids),
        series_answers=get_failed_responses(deliveries_df),
        series_years=deliveries.filter_rejected(latest_df, series.KEY),
    )


def use_table_ratios(
    use_responses: DataFrame, output: Folder, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Write the yearly overhead ratios for the benchmark industry."""
    predicate = f"outcome != 'ok' OR naics = {literal(settings.benchmark)}"
    deliveries_df = materialize(use_table.deliveries(use_responses).filter(predicate))
    latest_df = deliveries.get_latest_deliveries(deliveries_df, use_table.KEY)
    return write_handoff(
        output,
        "use_table_ratios",
        use_table.benchmark_ratios(latest_df, settings.benchmark),
        use_answers=get_failed_responses(deliveries_df),
        use_years=deliveries.filter_rejected(latest_df, use_table.KEY),
    )


def klems_ratios(
    klems_responses: DataFrame, output: Folder, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Write the overhead ratios for every industry and year."""
    deliveries_df = materialize(klems.deliveries(klems_responses))
    latest_df = deliveries.get_latest_deliveries(deliveries_df, klems.KEY)
    return write_handoff(
        output,
        "klems_ratios",
        klems.compute_ratios(klems.build_accounts(latest_df), settings.klems_recodes),
        klems_answers=get_failed_responses(deliveries_df),
        klems_years=deliveries.filter_rejected(latest_df, klems.KEY),
    )


def monthly_costs(
    inputs: Folder, output: Folder, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Write aggregate and by-industry person-month costs from the five tables in ``inputs``."""
    yearly_factors_df = costs.yearly_factors(
        read_handoff(inputs, "benefits_multiplier"),
        read_handoff(inputs, "use_table_ratios"),
    )
    sector_factors_df = costs.sector_factors(
        read_handoff(inputs, "compensation_factors"),
        read_handoff(inputs, "klems_ratios"),
    )
    costs_df = costs.compute_costs(
        read_handoff(inputs, "occupation_wages"),
        yearly_factors_df,
        sector_factors_df,
        settings,
    )
    return write_handoff(output, "monthly_costs", costs_df)
