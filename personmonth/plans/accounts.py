"""Derive compensation-to-wage factors from the cells of accounts workbooks.

Cells are first filtered to the layout's ranges. The filter is pushed down to the scan and bounds
the row count per workbook, so no workbook can become a hot key. Values use a sort-merge join hint:
they compress so well that Spark would otherwise broadcast millions of rows as a small table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from personmonth.functions.sql import explode_years, literal, named_columns
from personmonth.functions.text import recode, strip
from personmonth.operators.columns import drop_nulls
from personmonth.operators.ranking import first_per_group
from personmonth.settings import DEFAULTS, SECTOR_RANGES, AccountsLayout, CellRange

CONTENTS_SHEET = 1
FIRST_DATA_SHEET = 2

# Maps each panel measure to its sheet title.
MEASURE_TITLES = {
    "wages": "Wages and salaries",
    "compensation": "Compensation of employees",
    "value_added": "Value Added",
    "surplus": "Gross operating surplus",
    "taxes": "Taxes on production and imports, less subsidies",
}

_POSITION_KEYS = ["book_id", "row_no", "year"]


def _filter_cell_range(
    cells: DataFrame, cell_range: CellRange, condition: str
) -> DataFrame:
    return cells.filter(
        f"row_no BETWEEN {cell_range.first_row} AND {cell_range.last_row} "
        f"AND col_no BETWEEN {cell_range.first_col} AND {cell_range.last_col} AND {condition}"
    )


def _get_data_sheet_indexes(layout: AccountsLayout) -> range:
    return range(FIRST_DATA_SHEET, FIRST_DATA_SHEET + layout.titles.height)


def extract_sheet_titles(
    cells: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Extract the ``title`` for each ``sheet_index`` from each workbook's contents sheet."""
    titles = _filter_cell_range(
        cells, layout.titles, f"sheet_index = {CONTENTS_SHEET} AND text IS NOT NULL"
    )
    sheet_index_expr = f"row_no - {layout.titles.first_row} + {FIRST_DATA_SHEET}"
    return titles.select(
        "book_id", *named_columns(sheet_index=sheet_index_expr, title="text")
    )


def extract_industry_labels(
    cells: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Extract the ``industry`` label of each workbook row, stripping indentation."""
    labels = _filter_cell_range(
        cells, layout.labels, f"sheet_index = {FIRST_DATA_SHEET} AND text IS NOT NULL"
    )
    return labels.select("book_id", "row_no", *named_columns(industry=strip("text")))


def extract_value_cells(
    cells: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Extract data cells by ``year``. Text cells yield a null ``value``, even if numeric."""
    sheet_indexes = _get_data_sheet_indexes(layout)
    value_cells = _filter_cell_range(
        cells,
        layout.values,
        f"sheet_index BETWEEN {sheet_indexes[0]} AND {sheet_indexes[-1]}",
    )
    year_expr = f"col_no - {layout.values.first_col} + {layout.first_year}"
    return value_cells.select(
        "book_id",
        "sheet_index",
        "row_no",
        *named_columns(year=year_expr, value="number"),
    )


def expand_by_year(
    df: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Explode each row into one row per ``year`` in the layout."""
    return df.selectExpr("*", f"{explode_years(layout.years)} AS year")


def sheet_catalog(
    cells: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Return each sheet title with its tab name, which is null for an empty sheet."""
    sheets = cells.select("book_id", "sheet_index", "sheet").distinct()
    sheet_names = sheets.groupBy("book_id", "sheet_index").agg(
        *named_columns(sheet="min(sheet)")
    )
    return extract_sheet_titles(cells, layout).join(
        sheet_names, ["book_id", "sheet_index"], "left"
    )


def build_long_table(
    cells: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Build one row per workbook, titled sheet, labelled row and year; missing values are null."""
    sheet_rows = extract_sheet_titles(cells, layout).join(
        extract_industry_labels(cells, layout), "book_id"
    )
    join_keys = ["book_id", "sheet_index", "row_no", "year"]
    return (
        expand_by_year(sheet_rows, layout)
        .join(extract_value_cells(cells, layout).hint("merge"), join_keys, "left")
        .selectExpr(*join_keys, "title AS measure", "industry", "value")
    )


def value_added_panel(
    cells: DataFrame,
    layout: AccountsLayout = DEFAULTS.layout,
    measures: Mapping[str, str] = MEASURE_TITLES,
) -> DataFrame:
    """Build one row per workbook, labelled row and year, with one column per measure.

    A single aggregation pivots all sheets into an array, and each measure is then looked up by its
    sheet's offset. If two sheets share a title, the later one is used.
    """
    sheet_exprs = ", ".join(
        f"max(if(sheet_index = {i}, value, NULL))"
        for i in _get_data_sheet_indexes(layout)
    )
    sheet_values = (
        extract_value_cells(cells, layout)
        .groupBy(*_POSITION_KEYS)
        .agg(*named_columns(layers=f"array({sheet_exprs})"))
    )
    offset_exprs = {
        name: f"max(if(title = {literal(title)}, sheet_index - {FIRST_DATA_SHEET}, NULL))"
        for name, title in measures.items()
    }
    measure_offsets = (
        extract_sheet_titles(cells, layout)
        .groupBy("book_id")
        .agg(*named_columns(**offset_exprs))
    )
    return (
        expand_by_year(
            extract_industry_labels(cells, layout).join(
                measure_offsets, "book_id", "left"
            ),
            layout,
        )
        .join(sheet_values.hint("merge"), _POSITION_KEYS, "left")
        .selectExpr(
            *_POSITION_KEYS,
            "industry",
            *[f"layers[{name}] AS {name}" for name in measures],
        )
    )


def map_accounts_to_naics(panel: DataFrame, code_map: DataFrame) -> DataFrame:
    """Join complete rows from each industry's latest workbook to every matching ``naics`` code.

    Missing values in the latest edition are not filled from earlier editions.
    """
    latest = first_per_group(panel, ["industry"], "book_id DESC", with_ties=True)
    return drop_nulls(latest, list(MEASURE_TITLES)).join(code_map, "industry")


def compensation_factors(
    panel: DataFrame,
    code_map: DataFrame,
    sector_recodes: Mapping[str, str] = SECTOR_RANGES,
) -> DataFrame:
    """Compute the compensation-to-wage ratio ``l_w`` by year and industry.

    A label that appears twice in its workbook yields two rows per year.
    """
    factor_cols = named_columns(
        naics=recode("naics", sector_recodes), l_w="try_divide(compensation, wages)"
    )
    return map_accounts_to_naics(panel, code_map).select("year", *factor_cols)


def resolve_factors_by_prefix(
    panel: DataFrame, code_map: DataFrame, layout: AccountsLayout = DEFAULTS.layout
) -> DataFrame:
    """Resolve a factor for each code and year by longest prefix match on codes that have one."""
    source_factors = (
        drop_nulls(compensation_factors(panel, code_map, sector_recodes={}))
        .groupBy("year", *named_columns(source_naics="naics"))
        .agg(*named_columns(l_w="avg(l_w)"))
    )
    prefix_lengths = "sequence(1, length(naics))"
    prefixes = code_map.selectExpr(
        "naics",
        f"explode(transform({prefix_lengths}, n -> left(naics, n))) AS source_naics",
    )
    longest_matches = first_per_group(
        prefixes.join(source_factors, "source_naics"),
        ["naics", "year"],
        "length(source_naics) DESC",
    )
    return expand_by_year(code_map.select("naics"), layout).join(
        longest_matches, ["naics", "year"], "left"
    )
