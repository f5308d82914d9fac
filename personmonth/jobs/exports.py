"""Jobs that export tables for end users and downstream systems."""

from pyspark.sql import DataFrame

from personmonth.functions.numbers import format_currency, parse_currency
from personmonth.functions.sql import named_columns
from personmonth.operators.ranking import add_global_row_number
from personmonth.schemas import CODE_LISTING
from personmonth.sources.csv_tables import read_csv, write_csv
from personmonth.sources.storage import Folder

PUBLISHED_SCHEMA = (
    "target string, year int, aggregate_text string, by_industry_text string"
)

_TEXT_TO_COST_COLUMN = {
    "aggregate_text": "cost_aggregate",
    "by_industry_text": "cost_by_industry",
}


def publish_costs(costs_df: DataFrame, folder: Folder) -> None:
    """Write costs as CSV in spreadsheet accounting format, e.g. ``" $18,204 "``."""
    currency_exprs = {
        text_col: f"concat(' ', {format_currency(cost_col)}, ' ')"
        for text_col, cost_col in _TEXT_TO_COST_COLUMN.items()
    }
    write_csv(
        costs_df.select("target", "year", *named_columns(**currency_exprs)),
        folder,
        quote_all=True,
    )


def read_published_costs(folder: Folder) -> DataFrame:
    """Read published costs, returning each amount as both a trimmed string and a number."""
    trim_exprs = {
        text_col: f"nullif(trim({text_col}), '')" for text_col in _TEXT_TO_COST_COLUMN
    }
    cost_exprs = {
        cost_col: parse_currency(text_col)
        for text_col, cost_col in _TEXT_TO_COST_COLUMN.items()
    }
    published_df = read_csv(folder, PUBLISHED_SCHEMA).select(
        "target", "year", *named_columns(**trim_exprs)
    )
    return published_df.select("*", *named_columns(**cost_exprs))


def export_sorted(df: DataFrame, folder: Folder) -> DataFrame:
    """Write globally sorted CSV files, with the row number in a ``position`` column."""
    numbered_df = add_global_row_number(df, "position")
    write_csv(numbered_df, folder)
    return numbered_df


def export_code_listing(listing_df: DataFrame, folder: Folder) -> DataFrame:
    """Write industry keys and descriptions as ``Key,Desc`` sorted by key, and read them back."""
    write_csv(listing_df.toDF("Key", "Desc"), folder, sort_by=["Key"])
    return read_csv(folder, CODE_LISTING).toDF(*listing_df.columns)
