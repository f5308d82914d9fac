"""Joins and set operations on intermediate datasets."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.functions.sql import named_columns
from personmonth.model import CostModel
from personmonth.operators.reshape import distinct_values_across_columns
from personmonth.plans import accounts, klems, use_table


def yearly_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the aggregate method's benefits multiplier and markup for years that have both."""
    return CostModel(spark, tables_dir).yearly_factors


def industry_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join the by-industry method's two factor sources on year and industry code."""
    model = CostModel(spark, tables_dir)
    return model.compensation_factors.join(model.klems_ratios, list(klems.KEY))


def labels_with_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join workbook labels to industry codes, leaving the code null if unmatched."""
    model = CostModel(spark, tables_dir)
    labels_df = accounts.extract_industry_labels(model.table("account_cells"))
    return labels_df.join(model.industry_codes, "industry", "left")


def target_survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return panel rows matching any current or historical code of the default occupation."""
    return CostModel(spark, tables_dir).target_panel


def target_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the panel rows for each of the default occupation's codes."""
    model = CostModel(spark, tables_dir)
    counts_df = model.target_panel.groupBy("occ_code").agg(
        *named_columns(n_rows="count(*)")
    )
    return model.target_codes.join(counts_df, "occ_code", "left").selectExpr(
        "target", "occ_code", "coalesce(n_rows, 0) AS n_rows"
    )


def industry_year_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every industry-year combination expected in each workbook."""
    cells_df = CostModel(spark, tables_dir).table("account_cells")
    return accounts.expand_by_year(accounts.extract_industry_labels(cells_df))


def pay_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align each workbook's wages and compensation sheets by cell position."""
    measures = {
        name: accounts.MEASURE_TITLES[name] for name in ("wages", "compensation")
    }
    cells_df = CostModel(spark, tables_dir).table("account_cells")
    return accounts.value_added_panel(cells_df, measures=measures)


def compensation_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union KLEMS and use-table compensation into one long-format table."""
    model = CostModel(spark, tables_dir)
    klems_df = model.klems_accounts.selectExpr(
        "'klems' AS source", *klems.KEY, "compensation"
    )
    use_df = model.use_ratios.selectExpr(
        *use_table.KEY, "compensation", "'use' AS source"
    )
    return klems_df.unionByName(use_df)


def use_table_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sorted distinct buyer and supplier codes in the use table."""
    records_df = use_table.typed_lines(
        CostModel(spark, tables_dir).raw("use_responses")
    )
    return distinct_values_across_columns(
        records_df, ["row_code", "col_code"], "code"
    ).orderBy("code")


def industries_without_use_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find industry-years present in KLEMS but missing from the use table."""
    model = CostModel(spark, tables_dir)
    return model.klems_accounts.select(*klems.KEY).subtract(
        model.use_ratios.select(*klems.KEY)
    )
