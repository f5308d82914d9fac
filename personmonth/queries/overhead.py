"""Queries for benefits and overhead, based on stored responses from the statistics APIs."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs import handoff, ingest
from personmonth.jobs.exports import export_code_listing
from personmonth.jobs.outputs import write_quarantine
from personmonth.model import CostModel
from personmonth.operators.columns import apply_formula
from personmonth.operators.ranking import most_frequent
from personmonth.operators.staging import materialize, create_scratch_folder
from personmonth.plans import deliveries, industries, klems, quality, series, use_table


def response_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the status of each stored response to identify the requests to retry."""
    model = CostModel(spark, tables_dir)
    response_dfs = [
        model.raw(f"{source}_responses") for source in ("klems", "use", "series")
    ]
    return ingest.audit_responses(*response_dfs, create_scratch_folder(spark))


def industry_code_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current industry keys and descriptions from the stored code lists to CSV."""
    listing_df = industries.build_code_listing(
        CostModel(spark, tables_dir).table("klems_responses")
    )
    return export_code_listing(listing_df, create_scratch_folder(spark) / "codes")


def klems_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten KLEMS industry-cost responses into typed records, regardless of envelope format."""
    responses_df = CostModel(spark, tables_dir).raw("klems_responses")
    return ingest.flatten_responses(
        responses_df, klems.typed_lines, create_scratch_folder(spark), "klems"
    )


def frequent_klems_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the eight most frequent labels, to distinguish cost labels from industry names."""
    counts_df = klems.count_labels(CostModel(spark, tables_dir).raw("klems_responses"))
    top_labels_df = most_frequent(counts_df, "label", len(klems.LABELS), weight="count")
    return top_labels_df.withColumnRenamed("count", "n_records")


def klems_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return industry costs by year, filling missing costs with 0 and quarantining invalid years."""
    current_df = materialize(CostModel(spark, tables_dir).klems_deliveries)
    write_quarantine(
        create_scratch_folder(spark),
        klems_years=deliveries.filter_rejected(current_df, klems.KEY),
    )
    return klems.build_accounts(current_df)


def klems_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each industry's annual overhead ratios and write them to CSV."""
    responses_df = CostModel(spark, tables_dir).raw("klems_responses")
    return handoff.klems_ratios(responses_df, create_scratch_folder(spark))


def negative_net_taxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find industry-years in which subsidies exceed taxes."""
    return klems.find_net_subsidies(CostModel(spark, tables_dir).klems_accounts)


def klems_identity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find industry-years whose totals do not match the sum of their components."""
    return klems.find_identity_violations(CostModel(spark, tables_dir).klems_accounts)


def klems_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find industry values that changed between their first and latest deliveries."""
    return klems.find_revisions(CostModel(spark, tables_dir).raw("klems_responses"))


def custom_markup_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each industry's markup with a formula that includes all intermediate inputs."""
    ratios_df = CostModel(spark, tables_dir).klems_ratios
    input_cols = ["gos_coe", "ii_coe", "top_coe"]
    markup_df = apply_formula(ratios_df, klems.all_inputs_markup, input_cols, "markup")
    return markup_df.select(*klems.KEY, "markup")


def industry_cost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group industries into five clusters by overhead structure to identify benchmark peers."""
    return klems.cluster_industries(CostModel(spark, tables_dir).klems_ratios)


def use_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten use-table responses into typed records of purchases by buyer."""
    responses_df = CostModel(spark, tables_dir).raw("use_responses")
    return ingest.flatten_responses(
        responses_df, use_table.typed_lines, create_scratch_folder(spark), "use"
    )


def use_table_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the benchmark industry's annual overhead ratios and write them to CSV."""
    responses_df = CostModel(spark, tables_dir).raw("use_responses")
    return handoff.use_table_ratios(responses_df, create_scratch_folder(spark))


def all_industry_use_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return use-table ratios for all industries, so that any can serve as the benchmark."""
    return CostModel(spark, tables_dir).use_ratios


def compensation_source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each industry's compensation in the methods' two sources, KLEMS and the use table."""
    model = CostModel(spark, tables_dir)
    return quality.compare_compensation_sources(model.klems_accounts, model.use_ratios)


def supply_chain_labor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the labor share of each industry's output across ten supplier tiers."""
    return use_table.compute_supply_chain_labor_share(
        CostModel(spark, tables_dir).raw("use_responses")
    )


def series_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse time-series responses into one row per observation."""
    return series.parse_observations(
        CostModel(spark, tables_dir).raw("series_responses")
    )


def series_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the annual means of each time series."""
    return series.compute_annual_means(CostModel(spark, tables_dir).series_deliveries)


def quarterly_series_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return quarterly employer costs with year-over-year change and a four-quarter mean."""
    return series.compute_quarterly_growth(
        CostModel(spark, tables_dir).series_deliveries
    )


def benefits_multiplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the annual multiplier from wages to total compensation and write it to CSV."""
    responses_df = CostModel(spark, tables_dir).raw("series_responses")
    return handoff.benefits_multiplier(responses_df, create_scratch_folder(spark))


def all_benefits_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the annual benefits multiplier for each worker group."""
    return series.all_benefits_multipliers(
        CostModel(spark, tables_dir).series_deliveries
    )
