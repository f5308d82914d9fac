"""Mappings between industry codes and the labels used in the accounts workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import is_in, named_columns
from personmonth.functions.text import extract_industry_code, format_industry_label
from personmonth.operators.columns import drop_nulls
from personmonth.operators.fuzzy import find_fuzzy_matches
from personmonth.operators.ranking import first_per_group
from personmonth.operators.staging import run_concurrently, materialize
from personmonth.sources import answers


def build_code_map(
    industry_list: DataFrame, preferred_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each numeric ``naics`` code to a single ``industry`` label.

    Keys such as ``48B`` and ``48TX`` share a code. Preferred keys take precedence, followed by the
    lowest line number.
    """
    candidates = industry_list.select(
        "line_no",
        *named_columns(
            naics=extract_industry_code("industry_key"),
            industry=format_industry_label("industry_desc"),
            preferred=is_in("industry_key", preferred_keys),
        ),
    )
    deduplicated = first_per_group(
        drop_nulls(candidates), ["naics"], "preferred DESC, line_no"
    )
    return deduplicated.select("naics", "industry")


def build_key_map(industry_list: DataFrame) -> DataFrame:
    """Map each ``industry`` label to its full key as ``naics``, dropping ambiguous labels."""
    labels = industry_list.select(
        "industry_key", *named_columns(industry=format_industry_label("industry_desc"))
    )
    key_aggs = named_columns(
        naics="min(industry_key)", unique="min(industry_key) = max(industry_key)"
    )
    return (
        drop_nulls(labels)
        .groupBy("industry")
        .agg(*key_aggs)
        .filter("unique")
        .drop("unique")
    )


def build_code_listing(responses: DataFrame) -> DataFrame:
    """Return the latest description of each industry key across all stored code lists."""
    records = answers.explode_response_records(
        answers.prefilter_by_codes(responses, answers.CODE_LIST.member),
        answers.CODE_LIST,
    ).selectExpr("*", "record.Key AS industry_key", "record.Desc AS industry_desc")
    latest = first_per_group(
        drop_nulls(records, ["industry_key"]),
        ["industry_key"],
        f"{answers.NEWEST_FIRST}, record_no DESC",
    )
    return latest.select("industry_key", "industry_desc")


def suggest_label_matches(labels: DataFrame, code_map: DataFrame) -> DataFrame:
    """Suggest the closest known label within edit distance 2 for each unmatched ``industry``."""
    labels, known_labels = run_concurrently(
        labels.sparkSession,
        lambda: materialize(labels.select("industry").distinct()),
        lambda: materialize(
            code_map.groupBy("industry").agg(*named_columns(naics="min(naics)"))
        ),
    )
    unmatched = labels.join(known_labels, "industry", "left_anti")
    candidates = (
        find_fuzzy_matches(unmatched, known_labels.select("industry"))
        .toDF("industry", "suggested_label", "distance")
        .join(
            known_labels.withColumnRenamed("industry", "suggested_label"),
            "suggested_label",
        )
    )
    best_matches = first_per_group(candidates, ["industry"], "distance, naics")
    return unmatched.join(best_matches, "industry", "left").select(
        "industry", "suggested_label", "naics", "distance"
    )
