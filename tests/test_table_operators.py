"""Tests for DataFrame operators: columns, pivots, ranking, user-defined functions and joins."""

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from personmonth.operators import apply, columns, joins, ranking, reshape
from tests.builders import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

RECORDS_SCHEMA = "key string, record_no int, label string, value bigint"
LABELS = {"pay": "Pay, gross", "tax": "Tax"}


def test_columns_are_selected_by_position_reordered_and_normalized(spark):
    df = make_df(spark, [(1, 2, 3)], "`a.b` int, ` Year` int, c int")
    assert columns.select_by_position(df, {"z": 3, "y": 1}).first().asDict() == {
        "z": 3,
        "y": 1,
    }
    assert columns.move_keys_first(df, ["c"]).columns == ["c", "a.b", " Year"]
    assert columns.normalize_headers(df).columns == ["a.b", "year", "c"]
    with pytest.raises(ValueError, match="no column at"):
        columns.select_by_position(df, {"z": 0})
    with pytest.raises(ValueError, match="year"):
        columns.normalize_headers(df.withColumnRenamed("c", "YEAR"))


def test_enforce_schema_casts_compatible_values(spark):
    df = make_df(
        spark,
        [(12.0, "7", "x"), (None, "8", "y")],
        "n double, code string, more string",
    )
    result = columns.enforce_schema(df, "code int NOT NULL, n bigint")
    assert result.dtypes == [("code", "int"), ("n", "bigint")]
    assert_same_rows(result, [(7, 12), (8, None)])


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ((12.5, "7"), "n is not whole"),
        ((1.0, None), "code is null"),
        ((1.0, "x"), "cannot read"),
    ],
)
def test_enforce_schema_raises_on_invalid_values(spark, row, message):
    df = make_df(spark, [row], "n double, code string")
    with pytest.raises(SparkRuntimeException, match=message):
        columns.enforce_schema(df, "code int NOT NULL, n bigint").collect()


def test_drop_nulls_keeps_nan(spark):
    df = make_df(spark, [(1, float("nan")), (2, None), (None, 1.0)], "a int, b double")
    assert_same_rows(columns.drop_nulls(df), [(1, float("nan"))])
    assert columns.drop_nulls(df, ["a"]).count() == 2


def test_pivot_distinguishes_missing_from_null_and_duplicate_rows_from_repeated_labels(
    spark,
):
    records = [
        *[("copied", 1, "Pay, gross", 5)] * 2,
        *[("twice", record_no, "Tax", 3) for record_no in (1, 2)],
        ("unread", 1, "Tax", None),
        ("foreign", 1, "tax", None),
    ]
    wide_df = reshape.pivot_with_validation(
        make_df(spark, records, RECORDS_SCHEMA),
        ["key"],
        "label",
        "value",
        LABELS,
        0,
        "record_no",
    )
    expected = [
        ("copied", 5, 0, None),
        ("twice", 0, 3, "repeated_label"),
        ("unread", 0, None, "missing_value"),
        ("foreign", 0, 0, "no_labels"),
    ]
    assert_same_rows(wide_df, expected)


def test_pivot_raises_on_repeated_label(spark):
    df = make_df(spark, [("k", 1, "Tax", 3), ("k", 2, "Tax", 4)], RECORDS_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="label repeated"):
        reshape.pivot(df, ["key"], "label", "value", LABELS).select("pay").collect()


def test_unpivot_reverses_pivot(spark):
    rows = [
        ("a", "Pay, gross", 1),
        ("a", "Tax", None),
        ("b", "Pay, gross", 2),
        ("b", "Tax", 3),
    ]
    long_df = make_df(spark, rows, "key string, label string, value bigint")
    wide_df = reshape.pivot(long_df, ["key"], "label", "value", LABELS)
    assert_same_rows(reshape.unpivot(wide_df, ["key"], "label", "value", LABELS), rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_ranking_is_independent_of_partitioning(spark, partitions):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), (None, 7, "x"), (None, 8, "y")]
    df = make_df(spark, rows, "key string, n int, tag string").repartition(partitions)
    assert_same_rows(ranking.first_per_group(df, ["key"], "n"), [rows[0], rows[3]])
    with_ties_df = ranking.first_per_group(df, ["key"], "n DESC", with_ties=True)
    assert_same_rows(with_ties_df, [rows[1], rows[2], rows[4]])
    assert collect_rows(ranking.most_frequent(df, "tag", 2)) == [
        (1, "x", 2),
        (2, "y", 2),
    ]
    assert collect_rows(ranking.most_frequent(df, "key", 8)) == [(1, "a", 3)]


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [(n * 7919 % 500,) for n in range(500)] + [(None,)]
    numbered_df = ranking.add_global_row_number(
        make_df(spark, values, "n int").repartition(3), "place"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [(n + 1, n) for n in range(500)] + [(501, None)]
    assert collect_rows(numbered_df.where("n = 321")) == [(322, 321)]


def test_sort_caps_partition_count_to_preserve_file_name_order(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_SORTED_PARTITIONS", 3)
    sorted_df = ranking.sort_rows(spark.range(99, -1, -1))
    assert sorted_df.rdd.getNumPartitions() == 3
    assert collect_rows(sorted_df) == list(zip(range(100)))


def test_expand_rows_preserves_keys(spark):
    df = make_df(spark, [("a", 3), ("b", 0)], "key string, n int")
    expanded_df = apply.expand_rows(
        df, ["key"], ["n"], lambda n: zip(range(n)), "i int", 2
    )
    assert_same_rows(expanded_df, [("a", 0), ("a", 1), ("a", 2)])


def test_group_transforms_match_in_jvm_and_pandas(spark):
    df = make_df(spark, [("a", 2), ("a", 1), ("a", 3), (None, 9)], "key string, n int")
    expected = [("a", 1), ("a", 2), (None, 9)]

    def take_two_smallest(group: pd.DataFrame) -> pd.DataFrame:
        return group.nsmallest(2, "n")

    assert_same_rows(
        apply.transform_groups(df, ["key"], lambda g: F.slice(g, 1, 2)), expected
    )
    assert_same_rows(
        apply.apply_per_group(df, ["key"], take_two_smallest, "n int"), expected
    )


def test_lookup_is_broadcast_only_below_size_limit(spark, configure):
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 100) AS text")
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(joins.prepare_lookup(lookup_df), "id")
    )
    configure({joins.BROADCAST_LIMIT_SETTING: "1000"})
    joined_df = df.join(joins.prepare_lookup(lookup_df), "id")
    assert len(joined_df.collect()) == 10
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(("max_listed", "joined"), [(10, False), (2, True)])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, max_listed, joined):
    df = spark.range(6).selectExpr("id", "if(id = 5, NULL, string(id)) AS code")
    keys_df = make_df(spark, [("1",), ("1",), ("3",), ("x",), (None,)], "code string")
    filtered_df = joins.filter_by_keys(df, keys_df, "code", max_listed)
    assert ("Join" in get_physical_plan(filtered_df)) == joined
    assert_same_rows(filtered_df, [(1, "1"), (3, "3")])
