"""Tests for CSV I/O, landed files, updatable tables and staging storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from personmonth.operators import staging
from personmonth.session import get_shared_folder
from personmonth.sources.csv_tables import read_csv, write_csv
from personmonth.sources.files import (
    read_files_with_ids,
    read_files,
    write_files_with_ids,
    write_files,
)
from personmonth.sources.keyed_table import KeyedTable
from personmonth.sources.sliced_table import PartitionedTable
from personmonth.sources.tables import write_table
from tests.builders import make_timestamp, make_df
from tests.comparing import assert_same_rows, collect_rows, count_rows_per_file

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def read_csv_lines(folder: Path) -> list[str]:
    return [
        line
        for file in sorted(folder.glob("*.csv"))
        for line in file.read_text().splitlines()
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, folder):
    rng, alphabet = (
        Random(1),
        '""",,\\\n\r\t #0é\x00\N{ZERO WIDTH NO-BREAK SPACE}\U0001f600',
    )

    def generate_text() -> str | None:
        length = rng.randrange(-1, 6)
        return "".join(rng.choices(alphabet, k=length)) if length >= 0 else None

    rows = [
        (generate_text(), generate_text(), generate_text()) for _ in range(20_000)
    ] + [("007", "x" * 100_000, None)]
    schema = "a string, b string, c string"
    write_csv(make_df(spark, rows, schema).repartition(3), folder)
    assert_same_rows(read_csv(folder, schema), rows)


def test_csv_round_trip_preserves_numeric_precision(spark, folder):
    rows = [
        (0.1 + 0.2, 2**63 - 1),
        (5e-324, -(2**63)),
        (float("-inf"), None),
        (None, 0),
    ]
    write_csv(make_df(spark, rows, "x double, n bigint"), folder)
    assert_same_rows(read_csv(folder, "x double, n bigint"), rows, tolerance=0)


def test_sorted_csv_write_is_idempotent(spark, folder, tmp_path):
    df = make_df(
        spark, [(2, 'a "b"'), (None, ""), (1, None)], "n int, text string"
    ).repartition(3)
    for _ in range(2):
        write_csv(df, folder, sort_by=["n"], single_file=True)
    assert read_csv_lines(tmp_path) == ["n,text", "1,", '2,"a ""b"""', ',""']


def test_reads_csv_written_by_other_tools(folder, tmp_path):
    (tmp_path / "codes.csv").write_bytes(
        b'Key,Desc\r\n011,"Farms, all"\r\n21,Mining\r\n'
    )
    df = read_csv(folder / "codes.csv", "Key string, Desc string")
    assert collect_rows(df) == [("011", "Farms, all"), ("21", "Mining")]


@pytest.mark.parametrize(
    "text", ["n,code\n1\n", "n,code\n1,a,b\n", "n,code\none,a\n", "code,n\n1,1\n"]
)
def test_read_csv_raises_on_malformed_file(folder, tmp_path, text):
    (tmp_path / "table.csv").write_text(text)
    with pytest.raises(SPARK_ERRORS):
        read_csv(folder, "n int, code string").select("n").collect()


def test_writers_do_not_overwrite_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for write in (write_csv, write_table):
        for target in (folder, folder / "notes.txt"):
            with pytest.raises(FileExistsError):
                write(spark.range(1), target)
    assert (tmp_path / "notes.txt").read_text() == "keep"


EDGE_CASE_PATHS = [
    "a/oews_08.zip",
    "../_x",
    "",
    "a:b*%20/" + "é" * 400,
    "17--x",
    "x.gz",
    "é",
    "è",
    "-",
]


def test_file_round_trip_preserves_id_path_timestamp_and_content(spark, folder):
    rows = [
        (n * 9_000 - 9_000, path, make_timestamp(n), bytes(n))
        for n, path in enumerate(EDGE_CASE_PATHS)
    ]
    write_files_with_ids(
        make_df(spark, rows, "survey_archives"), folder / "a +%", "archive_id"
    )
    assert_same_rows(read_files_with_ids(folder / "a +%", "archive_id"), rows)


def test_edge_case_file_names_do_not_collide(spark, folder, either_join):
    rows = [(path, path.encode()) for path in EDGE_CASE_PATHS]
    write_files(make_df(spark, rows, "crosswalk_books"), folder / "new")
    assert_same_rows(read_files(folder / "new").select("path", "content"), rows)


def test_empty_and_hidden_files_are_listed(folder, tmp_path):
    (tmp_path / "a b").mkdir()
    input_files = {"full": b"1", "a b/empty": b"", "a b/_hidden": b"2", "_SUCCESS": b""}
    for name, content in input_files.items():
        (tmp_path / name).write_bytes(content)
    result = read_files(folder).selectExpr("substring_index(path, '/', -1)", "content")
    assert_same_rows(result, [("full", b"1"), ("empty", b""), ("_hidden", None)])


@pytest.fixture
def table(spark, folder):
    partitioned_table = PartitionedTable(folder, "year int, key string, seen int")
    assert collect_rows(partitioned_table.read()) == []
    partitioned_table.replace(
        make_df(
            spark, [(1, "a", 1), (1, None, 1), (2, "a", 1)], partitioned_table.schema
        )
    )
    return partitioned_table


def test_merge_rewrites_only_affected_partitions(spark, table, either_join):
    unaffected_files = table.read([2]).inputFiles()
    snapshot_df = table.read()
    updates_df = make_df(spark, [(1, None, 2), (1, "a", 0), (-3, "b", 1)], table.schema)
    for _ in range(2):
        assert table.merge(updates_df, ["year", "key"], "seen DESC") == [-3, 1]
        assert_same_rows(
            table.read(), [(1, "a", 1), (1, None, 2), (2, "a", 1), (-3, "b", 1)]
        )
    assert table.read([2]).inputFiles() == unaffected_files
    assert snapshot_df.count() == 3
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )


def test_table_rejects_mismatched_partition_column(folder, table):
    with pytest.raises(ValueError, match="sliced by"):
        PartitionedTable(folder, table.schema, "seen").read()


def test_small_merges_have_bounded_write_and_space_amplification(
    spark, folder, tmp_path
):
    table = KeyedTable(folder, "id bigint, seen int", ["id"], "seen DESC")
    table.merge(spark.range(1000).selectExpr("id", "0 AS seen"))
    rows_written = {}
    for version in range(1, 13):
        table.merge(
            spark.range(version, version + 10).selectExpr("id", f"{version} AS seen")
        )
        rows_written |= count_rows_per_file(tmp_path)
    assert_same_rows(
        table.read(), [(n, min(n, 12) if n < 22 else 0) for n in range(1000)]
    )
    assert (
        sum(rows_written.values()) < 1250
        and sum(count_rows_per_file(tmp_path).values()) < 1100
    )
    table.merge(spark.range(500).selectExpr("id", "5 AS seen"))
    assert (
        len(table.layers.slices()) == 1
        and table.read().filter("seen = 5").count() == 484
    )


def test_partition_can_be_truncated(spark, table):
    table.replace(make_df(spark, [], table.schema), [1])
    assert collect_rows(table.read()) == [(2, "a", 1)]


def test_failed_update_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "1 AS year", "if(id = 99, raise_error('stop'), 'x') AS key", "0 AS seen"
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_staging_tables_are_written_to_session_shared_folder(spark):
    [file] = staging.stage(spark.range(1).coalesce(1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
