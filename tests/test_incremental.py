"""Check that incremental loads give the same tables with split, replayed or interrupted batches."""

from pyspark.sql import functions as F

from personmonth.jobs import incremental
from personmonth.jobs.incremental import ArchiveStore, CostStore, EstimateStore
from personmonth.model import CostModel
from personmonth.queries import files, updates
from tests.builders import make_timestamp, make_df, make_survey_archive, make_zip
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    count_rows_per_file,
)

ROW = ("15-1256", "Developers", "54", 120, 90_000)


def test_estimate_upserts_are_idempotent_and_order_independent(
    spark, odd_dir, folder, stop_at
):
    accepted_df = CostModel(spark, odd_dir).accepted_rows
    first_df, second_df, third_df = (
        accepted_df.filter(f"pmod(hash(row_id), 3) = {n}") for n in range(3)
    )
    store = EstimateStore(folder)
    store.upsert(third_df)
    rows_before = collect_rows(store.read())
    with stop_at("versions"):
        store.upsert(first_df)
    assert_same_rows(store.read(), rows_before)
    for batch_df in (first_df, second_df, first_df):
        store.upsert(batch_df)
    assert_matches_reference_sql(store.read(), "current_estimates", odd_dir)


def test_single_area_upsert_writes_only_affected_rows(
    spark, sample_dir, folder, tmp_path
):
    store = EstimateStore(folder)
    accepted_df = CostModel(spark, sample_dir).accepted_rows
    store.upsert(accepted_df)
    n_rows_before = sum(count_rows_per_file(tmp_path).values())
    area_id, n_estimates = store.read().groupBy("area_id").count().sort("count").first()
    revised_df = accepted_df.filter(accepted_df.area_id == area_id).withColumn(
        "released_at", F.lit(make_timestamp(0, 2030))
    )
    store.upsert(revised_df)
    assert (
        sum(count_rows_per_file(tmp_path).values()) - n_rows_before
        == n_estimates
        < n_rows_before / 5
    )
    assert store.read().filter("year(released_at) > 2028").count() == n_estimates


def test_refresh_reads_and_writes_only_affected_year_partitions(
    spark, odd_dir, folder, tmp_path, stop_at
):
    model = CostModel(spark, odd_dir)
    accepted_df = model.accepted_rows
    late_predicate = "year = 2012 AND row_id % 2 = 0"
    store = CostStore(folder, model.factors.stored())
    store.build(accepted_df.filter(f"NOT ({late_predicate})"))
    unaffected_files = {
        file for file in store.read().inputFiles() if "slice=2012" not in file
    }
    for file in count_rows_per_file(tmp_path / "survey_panel"):
        if "slice=2012" not in file.parts:
            file.write_text("made unreadable for the test")
    with stop_at("costs/versions"):
        store.refresh(accepted_df.filter(late_predicate))
    assert store.refresh(accepted_df.filter(late_predicate)) == [2012]
    assert store.refresh(accepted_df.limit(0)) == []
    assert unaffected_files < set(store.read().inputFiles())
    assert_same_rows(
        store.read().drop("refreshed"),
        run_reference_sql("all_occupation_costs", odd_dir),
    )
    assert collect_rows(store.read().filter("refreshed").select("year").distinct()) == [
        (2012,)
    ]


def test_archives_are_loaded_exactly_once_after_interruption(
    spark, folder, stop_at, monkeypatch
):
    two_row_archive = make_survey_archive(2008, [ROW, ROW])
    archive_rows = [
        (5, "a/oews_08.zip", make_timestamp(1), two_row_archive),
        (1, "a/oews_08.zip", make_timestamp(2), two_row_archive),
        (2, "a/oews_09.zip", make_timestamp(2), two_row_archive[:50]),
        (3, "b/oews_08.zip", make_timestamp(9), two_row_archive),
        (4, "a/oews_09.zip", make_timestamp(9), two_row_archive[:50]),
        (
            6,
            "a/oews_08.zip",
            make_timestamp(9),
            make_zip({"natsector_M2008_dl.xlsx": b"x"}),
        ),
        (7, "a/oews_08.zip", make_timestamp(0), two_row_archive),
    ]
    decoded_ids = []
    original_read_sheets = incremental.read_survey_sheets

    def spy_read_sheets(batch_df):
        decoded_ids.append(sorted(row.archive_id for row in batch_df.collect()))
        return original_read_sheets(batch_df)

    monkeypatch.setattr(incremental, "read_survey_sheets", spy_read_sheets)
    store = ArchiveStore(folder)
    archives_df = make_df(spark, archive_rows, "survey_archives")
    store.ingest(make_df(spark, archive_rows[:3], "survey_archives"))
    with stop_at("ledger/versions"):
        store.ingest(archives_df)
    assert store.sheet_rows().count() == 2
    store.ingest(archives_df)
    store.ingest(archives_df)

    assert decoded_ids == [[2, 5], [3, 6], [3, 6]]
    assert sorted(collect_rows(store.ledger())) == [
        (1, 1, "duplicate", 0),
        (2, 1, "unreadable", 0),
        (3, 2, "loaded", 2),
        (4, 2, "duplicate", 0),
        (5, 1, "loaded", 2),
        (6, 2, "loaded", 0),
        (7, 2, "duplicate", 0),
    ]
    assert_same_rows(store.sheet_rows().select("archive_id"), zip([3, 3, 5, 5]))
    assert_same_rows(store.refused_files().select("archive_id"), zip([2, 6]))


def test_empty_archive_is_marked_unreadable(spark, folder):
    ArchiveStore(folder).ingest(
        make_df(spark, [(1, "oews_08.zip", make_timestamp(1), b"")], "survey_archives")
    )
    assert collect_rows(ArchiveStore(folder).ledger()) == [(1, 1, "unreadable", 0)]


def test_sample_ledger_records_row_count_per_loaded_archive(spark, sample_dir):
    sheet_rows_df = files.archive_sheet_rows(spark, sample_dir)
    archives_df = CostModel(spark, sample_dir).table("survey_archives")
    row_counts = dict(collect_rows(sheet_rows_df.groupBy("archive_id").count()))
    fetched_at_by_id = dict(
        collect_rows(archives_df.select("archive_id", "fetched_at"))
    )
    ledger = collect_rows(updates.archive_incremental_ingest(spark, sample_dir))
    assert sorted(row[0] for row in ledger) == sorted(fetched_at_by_id)
    for archive_id, run_no, status, n_rows in ledger:
        assert run_no == (
            1 if fetched_at_by_id[archive_id] < updates.ARCHIVE_CUTOVER else 2
        )
        assert n_rows == (row_counts.get(archive_id, 0) if status == "loaded" else 0)
