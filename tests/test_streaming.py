"""Test that streams match batch results despite out-of-order input, duplicates and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from personmonth.jobs.outputs import read_quarantine
from personmonth.model import CostModel
from personmonth.sources.answers import FAILED_OUTCOMES
from personmonth.streaming.answers import BenefitsMultiplierStream, KlemsRatioStream
from personmonth.streaming.running import run_stream
from personmonth.streaming.survey import CostStream, PanelStream, ReleaseMonitor
from tests.builders import (
    make_timestamp,
    append_input_file,
    industry_body,
    make_klems_records,
    survey_row,
)
from tests.comparing import (
    assert_matches_reference_sql,
    run_reference_sql,
    collect_rows,
    count_rows_per_file,
)


@pytest.fixture
def feed(odd_dir, folder, tmp_path, stop_at, configure):
    """Run a stream over three overlapping input files, optionally interrupting the second batch."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run_in_batches(stream, stop: str | None = None):
        rows = pq.read_table(f"{odd_dir}/{stream.source}.parquet").to_pylist()
        append_input_file(tmp_path, stream.source, rows[::3])
        run_stream(stream, folder)
        append_input_file(tmp_path, stream.source, rows[1::3] + rows[::7])
        append_input_file(tmp_path, stream.source, rows[2::3] + rows[::5])
        if stop:
            with stop_at(stop):
                run_stream(stream, folder, bytes_per_batch=1)
        run_stream(stream, folder, bytes_per_batch=1)
        return run_stream(stream, folder)

    return run_in_batches


def test_panel_stream(feed, folder, odd_dir):
    assert_matches_reference_sql(
        feed(PanelStream(folder / "out")), "survey_panel", odd_dir
    )
    rejected_df = read_quarantine(folder / "out", "survey_rows").select(
        "row_id", "path", "reason"
    )
    assert_matches_reference_sql(rejected_df, "survey_rejects", odd_dir)


def test_files_are_processed_regardless_of_age(folder, tmp_path):
    for row_id, mtime in enumerate([1_900_000_000, 1_000_000_000]):
        file = append_input_file(
            tmp_path, "survey_rows", [survey_row(row_id, tot_emp=row_id)] * 3
        )
        os.utime(file, (mtime, mtime))
        panel_df = run_stream(PanelStream(folder / "out"), folder)
    assert sorted(collect_rows(panel_df.select("tot_emp"))) == [(0,), (1,)]


def test_cost_stream(spark, feed, folder, odd_dir):
    stream = CostStream(folder / "out", CostModel(spark, odd_dir).factors.stored())
    result = feed(stream, stop="occupation_costs/versions")
    assert_matches_reference_sql(result, "all_occupation_costs", odd_dir)


def test_release_monitor(feed, folder, odd_dir):
    result = feed(ReleaseMonitor(folder / "out"), stop="versions")
    assert_matches_reference_sql(result, "stream_release_monitor", odd_dir)


def test_klems_ratio_stream(feed, folder, odd_dir):
    result = feed(KlemsRatioStream(folder / "out"), stop="klems_ratios/versions")
    assert_matches_reference_sql(result, "stream_klems_ratios", odd_dir)
    audit = collect_rows(run_reference_sql("response_audit", odd_dir))
    failed = {
        row[1:3] for row in audit if row[0] == "klems" and row[2] in FAILED_OUTCOMES
    }
    quarantined_df = read_quarantine(folder / "out", "klems_ratios_answers").drop(
        "batch_id"
    )
    assert set(collect_rows(quarantined_df)) == failed


def test_benefits_multiplier_stream(feed, folder, odd_dir):
    result = feed(BenefitsMultiplierStream(folder / "out"), stop="deliveries/versions")
    assert_matches_reference_sql(result, "all_benefits_multipliers", odd_dir)


def test_late_stale_response_does_not_restore_deleted_row(folder, tmp_path):
    def ingest_response(response_id: int, fetched: int, compensation) -> list[tuple]:
        body = industry_body(make_klems_records("54", 2010, compensation=compensation))
        append_input_file(
            tmp_path,
            "klems_responses",
            [(response_id, make_timestamp(fetched), 200, body)],
        )
        return collect_rows(
            run_stream(KlemsRatioStream(folder / "out"), folder).select("response_id")
        )

    assert ingest_response(1, fetched=1, compensation=10) == [(1,)]
    assert ingest_response(2, fetched=5, compensation="(NA)") == []
    assert ingest_response(3, fetched=4, compensation=10) == []
    assert ingest_response(4, fetched=5, compensation=10) == [(4,)]


def test_single_industry_response_writes_only_affected_rows(folder, tmp_path):
    def ingest_and_count_rows(response_id: int, industries: range) -> int:
        years = range(2008, 2020)
        keys = [(str(industry), year) for industry in industries for year in years]
        records = [make_klems_records(*key, compensation=1)[0] for key in keys]
        append_input_file(
            tmp_path,
            "klems_responses",
            [(response_id, make_timestamp(0), 200, industry_body(records))],
        )
        ratios_df = run_stream(KlemsRatioStream(folder / "out"), folder)
        assert ratios_df.filter(f"response_id = {response_id}").count() == len(records)
        return sum(count_rows_per_file(tmp_path / "out").values())

    assert ingest_and_count_rows(1, range(100)) == 2 * 1200
    assert ingest_and_count_rows(2, range(1)) == 2 * (1200 + 12)
