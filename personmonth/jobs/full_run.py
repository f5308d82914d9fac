"""End-to-end cost pipeline for one occupation, starting from raw files or decoded tables."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from personmonth.jobs import handoff
from personmonth.jobs.ingest import quarantine_survey_rows
from personmonth.jobs.landing import Landing
from personmonth.jobs.outputs import read_handoff, write_handoff
from personmonth.model import CostModel
from personmonth.operators.staging import run_concurrently
from personmonth.settings import DEFAULTS, CostSettings
from personmonth.sources.storage import Folder
from personmonth.sources.tables import COMPLETION_MARKER

# The five upstream jobs, as output table -> (job function, raw input names).
STAGES = {
    "occupation_wages": (
        handoff.occupation_wages,
        ("survey_archives", "crosswalk_books"),
    ),
    "compensation_factors": (
        handoff.compensation_factors,
        ("account_books", "industry_list"),
    ),
    "benefits_multiplier": (handoff.benefits_multiplier, ("series_responses",)),
    "use_table_ratios": (handoff.use_table_ratios, ("use_responses",)),
    "klems_ratios": (handoff.klems_ratios, ("klems_responses",)),
}


def run_from_raw_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    settings: CostSettings = DEFAULTS,
    resume: bool = True,
) -> DataFrame:
    """Run all six jobs on a :class:`Landing` folder and return the costs by year.

    With ``resume``, a job is skipped if its table's completion marker matches the current settings
    and the path, size and modification time of every input file. The marker is written after all
    of the job's output and removed when the table is overwritten, so a partially written table
    never has one.
    """
    landing = Landing(Folder(spark, landing_dir))
    output = Folder(spark, output_dir)

    def run_if_needed(table: str, inputs: object, job_fn: Callable[[], object]) -> None:
        input_hash = hashlib.sha256(repr((inputs, settings)).encode()).hexdigest()
        if not (resume and (output / table).read_text(COMPLETION_MARKER) == input_hash):
            job_fn()
            (output / table).create_text(COMPLETION_MARKER, input_hash)

    def run_stage(table: str) -> None:
        job_fn, input_names = STAGES[table]
        fingerprints = [landing.fingerprints(name) for name in input_names]
        run_if_needed(
            table,
            fingerprints,
            lambda: job_fn(*map(landing.read, input_names), output, settings),
        )

    run_concurrently(spark, *(partial(run_stage, table) for table in STAGES))
    # Each write generates new file names, so this listing changes whenever an upstream job reruns.
    handoff_files = [(output / table).names() for table in STAGES]
    run_if_needed(
        "monthly_costs",
        handoff_files,
        lambda: handoff.monthly_costs(output, output, settings),
    )
    return read_handoff(output, "monthly_costs")


def run_from_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    settings: CostSettings = DEFAULTS,
    with_quarantine: bool = True,
) -> DataFrame:
    """Write the five hand-off tables from already decoded inputs, and combine them.

    ``with_quarantine`` validates every survey row and API response. Without it, only those relevant
    to the target, the benchmark and the two series are cleaned and parsed.
    """
    model = CostModel(spark, tables_dir, settings)
    output = Folder(spark, output_dir)
    jobs = [
        lambda: write_handoff(
            output, "occupation_wages", model.target_wages, sort=True
        ),
        lambda: write_handoff(
            output, "compensation_factors", model.compensation_factors
        ),
    ]
    if with_quarantine:
        jobs += [
            lambda: quarantine_survey_rows(model.selected_rows, output),
            lambda: handoff.benefits_multiplier(
                model.raw("series_responses"), output, settings
            ),
            lambda: handoff.use_table_ratios(
                model.raw("use_responses"), output, settings
            ),
            lambda: handoff.klems_ratios(
                model.raw("klems_responses"), output, settings
            ),
        ]
    else:
        jobs += [
            lambda: write_handoff(
                output, "benefits_multiplier", model.benefits_multiplier
            ),
            lambda: write_handoff(output, "use_table_ratios", model.benchmark_ratios),
            lambda: write_handoff(output, "klems_ratios", model.klems_ratios),
        ]
    run_concurrently(spark, *jobs)
    return handoff.monthly_costs(output, output, settings)
