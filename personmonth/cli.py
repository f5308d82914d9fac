"""The command line: ``python -m personmonth --help``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from personmonth.cli_settings import add_settings_arguments, read_settings
from personmonth.jobs import exports, full_run, handoff
from personmonth.jobs.audit import audit_files
from personmonth.jobs.decode import decode_deliveries
from personmonth.jobs.incremental import ArchiveStore, CostStore, EstimateStore
from personmonth.jobs.landing import Landing
from personmonth.model import CostModel
from personmonth.queries.catalog import QUERIES
from personmonth.session import build_session
from personmonth.sources.csv_tables import write_csv
from personmonth.sources.storage import Folder
from personmonth.sources.tables import write_table
from personmonth.streaming import running
from personmonth.streaming.answers import BenefitsMultiplierStream, KlemsRatioStream
from personmonth.streaming.survey import CostStream, PanelStream, ReleaseMonitor

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_FOLDER_OPTION_HELP = {
    "tables": "folder of the Parquet input tables",
    "landing": "folder of the raw files",
    "inputs": "folder of the five hand-off tables",
    "output": "folder to write to",
}

_STREAM_FACTORIES: dict[str, Callable[[Folder, CostModel], running.TableStream]] = {
    "survey_panel": lambda output, model: PanelStream(output, model.settings),
    "monthly_costs": lambda output, model: CostStream(output, model.factors),
    "release_monitor": lambda output, _: ReleaseMonitor(output),
    "klems_ratios": lambda output, _: KlemsRatioStream(output),
    "benefits_multipliers": lambda output, _: BenefitsMultiplierStream(output),
}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all six jobs on raw files, skipping those that are already complete."""
    settings = read_settings(args)
    return full_run.run_from_raw_files(
        spark, args.landing, args.output, settings, not args.redo
    )


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the landed files that are empty, unreadable or incomplete, and the missing sheets."""
    read = Landing(Folder(spark, args.landing)).read
    files = map(read, ["survey_archives", "account_books", "crosswalk_books"])
    audited = audit_files(*files, Folder(spark, args.output), read_settings(args))
    return audited.filter("status != 'ok'")


def job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the five jobs that write a hand-off table."""
    landing, (write, inputs) = (
        Landing(Folder(spark, args.landing)),
        full_run.STAGES[args.name],
    )
    return write(
        *map(landing.read, inputs), Folder(spark, args.output), read_settings(args)
    )


def combine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine the five hand-off tables into the monthly costs."""
    inputs = Folder(spark, args.inputs)
    output = Folder(spark, args.output)
    return handoff.monthly_costs(inputs, output, read_settings(args))


def cost(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cost one occupation from the decoded input tables."""
    return full_run.run_from_tables(
        spark, args.tables, args.output, read_settings(args)
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cost every occupation and write the table as currency text."""
    output = Folder(spark, args.output) / "published_costs"
    model = CostModel(spark, args.tables, read_settings(args))
    exports.publish_costs(model.occupation_costs, output)
    return exports.read_published_costs(output)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Fill a new landing folder with the raw files archived in the input tables."""
    Landing(Folder(spark, args.landing)).restore(Folder(spark, args.tables))


def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode raw files into new input tables, on which every query can then be run."""
    landing = Landing(Folder(spark, args.landing))
    decode_deliveries(landing.read, Folder(spark, args.tables), read_settings(args))


def ingest_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the landed survey archives that are not in the ledger yet."""
    store = ArchiveStore(Folder(spark, args.output))
    store.ingest(Landing(Folder(spark, args.landing)).read("survey_archives"))
    return store.ledger()


def upsert_estimates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery of survey rows into the table of current estimates."""
    store = EstimateStore(Folder(spark, args.output))
    store.upsert(CostModel(spark, args.tables).accepted_rows)
    return store.read()


def refresh_costs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the stored cost table, or recompute the years that have new releases."""
    model = CostModel(spark, args.tables, read_settings(args))
    store = CostStore(Folder(spark, args.output), model.factors)
    rows = model.accepted_rows
    if args.since:
        if not store.is_built():
            store.build(rows.filter(rows.released_at < args.since))
        store.refresh(rows.filter(rows.released_at >= args.since))
    else:
        store.build(rows)
    return store.read()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current as files are added to its input table."""
    model = CostModel(spark, args.tables, read_settings(args))
    chosen = _STREAM_FACTORIES[args.name](Folder(spark, args.output), model)
    return running.run_stream(chosen, model.tables, args.every)


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show or store one of the ready-made results."""
    result = QUERIES[args.name](spark, args.tables)
    if not args.output:
        return result
    write = write_csv if args.format == "csv" else write_table
    return write(result, Folder(spark, args.output) / args.name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, function in QUERIES.items():
            print(f"{name:32} {inspect.getdoc(function)}")
        return
    result = args.command(build_session(args.master), args)
    if result is not None:
        result.show(args.rows, truncate=40)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="personmonth", description="The full cost of a person-month."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made results.").set_defaults(
        command=None
    )

    def add(command: Command, *folders: str, settings: bool = True) -> Callable:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_OPTION_HELP[folder]
            )
        if settings:
            add_settings_arguments(subparser)
        return subparser.add_argument

    option = add(query, "tables", settings=False)
    option(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' shows",
    )
    option("--output", help=_FOLDER_OPTION_HELP["output"])
    option("--format", choices=["parquet", "csv"], default="parquet")

    add(cost, "tables", "output")
    add(publish, "tables", "output")
    add(audit, "landing", "output")
    add(decode, "landing", "tables")
    add(restore, "tables", "landing", settings=False)

    option = add(run, "landing", "output")
    option("--redo", action="store_true", help="run complete jobs again too")

    option = add(job, "landing", "output")
    option("name", choices=full_run.STAGES)

    add(combine, "inputs", "output")
    add(ingest_archives, "landing", "output", settings=False)
    add(upsert_estimates, "tables", "output", settings=False)

    option = add(refresh_costs, "tables", "output")
    option(
        "--since",
        type=_instant,
        help="ISO time of the first new release, UTC by default",
    )

    option = add(stream, "tables", "output")
    option("name", choices=_STREAM_FACTORIES)
    option(
        "--every", help="keep running, e.g. '5 minutes'; by default stop when caught up"
    )
    return parser
