"""Command-line interface for the weekly pipeline, report queries, streaming and individual jobs."""

import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from intake_analytics.functions.draws import DEFAULT_SEED
from intake_analytics.jobs import Job, describe, find_jobs, parameters
from intake_analytics.plans.quality.profiles import audit_layers, describe_raw_layer
from intake_analytics.plans.quality.realism import compare_delivery
from intake_analytics.plans.synthetic.deliveries import sample_catalog, write_deliveries
from intake_analytics.plans.synthetic.stand_ins import DEFAULT_WEEK
from intake_analytics.plans.weekly import database_run, run, serving
from intake_analytics.plans.weekly.ingestion import open_delivery, cast_delivery_rows
from intake_analytics.plans.weekly.progress import require_complete_layer
from intake_analytics.plans.weekly.staging import UnreadableDatesError
from intake_analytics.plans.weekly.tables import LAYERS, MEMBER_FEED, RAW_MEMBERS
from intake_analytics.session import build_session
from intake_analytics.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseUnreachableError,
)
from intake_analytics.sources.deliveries import DeliveryError
from intake_analytics.sources.store import Store, IncompleteWriteError
from intake_analytics.streaming.landing import ingest_files
from intake_analytics.streaming.weekly_arrivals import process_uploads

logger = logging.getLogger("intake_analytics")

_OPTIONS = {
    "--store": {"required": True, "help": "root folder of the stored tables"},
    "--tables": {"required": True, "help": "folder of the Parquet source tables"},
    "--members": {"required": True, "help": "CSV file or folder with the member list"},
    "--foodlog": {
        "required": True,
        "help": "CSV file or folder with the week's food log",
    },
    "--inbox": {"required": True, "help": "folder in which new files arrive"},
    "--folder": {"required": True, "help": "folder to write the CSV files below"},
    "--user-id": {"required": True, "help": "the member's id, exactly as listed"},
    "--strict": {
        "action": "store_true",
        "help": "stop on a refused file or an unreadable date",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep finished layers; needs no deliveries",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file instead of several",
    },
    "--offset": {"type": int, "default": 0, "help": "rows to skip"},
    "--limit": {"type": int, "default": 100, "help": "rows on the page"},
    "--layers": {"nargs": "+", "choices": list(LAYERS), "default": ["analytics"]},
    "--every": {
        "help": "keep running and look for files at this interval, such as '10 minutes'"
    },
    "--size": {"type": int, "default": 40_000, "help": "number of members"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the same seed gives the same rows",
    },
    "--fraction": {"type": float, "help": "share of the rows, from 0 to 1"},
    "--min-users": {"type": int, "help": "how many users must have logged a food"},
    "--week": {
        "type": date.fromisoformat,
        "help": "rebuild only the week of this Monday",
    },
    "--week-start": {
        "type": date.fromisoformat,
        "default": DEFAULT_WEEK,
        "help": "yyyy-MM-dd",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, a few rows are shown"
    },
}
_EXPECTED_ERRORS = (
    DatabaseUnreachableError,
    DeliveryError,
    IncompleteWriteError,
    UnreadableDatesError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.handler(options)
    except _EXPECTED_ERRORS as error:
        logger.error(error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand's help text.

    A trailing question mark marks a flag as optional.
    """
    parser = ArgumentParser(prog="intake-analytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *flags: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for flag in flags:
            overrides = {"required": False} if flag.endswith("?") else {}
            command.add_argument(
                flag.rstrip("?"), **_OPTIONS[flag.rstrip("?")] | overrides
            )
        return command

    add_command("generate", _generate, "--folder", "--size", "--seed", "--week-start")
    add_command(
        "run", _run, "--store", "--members?", "--foodlog?", "--strict", "--resume"
    )
    add_command("ingest", _ingest, "--store", "--members", "--foodlog", "--strict")
    add_command("stage", _stage, "--store", "--strict")
    add_command("aggregate", _aggregate, "--store")
    add_command("stage-database", _stage_database, "--strict")
    add_command("aggregate-database", _aggregate_database)
    add_command("realism", _realism, "--store")
    add_command("compare", _compare, "--store", "--members", "--foodlog")
    add_command("member", _member, "--store", "--user-id")
    add_command("page", _page, "--store", "--offset", "--limit")
    add_command("insights", _insights, "--store")
    add_command("audit", _audit, "--store")
    add_command("export", _export, "--store", "--folder", "--single-file")
    add_command("publish", _publish, "--store", "--layers")
    add_command("watch", _watch, "--store", "--members", "--inbox", "--every")
    add_command("land", _land, "--store", "--inbox", "--every")
    add_command("jobs", _jobs)
    job_subparsers = add_command("job", _job).add_subparsers(
        required=True, metavar="name"
    )
    for name, job in sorted(find_jobs().items()):
        _add_job_options(job_subparsers.add_parser(name, description=job.__doc__), job)
    return parser


def _add_job_options(command: ArgumentParser, job: Job) -> None:
    """Expose the job's parameters as CLI options; omitted options use the job's defaults."""
    command.set_defaults(job=job)
    for flag in ("--tables", "--output"):
        command.add_argument(flag, **_OPTIONS[flag])
    for flag in (f"--{name.replace('_', '-')}" for name in parameters(job)):
        if flag in _OPTIONS:
            command.add_argument(
                flag, **_OPTIONS[flag] | {"required": False, "default": SUPPRESS}
            )


def _generate(options: Namespace) -> None:
    """Write a seeded synthetic member list and one week of food logs as CSV."""
    catalog = sample_catalog(build_session())
    paths = write_deliveries(
        catalog, options.folder, options.size, options.seed, options.week_start
    )
    logger.info("Wrote %s and %s", *paths)


def _run(options: Namespace) -> None:
    """Build the raw, staging and analytics layers from two CSV deliveries."""
    input_paths = options.members, options.foodlog
    run.run_week(
        _open_store(options), *input_paths, strict=options.strict, resume=options.resume
    )


def _ingest(options: Namespace) -> None:
    """Build only the raw layer."""
    run.build_raw_layer(
        _open_store(options), options.members, options.foodlog, strict=options.strict
    )


def _stage(options: Namespace) -> None:
    """Build only the staging layer, from the stored raw layer."""
    run.build_staging_layer(_open_store(options), strict=options.strict)


def _aggregate(options: Namespace) -> None:
    """Build only the analytics layer, from the stored staging layer."""
    run.build_analytics_layer(_open_store(options))


def _stage_database(options: Namespace) -> None:
    """Build staging tables from raw tables in the database set in the Spark config."""
    database_run.build_staging_layer(_get_database(), strict=options.strict)


def _aggregate_database(_options: Namespace) -> None:
    """Build analytics tables from staging tables in the database set in the Spark config."""
    database_run.build_analytics_layer(_get_database())


def _realism(options: Namespace) -> None:
    """Print a JSON profile of the stored raw layer: size, quality issues and daily calories."""
    _print_json(
        describe_raw_layer(
            *map(_open_completed_store(options, ["raw"]).read, LAYERS["raw"])
        )
    )


def _compare(options: Namespace) -> None:
    """Print profiles of the stored raw layer and a new delivery for comparison."""
    store = _open_completed_store(options, ["raw"])
    raw_dfs = map(store.read, LAYERS["raw"])
    _print_json(compare_delivery(store, *raw_dfs, options.members, options.foodlog))


def _member(options: Namespace) -> None:
    """Print one member's weekly report as JSON."""
    _print_json(serving.find_member(_open_completed_store(options), options.user_id))


def _page(options: Namespace) -> None:
    """Print one page of the weekly report as JSON lines."""
    _print_json(
        serving.read_page(_open_completed_store(options), options.offset, options.limit)
    )


def _insights(options: Namespace) -> None:
    """Print the insights per goal as JSON lines."""
    _print_json(serving.read_insights(_open_completed_store(options)))


def _audit(options: Namespace) -> None:
    """Print the stored run's row counts and data cleaning metrics as JSON."""
    store = _open_completed_store(options, list(LAYERS))
    table_dfs = {
        table: store.read(table) for layer in LAYERS.values() for table in layer
    }
    _print_json(audit_layers(table_dfs))


def _export(options: Namespace) -> None:
    """Export the weekly report as sorted CSV."""
    serving.export_report(
        _open_completed_store(options), options.folder, options.single_file
    )


def _publish(options: Namespace) -> None:
    """Copy stored layers to the database set in the Spark config."""
    store = _open_completed_store(options, options.layers)
    tables = [table for name in options.layers for table in LAYERS[name]]
    serving.publish(store, _get_database(), tables)


def _watch(options: Namespace) -> None:
    """Run the weekly pipeline for each new upload_date=yyyy-MM-dd partition in the inbox."""
    store = _open_store(options)
    delivery = open_delivery(store.spark, MEMBER_FEED, options.members, strict=True)
    members_df = cast_delivery_rows(delivery).select(RAW_MEMBERS.schema.names)
    process_uploads(store, members_df, options.inbox, options.every)


def _land(options: Namespace) -> None:
    """Ingest new food log CSV files from the inbox into a raw table."""
    ingest_files(_open_store(options), options.inbox, options.every)


def _jobs(_options: Namespace) -> None:
    """List the jobs that run over a folder of source tables."""
    for name, job in sorted(find_jobs().items()):
        print(f"{name:<33}{describe(job)}")


def _job(options: Namespace) -> None:
    """Run one job over a folder of source tables."""
    kwargs = {
        name: getattr(options, name)
        for name in parameters(options.job)
        if name in options
    }
    if "store" in kwargs:
        kwargs["store"] = _open_store(options)
    result_df = options.job(build_session(), options.tables, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _open_store(options: Namespace) -> Store:
    return Store(build_session(), options.store)


def _get_database() -> Database:
    if database := Database.from_settings(build_session()):
        return database
    raise DatabaseUnreachableError(f"No database is named in {SETTINGS_PREFIX}url")


def _open_completed_store(
    options: Namespace, layers: Sequence[str] = ("analytics",)
) -> Store:
    store = _open_store(options)
    for layer in layers:
        require_complete_layer(store, layer)
    return store


def _print_json(df: DataFrame) -> None:
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    for (line,) in df.selectExpr(json_expr).toLocalIterator():
        print(line)
