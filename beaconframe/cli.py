"""Run the scheduled loads, the streams and the reports from the command line."""

import inspect
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.tables import (
    ADDON_TABLE,
    CONTAINER_TABLE,
    EXPERIMENT_TABLE,
    PING_TABLES,
    PingTable,
)
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.days import validate_day, yesterday
from beaconframe.jobs import discover_folder_jobs
from beaconframe.plans.loads.backfill import Backfill
from beaconframe.plans.loads.compaction import TARGET_FILE_BYTES, compact_tables
from beaconframe.plans.loads.configured import load_declared_tables
from beaconframe.plans.loads.daily import run_containers, run_daily
from beaconframe.plans.loads.erasure import erase_clients, find_opted_out_clients
from beaconframe.plans.loads.expiry import RETENTION_DAYS, archive_expired_days
from beaconframe.plans.loads.late import reload_late_partitions
from beaconframe.plans.loads.reconciliation import compare_with_uploads
from beaconframe.plans.profile.build import run_profile
from beaconframe.plans.profile.update import update_profile
from beaconframe.plans.usage.audience import merge_into_sketches, get_sketch_table
from beaconframe.plans.usage.client_state import (
    get_client_state_table,
    upsert_client_state,
)
from beaconframe.plans.views import register_stored_tables
from beaconframe.session import get_job_session
from beaconframe.sinks.tables import NO_FILE_LIMIT
from beaconframe.sources import inputs
from beaconframe.sources.ping_store import PingStore
from beaconframe.streaming.client_time import ContainerSessions, EventWindows
from beaconframe.streaming.confirmations import InstallConfirmations
from beaconframe.streaming.job import StreamJob
from beaconframe.streaming.live_tables import (
    AddonState,
    ClientDayUsage,
    SearchAttribution,
    get_latest_partner_countries,
)
from beaconframe.streaming.pings import PingTableFeed, UniquePings

STREAM_JOBS = {
    job.name: job
    for job in (
        PingTableFeed,
        UniquePings,
        EventWindows,
        ContainerSessions,
        AddonState,
        InstallConfirmations,
        ClientDayUsage,
        SearchAttribution,
    )
}


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load one day of the add-on and experiment tables, and replace the search table."""
    tables = run_daily(
        _load_uploads(spark, args, args.day),
        _load_partner_key(spark, args),
        args.export,
        args.base,
        args.day,
        save=not args.dry_run,
        addon_files=args.addon_files,
        experiment_files=args.experiment_files,
        search_files=args.search_files,
        multi_line=args.multi_line,
    )
    _print_row_counts(**tables._asdict())


def containers(spark: SparkSession, args: Namespace) -> None:
    """Load one day of the container table."""
    uploads = _load_uploads(spark, args, args.day)
    _print_row_counts(
        containers=run_containers(
            uploads, args.base, args.day, not args.dry_run, args.max_files
        )
    )


def declared(spark: SparkSession, args: Namespace) -> None:
    """Load one day of the tables that column_specs declares."""
    specs = inputs.read_column_specs(spark, args.data)
    stored = load_declared_tables(
        _load_uploads(spark, args, args.day), specs, args.base, [args.day]
    )
    _print_row_counts(
        **{name: table.read_day(args.day) for name, table in stored.items()}
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a range of days into the three ping tables, resuming where the same name stopped."""
    job = Backfill(
        _load_uploads(spark, args),
        _load_partner_key(spark, args),
        args.base,
        args.name,
        _ping_tables(args),
    )
    job.run(args.first_day, args.last_day)


def late(spark: SparkSession, args: Namespace) -> None:
    """Load again the days that have pings which were stored after the day had ended."""
    uploads = _load_uploads(spark, args)
    key = _load_partner_key(spark, args)
    for table in _ping_tables(args):
        print(
            f"{table.name}:",
            *reload_late_partitions(table, uploads, args.base, key, args.since),
        )


def verify(spark: SparkSession, args: Namespace) -> None:
    """List the stored days of the ping tables that differ from what the uploads would give now."""
    days = compare_with_uploads(
        _load_uploads(spark, args), args.base, _load_partner_key(spark, args)
    )
    _write_or_show(days.filter(F.col("status") != "equal"), args.out)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove all who switched telemetry off from the ping tables, and list the rewritten days."""
    uploads = _load_uploads(spark, args)
    leaving = (
        inputs.read_deletion_requests(spark, args.data)
        if args.requested
        else find_opted_out_clients(uploads)
    )
    for name, days in erase_clients(
        leaving, uploads, args.base, _ping_tables(args)
    ).items():
        print(f"{name}:", *days)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the ping tables, and list the rewritten days."""
    for name, days in compact_tables(spark, args.base, args.target_bytes).items():
        print(f"{name}:", *days)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Keep the totals of the ping tables' expired days, and list the folders that can now be deleted."""
    for folder in archive_expired_days(
        spark, args.base, args.as_of, args.retention_days
    ):
        print(folder)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the profile table from the stored ping tables and the session summary."""
    summary = inputs.read_summary(spark, args.data)
    _print_row_counts(
        profile=run_profile(summary, args.base, not args.dry_run, args.max_files)
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Bring version 2 of the profile up to date for the clients that have new rows."""
    summary = inputs.read_summary(spark, args.data)
    _print_row_counts(
        profile=update_profile(
            _load_uploads(spark, args), summary, args.base, args.since
        )
    )


def clients(spark: SparkSession, args: Namespace) -> None:
    """Merge one filing day of the session summary into the client table and the audience sketches."""
    filed = inputs.read_summary(spark, args.data).filter(
        F.col("submission_date_s3") == args.day
    )
    table = get_client_state_table(spark, args.base)
    upsert_client_state(table, f"day-{args.day}", filed)
    merge_into_sketches(get_sketch_table(spark, args.base), filed)
    _print_row_counts(clients=table.read())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job = _create_stream_job(spark, args)
    if args.every:
        job.start(*job.follow(args.inbox), every=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*job.follow(args.inbox))
        _print_row_counts(**{job.name: job.read()})


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the stored tables by name."""
    register_stored_tables(spark, args.base)
    _write_or_show(spark.sql(args.statement), args.out)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run any report or job over the whole data folder."""
    _write_or_show(discover_folder_jobs()[args.job](spark, args.data), args.out)


def _load_uploads(
    spark: SparkSession, args: Namespace, day: str | None = None
) -> DataFrame:
    return (
        PingStore(spark, args.store).fetch(day=day)
        if args.store
        else inputs.read_uploads(spark, args.data)
    )


def _load_partner_key(spark: SparkSession, args: Namespace) -> PartnerKey:
    return (
        inputs.read_key_file(spark, args.key_file)
        if args.key_file
        else inputs.read_key(spark, args.data)
    )


def _ping_tables(args: Namespace) -> tuple[PingTable, ...]:
    return tuple(table.with_max_files(args.max_files) for table in PING_TABLES)


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job == PingTableFeed.name:
        return PingTableFeed(spark, args.base, _load_partner_key(spark, args))
    if args.job == SearchAttribution.name:
        countries = get_latest_partner_countries(
            _load_uploads(spark, args), _load_partner_key(spark, args)
        )
        return SearchAttribution(spark, args.base, countries, args.multi_line)
    return STREAM_JOBS[args.job](spark, args.base)


def _print_row_counts(**tables: DataFrame) -> None:
    for name, rows in tables.items():
        print(f"{name}: {rows.count()} rows")


def _write_or_show(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        rows.show(truncate=False)


def _file_count(text: str) -> int | None:
    return NO_FILE_LIMIT if text == "auto" else int(text)


def _day(text: str) -> str:
    try:
        return validate_day(text)
    except ValueError as error:
        raise ArgumentTypeError(error) from error


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    shared = {
        "--data": {
            "default": ".",
            "help": "folder of the input tables (default: the current one)",
        },
        "--store": {"help": "JSON ping store to read instead of DATA/pings.parquet"},
        "--key-file": {
            "help": "text file whose first line is the key, instead of DATA/id_key.parquet"
        },
        "--base": {"required": True, "help": "folder of the stored tables"},
        "--day": {
            "type": _day,
            "default": yesterday(),
            "help": "yyyyMMdd (default: yesterday, UTC)",
        },
        "--since": {
            "type": _moment,
            "help": "look only for rows stored from this ISO time on (UTC unless it says)",
        },
        "--dry-run": {
            "action": "store_true",
            "help": "compute and count, but write no table",
        },
        "--multi-line": {
            "action": "store_true",
            "help": "let CSV cells hold line breaks; a file is then one task",
        },
        "--out": {
            "help": "new folder to write the result to as Parquet (default: show its first rows)"
        },
    }
    parser = ArgumentParser(prog="beaconframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *options: str, **file_counts: int | None
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=inspect.getdoc(action),
            description=inspect.getdoc(action),
        )
        added.set_defaults(action=action)
        for option in options:
            added.add_argument(option, **shared[option])
        for name, default in file_counts.items():
            usage = f"most files per table or day, or 'auto' to go by size (default: {default or 'auto'})"
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=_file_count,
                default=default,
                help=usage,
            )
        return added

    pings = ("--data", "--store", "--base")
    one_day = (*pings, "--day", "--dry-run")

    daily_files = {
        "addon_files": ADDON_TABLE.max_files,
        "experiment_files": EXPERIMENT_TABLE.max_files,
    }
    options = command(
        daily, *one_day, "--key-file", "--multi-line", **daily_files, search_files=1
    )
    options.add_argument(
        "--export", required=True, help="the partner's CSV file, or a folder of them"
    )

    command(containers, *one_day, max_files=CONTAINER_TABLE.max_files)
    command(declared, *pings, "--day")

    options = command(backfill, *pings, "--key-file", max_files=NO_FILE_LIMIT)
    options.add_argument("--first-day", type=_day)
    options.add_argument("--last-day", type=_day)
    options.add_argument(
        "--name", default="history", help="name under which finished days are noted"
    )

    command(late, *pings, "--key-file", "--since", max_files=NO_FILE_LIMIT)
    command(verify, *pings, "--key-file", "--out")

    options = command(erase, *pings, max_files=NO_FILE_LIMIT)
    options.add_argument(
        "--requested",
        action="store_true",
        help="erase the clients of deletion_requests instead",
    )

    options = command(compact, "--base")
    options.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="file size (default: 128 MiB)",
    )

    options = command(archive, "--base")
    options.add_argument(
        "--as-of",
        type=_day,
        required=True,
        help="yyyyMMdd, the day from which age is counted",
    )
    options.add_argument(
        "--retention-days",
        type=int,
        default=RETENTION_DAYS,
        help="default: %(default)s",
    )

    command(profile, "--data", "--base", "--dry-run", max_files=1)
    command(update, *pings, "--since")
    command(clients, "--data", "--base", "--day")

    options = command(stream, *pings, "--key-file", "--multi-line")
    options.add_argument("job", choices=STREAM_JOBS, metavar="JOB", help="%(choices)s")
    options.add_argument(
        "--inbox", required=True, help="folder in which the job's input files arrive"
    )
    options.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    command(sql, "--base", "--out").add_argument("statement")
    options = command(run, "--data", "--out")
    options.add_argument(
        "job",
        choices=discover_folder_jobs(),
        metavar="JOB",
        help="one of the jobs below",
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in discover_folder_jobs().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.action(get_job_session(), args)
