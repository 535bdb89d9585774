"""Load spreadsheet deliveries into warehouse tables.

Run this with "python -m sheetdock", or hand sheetdock/__main__.py to spark-submit. The commands
that load exit with 0 if all feeds were loaded or unchanged, with 1 if one failed, and with 2 if
the only trouble was a missing file.
"""

from __future__ import annotations

import argparse
import getpass
import hashlib
import json
import logging
import sys
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.functions.names import LANDING_FOLDER
from sheetdock.functions.outcomes import EXIT_CODES, SOURCE_MISSING, STAGE_FAILED
from sheetdock.functions.times import RETENTION_DAYS
from sheetdock.operators.deliveries import filter_deliverable_files
from sheetdock.plans import registry
from sheetdock.plans.closing import Closing
from sheetdock.plans.load import Load
from sheetdock.plans.staged_loads import stage_sheet
from sheetdock.scratch import scratch_scope
from sheetdock.session import build_session
from sheetdock.sources.files import FileStore, FileTable, FolderTree
from sheetdock.sources.inputs import SCHEMAS, read_input_stream, read_table_file
from sheetdock.sources.layouts import CUSTOMER_PROFIT, stage_layouts
from sheetdock.sources.paging import S3Pages, WebHdfsLister
from sheetdock.sources.scan import LOAD_RANGE, Region
from sheetdock.streaming.downloads import (
    DownloadVersionStream,
    LandingStream,
    LoadDelayStream,
)
from sheetdock.streaming.profit import UpsertStream, WorkbookStream
from sheetdock.streaming.runs import RunOutcomeStream
from sheetdock.warehouse import Warehouse, staging
from sheetdock.warehouse.archive import Archive
from sheetdock.warehouse.destinations import Destination
from sheetdock.warehouse.landing import Landing
from sheetdock.warehouse.scripts import ScriptError, read_scripts, write_scripts
from sheetdock.warehouse.targets import appending_script

Arguments = argparse.Namespace

# The input tables that each stream follows, one folder for each.
STREAM_INPUTS = {
    "workbooks": ["drop_files"],
    "landing": ["downloads"],
    "versions": ["downloads"],
    "upsert": ["sheet_rows"],
    "outcomes": ["run_log"],
    "delays": ["downloads", "run_log"],
}
_MAX_FAILURES_SHOWN = 20


def ingest(spark: SparkSession, args: Arguments) -> int:
    """Load one feed through its existing staging table and its own SQL script."""
    warehouse = _warehouse(spark, args)
    to = Destination(args.db_prefix, args.target)
    settings = {
        "env": args.env,
        "db_prefix": args.db_prefix,
        "base_path": args.base_path.rstrip("/"),
        "file_pattern": args.pattern,
        "sheet_name": args.sheet,
        "column_list": args.columns,
        "target_table": args.target,
        "load_script": f"{args.target}.sql",
        "email_to": args.email_to,
        "email_cc": args.email_cc,
    }
    feed_id = _derive_feed_id(settings) if args.feed_id is None else args.feed_id
    feed = spark.createDataFrame([{"feed_id": feed_id, **settings}], SCHEMAS["feeds"])
    run = Load(
        warehouse,
        {args.target: staging.existing_layout(warehouse, to)},
        scripts={args.target: Path(args.script).read_text("utf-8")},
        **_build_load_options(
            args, default_key=f"{args.run_date}-{uuid.uuid4().hex[:8]}"
        ),
    )
    return _report_outcomes(run.run(feed, _build_folder_tree(args)))


def load(spark: SparkSession, args: Arguments) -> int:
    """Load all feeds of a table: stage, fill the targets, archive, purge and audit."""
    warehouse = _warehouse(spark, args)
    run = Load(
        warehouse,
        stage_layouts(read_table_file(spark, args.stage_columns, "stage_columns")),
        scripts=read_scripts(spark, args.scripts) if args.scripts else None,
        subfolder=LANDING_FOLDER if args.landed else "",
        **_build_load_options(args),
    )
    feeds = read_table_file(spark, args.feeds, "feeds")
    store = _build_file_store(warehouse, args)
    if args.drain:
        # Finding the folder empty is how a drained feed ends, so that is no trouble here.
        return _report_outcomes(
            run.drain(feeds, store).where(f"status != '{SOURCE_MISSING}'")
        )
    return _report_outcomes(run.run(feeds, store))


def scripts(spark: SparkSession, args: Arguments) -> int:
    """Write an appending script for every target that has none in a folder yet."""
    layouts = stage_layouts(read_table_file(spark, args.stage_columns, "stage_columns"))
    texts = {target: appending_script(layout) for target, layout in layouts.items()}
    for name in write_scripts(spark, args.folder, texts):
        print(f"Wrote {args.folder}/{name}")
    return 0


def settle(spark: SparkSession, args: Arguments) -> int:
    """List the scripts whose outcome is in doubt, or say how one of them ended."""
    closing = Closing(_warehouse(spark, args))
    for was_loaded, named in (True, args.loaded), (False, args.not_loaded):
        if named:
            run_key, *to = named
            closing.settle(run_key, Destination(*to), was_loaded)
    for run_key, to, reason in closing.doubts():
        print(f"{run_key} {to.db_prefix} {to.target_table}: {reason}")
    return 0


def stage(spark: SparkSession, args: Arguments) -> int:
    """Overwrite an existing table with one sheet of the workbooks under a path."""
    files = FileTable.from_path(spark, args.path, args.pattern)
    if filter_deliverable_files(files.listing()).isEmpty():
        print(f"No file under {args.path} fits {args.pattern}.", file=sys.stderr)
        return EXIT_CODES[SOURCE_MISSING]
    row_count = stage_sheet(files, args.sheet, args.columns, args.table, args.range)
    print(f"{row_count} rows of {args.sheet} are in {args.table}.")
    return 0


def land(spark: SparkSession, args: Arguments) -> int:
    """Put downloaded files into their feeds' input folders in the landing area."""
    landing = Landing(_warehouse(spark, args))
    downloads = read_table_file(spark, args.downloads, "downloads")
    landing.land(downloads, read_table_file(spark, args.feeds, "feeds"))
    landing.log.read().groupBy("outcome").count().orderBy("outcome").show(
        truncate=False
    )
    return 0


def purge(spark: SparkSession, args: Arguments) -> int:
    """Remove the expired copies of all folders from the archive."""
    Archive(_warehouse(spark, args)).purge(args.run_date, args.retention_days)
    return 0


def stream(spark: SparkSession, args: Arguments) -> int:
    """Follow folders of arriving Parquet files and keep warehouse tables current."""
    warehouse = _warehouse(spark, args)
    inputs = STREAM_INPUTS[args.stream]
    if len(args.folders) != len(inputs):
        raise ValueError(
            f"The stream {args.stream} needs one folder for each of {inputs}."
        )

    def needed(name: str) -> DataFrame:
        if not getattr(args, name):
            raise ValueError(
                f"The stream {args.stream} needs --{name.replace('_', '-')}."
            )
        return read_table_file(spark, getattr(args, name), name)

    builders = {
        "workbooks": lambda: WorkbookStream(
            warehouse,
            needed("feeds"),
            stage_layouts(needed("stage_columns"))[args.target],
        ),
        "landing": lambda: LandingStream(warehouse, needed("feeds")),
        "versions": lambda: DownloadVersionStream(warehouse),
        "upsert": lambda: UpsertStream(warehouse),
        "outcomes": lambda: RunOutcomeStream(warehouse, needed("feeds")),
        "delays": lambda: LoadDelayStream(warehouse),
    }
    sources = [
        read_input_stream(spark, folder, name, args.batch_bytes)
        for folder, name in zip(args.folders, inputs)
    ]
    builders[args.stream]().start(*sources, interval=args.every).awaitTermination()
    return 0


def job(spark: SparkSession, args: Arguments) -> int:
    """Run a job or report on a folder of input tables; "jobs" lists them."""
    function = registry.JOBS[args.job]
    defaults = registry.get_job_options(function)
    options = {}
    for name, _, text in (option.partition("=") for option in args.set):
        if name not in defaults or name == "warehouse":
            raise ValueError(
                f"{args.job} has no option {name}; it has {sorted(defaults)}."
            )
        parse = {date: date.fromisoformat, int: int}.get(type(defaults[name]), str)
        options[name] = parse(text)
    if args.warehouse and "warehouse" in defaults:
        options["warehouse"] = _warehouse(spark, args)
    with scratch_scope(spark):
        result = function(spark, args.data_dir, **options)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(truncate=60)
    return 0


def _derive_feed_id(settings: dict[str, str]) -> int:
    """A wider pattern or a corrected column list leaves the id as it is, so nothing loads twice."""
    names = ("env", "db_prefix", "target_table", "base_path", "sheet_name")
    digest = hashlib.sha256(
        json.dumps([settings[name] for name in names]).encode()
    ).digest()
    return int.from_bytes(digest[:7])


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name, args.buckets)


def _build_file_store(warehouse: Warehouse, args: Arguments) -> FileStore:
    if args.landed:
        return Landing(warehouse).files()
    if args.files:
        return FileTable(read_table_file(warehouse.spark, args.files, "drop_files"))
    return _build_folder_tree(args)


def _build_folder_tree(args: Arguments) -> FolderTree:
    if not args.list_through:
        return FolderTree(args.root)
    pages = (
        S3Pages()
        if args.list_through == "s3"
        else WebHdfsLister(args.list_through, args.user)
    )
    return FolderTree(args.root, pages=pages)


def _build_load_options(args: Arguments, default_key: str | None = None) -> dict:
    return {
        "run_date": args.run_date,
        "user": args.user,
        "run_key": args.run_key or default_key,
        "skip_unchanged": args.skip_unchanged,
        "retention_days": args.retention_days,
        "region": Region.parse(args.range),
        "until": args.until,
    }


def _report_outcomes(audit: DataFrame) -> int:
    """Print how many feeds ended how, and some of the reasons; return the exit code."""
    totals = audit.groupBy("status").agg(F.count("*"), F.sum("row_count")).collect()
    for status, feeds, rows in sorted(totals):
        print(f"{status}: feeds={feeds} rows={rows or 0}")
    failures = (
        audit.where("detail IS NOT NULL").select("feed_id", "detail").orderBy("feed_id")
    )
    for feed_id, detail in failures.take(_MAX_FAILURES_SHOWN):
        print(f"feed {feed_id}: {detail}", file=sys.stderr)
    return min({EXIT_CODES[status] for status, _, _ in totals} - {0}, default=0)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetdock", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs and reports.")

    def command(
        run: Callable[[SparkSession, Arguments], int], *shared: Callable
    ) -> Callable:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in shared:
            add_options(sub.add_argument)
        return sub.add_argument

    def warehouse(add: Callable, required: bool = True) -> None:
        add(
            "--warehouse",
            required=required,
            help="root folder of the warehouse's tables",
        )
        add(
            "--name",
            default="sheets",
            help="databases are <name> and <db prefix>_<name>",
        )
        add("--buckets", type=int, help="hash partitions of new keyed tables")

    def retention(add: Callable) -> None:
        today = datetime.now(UTC).date()
        add(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="default: today in UTC",
        )
        add(
            "--retention-days",
            type=int,
            default=RETENTION_DAYS,
            help="default: %(default)s",
        )

    def run(add: Callable) -> None:
        add(
            "--root",
            default="/",
            help="file system or folder under which base paths lie",
        )
        add(
            "--list-through",
            help="list in pages: 's3', or the HDFS name node's web address",
        )
        add("--user", default=getpass.getuser(), help="recorded as the loading user")
        add("--run-key", help="name of the run; giving it again continues that run")
        add(
            "--skip-unchanged",
            action="store_true",
            help="skip a file equal to the last loaded",
        )
        add(
            "--until",
            type=date.fromisoformat,
            help="let files saved after this day wait",
        )

    def cells(add: Callable) -> None:
        add("--range", default=LOAD_RANGE, help="cells to read; default: %(default)s")

    def sheet(add: Callable) -> None:
        add(
            "--pattern",
            default="*.xlsx",
            help="file names to load; default: %(default)s",
        )
        add("--sheet", required=True, help="name of the tab")
        add(
            "--columns",
            required=True,
            help="header names without dots, in the table's order",
        )

    add = command(ingest, warehouse, retention, run, sheet, cells)
    add("--env", required=True, help="environment; starts the names of archived copies")
    add("--db-prefix", required=True, help="picks the database")
    add("--target", required=True, help="the staging table is <target>_stage")
    add("--script", required=True, help="file of the SQL that fills the targets")
    add("--base-path", required=True, help="folder in which the files arrive")
    add("--email-to", help="recipients of the notice, separated by commas")
    add("--email-cc", help="recipients of a copy")
    add(
        "--feed-id",
        type=int,
        help="number of the feed; default: derived from its settings",
    )

    add = command(load, warehouse, retention, run, cells)
    add("--feeds", required=True, help="table of the feeds' settings")
    add("--stage-columns", required=True, help="table of the staging tables' columns")
    add("--scripts", help="folder of <target>.sql files; a target without one fails")
    add("--files", help="take files from this table instead of from folders")
    add("--landed", action="store_true", help="take files from the landing area")
    add("--drain", action="store_true", help="work through each feed's whole backlog")

    add = command(scripts)
    add("folder", help="folder of <target>.sql files")
    add("--stage-columns", required=True, help="table of the staging tables' columns")

    add = command(settle, warehouse)
    doubt = {"nargs": 3, "metavar": ("RUN_KEY", "DB_PREFIX", "TARGET")}
    add("--loaded", **doubt, help="the target has all of that run's rows")
    add("--not-loaded", **doubt, help="the target has none of them, so load them again")

    add = command(stage, sheet, cells)
    add("path", help="a workbook or a folder of them")
    add("--table", required=True, help="the table to overwrite")

    add = command(land, warehouse)
    add("--downloads", required=True, help="table of the document store's answers")
    add("--feeds", required=True, help="table of the feeds' settings")

    command(purge, warehouse, retention)

    add = command(stream, warehouse)
    add("stream", choices=STREAM_INPUTS)
    add(
        "folders",
        nargs="+",
        help="the folder to follow; for delays, downloads and then runs",
    )
    add("--feeds", help="table of the feeds' settings")
    add("--stage-columns", help="table of the staging tables' columns")
    add(
        "--target",
        default=CUSTOMER_PROFIT.target,
        help="target that the workbooks fill",
    )
    add("--every", help="such as '1 minute'; default: stop when the input is used up")
    add("--batch-bytes", help="most input per batch, such as 50g")

    add = command(job, lambda add: warehouse(add, required=False))
    add("job", choices=registry.JOBS, metavar="job")
    add("data_dir", help="folder of the input tables, each as <name>.parquet")
    add(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option of the job",
    )
    add(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, function in registry.JOBS.items():
            print(f"{name}: {registry.get_job_summary(function)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    catalog = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    try:
        return args.run(
            SparkSession.getActiveSession() or build_session(settings=catalog), args
        )
    except (FileNotFoundError, LookupError, ScriptError, ValueError) as error:
        print(f"sheetdock {args.command}: {error}", file=sys.stderr)
        return EXIT_CODES[STAGE_FAILED]
