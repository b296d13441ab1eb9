"""Load transit schedule feeds and delay logs into a Spark warehouse, and analyse them."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitlake.errors import TransitLakeError, UsageError, rejecting_bad_input
from transitlake.plans import reports, runner
from transitlake.plans.layers import LAYERS, with_landed_files
from transitlake.registry import QUERIES
from transitlake.session import session_builder
from transitlake.sources.catalog import ALL_YEARS, DEFAULT_YEARS, LogNames
from transitlake.sources.landing import Landing
from transitlake.sources.packing import pack
from transitlake.sources.tables import read_inbox_stream
from transitlake.storage.views import register_views
from transitlake.storage.warehouse import Warehouse
from transitlake.streaming import delays, sinks

_RECORD_STREAMS = {
    "route-means": delays.route_means,
    "daily-totals": delays.daily_totals,
    "distinct-records": delays.distinct_records,
}

logger = logging.getLogger("transitlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `TransitLakeError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with rejecting_bad_input():
            args.command(args)
    except TransitLakeError as error:
        logger.error("%s", error)
        return 1
    return 0


def _cmd_pack(args: Namespace) -> None:
    """Pack downloaded files into Parquet tables, splitting very large files into chunks."""
    pack(_get_spark(), args.downloads, args.landing)


def _cmd_run(args: Namespace) -> None:
    """Run all pipeline stages (ddl, ingest, bronze, silver, gold) or a single stage."""
    runner.run(
        _get_warehouse(args),
        _get_landing(args),
        stage=args.stage,
        reset=args.reset,
        local=args.local,
        years=args.years,
        skip_unchanged=args.skip_unchanged,
    )


def _cmd_report(args: Namespace) -> None:
    """Print the standard reports from the published tables."""
    for title, report_df in reports.standard_reports(_get_warehouse(args)).items():
        print(title)
        report_df.show(truncate=False)


def _cmd_sql(args: Namespace) -> None:
    """Run a SQL statement on the published tables, referenced as layer.table."""
    register_views(_get_warehouse(args), LAYERS)
    _write_or_show(_get_spark().sql(args.statement), args)


def _cmd_query(args: Namespace) -> None:
    """Run a named query on a warehouse or on a folder of input tables."""
    data_dir = args.data
    if args.landing:
        data_dir = with_landed_files(_get_spark(), data_dir, args.landing)
    _write_or_show(QUERIES[args.name](_get_spark(), data_dir), args)


def _cmd_queries(args: Namespace) -> None:
    """List the named queries, or describe one of them."""
    if args.name:
        print(inspect.getdoc(QUERIES[args.name]))
        return
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _cmd_stream(args: Namespace) -> None:
    """Incrementally update a table from new files in an inbox."""
    job = _build_stream_job(args)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        sinks.catch_up(job)


def _cmd_compact(args: Namespace) -> None:
    """Compact the small files left in a table by repeated appends."""
    _get_warehouse(args).compact(args.table)


def _cmd_superseded(args: Namespace) -> None:
    """List the folders of replaced and dropped tables, for a retention job to remove."""
    for folder in _get_warehouse(args).superseded_folders():
        print(folder)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_spark(), args.warehouse)


def _get_landing(args: Namespace) -> Landing | None:
    log_names = LogNames(args.yearly_prefix, args.rolling_name, args.rolling_year)
    if args.downloads:
        return Landing.from_files(_get_spark(), args.downloads, log_names)
    if args.landing:
        return Landing.from_tables(_get_spark(), args.landing, log_names)
    return None


def _build_stream_job(args: Namespace) -> sinks.StreamingJob:
    warehouse = _get_warehouse(args)
    if args.job == "load-files":
        landing = _get_landing(args)
        if landing is None:
            raise UsageError(
                "load-files needs the catalog: give --landing or --downloads"
            )
        files_df = read_inbox_stream(
            _get_spark(), args.inbox, "delay_files", args.files_per_batch
        )
        return delays.load_files(files_df, warehouse, landing.chosen_logs(args.years))
    records_df = read_inbox_stream(
        _get_spark(), args.inbox, "raw_delay", args.files_per_batch
    )
    if args.job == "severe-alerts":
        return delays.severe_alerts(
            records_df, warehouse, warehouse.table("bronze.routes")
        )
    return _RECORD_STREAMS[args.job](records_df, warehouse)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="transitlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_warehouse_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        return subparser

    pack_parser = add_command("pack", _cmd_pack)
    pack_parser.add_argument("downloads", help="the catalog and files as downloaded")
    pack_parser.add_argument("landing", help="a new folder for the packed tables")
    _add_run_options(add_warehouse_command("run", _cmd_run))
    add_warehouse_command("report", _cmd_report)
    sql_parser = add_warehouse_command("sql", _cmd_sql)
    sql_parser.add_argument("statement")
    _add_output_options(sql_parser)
    add_command("queries", _cmd_queries).add_argument(
        "name", nargs="?", choices=QUERIES, metavar="name"
    )
    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument("data", help="a warehouse, or a folder of input tables")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="as listed by `queries`"
    )
    query_parser.add_argument(
        "--landing", metavar="DIR", help="take the packed files from this folder"
    )
    _add_output_options(query_parser)
    _add_stream_options(add_warehouse_command("stream", _cmd_stream))
    add_warehouse_command("compact", _cmd_compact).add_argument(
        "table", help="as layer.table"
    )
    add_warehouse_command("superseded", _cmd_superseded)
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument("--stage", choices=runner.STAGES, help="run only this stage")
    parser.add_argument(
        "--reset",
        action="store_true",
        help="drop all layers first; alone, it loads nothing",
    )
    parser.add_argument("--local", action="store_true", help="keep the stored manifest")
    parser.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="load only what bronze doesn't hold yet",
    )
    _add_source_options(parser)


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=["load-files", *_RECORD_STREAMS, "severe-alerts"]
    )
    parser.add_argument(
        "inbox", help="where Parquet files of delay records or delay files arrive"
    )
    parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="take a backlog in parts"
    )
    _add_source_options(parser)


def _add_source_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("landed files")
    source_group = group.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landing", metavar="DIR", help="the catalog and files as Parquet tables"
    )
    source_group.add_argument(
        "--downloads", metavar="DIR", help="the catalog and files as downloaded"
    )
    years_group = group.add_mutually_exclusive_group()
    years_group.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=DEFAULT_YEARS,
        help="the delay years to load",
    )
    years_group.add_argument(
        "--all-years",
        dest="years",
        action="store_const",
        const=ALL_YEARS,
        help=f"load {ALL_YEARS[0]} to {ALL_YEARS[-1]}",
    )
    defaults = LogNames()
    group.add_argument(
        "--yearly-prefix", default=defaults.yearly_prefix, help="of yearly logs' names"
    )
    group.add_argument(
        "--rolling-name", default=defaults.rolling, help="of the log that still grows"
    )
    group.add_argument(
        "--rolling-year", type=int, default=defaults.rolling_year, help="of that log"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="DIR", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise print this many rows"
    )
