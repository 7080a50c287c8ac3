"""Build, refresh, query and export a healthcare data mart on Spark.

Locations are local paths or any URI that Spark can reach.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.operators import synthetic
from caretrail.operators.gate import run_quality_gate
from caretrail.plans import build, export, load, merge, refresh, retention
from caretrail.queries.catalog import QUERIES
from caretrail.session import start_session
from caretrail.sources.folder import InputFolder
from caretrail.sources.schemas import SOURCE_TABLES, Tables
from caretrail.store import Store
from caretrail.streaming.billing import LiveHighUtilizers, LiveMonthlyCost
from caretrail.streaming.encounters import LiveEncounters, LiveReadmissions
from caretrail.streaming.labs import LiveCriticalAlerts, LiveLabWindows

LIVE_JOBS = {
    "encounters": LiveEncounters,
    "readmissions": LiveReadmissions,
    "monthly-cost": LiveMonthlyCost,
    "high-utilizers": LiveHighUtilizers,
    "lab-windows": LiveLabWindows,
    "critical-alerts": LiveCriticalAlerts,
}

_LOCATIONS = {
    "sources": "store with the source tables, or a folder with src_<name>.parquet",
    "feeds": "folder with the feed_<name>.parquet tables",
    "extracts": "folder with the src_<name>.csv extracts",
    "inbox": "folder in which Parquet files arrive under feed_<name>/",
    "data": "folder with the source, feed and lookup tables",
    "mart": "store that holds the mart",
    "store": "store for the job's tables",
    "audit": "store that remembers the deliveries, their rejected messages and the check results",
    "output": "folder for the results",
}


def _print_key_values(items: Mapping[str, object]) -> None:
    for name, value in items.items():
        print(f"{name:<32}{value}")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if not store:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return store


def _read_source_tables(spark: SparkSession, location: str | None) -> Tables | None:
    """Read source tables from a store (as published by `load` or `merge`), falling back to a plain folder."""
    return (
        (Store(spark, location) or InputFolder(spark, location)) if location else None
    )


def _report_build(result: build.BuildResult) -> None:
    _print_key_values(result.gate.counts)
    result.gate.enforce()


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the mart from source tables, or resume an interrupted build, and publish it if quality checks pass."""
    sources = _read_source_tables(spark, args.sources)
    _report_build(
        build.build_mart(
            Store(spark, args.mart), sources, BusinessRules(as_of=args.as_of)
        )
    )


def _build_synthetic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a mart from synthetic patient data."""
    _report_build(
        build.build_synthetic_mart(Store(spark, args.mart), args.patients, args.seed)
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate on a published mart."""
    _print_key_values(
        run_quality_gate(_open_existing_store(spark, args.mart)).enforce()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the standard reports as CSV, building the mart first if there is none."""
    sources = _read_source_tables(spark, args.sources)
    _print_key_values(
        export.export_reports(Store(spark, args.mart), args.output, sources)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the published tables."""
    _write_or_show(_open_existing_store(spark, args.mart).sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV extracts into typed source tables, quarantining invalid records."""
    store = Store(spark, args.store)
    load.load_extracts(store, args.extracts)
    _print_key_values({name: df.count() for name, df in store.items()})


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feeds into the store's source tables, initializing them from --sources on the first run."""
    store = (
        Store(spark, args.store)
        if args.sources
        else _open_existing_store(spark, args.store)
    )
    sources = store or _read_source_tables(spark, args.sources)
    tables = ChainMap(
        {name: sources[name] for name in SOURCE_TABLES}, InputFolder(spark, args.feeds)
    )
    merge.merge_feeds(store, tables, args.delivery)
    store[merge.MERGE_ACCOUNT].show(truncate=False)


def _run_update_job(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    mart = _open_existing_store(spark, args.mart)
    audit = Store(spark, args.audit)
    _print_key_values(
        job(
            mart,
            audit,
            InputFolder(spark, args.feeds),
            BusinessRules(as_of=args.as_of),
            args.delivery,
        ).enforce()
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the mart with the feeds merged in, and publish it if quality checks pass."""
    _run_update_job(merge.rebuild_with_feeds, spark, args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the mart rows affected by the feeds, and publish the mart if quality checks pass."""
    _run_update_job(refresh.refresh_with_feeds, spark, args)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge patients not seen since the cutoff date, and list the stale folders that still have to be deleted."""
    result = retention.purge_expired(
        _open_existing_store(spark, args.mart),
        args.cutoff,
        BusinessRules(as_of=args.as_of),
    )
    result.account.show(truncate=False)
    if result.stale_folders:
        print(
            "Delete these folders to complete the erasure:",
            *result.stale_folders,
            sep="\n",
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    sources = _read_source_tables(spark, args.sources)
    LIVE_JOBS[args.job](Store(spark, args.store), sources).start(
        args.inbox, args.interval
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a store's patched tables by rewriting them in full, which speeds up reads."""
    _open_existing_store(spark, args.store).compact()


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a store's current release doesn't reference."""
    for folder in _open_existing_store(spark, args.store).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caretrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in (*required, *optional):
            subparser.add_argument(
                f"--{location}",
                required=location in required,
                help=_LOCATIONS[location],
            )
        return subparser

    build_parser = add_command("build", _build, "sources", "mart")
    rebuild_parser = add_command("rebuild", _rebuild, "feeds", "mart", "audit")
    refresh_parser = add_command("refresh", _refresh, "feeds", "mart", "audit")
    purge_parser = add_command("purge", _purge, "mart")
    purge_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="first day that keeps a patient",
    )
    for subparser in (
        rebuild_parser,
        refresh_parser,
        add_command("merge", _merge, "feeds", "store", optional=["sources"]),
    ):
        subparser.add_argument(
            "--delivery",
            type=int,
            help="the delivery's number, if it isn't simply the next",
        )
    for subparser in (build_parser, rebuild_parser, refresh_parser, purge_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=DEFAULT_RULES.as_of,
            help="date at which ages are taken",
        )

    subparser = add_command("build-synthetic", _build_synthetic, "mart")
    subparser.add_argument(
        "--patients", type=int, default=synthetic.DEFAULT_PATIENT_COUNT
    )
    subparser.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)

    add_command("check", _check, "mart")
    add_command("export", _export, "mart", "output", optional=["sources"])
    add_command("load", _load, "extracts", "store")
    add_command("compact", _compact, "store")
    add_command("unused", _list_unused, "store")

    sql_parser = add_command("sql", _sql, "mart", optional=["output"])
    sql_parser.add_argument("statement")
    query_parser = add_command("query", _query, "data", optional=["output"])
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to show when there is no --output",
        )

    subparser = add_command("stream", _stream, "inbox", "store", optional=["sources"])
    subparser.add_argument("job", choices=LIVE_JOBS)
    subparser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if a quality check fails or an input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("caretrail").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or start_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        print(f"caretrail: {str(exc).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
