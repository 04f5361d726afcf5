"""The lake's jobs on the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from obslake.errors import LakeError, TableNotReady
from obslake.plans import (
    archive,
    crawl,
    ingest,
    load,
    maintain,
    refresh,
    serve,
    transform,
)
from obslake.plans.snapshot import SNAPSHOT_TABLE, Snapshot
from obslake.queries import all_queries
from obslake.reports.zones import inventory
from obslake.schema import DEFAULT_SOURCE
from obslake.session import get_session
from obslake.sources import catalog, files, zones
from obslake.sources.fetch import WEB_SCHEMES
from obslake.sources.listing import list_objects
from obslake.sources.tables import read_table, stream_table, table_path
from obslake.sources.warehouse import create_warehouse
from obslake.streaming import lake as streams

EXIT_REFUSED = 1
EXIT_TABLE_NOT_READY = 3
EXIT_NO_DATA = 4

_MAX_DISPLAY_ROWS = 50

# Arguments that mean the same in every command that takes them.
_ARGUMENTS = {
    "tables": {"help": "folder of exchange tables, such as poll_targets.parquet"},
    "root": {"help": "the lake's root folder"},
    "database": {"help": "the lake's catalog database"},
    "project": {"help": "project name, from which the database is named"},
    "progress": {"help": "folder in which the stream keeps its progress"},
    "raw": {"help": "folder of the raw zone"},
    "processed": {"help": "folder of the processed zone"},
    "output": {"help": "folder to write to"},
    "quarantine": {"help": "folder for the records that cannot be used"},
    "warehouse": {"help": "full name of the warehouse table"},
    "--table": {
        "default": "processed",
        "help": "table in the database (default: %(default)s)",
    },
    "--crawl-first": {
        "metavar": "ROOT",
        "help": "catalog this lake's processed zone first, for lack of a metastore",
    },
    "--prefix": {
        "default": "raw",
        "help": "zone under the root (default: %(default)s)",
    },
    "--source": {
        "default": DEFAULT_SOURCE,
        "help": "feed name for the envelopes (default: %(default)s)",
    },
    "--every": {"help": "keep running with this interval, such as '1 hour'"},
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "only these days",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("obslake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        return arguments.pop("run")(spark, **arguments) or 0
    except TableNotReady as failure:
        print(json.dumps({"error": "table not ready", "detail": str(failure)}))
        return EXIT_TABLE_NOT_READY
    except LakeError as failure:
        print(json.dumps({"error": "refused", "detail": str(failure)}))
        return EXIT_REFUSED


def _poll(spark, tables, root, every, **options):
    """Poll every enabled target and land the answers, once or on a schedule."""

    def targets() -> DataFrame:
        return read_table(spark, tables, "poll_targets")

    if every:
        streams.start_polling_stream(
            spark, targets, root, f"{root}/progress/poll", every, **options
        ).awaitTermination()
    else:
        _show(ingest.ingest(targets(), root, **options).groupBy("outcome").count())


def _land(spark, tables, root, prefix, source):
    """Land recorded responses in the raw zone."""
    log = ingest.land_responses(
        read_table(spark, tables, "api_responses"), root, prefix, source
    )
    _show(log.groupBy("outcome").count())


def _land_stream(spark, tables, every, **options):
    """Land responses as their files arrive, each poll once."""
    responses = stream_table(
        spark, tables, "api_responses", scheduled=every is not None
    )
    streams.land_response_stream(responses, every=every, **options).awaitTermination()


def _register(spark, root, project):
    """Register both zones in the project's database with their declared schemas."""
    print(*crawl.register_lake(spark, root, project), sep="\n")


def _crawl(spark, **options):
    """Infer a zone's schema and update its catalog table."""
    for change in _crawl_zone(spark, **options).changes:
        print(json.dumps(change._asdict()))


def _crawl_mixed(spark, root, database):
    """Catalog a processed zone whose files store a column now as integers and now as doubles."""
    catalog.create_database(spark, database, f"{root}/warehouse")
    _show(maintain.crawl_mixed_type_zone(spark, database, f"{root}/processed"))


def _crawl_transform(spark, root, database, output):
    """Crawl the raw zone, then flatten the table that was cataloged and append all of it to a Parquet folder."""
    transform.crawl_and_transform(spark, root, database, output)


def _transform(spark, **options):
    """Flatten a cataloged raw table and append all of it to a Parquet folder."""
    transform.transform_table(spark, **options)


def _transform_stream(spark, raw, output, quarantine, progress, **options):
    """Transform each raw file once, as it lands."""
    streams.transform_new_files(
        spark, raw, output, quarantine, progress, **options
    ).awaitTermination()


def _backfill(spark, raw, output, quarantine, days):
    """Rebuild the given days of a processed zone and its quarantine from the raw zone, as a refresh would."""
    refresh.backfill_zone(spark, raw, output, quarantine, days)


def _refresh(spark, **options):
    """The hourly workflow for the days that changed: crawl raw, validate, transform, crawl processed."""
    print(json.dumps(refresh.refresh_lake(spark, **options)._asdict()))


def _run_all(spark, tables, root, database, source):
    """Land recorded responses, refresh the lake and show the latest observation."""
    _show(
        refresh.ingest_and_serve(
            read_table(spark, tables, "api_responses"), root, database, source
        )
    )


def _load(spark, tables, warehouse, quarantine):
    """Append the valid landed objects to the typed warehouse table."""
    load.load_objects(read_table(spark, tables, "raw_objects"), warehouse, quarantine)


def _merge(spark, processed, warehouse, quarantine):
    """Upsert a processed zone into the warehouse table by time and place."""
    load.merge_processed(zones.scan_processed(spark, processed), warehouse, quarantine)


def _load_stream(spark, processed, warehouse, quarantine, progress, every):
    """Append the rows that a processed zone gains to the warehouse table, each once."""
    arriving = zones.stream_processed(spark, processed, scheduled=every is not None)
    streams.load_new_observations(
        arriving, warehouse, quarantine, progress, every
    ).awaitTermination()


def _archive(spark, warehouse, archive_table, before):
    """Move old observations from the warehouse table to an archive table."""
    create_warehouse(spark, warehouse)
    print(
        json.dumps(
            {"moved": archive.archive_before(spark, warehouse, archive_table, before)}
        )
    )


def _snapshot(spark, root, database, every):
    """Fold the files that the processed zone gains into the snapshot from which `latest` answers."""
    catalog.create_database(spark, database, f"{root}/warehouse")
    arriving = zones.stream_processed(
        spark, f"{root}/processed", scheduled=every is not None
    )
    snapshot = Snapshot(spark, f"{root}/{SNAPSHOT_TABLE}", database)
    streams.maintain_latest_snapshot(
        arriving, snapshot, f"{root}/progress/snapshot", every
    ).awaitTermination()


def _compact(spark, raw, output, quarantine):
    """Pack a raw zone's many small files into a new zone of few large ones."""
    objects = zones.read_raw_bodies(spark, raw).withColumnRenamed(
        "source_file", "object_key"
    )
    _show(maintain.compact_objects(objects, output, quarantine))


def _collect_objects(spark, root, tables, prefix):
    """Copy a zone with one file per poll into the new exchange table raw_objects."""
    zones.read_objects(spark, root, prefix).hint("rebalance").write.parquet(
        table_path(tables, "raw_objects")
    )


def _latest(spark, database, table, location, crawl_first):
    """Print the latest observation as JSON, from the database's snapshot if it has one."""
    if (
        crawl_first
        and not table
        and files.exists(spark, f"{crawl_first}/{SNAPSHOT_TABLE}")
    ):
        catalog.create_database(spark, database, f"{crawl_first}/warehouse")
        Snapshot(spark, f"{crawl_first}/{SNAPSHOT_TABLE}", database).publish()
    elif crawl_first:
        _crawl_zone(spark, crawl_first, database, "processed")
    if location or (
        not table and spark.catalog.tableExists(f"{database}.{SNAPSHOT_TABLE}")
    ):
        newest = serve.serve_from_snapshot(spark, database, location).first()
    else:
        newest = serve.serve_latest(spark, database, table or "processed").first()
    print(newest.document if newest else json.dumps({"error": serve.NO_DATA_MESSAGE}))
    return 0 if newest else EXIT_NO_DATA


def _preview(spark, database, table, crawl_first):
    """Show any ten rows of a table."""
    if crawl_first:
        _crawl_zone(spark, crawl_first, database, "processed")
    _show(serve.preview(spark, database, table))


def _inventory(spark, root, prefix):
    """Count the files and bytes of each folder whose path starts with the prefix."""
    _show(inventory(list_objects(spark, root, prefix)).orderBy("folder"))


def _query(spark, tables, name, output):
    """Run one of the library's queries on a folder of exchange tables."""
    result = all_queries()[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _crawl_zone(spark, root, database, zone, days=None) -> crawl.Crawl:
    catalog.create_database(spark, database, f"{root}/warehouse")
    if zone == "raw":
        return crawl.crawl_raw(spark, database, f"{root}/raw", days)
    return crawl.crawl_processed(spark, database, f"{root}/processed", days)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="obslake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    poll = command(_poll, "tables", "root", "--prefix", "--source", "--every")
    poll.add_argument(
        "--schemes",
        nargs="+",
        default=WEB_SCHEMES,
        help="URL schemes that targets may use",
    )
    poll.add_argument(
        "--tasks",
        type=int,
        help="tasks that fetch at the same time (default: one per core)",
    )
    command(_land, "tables", "root", "--prefix", "--source")
    command(
        _land_stream, "tables", "root", "progress", "--prefix", "--source", "--every"
    )
    command(_register, "root", "project")
    command(_crawl, "root", "database", "--days").add_argument(
        "zone", choices=["raw", "processed"]
    )
    command(_crawl_mixed, "root", "database")
    command(_crawl_transform, "root", "database", "output")
    bulk = command(_transform)
    for option in (
        "--job-name",
        "--source-database",
        "--source-table",
        "--target-path",
    ):
        bulk.add_argument(option, required=True)
    command(_transform_stream, "raw", "output", "quarantine", "progress", "--every")
    command(_backfill, "raw", "output", "quarantine").add_argument(
        "--days", required=True, **_ARGUMENTS["--days"]
    )
    command(_refresh, "root", "database", "--days")
    command(_run_all, "tables", "root", "database", "--source")
    command(_load, "tables", "warehouse", "quarantine")
    command(_merge, "processed", "warehouse", "quarantine")
    command(_load_stream, "processed", "warehouse", "quarantine", "progress", "--every")
    old = command(_archive, "warehouse")
    old.add_argument("archive_table", help="full name of the archive table")
    old.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2026-01-01T00:00Z",
    )
    command(_snapshot, "root", "database", "--every")
    command(_compact, "raw", "output", "quarantine")
    command(_collect_objects, "root", "tables", "--prefix")
    latest = command(
        _latest, "database", "--crawl-first"
    ).add_mutually_exclusive_group()
    latest.add_argument(
        "--table", help="scan this table instead of reading the snapshot"
    )
    latest.add_argument(
        "--location",
        nargs=2,
        type=float,
        metavar=("LATITUDE", "LONGITUDE"),
        help="only this place",
    )
    command(_preview, "database", "--table", "--crawl-first")
    command(_inventory, "root", "--prefix")
    query = command(_query, "tables")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser
