"""Move old observations to an archive table to limit the size of the warehouse."""

import json
import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obslake.errors import RowCountMismatch
from obslake.schema import OBSERVATION_COLUMNS
from obslake.sources import files, warehouse
from obslake.sources.tables import modified_since
from obslake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class _ArchiveMove(NamedTuple):
    """Checkpoint for an archive move, which is complete once a rewrite after ``after_version`` has its ``tag``."""

    number: int
    tag: str
    cutoff: str
    after_version: int


def archive_before(
    spark: SparkSession, table: str, archive_table: str, cutoff: datetime
) -> int:
    """Move rows older than ``cutoff`` from ``table`` to ``archive_table`` and return the number moved.

    Rows are moved unchanged, including duplicates; rows with a null timestamp are not moved. They are deleted from the
    warehouse atomically, and only after being verified in the archive. An interrupted move is resumed first, using its
    original cutoff, and appends only the rows still missing from the archive.
    """
    if table == archive_table or cutoff.tzinfo is None:
        raise ValueError(
            "archiving needs two different tables and a cutoff with a time zone"
        )
    warehouse.open_warehouse(spark, table)
    warehouse.create_warehouse(spark, archive_table)
    history = warehouse.open_rewrites_table(spark, table)
    moved_count = 0
    last_move = _read_last_move(history)
    if last_move and all(
        version.tag != last_move.tag
        for version in history.versions_after(last_move.after_version)
    ):
        moved_count += _execute_move(
            last_move, history, table, archive_table, resumed=True
        )
    if not _read_rows_before(spark, table, cutoff).isEmpty():
        move = _ArchiveMove(
            last_move.number + 1 if last_move else 1,
            uuid.uuid4().hex,
            cutoff.isoformat(),
            history.version().number,
        )
        files.write_note(spark, _note(history, move), json.dumps(move))
        moved_count += _execute_move(move, history, table, archive_table, resumed=False)
    log.info("moved %d rows from %s to %s", moved_count, table, archive_table)
    return moved_count


def _execute_move(
    move: _ArchiveMove,
    history: VersionedTable,
    table: str,
    archive_table: str,
    resumed: bool,
) -> int:
    spark = history.spark
    cutoff = datetime.fromisoformat(move.cutoff)
    started_at = files.modified_at(spark, _note(history, move))
    days = warehouse.distinct_utc_days(_read_rows_before(spark, table, cutoff))
    expired_df = _read_rows_before(spark, table, cutoff, days)

    def find_unarchived_rows() -> DataFrame:
        archived_df = warehouse.open_warehouse(spark, archive_table, days).filter(
            modified_since(started_at)
        )
        return expired_df.exceptAll(archived_df.select(*OBSERVATION_COLUMNS))

    warehouse.append_to_warehouse(
        find_unarchived_rows() if resumed else expired_df, archive_table
    )
    if missing_count := find_unarchived_rows().count():
        raise RowCountMismatch(
            f"{missing_count} rows did not arrive in {archive_table}; {table} keeps them all"
        )
    moved_count = expired_df.count()
    retained_df = warehouse.read_warehouse(spark, table, days).filter(
        col("ingested_at") >= cutoff
    )
    warehouse.replace_days(retained_df, table, days, move.tag)
    return moved_count


def _read_rows_before(
    spark: SparkSession, table: str, cutoff: datetime, days: list[str] | None = None
) -> DataFrame:
    return warehouse.read_warehouse(spark, table, days).filter(
        col("ingested_at") < cutoff
    )


def _note(history: VersionedTable, move: _ArchiveMove) -> str:
    return f"{history.root}/moves/{move.number:012d}.json"


def _read_last_move(history: VersionedTable) -> _ArchiveMove | None:
    filename = files.last_glob_match(history.spark, f"{history.root}/moves/*.json")
    return (
        _ArchiveMove(
            *json.loads(
                files.read_text_file(history.spark, f"{history.root}/moves/{filename}")
            )
        )
        if filename
        else None
    )
