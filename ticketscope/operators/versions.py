"""Current-ticket table: last-writer-wins merge of export versions.

The helpdesk exports a ticket again whenever it changes.  The current table keeps, per ticket_id, the row
with the greatest updated_at.  That merge is associative, commutative and idempotent, so batches can
arrive in any split and order, and re-applying a batch changes nothing.

An upsert writes only the batch, as a new part of the table, and the parts are merged when the table is
read.  After every COMPACT_AFTER parts they are merged into a snapshot, so reading doesn't slow down with the
number of batches.  A snapshot lists the parts that it covers; those may be removed by whoever owns the storage,
as nothing reads them any more.

Counts per creation month and status are stored beside the parts.  `update_counts` looks only at tickets in parts
that aren't counted yet, takes each from its old cell to its new one, and writes the counts as a new version that
lists the parts it covers.  So a stop at any point neither loses a part nor counts one twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.functions import month_start
from ticketscope.operators.resolution import latest_rows
from ticketscope.sources.schemas import HELPDESK_TICKETS
from ticketscope.sources.writers import names_in, write_new

TICKET_COLUMNS = [f.name for f in HELPDESK_TICKETS.fields]
COMPACT_AFTER = 16
COUNTS = "ticket_month timestamp_ntz, status string, tickets bigint"


def upsert_batch(batch: DataFrame, table_dir: str, counted: bool = False) -> None:
    """Add `batch`, reduced to the latest row per ticket, to the current-ticket table; also to its counts if `counted`."""
    table_dir = table_dir.rstrip("/")
    write_new(latest_rows(batch).select(*TICKET_COLUMNS), f"{table_dir}/part={uuid.uuid4().hex}")
    if counted:
        update_counts(batch.sparkSession, table_dir)
    _compact(batch.sparkSession, table_dir)


def _newest(spark: SparkSession, table_dir: str, kind: str) -> tuple[str | None, set[str]]:
    """(latest finished version of the `kind` snapshot or counts, the parts it covers)."""
    for name in sorted((n for n in names_in(spark, table_dir) if n.startswith(f"{kind}=")), reverse=True):
        # The list of parts is written last, so a version without one was never finished.
        if "_SUCCESS" in names_in(spark, f"{table_dir}/{name}/covers"):
            covers = spark.read.schema("part string").parquet(f"{table_dir}/{name}/covers")
            return name, {row.part for row in covers.collect()}
    return None, set()


def _write_version(rows: DataFrame, table_dir: str, kind: str, before: str | None, covers: set[str]) -> None:
    """Write `rows` as the version of `kind` that follows `before`."""
    number = int(before.removeprefix(f"{kind}=").split("-")[0]) + 1 if before else 0
    folder = f"{table_dir}/{kind}={number:09d}-{uuid.uuid4().hex}"
    write_new(rows, f"{folder}/rows")
    names = [(part,) for part in sorted(covers)]
    write_new(rows.sparkSession.createDataFrame(names, "part string").coalesce(1), f"{folder}/covers")


def stored_parts(spark: SparkSession, table_dir: str) -> tuple[str | None, set[str], list[str]]:
    """(latest snapshot, the parts it covers, the parts since)."""
    snapshot, covered = _newest(spark, table_dir, "snapshot")
    return snapshot, covered, sorted(n for n in names_in(spark, table_dir) if n.startswith("part=") and n not in covered)


def _rows(spark: SparkSession, table_dir: str, snapshot: str | None, parts: list[str]) -> DataFrame:
    """All rows of the snapshot and the parts, older versions of tickets included."""
    folders = [f"{table_dir}/{part}" for part in parts] + ([f"{table_dir}/{snapshot}/rows"] if snapshot else [])
    if not folders:
        return spark.createDataFrame([], HELPDESK_TICKETS)
    return spark.read.schema(HELPDESK_TICKETS).parquet(*folders).select(*TICKET_COLUMNS)


def _compact(spark: SparkSession, table_dir: str) -> None:
    """Merge the parts since the last snapshot into a new one, once there are COMPACT_AFTER."""
    snapshot, covered, parts = stored_parts(spark, table_dir)
    if len(parts) < COMPACT_AFTER:
        return
    parts = [part for part in parts if "_SUCCESS" in names_in(spark, f"{table_dir}/{part}")]
    merged = latest_rows(_rows(spark, table_dir, snapshot, parts))
    _write_version(merged, table_dir, "snapshot", snapshot, covered | set(parts))


def current_tickets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-ticket table: one row per ticket, the latest of all batches."""
    table_dir = table_dir.rstrip("/")
    snapshot, _, parts = stored_parts(spark, table_dir)
    return latest_rows(_rows(spark, table_dir, snapshot, parts))


def update_counts(spark: SparkSession, table_dir: str) -> None:
    """Bring the stored counts up to date with the parts of the table."""
    table_dir = table_dir.rstrip("/")
    snapshot, merged, parts = stored_parts(spark, table_dir)
    latest, counted = _newest(spark, table_dir, "counts")
    # Parts that were merged before they were counted can't be told apart any more, so all is counted anew.
    anew = latest is None or not merged <= counted
    new = [part for part in parts if anew or part not in counted]
    if not new and not (anew and snapshot):
        return
    added = _rows(spark, table_dir, snapshot if anew else None, new)
    known = _rows(spark, table_dir, None if anew else snapshot, [part for part in parts if part not in new])
    known = known.join(added.select("ticket_id"), "ticket_id", "left_semi")

    cell = F.struct(month_start("created_at").alias("ticket_month"), "status")
    versions = known.withColumn("new", F.lit(False)).unionByName(added.withColumn("new", F.lit(True)))
    moves = versions.where("ticket_id is not null and updated_at is not null").groupBy("ticket_id").agg(
        F.max_by(cell, F.when(~F.col("new"), F.col("updated_at"))).alias("from"), F.max_by(cell, "updated_at").alias("to")
    )
    left, entered = (F.struct(F.col(c).alias("cell"), F.lit(n).alias("tickets")) for c, n in (("from", -1), ("to", 1)))
    changes = moves.where(~F.col("from").eqNullSafe(F.col("to"))).select(F.inline(F.array(left, entered))).where("cell is not null")
    changes = changes.select("cell.*", "tickets")
    before = _counts(spark, table_dir, None if anew else latest)
    cells = before.unionByName(changes).groupBy("ticket_month", "status").agg(F.sum("tickets").alias("tickets"))
    _write_version(cells.where("tickets > 0").coalesce(1), table_dir, "counts", latest, merged | set(parts))


def _counts(spark: SparkSession, table_dir: str, version: str | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{table_dir}/{version}/rows")


def ticket_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current tickets per creation month and status."""
    table_dir = table_dir.rstrip("/")
    update_counts(spark, table_dir)
    return _counts(spark, table_dir, _newest(spark, table_dir, "counts")[0])
