"""Structured Streaming ingest of the helpdesk export.

The export folder is read as a file stream, and each micro-batch is upserted into the current-ticket
table (`operators.versions`), on request together with its counts per creation month and status.  Late
rows never count twice, and a batch that is replayed after a failure changes nothing.  A stream that is
started again from its checkpoint goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketscope.operators.versions import upsert_batch
from ticketscope.sources.schemas import HELPDESK_TICKETS
from ticketscope.sources.writers import is_dir


def read_export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over an export folder (or a single export file)."""
    reader = spark.readStream.schema(HELPDESK_TICKETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_dir(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(source)


def run_export_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    counted: bool = False,
):
    """Stream the export folder into the current-ticket table; by default until all files are read.

    If `counted`, each batch also updates the counts of the cells that its tickets leave and enter.
    """
    writer = (
        read_export_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: upsert_batch(batch, table_dir, counted))
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
