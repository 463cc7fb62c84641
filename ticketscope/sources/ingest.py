"""Ingest jobs: load exports with declared schemas into raw tables.

Loads never coerce: a file whose columns or types do not fit the declared
schema fails with SchemaMismatchError before anything is written.  Each load
replaces the raw table's contents (see `writers.replace_table`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.sources.readers import read_csv_table, read_parquet_table, table_path
from ticketscope.sources.schemas import HELPDESK_TICKETS, PLATFORM_TABLES, SOURCE_SCHEMAS, WITH_LINE_BREAKS
from ticketscope.sources.writers import replace_table


def load_export(
    spark: SparkSession,
    path: str,
    schema=HELPDESK_TICKETS,
    fmt: str = "parquet",
    csv_null: str = "",
    line_breaks: bool = True,
) -> DataFrame:
    """Read an export (Parquet or CSV) with `schema` enforced.

    Say `line_breaks=False` if no text of a CSV export holds any: its files are then read in splits.
    """
    if fmt == "parquet":
        return read_parquet_table(spark, path, schema)
    if fmt == "csv":
        return read_csv_table(spark, path, schema, null_value=csv_null, line_breaks=line_breaks)
    raise ValueError(f"unsupported export format {fmt!r}")


def ingest_helpdesk_export(spark: SparkSession, export_path: str, table: str = "raw_tickets", fmt: str = "parquet") -> DataFrame:
    """Load the ticket export unchanged into the raw ticket table; return the table."""
    return replace_table(load_export(spark, export_path, HELPDESK_TICKETS, fmt), table)


def ingest_platform_tables(spark: SparkSession, source_dir: str, prefix: str = "raw_") -> DataFrame:
    """Load the seven platform and rule tables into raw tables; report row counts."""
    out = None
    for name in PLATFORM_TABLES:
        df = read_parquet_table(spark, table_path(source_dir, name), SOURCE_SCHEMAS[name], name)
        written = replace_table(df, prefix + name).select(F.count(F.lit(1))).scalar()
        read = df.select(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(F.lit(name).alias("table_name"), read.alias("rows_read"), written.alias("rows_written"))
        out = row if out is None else out.unionByName(row)
    return out


def ingest_csv_tables(
    spark: SparkSession, folder: str, tables: Iterable[str] = tuple(SOURCE_SCHEMAS), csv_null: str = "", prefix: str = "raw_"
) -> DataFrame:
    """Load `<folder>/<table>` from CSV into the raw table of each of `tables`; report (table_name, row_count)."""
    counts = None
    for name in tables:
        export = load_export(spark, f"{folder}/{name}", SOURCE_SCHEMAS[name], "csv", csv_null, name in WITH_LINE_BREAKS)
        loaded = replace_table(export, prefix + name)
        row = loaded.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts
