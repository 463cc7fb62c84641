"""Table sinks and the shared work folder.

`replace_table` writes a table's new contents to a folder of their own, beside the other tables of the
database, and then moves the catalog table's location there, in one step.  So a plain `spark.table(name)`
shows either the old or the new contents, never both, a job stopped midway changes nothing, and no file is
deleted: expired folders are left to whoever owns the storage.  `point_tables` does
the last step for several tables that belong together, once the files of all are written.

The work folder for intermediate tables, checkpoints and stream state is the cluster's
`spark.checkpoint.dir`, read from the session.  Only a local session without one gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    A local session without one (tests, a laptop) gets a new temporary folder;
    on a cluster the setting is required, since a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="ticketscope-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ticketscope-{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`; none if there is no such folder."""
    fs, jpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet into a folder that does not exist yet.

    Zstandard makes the files about a third smaller than Snappy, Spark's default.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_table_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder where the current database keeps its tables."""
    database = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri
    return f"{database.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a catalog table; None if there is no such table, or only a view."""
    if not spark.catalog.tableExists(table) or spark.catalog.getTable(table).tableType in ("VIEW", "TEMPORARY"):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first().data_type


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Make the Parquet files in `folder` the contents of `table`, which may exist; no file is deleted.

    A table with the same columns only gets the new location.  One with others is kept under a new name,
    `<table>_before_<id>`, and a view gives way.  Sessions that have read the table before see the new
    contents after REFRESH TABLE.
    """
    schema = spark.read.parquet(folder).schema
    exists = spark.catalog.tableExists(table)
    if exists and table_location(spark, table) is None:
        spark.sql(f"DROP VIEW {table}")
    elif exists and spark.table(table).schema == schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
        return
    elif exists:
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_before_{uuid.uuid4().hex[:12]}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def replace_table(df: DataFrame, table: str, folder: str | None = None) -> DataFrame:
    """Make `df` the contents of the catalog table `table` and return it read back.

    The files go to `folder`, which must not exist yet; by default a new one in the current database.
    """
    folder = folder or new_table_dir(df.sparkSession, table)
    stored = write_and_reload(df, folder)
    point_table(df.sparkSession, table, folder)
    return stored


def point_tables(spark: SparkSession, folders: dict[str, str]) -> None:
    """`point_table` for tables that belong together; if one fails, those already moved are moved back."""
    before = {table: table_location(spark, table) for table in folders}
    moved = []
    try:
        for table, folder in folders.items():
            moved.append(table)
            point_table(spark, table, folder)
    except Exception:
        for table in moved:
            if before[table] and table_location(spark, table) != before[table]:
                point_table(spark, table, before[table])
        raise


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise `df` in a new folder and return a DataFrame reading it back.

    Used to cut lineage and to share one result between several consumers
    without recomputing it.
    """
    write_new(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
