"""Readers for the source tables, with declared schemas enforced on read.

Parquet files carry their own schema; Spark tasks read it from the file footers (no data
is scanned), compare it with the declared one and refuse the load on any
difference rather than coercing.  CSV files are read with the declared schema in
FAILFAST mode, so a malformed value fails the job instead of turning into null.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketscope.sources.schemas import SOURCE_SCHEMAS


FOOTERS_AT_ONCE = 16  # footers that the driver reads at a time; of more files, Spark tasks read them


class SchemaMismatchError(ValueError):
    """The input's columns or types do not fit the declared schema."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Raise SchemaMismatchError unless the columns are the declared ones, in any order."""
    have = dict(_describe(actual))
    problems = [f"undeclared column {name}" for name in have if name not in declared.names]
    for name, dtype in _describe(declared):
        if name not in have:
            problems.append(f"missing column {name} ({dtype})")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name]}, declared {dtype}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def _has_columns(file: str, columns: dict[str, pa.DataType]) -> bool:
    """Whether the footer plainly has these columns; not so if only Spark can read it."""
    try:
        storage, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        with storage.open_input_file(path) as opened:
            return {f.name: f.type for f in pq.read_schema(opened)} == columns
    except (OSError, ValueError):  # ArrowInvalid is a ValueError
        return False


def files_in_doubt(spark: SparkSession, files: list[str], declared: StructType) -> list[str]:
    """Files whose footer doesn't plainly have the declared columns; many files are checked in one Spark job.

    A footer that only Spark can read, or one with another notation of the same type, counts as in doubt.
    """
    columns = {f.name: f.type for f in to_arrow_schema(declared)}
    if len(files) <= FOOTERS_AT_ONCE:
        return [file for file in files if not _has_columns(file, columns)]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doubtful = [not _has_columns(file, columns) for file in batch.column("file").to_pylist()]
            yield batch.filter(pa.array(doubtful, pa.bool_()))

    rows = spark.createDataFrame([(file,) for file in files], "file string")
    return [row.file for row in rows.mapInArrow(check, "file string").collect()]


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table: `<dir>/<name>.parquet` (file or folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_parquet_table(
    spark: SparkSession, path: str, schema: StructType, what: str | None = None
) -> DataFrame:
    """Read Parquet at `path`, enforce `schema` on every file and return its columns in order.

    Spark reads what a file lacks as null, so every file's footer is checked, and where that leaves a doubt,
    Spark's own reader is asked for the file's schema.
    """
    df = spark.read.schema(schema).parquet(path)
    doubtful = files_in_doubt(spark, df.inputFiles(), schema)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, found in zip(doubtful, pool.map(lambda f: spark.read.parquet(f).schema, doubtful)):
            check_schema(found, schema, f"{what or path}: {file}")
    return df.select(*[f.name for f in schema.fields])


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    null_value: str = "",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV with a declared schema; malformed rows fail the load.

    Large files are read in splits by many tasks.  A file whose quoted texts hold `line_breaks` can't be
    split, so one task reads it whole; have such tables exported as many files.

    With the default `null_value` an empty field reads as null.  Exports that
    must keep empty strings apart from nulls write nulls as a marker such as
    `\\N` and pass it here; empty fields then stay ''.
    """
    return (
        spark.read.option("header", header)
        .option("nullValue", null_value)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]")
        .schema(schema)
        .csv(path)
    )


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named source table from a folder of Parquet tables."""
    return read_parquet_table(spark, table_path(source_dir, name), SOURCE_SCHEMAS[name], name)


@dataclass(frozen=True)
class LabelRule:
    """Ordered keyword rule: a label containing `keyword` maps to `canonical_name`."""

    rule_order: int
    keyword: str
    canonical_name: str


def rules_from_frame(df: DataFrame) -> list[LabelRule]:
    # Rules become one expression, so they are read to the driver.
    rows = df.select("rule_order", "keyword", "canonical_name").collect()
    rules = [LabelRule(int(r.rule_order), r.keyword, r.canonical_name) for r in rows]
    return sorted(rules, key=lambda r: r.rule_order)


def domains_from_frame(df: DataFrame) -> list[str]:
    rows = df.select("domain").collect()
    return sorted({r.domain for r in rows if r.domain is not None})


@dataclass
class Sources:
    """The source tables of one snapshot, read lazily and memoised."""

    spark: SparkSession
    source_dir: str
    _frames: dict = field(default_factory=dict)
    _rules: list | None = None
    _domains: list | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        """Sources backed by DataFrames already in hand (one per table name)."""
        out = cls(spark, "")
        for name, df in frames.items():
            check_schema(df.schema, SOURCE_SCHEMAS[name], name)
            out._frames[name] = df.select(*[f.name for f in SOURCE_SCHEMAS[name].fields])
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    @property
    def tickets(self) -> DataFrame:
        return self.table("helpdesk_tickets")

    @property
    def investors(self) -> DataFrame:
        return self.table("investors")

    @property
    def entities(self) -> DataFrame:
        return self.table("entities")

    @property
    def managers(self) -> DataFrame:
        return self.table("managers")

    @property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @property
    def closes(self) -> DataFrame:
        return self.table("fund_closes")

    @property
    def label_rules(self) -> list[LabelRule]:
        if self._rules is None:
            self._rules = rules_from_frame(self.table("label_rules"))
        return self._rules

    @property
    def staff_domains(self) -> list[str]:
        if self._domains is None:
            self._domains = domains_from_frame(self.table("staff_domains"))
        return self._domains


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)
