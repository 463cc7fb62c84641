"""Helpers shared by the corpus operators: stored tables and joins that hot keys cannot stall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.sources.writers import new_work_dir, write_and_reload

# A key is hot if it holds more than 1/HOT_KEYS of all rows, so fewer than HOT_KEYS keys can be hot.
HOT_KEYS = 1000


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back, so lost executors cost one task."""
    return write_and_reload(df, new_work_dir(df.sparkSession, label))


def attach(rows: DataFrame, facts: DataFrame, key: str, weight: str, spread: list[str]) -> DataFrame:
    """Left-join `facts`, which has one row for each `key`, to `rows`, which may have any number.

    `weight` is the facts column with the number of rows of the key.  Facts of hot keys are
    broadcast: by definition there are fewer than HOT_KEYS of them.  Rows they serve, and rows with a
    null key, are spread over all partitions of the second join by a hash of the `spread` columns.
    Facts are read three times, so pass a stored table if they are dear to compute.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    packed = facts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"),
        F.struct(*[c for c in facts.columns if c != key]).alias("__facts"),
        (F.col(weight) * HOT_KEYS > total).alias("__is_hot"),
    )
    hot = packed.where("__is_hot").select(F.col("__key").alias("__hot_key"), F.col("__facts").alias("__hot"))
    cold = packed.where("not __is_hot").select("__key", F.col("__facts").alias("__cold"), F.lit(0).cast("long").alias("__place"))
    served = F.col("__hot_key").isNotNull() | F.col(key).isNull()
    place = F.when(served, F.xxhash64(*spread).bitwiseOR(F.lit(1))).otherwise(F.lit(0))
    joined = (
        rows.join(F.broadcast(hot), F.col(key) == F.col("__hot_key"), "left")
        .withColumn("__at", place)
        .join(cold, (F.col(key) == F.col("__key")) & (F.col("__at") == F.col("__place")), "left")
        .withColumn("__found", F.coalesce("__hot", "__cold"))
    )
    return joined.select(*[F.col(c) for c in rows.columns], "__found.*")


def text_key(text: Column) -> Column:
    """64-bit hash of a text; with the document id it tells one row from another."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` less the rows named in `dropped` (id, text_key); null ids match null ids."""
    gone = dropped.select(F.col("id").alias("__id"), F.col("text_key").alias("__text_key")).distinct()
    kept = docs.select(F.struct("*").alias("__doc")).join(
        gone,
        F.col(f"__doc.{id_col}").eqNullSafe(F.col("__id"))
        & (text_key(F.col(f"__doc.{text_col}")) == F.col("__text_key")),
        "left_anti",
    )
    return kept.select("__doc.*")
