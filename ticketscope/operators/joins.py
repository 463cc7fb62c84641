"""Joins that keep shuffles balanced.

`left_join_spread` gives rows whose join key is null a deterministic salt, so that they, which can never
match, do not all go to the one reducer that owns hash(null).  `join_hot_spread` also spreads the rows of
keys that hold a large share of all rows, found by `hot_keys`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SALT_BUCKETS = 512
HOT_SALTS = 64
HOT_KEYS_AT_MOST = 200


def count_rows(df: DataFrame, key: str) -> DataFrame:
    """(key, rows): how many rows of `df` have each value of `key`, as `hot_keys` takes it."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def hot_keys(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more than 1/HOT_KEYS_AT_MOST of all rows, hence fewer than HOT_KEYS_AT_MOST keys.

    `counted` has one row per key with its number of `rows`.
    """
    total = counted.select(F.sum("rows")).scalar()
    return counted.where(F.col("rows") * HOT_KEYS_AT_MOST > total).select(*keys)


def join_hot_spread(
    left: DataFrame, right: DataFrame, keys: list[str], hot: DataFrame, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on `keys`, with the left rows of `hot` keys spread over HOT_SALTS tasks.

    Only the right rows of hot keys are repeated, once per task.  A null first key matches nothing; in the
    other keys nulls equal each other.  `salt_col` differs between left rows, so that a task that runs again
    sends each row to the same place.
    """
    few = F.broadcast(hot.select(*[F.col(k).alias(f"__hot_{k}") for k in keys], F.lit(True).alias("__hot")))

    def same(prefix: str) -> Column:
        equal = F.col(keys[0]) == F.col(prefix + keys[0])
        for key in keys[1:]:
            equal = equal & F.col(key).eqNullSafe(F.col(prefix + key))
        return equal

    spread = F.col("__hot").isNotNull() | F.col(keys[0]).isNull()
    salt = F.when(spread, F.pmod(F.xxhash64(salt_col), F.lit(HOT_SALTS))).otherwise(0).cast("int")
    salts = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(HOT_SALTS - 1))).otherwise(F.array(F.lit(0)))
    lhs = left.join(few, same("__hot_"), "left").select(*left.columns, salt.alias("__salt"))
    rhs = right.join(few, same("__hot_"), "left").select(
        *[F.col(c).alias(f"__right_{c}") if c in keys else F.col(c) for c in right.columns],
        F.explode(salts).alias("__right_salt"),
    )
    joined = lhs.join(rhs, same("__right_") & (F.col("__salt") == F.col("__right_salt")), how)
    return joined.drop("__salt", "__right_salt", *[f"__right_{k}" for k in keys])


def null_salt(key: Column, *salt_cols: Column) -> Column:
    """0 for non-null keys; 1..N, spread by a hash of `salt_cols`, for null keys.

    Deterministic, so a re-executed task routes each row to the same partition.
    """
    spread = F.pmod(F.xxhash64(*salt_cols), F.lit(NULL_SALT_BUCKETS)) + 1
    return F.when(key.isNull(), spread).otherwise(F.lit(0)).cast("int")


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    salt_cols: list[str],
    keep_right_key: bool = False,
) -> DataFrame:
    """Left equi-join on one key that spreads null left keys across partitions.

    `right` keeps its own columns (`right_key` only if `keep_right_key`); null left keys never
    match (SQL semantics), which the salt cannot change because right-side
    rows all carry salt 0.
    """
    salt_l = "__salt_l"
    salt_r = "__salt_r"
    key_r = "__key_r"
    lhs = left.withColumn(salt_l, null_salt(F.col(left_key), *[F.col(c) for c in salt_cols]))
    rhs = right.withColumnRenamed(right_key, key_r).withColumn(salt_r, F.lit(0))
    joined = lhs.join(
        rhs,
        (F.col(left_key) == F.col(key_r)) & (F.col(salt_l) == F.col(salt_r)),
        "left",
    )
    joined = joined.drop(salt_l, salt_r)
    if keep_right_key:
        return joined.withColumnRenamed(key_r, right_key)
    return joined.drop(key_r)
