"""Mixing sources to target weights by capped water-filling.

Each source's target is its weight times a common level, but at most `max_epochs` times its size.
Whatever a capped source cannot take raises the level for the others, until no further source is
capped.  Documents are then taken in whole repetitions, plus one more for a seeded choice of them
that makes up the fraction as nearly as their sizes allow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.frames import attach, stored

# Documents of a source are dealt into so many bins by a seeded hash; the extra repetition is
# decided for whole bins, so a group that settles it has at most this many rows.
BINS = 4096
SUM_STEPS = 1 << 17


def n_words(text: Column) -> Column:
    """Number of words, divided by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never null, so documents without a source form a source of their own."""
    return F.when(source.isNull(), "-").otherwise(F.concat(F.lit("="), source))


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """The level at which min(level * weight, max_epochs * size) adds up to `budget`.

    Each round sends two sums to the driver.  A budget beyond all caps gives an infinite level.
    """
    level, cap = 0.0, F.col("source_size") * max_epochs
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum(F.when(~full, F.col("weight"))).alias("open"), F.sum(F.when(full, cap)).alias("spent")
        ).first()
        if not row.open:
            return float("inf")
        raised = (budget - (row.spent or 0.0)) / row.open
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def nearest_subset(sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which of `sizes` to take so that their sum comes as near to `wanted` as any choice can.

    Finds all sums that can be reached, as bits of one long number.  Sums above SUM_STEPS are counted in coarser
    units, so the result is exact for small sources and off by a fraction of a percent at most for large ones.
    """
    unit = max(1.0, sizes.sum() / SUM_STEPS)
    steps = np.rint(sizes / unit).astype(np.int64).tolist()
    reached = [1]
    for step in steps:
        reached.append(reached[-1] | reached[-1] << step)
    sums = np.frombuffer(reached[-1].to_bytes(sum(steps) // 8 + 1, "little"), np.uint8)
    sums = np.flatnonzero(np.unpackbits(sums, bitorder="little"))
    left = int(sums[np.argmin(np.abs(sums - wanted / unit))])
    taken = np.zeros(len(sizes), bool)
    for i in range(len(steps) - 1, -1, -1):
        if not reached[i] >> left & 1:
            taken[i] = True
            left -= steps[i]
    return taken


def _pick_bins(bins: pd.DataFrame) -> pd.DataFrame:
    """For one source, the bins that get one repetition more, as a string of 0 and 1."""
    first = bins.iloc[0]
    size, target = int(first.source_size), float(first.target)
    whole = int(target // size) if size else 0
    chosen = np.zeros(BINS, np.uint8)
    chosen[bins.bin.to_numpy()] = nearest_subset(bins.words.to_numpy(), target - whole * size)
    return pd.DataFrame(
        {
            "source_key": [first.source_key],
            "source_size": [size],
            "source_rows": [int(bins.n.sum())],
            "target": [target],
            "whole": [whole],
            "extra": ["".join(map(str, chosen))],
        }
    )


def mix_sources(
    docs: DataFrame,
    weights,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repetitions of each document in a mix of `epochs` times the corpus.

    `weights` takes a table with one row per source (`source_key`, `source`) and returns it with a
    positive `weight`.  Returns `doc` (the row as a struct), `size` in words, `source_size`, `target`
    and `copies` (0 up to `max_epochs`, rounded up).  The same seed gives the same mix.  A source
    without words has the target 0, documents without words get no repetition beyond the whole ones, and an
    empty table gives an empty mix.
    """
    source = F.col(f"doc.{source_col}")
    dealt = docs.select(F.struct("*").alias("doc"), n_words(F.col(text_col)).alias("size")).select(
        "doc",
        "size",
        source_key(source).alias("source_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"doc.{id_col}", f"doc.{text_col}"), 52).cast("int").alias("bin"),
    )
    bins = stored(
        dealt.groupBy("source_key", source.alias("source"), "bin").agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")
        ),
        "mixture-bins",
    )
    sizes = bins.groupBy("source_key", "source").agg(F.sum("words").alias("source_size"))
    sources = stored(weights(sizes), "mixture-sources")
    budget = epochs * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(sources, budget, max_epochs) if budget else 0.0
    targets = sources.select(
        "source_key",
        "source_size",
        F.least(F.col("source_size") * float(max_epochs), F.col("weight") * F.lit(level)).cast("double").alias("target"),
    )
    picked = stored(
        bins.join(targets, "source_key")
        .select("source_key", "source_size", "target", "bin", "words", "n")
        .groupBy("source_key")
        .applyInPandas(
            lambda group: _pick_bins(group.sort_values("bin")),
            "source_key string, source_size long, source_rows long, target double, whole int, extra string",
        ),
        "mixture-picked",
    )
    more = F.expr("cast(substring(extra, bin + 1, 1) as int)")
    return attach(dealt, picked, "source_key", "source_rows", ["bin", "size"]).select(
        "doc", "size", "source_size", "target", (F.col("whole") + more).alias("copies")
    )


def cycling_weights(*weights: float):
    """Weights that repeat over the sources in code-point order, no source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        from pyspark.sql import Window

        # One row per source, so the single ordering is small.
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        table = F.array(*[F.lit(float(w)) for w in weights])
        return sources.withColumn("weight", table[place % len(weights)])

    return weigh
