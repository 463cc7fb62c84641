"""Exact duplicates by two passes over a Bloom filter, in DataFrame operations only.

Pass one counts how often each filter bit is hit and keeps the bits hit more than once.  Pass two
tests every text against them: a text with an unrepeated bit has no copy and passes straight
through, and only the others are shuffled, compared by SHA-256 and grouped.  A false positive of the
filter costs a shuffled row, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.frames import attach, stored

BITS_IN_BLOCK = 32768  # what bitmap_construct_agg packs into one 4 KB value
BITS_FOR_TEXT = 16  # at least; so about one text in a hundred is shuffled needlessly
# 1 Gbit, so the broadcast filter is 128 MB at most.  Beyond 64 million texts, more are shuffled needlessly.
MOST_FILTER_BITS = 1 << 30


def normalised(text: Column) -> Column:
    """Null as empty, and each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def filter_size(texts: int) -> int:
    """Bits of the filter for so many texts, a power of two."""
    return min(MOST_FILTER_BITS, max(BITS_IN_BLOCK, 1 << (texts * BITS_FOR_TEXT).bit_length()))


def _filter_places(docs: DataFrame, text_col: str, filter_bits: int) -> DataFrame:
    """`docs` packed into `doc`, with the text's filter block and its two bits in that block."""
    blocks = max(1, filter_bits // BITS_IN_BLOCK)
    clean = normalised(F.col(text_col))
    return docs.select(F.struct("*").alias("doc"), clean.alias("clean")).select(
        "doc", "clean", F.xxhash64("clean").alias("h")
    ).select(
        "doc",
        "clean",
        F.pmod("h", F.lit(blocks)).alias("block"),
        F.shiftrightunsigned("h", 24).bitwiseAND(BITS_IN_BLOCK - 1).alias("bit_1"),
        F.shiftrightunsigned("h", 44).bitwiseAND(BITS_IN_BLOCK - 1).alias("bit_2"),
    )


def _repeated_bits(docs: DataFrame, text_col: str, filter_bits: int) -> DataFrame:
    """(hit_block, bits): the filter, as bitmaps of the bits that more than one text hit."""
    hits = _filter_places(docs.select(text_col), text_col, filter_bits).select(
        "block", F.explode(F.array_distinct(F.array("bit_1", "bit_2"))).alias("bit")
    )
    return (
        hits.groupBy("block", "bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .groupBy(F.col("block").alias("hit_block"))
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def _is_set(bit: str) -> Column:
    byte = f"cast(conv(hex(substring(bits, cast({bit} div 8 + 1 as int), 1)), 16, 10) as bigint)"
    return F.expr(f"getbit({byte}, cast({bit} % 8 as int)) = 1")


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """Every row of `docs` with the row that stands for its text.

    Returns `doc` (the row as a struct, so no column name can clash), `keep_id`, `group_size`,
    `kept` and `text_sha256`.  Texts are equal if they agree after `normalised`; null equals empty.
    The smallest id of a group stays, nulls only where all ids are null.  Rows that repeat both id
    and text cannot be told apart and are marked alike.  An empty table gives an empty result.  By default the
    filter grows with the number of rows.
    """
    filter_bits = filter_bits or filter_size(docs.count())
    repeated = F.broadcast(stored(_repeated_bits(docs, text_col, filter_bits), "repeated-bits"))
    tested = (
        _filter_places(docs, text_col, filter_bits)
        .join(repeated, F.col("block") == F.col("hit_block"), "left")
        .select(
            "doc",
            F.sha2("clean", 256).alias("text_sha256"),
            F.coalesce(_is_set("bit_1") & _is_set("bit_2"), F.lit(False)).alias("maybe"),
        )
    )
    key = F.col(f"doc.{id_col}")
    single = tested.where("not maybe").select(
        "doc", key.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    candidates = tested.where("maybe").withColumn("id", key)
    groups = stored(
        candidates.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "copies",
    )
    compared = attach(candidates, groups, "text_sha256", "group_size", ["id"]).select(
        "doc", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return single.unionByName(compared)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct text, with the columns of `docs`."""
    marked = mark_exact_copies(docs, id_col, text_col).where("kept")
    # Rows that repeat id and text are all marked as kept; one of them is enough.
    alone = marked.where("group_size = 1").select("doc.*")
    grouped = marked.where("group_size > 1").dropDuplicates(["text_sha256"]).select("doc.*")
    return alone.unionByName(grouped)
