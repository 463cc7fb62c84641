"""Near duplicates by SimHash fingerprints, found through shared blocks of bits.

Fingerprints that differ in at most d bits, cut into d + 2 blocks, agree in at least two of them
(pigeonhole).  So each distinct fingerprint is filed under every pair of blocks, fingerprints filed
together are compared, and those within the distance are linked.  Within a file only the links that
hold it together are returned, never all pairs; a large file is compared in chunks, each pair of
chunks in a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.frames import attach, stored, text_key, without
from ticketscope.llm.graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CHUNK = 4096  # fingerprints of a file that are compared at once

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
LARGEST_ID = (1 << 63) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash; 0 if it has no words.

    A-Z are lower-cased, words are divided by ASCII white space, and a text of fewer words than a
    shingle is one shingle.  A bit is 1 if it is 1 in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def links_within(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect whatever chains of distance `max_bits` or less connect.

    Searches outwards from one value at a time; a value that was reached is not compared again, so a
    dense file of n values gives n - 1 links at most.
    """
    # Bits are counted on unsigned numbers: of a negative one, NumPy counts those of its absolute value.
    left, start, end = values.view(np.uint64), [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            near = np.bitwise_count(left ^ value) <= max_bits
            found = left[near]
            if len(found):
                left = left[~near]
                queue.extend(found)
                start.append(np.full(len(found), value, np.uint64))
                end.append(found)
    if not start:
        return np.empty(0, values.dtype), np.empty(0, values.dtype)
    return np.concatenate(start).view(values.dtype), np.concatenate(end).view(values.dtype)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every pair of the max_bits + 2 blocks, as signed 64-bit numbers."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between distinct `fingerprint`s that connect all within `max_bits` of each other."""
    files = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(block_masks(max_bits))])
    filed = fingerprints.select("fingerprint", F.explode(files).alias("file"))
    filed = filed.select("fingerprint", F.xxhash64("file.pair", "file.bits").alias("file"))
    sizes = stored(filed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash-files")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    chunked = (
        attach(filed, sizes, "file", "n", ["fingerprint"])
        .where("n is not null")
        .select("fingerprint", "file", F.pmod(F.xxhash64("fingerprint"), chunks).cast("int").alias("own"),
                F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    )
    together = chunked.groupBy("file", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list("fingerprint").alias("members")
    )

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def linked(members: pa.Array) -> pa.Array:
        offsets, starts, ends = [0], [], []
        for group in members:
            a, b = links_within(group.values.to_numpy(zero_copy_only=False), max_bits)
            starts.append(a)
            ends.append(b)
            offsets.append(offsets[-1] + len(a))
        a, b = (pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (starts, ends))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([a, b], ["a", "b"]))

    return together.where(F.size("members") > 1).select(F.explode(linked("members")).alias("link")).select("link.*")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's fingerprint and group: `id`, `text_key`, `fingerprint`, `component_id`, `first`.

    Documents are grouped if a chain of fingerprints at `max_bits` or fewer from one to the next joins
    them; `component_id` is the smallest id in the group, null only if all its ids are null.  `first`
    marks the group's representative (the smallest fingerprint of that id, if several rows bear it).
    A null text counts as empty, and texts without words have the fingerprint 0 like any other.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    text = F.col(text_col)
    printed = stored(
        docs.select(F.col(id_col).alias("id"), text_key(text).alias("text_key"), simhash(text).alias("fingerprint")),
        "simhash",
    )
    distinct = stored(
        printed.groupBy("fingerprint").agg(
            F.coalesce(F.min("id"), F.lit(LARGEST_ID)).alias("first_id"), F.count(F.lit(1)).alias("n")
        ),
        "simhash-distinct",
    )
    # A node is (smallest id, fingerprint), so that the smallest node names the group.
    node = distinct.select("fingerprint", F.struct("first_id", "fingerprint").alias("node"))
    links = near_links(distinct, max_bits)
    links = links.join(node.withColumnRenamed("node", "node_a"), F.col("a") == F.col("fingerprint")).drop("fingerprint")
    links = links.join(node.withColumnRenamed("node", "node_b"), F.col("b") == F.col("fingerprint"))
    grouped = components(links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    named = stored(
        distinct.select("fingerprint", "n", F.struct("first_id", "fingerprint").alias("node"))
        .join(grouped, F.col("node") == F.col("a"), "left")
        .select("fingerprint", "n", F.coalesce("b", "node").alias("head")),
        "simhash-groups",
    )
    head_id = F.when(F.col("head.first_id") == LARGEST_ID, F.lit(None)).otherwise(F.col("head.first_id"))
    return attach(printed, named, "fingerprint", "n", ["id", "text_key"]).select(
        "id",
        "text_key",
        "fingerprint",
        head_id.alias("component_id"),
        (F.col("id").eqNullSafe(head_id) & (F.col("fingerprint") == F.col("head.fingerprint"))).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest id.

    If several rows bear that id, one of them stays, also where they are equal in all columns.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    heads = groups.where("first").groupBy("id", "fingerprint").agg(F.min("text_key").alias("text_key"), F.count(F.lit(1)).alias("n"))
    several = stored(heads.where("n > 1").drop("n"), "simhash-repeated")
    gone = groups.where("not first").select("id", "text_key")
    if several.isEmpty():
        return without(docs, gone, id_col, text_col)
    bearers = several.select(F.col("id").alias("head_id"), F.col("fingerprint").alias("head"))
    same = F.col("id").eqNullSafe(F.col("head_id")) & (F.col("fingerprint") == F.col("head"))
    doubled = groups.where("first").join(bearers, same, "left_semi").select("id", "text_key")
    chosen = several.select(F.col("id").alias("__id"), F.col("text_key").alias("__key"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"))
    one = rows.join(chosen, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")), "left_semi")
    return without(docs, gone.union(doubled), id_col, text_col).union(one.dropDuplicates(["id", "text_key"]).select("doc.*"))
