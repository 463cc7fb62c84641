"""Benchmark decontamination by winnowing.

A window of n words that a document shares with a benchmark item has a fingerprint in common with it:
of every n - k + 1 consecutive k-word hashes the smallest is kept on both sides, so equal windows keep
equal hashes (Schleimer et al., "Winnowing", 2003).  Kept hashes are joined, and each hit is extended
by comparing all windows that contain it.  No shared window of n words is missed, and a word counts as
hit only if it lies in one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.buffers import pieces
from ticketscope.llm.frames import attach, stored, text_key, without
from ticketscope.operators.joins import hot_keys, join_hot_spread

WINDOW_WORDS = 13
# Benchmark hashes are also kept as a bitmap of fixed size (2 MB), so that a document hash that no
# item has is rarely shuffled.
FILTER_BITS = 1 << 24

# Words are runs of digits, a-z and non-ASCII characters; A-Z are read as a-z.
LETTER = np.zeros(256, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


for _byte in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    LETTER[_byte] = _mixed(np.array([_byte + 1], np.uint64) * _ODD)[0] | np.uint64(1)
LETTER[65:91] = LETTER[97:123]


def word_spans(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends, in bytes; no word reaches over two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = LETTER[data] != 0
    change = inside[1:] != inside[:-1]
    begins, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
    cuts = edges[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    return np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, word_edges): a 64-bit hash of each word, and where each text's words begin and end."""
    value = LETTER[data]
    begins, ends = word_spans(data, edges)
    # Horner's rule over all words at once, one character position at a time.
    hashes, length = np.zeros(len(begins), np.uint64), ends - begins
    order = np.argsort(length, kind="stable")
    first = np.searchsorted(length[order], np.arange(length.max() + 1 if len(length) else 1), "right")
    for place in range(len(first) - 1):
        rest = order[first[place] :]
        hashes[rest] = (hashes[rest] + value[begins[rest] + place]) * _ODD
    return _mixed(hashes), np.searchsorted(begins, edges)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n consecutive words."""
    size = max(0, len(words) - n + 1)
    grams = np.zeros(size, np.uint64)
    for i in range(n):
        grams = (grams + words[i : i + size]) * _ODD
    return _mixed(grams)


def winnowed(words: np.ndarray, edges: np.ndarray, n: int, passes=None):
    """Kept fingerprints for windows of `n` words: (text, start, fingerprint, windows).

    `windows[i, j]` is the hash of the window that starts j words before fingerprint i, 0 if it would
    leave the text.  `passes` may rule out fingerprints beforehand.
    """
    k = (n + 1) // 2
    span = n - k + 1
    grams = gram_hashes(words, k)
    last = np.repeat(edges[1:], np.diff(edges))  # where the word's text ends
    count = max(0, len(words) - n + 1)
    whole = np.arange(count) + n <= last[:count]
    least = grams[:count].copy()
    for i in range(1, span):
        np.minimum(least, grams[i : i + count], out=least)
    kept = np.zeros(len(grams), bool)
    for i in range(span):
        kept[i : i + count] |= whole & (grams[i : i + count] == least)
    if passes is not None:
        kept &= passes(grams)
    start = np.flatnonzero(kept)
    windows = np.zeros((len(start), span), np.uint64)
    for j in range(span):
        at = start - j
        fits = (at >= 0) & (at < count)
        fits[fits] = whole[at[fits]]
        value, at = np.zeros(int(fits.sum()), np.uint64), at[fits]
        for i in range(n):
            value = (value + words[at + i]) * _ODD
        windows[fits, j] = _mixed(value)
    text = np.searchsorted(edges, start, "right") - 1
    same = (start[:, None] - np.arange(span)) >= edges[text][:, None]
    return text, start - edges[text], grams[start], np.where(same, windows, 0)


FOUND = "struct<n_words:bigint,hits:array<struct<n:int,start:int,hash:bigint,windows:array<bigint>>>>"


def _fingerprints(texts: pa.Array, lengths: list[int], own_length: bool, passes=None) -> pa.Array:
    """For each text, its number of words and its winnowed fingerprints for windows of each length.

    With `own_length`, a text has windows of one length only: the largest one, or all its words if
    they are fewer.
    """
    n_words, found = np.zeros(len(texts), np.int64), []
    for rows, data, edges in pieces(texts):
        words, word_edges = word_hashes(data, edges)
        n_words[rows] = np.diff(word_edges)
        for n in lengths:
            text, start, fingerprint, windows = winnowed(words, word_edges, n, passes)
            if own_length:
                right = np.minimum(n_words[rows][text], max(lengths)) == n
                text, start, fingerprint, windows = text[right], start[right], fingerprint[right], windows[right]
            found.append((text + rows.start, np.full(len(text), n), start, fingerprint, windows))
    order = np.argsort(np.concatenate([f[0] for f in found]), kind="stable") if found else np.empty(0, int)
    text, n, start, fingerprint = (np.concatenate([f[i] for f in found])[order] if found else order for i in range(4))
    lists = [w for f in found for w in f[4]]
    hits = pa.StructArray.from_arrays(
        [
            pa.array(n, pa.int32()),
            pa.array(start, pa.int32()),
            pa.array(fingerprint.astype(np.uint64).view(np.int64)),
            pa.array([lists[i].view(np.int64) for i in order], pa.list_(pa.int64())),
        ],
        ["n", "start", "hash", "windows"],
    )
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(n_words), pa.ListArray.from_arrays(offsets, hits)], ["n_words", "hits"])


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """(hash, n, item_id, windows) for each fingerprint of each item."""
    lengths = list(range(1, window_words + 1))

    @F.arrow_udf(FOUND)
    def item_fingerprints(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, lengths, own_length=True)

    return (
        benchmark.select(F.col(item_col).cast("string").alias("item_id"), item_fingerprints(text_col).alias("found"))
        .select("item_id", F.explode("found.hits").alias("hit"))
        .select("item_id", "hit.n", "hit.hash", "hit.windows")
        .distinct()
    )


def hash_filter(prints: DataFrame) -> np.ndarray:
    """The items' fingerprints as a bitmap: at most FILTER_BITS / 8 bytes reach the driver."""
    place = F.shiftrightunsigned("hash", 64 - (FILTER_BITS.bit_length() - 1))
    blocks = (
        prints.select(F.shiftright(place, 15).alias("block"), place.bitwiseAND(32767).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in blocks:
        bits[row.block] = np.frombuffer(bytes(row.bits), np.uint8)
    return bits.ravel()


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that `bits` was made of."""
    place = hashes >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Words of each document that lie in a window shared with a benchmark item.

    Returns `id`, `text_key`, `n_words`, `n_hit`, and `items`, the sorted ids (as strings) of the items
    with a shared window.  An item's windows are all its runs of `window_words` words, or the whole
    item if it has fewer.  Null texts and texts without words share nothing.
    """
    spark = docs.sparkSession
    prints = stored(benchmark_windows(benchmark, item_col, item_text_col, window_words), "benchmark")
    lengths = sorted(r.n for r in prints.select("n").distinct().collect())  # window_words at most
    known = spark.sparkContext.broadcast(hash_filter(prints))

    @F.arrow_udf(FOUND)
    def document_fingerprints(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, lengths, own_length=False, passes=lambda grams: in_filter(known.value, grams))

    text = F.col(text_col)
    read = stored(
        docs.select(F.col(id_col).alias("id"), text_key(text).alias("text_key"), document_fingerprints(text).alias("found")),
        "document-fingerprints",
    )
    hits = read.where(F.size("found.hits") > 0).select("id", "text_key", F.explode("found.hits").alias("hit"))
    hits = hits.select("id", "text_key", "hit.n", "hit.start", F.posexplode("hit.windows").alias("before", "window")).where("window != 0")
    hits = hits.select("id", "text_key", "n", (F.col("start") - F.col("before")).alias("first"), F.xxhash64("n", "window").alias("key"))
    # Windows are matched first and items are named last, so a window that many items share is compared once.
    counted = hits.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    windows = stored(
        prints.select("item_id", "n", F.explode("windows").alias("window")).where("window != 0").select(
            F.xxhash64("n", "window").alias("key"), "item_id"
        ).distinct(),
        "benchmark-windows",
    )
    shared = stored(counted.join(windows, "key", "left_semi"), "shared-windows")
    matched = stored(attach(hits, shared, "key", "rows", ["id", "first"]).where("rows is not null").drop("rows"), "matched-windows")
    named = matched.select("id", "text_key", "key").distinct()
    named = join_hot_spread(named, windows, ["key"], hot_keys(shared, ["key"]), "text_key")
    items = named.groupBy("id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    spans = matched.groupBy("id", "text_key").agg(F.sort_array(F.collect_set(F.struct("first", "n"))).alias("spans"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(F.lit(0), span["first"] + span["n"] - F.greatest(done["end"], span["first"]))).alias("hit"),
            F.greatest(done["end"], span["first"] + span["n"]).alias("end"),
        ),
    )["hit"]
    found = spans.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.alias("n_hit"))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    listed = items.select(F.col("id").alias("item_doc"), F.col("text_key").alias("item_doc_key"), "items")
    found = found.join(listed, F.col("hit_id").eqNullSafe(F.col("item_doc")) & (F.col("hit_key") == F.col("item_doc_key")))
    return read.join(found, same, "left").select(
        "id",
        "text_key",
        F.col("found.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated():
    """A document is contaminated if at least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the contaminated ones."""
    return without(docs, mark_contaminated(docs, benchmark, id_col, text_col).where(is_contaminated()), id_col, text_col)
