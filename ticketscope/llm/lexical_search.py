"""Exact ranked search for a set of queries, by vector length (after LEMP, Teflioudi et al., 2015).

A document is a vector of whole-number impacts, one for each term, and its score for a query is the sum of
the impacts of the query's terms.  Vectors are stored by falling length and searched in buckets, the longest
first.  By Cauchy-Schwarz, no vector scores above its length times the query's, so once a query has its
best documents, shorter buckets are passed over, down to the row groups of the stored table.  In a bucket, only
documents with one of the query's weightiest terms can still reach the list: their partial sums and the bound
for the remaining coordinates leave few, which are scored again in whole numbers.

Queries are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.llm.buffers import pieces
from ticketscope.llm.decontaminate import word_hashes
from ticketscope.llm.frames import stored

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERMS_TOGETHER = 100_000  # terms of all queries in a block; this bounds what the driver and each task hold
FIRST_BUCKET = 10_000  # documents; each further bucket is BUCKET_GROWTH times what was searched before
BUCKET_GROWTH = 16
STEPS = 8  # bounds between buckets lie 1/STEPS of a power of two apart
LARGEST_ID = (1 << 63) - 1
SLACK = 1 - 1e-9  # so that rounding never rules a document out


def term_hashes(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, hashes, edges): 64-bit hashes of the terms of consecutive texts; A-Z count as a-z."""
    for rows, data, edges in pieces(texts):
        yield rows, *word_hashes(data, edges)


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """For each text, its number of terms, and which terms of `vocabulary` (rising hashes) occur how often."""
    n_terms, found = np.zeros(len(texts), np.int64), []
    for rows, hashes, edges in term_hashes(texts):
        n_terms[rows] = np.diff(edges)
        text = np.repeat(np.arange(rows.start, rows.stop), np.diff(edges))
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        found.append(np.unique(text[known] * len(vocabulary) + place[known], return_counts=True))
    keys, counts = (np.concatenate([np.zeros(0, np.int64), *[f[i] for f in found]]) for i in (0, 1))
    offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x).cast(pa.int32())) for x in (keys % len(vocabulary), counts)]
    return pa.StructArray.from_arrays([pa.array(n_terms), *lists], ["n_terms", "terms", "counts"])


def impacts(n_terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What terms add to a document's score: w * (10^9 tf div (1000 tf + 8 m)), m = 10 + 90 n N div L.

    `weights` are the terms' w and `counts` their tf; n_terms, N and L are the terms of the document, the number of
    documents and all their terms.  Frequent words of long documents thus count for less.
    """
    long_text = 90 * int(n_terms.max(initial=0)) * n_docs >= 1 << 63
    length = (90 * (n_terms.astype(object) if long_text else n_terms) * n_docs // all_terms).astype(np.int64)
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * (10 + length)))


@dataclass
class Queries:
    """A block of queries as each task needs them; terms are places in the vocabulary."""

    items: np.ndarray  # rising numbers that name the queries
    weights: np.ndarray  # of the vocabulary
    terms: list[np.ndarray]  # of each query, by falling weight
    bounds: list[np.ndarray]  # length of what is left of the query after its first 0, 1, 2, ... terms

    @classmethod
    def of(cls, items: np.ndarray, terms: list[np.ndarray], weights: np.ndarray) -> Queries:
        terms = [t[np.argsort(-weights[t], kind="stable")] for t in terms]
        rest = [np.append(np.cumsum(weights[t][::-1])[::-1], 0) for t in terms]
        return cls(items, weights, terms, [np.sqrt(r.astype(float)) for r in rest])


@dataclass
class Bucket:
    """Documents as impact vectors; the terms of each and their impacts stand between two `edges`."""

    ids: np.ndarray
    lengths: np.ndarray
    edges: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


def search_bucket(bucket: Bucket, queries: Queries, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the documents that score `least` or more for a query.

    A query's coordinate is the root of its term's weight, and a document's is the impact divided by that, so
    the product of their lengths bounds the score.
    """
    ids, lengths, edges, terms, scores = bucket.ids, bucket.lengths, bucket.edges, bucket.terms, bucket.impacts
    doc = np.repeat(np.arange(len(ids)), np.diff(edges))
    by_term = np.argsort(terms, kind="stable")
    place = np.searchsorted(terms[by_term], np.arange(len(queries.weights) + 1))
    in_query = np.zeros(len(queries.weights), bool)
    longest = lengths.max(initial=0)
    whole = np.array([bounds[0] for bounds in queries.bounds])
    for query in np.flatnonzero(whole * longest >= least * SLACK):
        own, bounds = queries.terms[query], queries.bounds[query]
        # Without any of its first terms, a document stays below the least score.
        first = int(np.argmax(bounds * longest < max(least[query] * SLACK, 1e-9))) or len(own)
        listed = np.concatenate([by_term[place[t] : place[t + 1]] for t in own[:first]])
        partial = np.bincount(doc[listed], scores[listed], minlength=len(ids))
        near = np.flatnonzero((partial > 0) & (partial + bounds[first] * lengths >= least[query] * SLACK))
        if not len(near):
            continue
        in_query[own] = True
        size = edges[near + 1] - edges[near]
        begins = np.cumsum(size) - size
        entry = np.arange(size.sum()) + np.repeat(edges[near] - begins, size)
        exact = np.add.reduceat(np.where(in_query[terms[entry]], scores[entry], 0), begins)
        in_query[own] = False
        good = exact >= max(least[query], 1)
        yield query, ids[near[good]], exact[good]


def best_of(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the `top` highest scores; of equal ones, the smallest ids come first."""
    return np.lexsort((ids, -scores))[:top]


def _search(vectors: DataFrame, queries, least: np.ndarray, top: int) -> DataFrame:
    """(item, id, score): the best documents that each task finds, all those among the `top` included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = Queries(*queries.value), {}
        bar = least.copy()
        for batch in batches:
            lists = batch.column("terms"), batch.column("impacts")
            edges = lists[0].offsets.to_numpy()
            terms, scores = (x.flatten().to_numpy() for x in lists)
            ids, lengths = batch.column("id").to_numpy(), batch.column("length").to_numpy()
            bucket = Bucket(ids, lengths, edges - edges[0], terms, scores)
            for query, ids, found in search_bucket(bucket, block, bar):
                if query in best:
                    ids, found = np.append(best[query][0], ids), np.append(best[query][1], found)
                kept = best_of(ids, found, top)
                best[query] = ids[kept], found[kept]
                if len(kept) == top:
                    bar[query] = found[kept[-1]]
        for query, (ids, found) in best.items():
            item = np.full(len(ids), block.items[query])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, ids, found)], ["item", "id", "score"])

    return vectors.select("id", "length", "terms", "impacts").mapInArrow(run, "item long, id long, score long")


def _buckets(vectors: DataFrame) -> list[float]:
    """Least lengths of the buckets, falling to 0."""
    step = F.floor(F.log2("length") * STEPS)
    found, bounds, in_bucket, before = vectors.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect(), [], 0, 0
    for row in found:
        in_bucket += row["count"]
        if in_bucket >= max(FIRST_BUCKET, before * BUCKET_GROWTH):
            bounds.append(2 ** (row.step / STEPS))
            in_bucket, before = 0, before + in_bucket
    return [*bounds, 0.0]


def _vectors(docs: DataFrame, hashes: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Documents with a term of the vocabulary as impact vectors, by falling length, and the terms' weights."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(hashes)
    count = F.arrow_udf(lambda texts: term_counts(texts, vocabulary.value), "struct<n_terms:bigint,terms:array<int>,counts:array<int>>")
    counted = stored(docs.select("id", count("text").alias("found")).select("id", "found.*"), "term-counts")
    n_docs, all_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    known = counted.where(F.size("terms") > 0)
    holders = np.zeros(len(hashes), np.int64)
    for row in known.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    @F.arrow_udf("struct<length:double,impacts:array<bigint>>")
    def weighed(n_terms: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        edges = terms.offsets.to_numpy()
        size = np.diff(edges)
        own = weights[terms.flatten().to_numpy()]
        found = impacts(np.repeat(n_terms.to_numpy(), size), counts.flatten().to_numpy().astype(np.int64), own, n_docs, all_terms)
        doc = np.repeat(np.arange(len(terms)), size)
        length = np.sqrt(np.bincount(doc, found.astype(float) ** 2 / np.maximum(own, 1), minlength=len(terms)))
        lists = pa.ListArray.from_arrays(pa.array(edges - edges[0], pa.int32()), pa.array(found))
        return pa.StructArray.from_arrays([pa.array(length), lists], ["length", "impacts"])

    vectors = known.select("id", "terms", weighed("n_terms", "terms", "counts").alias("found")).select("id", "terms", "found.*")
    return stored(vectors.where("length > 0").sortWithinPartitions(F.desc("length")), "impact-vectors"), weights


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents for each item, best first; see `impacts` for scores.

    Documents that score 0 are left out, and equal scores are ranked by document id, which is a whole number; null
    ids come last.  Items with one id are searched as one, by the terms of all.  Null texts have no terms.
    Document rows that repeat an id are ranked each by itself.
    """
    term = F.explode(F.regexp_extract_all(F.translate(item_text_col, CAPITALS, SMALL), F.lit(TERM), F.lit(0)))
    asked = items.select(F.col(item_col).alias("item_id"), term.alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    asked = stored(asked.withColumn("item", F.monotonically_increasing_id()), "search-items")
    size = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LARGEST_ID)).alias("id"), F.col(text_col).alias("text"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(1, -(-size // TERMS_TOGETHER)))))
    ranked = docs.sparkSession.createDataFrame([], "item long, rank int, id long, score long")
    for row in asked.select("block").distinct().collect():
        ranked = ranked.unionByName(_search_block(texts, asked.where(F.col("block") == row.block), top))
    doc_id = F.when(F.col("id") != LARGEST_ID, F.col("id"))
    return ranked.join(asked, "item").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def _search_block(docs: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    """(item, rank, id, score) for a block of items, few enough for the driver and each task to hold."""
    rows = asked.select("item", "terms").orderBy("item").toArrow()
    items = rows.column("item").to_numpy()
    lists = rows.column("terms").combine_chunks()
    hashes = np.concatenate([np.zeros(0, np.uint64), *[found for _, found, _ in term_hashes(lists.flatten())]])
    vocabulary, place = np.unique(hashes, return_inverse=True)
    vectors, weights = _vectors(docs, vocabulary)
    edges = lists.offsets.to_numpy()
    queries = Queries.of(items, np.split(place, edges[1:-1] - edges[0]), weights)
    # Plain arrays, as executors may have no copy of the class.
    shared = docs.sparkSession.sparkContext.broadcast((queries.items, queries.weights, queries.terms, queries.bounds))
    whole = np.array([bounds[0] for bounds in queries.bounds])
    least, above, best = np.zeros(len(items), np.int64), math.inf, None
    for bound in _buckets(vectors):
        # No shorter vector can reach any query's list.
        shortest = max(bound, float((least * SLACK / np.maximum(whole, 1e-9)).min(initial=math.inf)))
        found = _search(vectors.where((F.col("length") >= shortest) & (F.col("length") < above)), shared, least, top)
        found = found if best is None else found.unionByName(best.drop("rank"))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "search-best")
        for row in best.where(F.col("rank") == top).collect():
            least[np.searchsorted(items, row.item)] = row.score
        above = bound
    return best.select("item", "rank", "id", "score")
