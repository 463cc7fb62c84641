"""Language identification by prediction by partial matching (PPM).

A tree of byte contexts holds, for each language, how often each byte followed each context of up to
`order` bytes in sample texts.  A text's code length under a language is the number of bits an ideal
coder would need for it with these frozen counts: a byte costs -log2 of its share in the longest
known context, and a byte that is new to a context costs an escape (method C: as likely as the number
of distinct bytes seen there) before the next shorter context is asked.  The language that codes a
text in the fewest bits is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.buffers import pieces, sums

ORDER = 3  # bytes of context
FIT_TEXTS = 400  # labelled texts that each language's counts are taken from, at most
UNKNOWN = "und"
NEW_BYTE_BITS = 8.0

# A-Z are read as a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
IS_ASCII_LETTER = np.isin(FOLD, np.arange(97, 123, dtype=np.uint8))


@dataclass(frozen=True)
class ContextTrees:
    """The context trees of all languages, laid over each other.

    A node stands for a string of bytes, node 1 for the empty one, and node 0 for any string that no
    sample has.  `bits[node, language]` is the cost of the node's last byte after the bytes before it;
    `escape[node, language]` that of a byte that never followed the node.
    """

    languages: list[str]
    child: np.ndarray
    bits: np.ndarray
    escape: np.ndarray
    order: int

    def code_lengths(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Bits for each text (row) under each language (column)."""
        data = FOLD[data]
        starts = edges[:-1][edges[:-1] < edges[1:]]
        context = np.ones(len(data), np.int32)
        node, escapes = np.zeros(len(data), np.int32), []
        for _ in range(self.order + 1):
            known = self.child[context, data]
            # A known longer string takes over; otherwise its context charges an escape.
            found = known > 0
            escapes.append((context, found))
            node = np.where(found, known, node)
            context = np.empty_like(known)
            context[1:] = known[:-1]
            context[starts] = 0
        cost = self.bits[node]
        for context, found in escapes:
            missed = np.flatnonzero(~found & (context > 0))
            cost[missed] += self.escape[context[missed]]
        return sums(cost, edges)


def build_trees(counts: pd.DataFrame, order: int) -> ContextTrees:
    """Trees from (lang, gram, n): how often each string of 1 to order + 1 bytes occurs in a language.

    `gram` holds the string's bytes as base-256 digits below a leading 1.
    """
    languages = sorted(counts.lang.unique())
    table = counts.pivot_table(index="gram", columns="lang", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=languages).sort_index()  # shorter strings first
    grams, n = table.index.to_numpy(), table.to_numpy(dtype=np.float64)
    nodes = {1: 1} | {int(g): i + 2 for i, g in enumerate(grams)}
    inner = 2 + int(np.searchsorted(grams, 256 ** (order + 1)))
    child = np.zeros((len(nodes) + 1, 256), np.int32)[:inner]
    parent = np.array([nodes[int(g) >> 8] for g in grams], np.int64)
    child[parent, grams & 255] = np.arange(2, len(grams) + 2)

    total, distinct = np.zeros((2, len(nodes) + 1, len(languages)))
    np.add.at(total, parent, n)
    np.add.at(distinct, parent, n > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
    bits = np.full((len(nodes) + 1, len(languages)), NEW_BYTE_BITS)
    for i, gram in enumerate(map(int, grams)):
        # The same string without its first byte was costed before, as it is shorter.
        length = (gram.bit_length() - 1) // 8
        shorter = nodes[(gram & (256 ** (length - 1) - 1)) | 256 ** (length - 1)] if length > 1 else 0
        above = parent[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = -np.log2(n[i] / (total[above] + distinct[above]))
        bits[i + 2] = np.where(n[i] > 0, own, escape[above] + bits[shorter])
    return ContextTrees(languages, child, bits.astype(np.float32), escape.astype(np.float32), order)


def fit(labelled: DataFrame, order: int = ORDER, fit_texts: int = FIT_TEXTS) -> ContextTrees:
    """Trees from `text` and `lang` of at most `fit_texts` distinct texts a language.

    A language's texts are dealt into `fit_texts` slots by their hash, and each slot gives the one with the
    smallest hash, so only hashes are compared and no task gathers a language.  Only counts reach the
    driver, no more than the sampled texts have distinct strings of order + 1 bytes.  Without any labelled
    text there is no language to predict.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    chosen = usable.groupBy("lang", F.pmod("hash", F.lit(fit_texts))).agg(F.min("hash").alias("hash")).select("lang", "hash")
    sample = usable.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def grams(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                for _, data, edges in pieces(pa.array(texts, pa.string())):
                    data = FOLD[data].astype(np.int64)
                    own = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                    gram = np.ones(len(data), np.int64)
                    for length in range(1, order + 2):
                        gram = gram[: len(data) - length + 1] * 256 + data[length - 1 :]
                        inside = own[: len(gram)] == own[length - 1 :]
                        found, n = np.unique(gram[inside], return_counts=True)
                        yield pd.DataFrame({"lang": lang, "gram": found, "n": n})

    counts = sample.mapInPandas(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return build_trees(counts.toPandas(), order)


def predictor(spark, trees: ContextTrees):
    """A column function: text -> struct(lang, score).

    `score` is the posterior of the predicted language with equal priors, from 1 / languages to 1.  A
    text that is null or has no letter, and any text if no language was learned, is `und` with score 0.
    """
    shared = spark.sparkContext.broadcast(vars(trees))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        trees = ContextTrees(**shared.value)
        langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not trees.languages:
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])
        for rows, data, edges in pieces(texts):
            bits = trees.code_lengths(data, edges)
            best = bits.argmin(axis=1)
            odds = np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            lettered = sums(IS_ASCII_LETTER[data], edges) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, texts[rows.start + int(i)].as_py() or ""))
            langs[rows] = np.where(lettered, np.array(trees.languages, object)[best], UNKNOWN)
            scores[rows] = np.where(lettered, 1 / odds, 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    # So that a filter on the prediction reads it instead of predicting again.
    return predict.asNondeterministic()


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept for testing: a third of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def trained_rows(id_col: str = "doc_id"):
    """Whether a document may be learned from; a document without an id may not."""
    return F.col(id_col).isNotNull() & ~held_out(id_col)
