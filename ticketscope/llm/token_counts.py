"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would split tokens that reach over their edges.  Instead the whole text is
encoded once, the tokens' positions are laid against the sections' (an interval join), and a token that
crosses an edge goes to the section that holds most of its bytes, or the earlier one if they are equal.
So the counts of the sections always add up to the document's.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family divide a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def line_edges(text: bytes) -> np.ndarray:
    """Byte positions where lines begin and the text ends; a line includes its line break."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], breaks, [len(text)]]))


def attribute(token_bytes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Tokens of each section, given the tokens' lengths and the sections' edges in bytes."""
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    first = np.searchsorted(edges, starts, "right") - 1
    last = np.searchsorted(edges, ends, "left") - 1
    for token in np.flatnonzero(last > first):
        inside = np.minimum(edges[first[token] + 1 : last[token] + 2], ends[token])
        inside = inside - np.maximum(edges[first[token] : last[token] + 1], starts[token])
        first[token] += inside.argmax()
    return np.bincount(first, minlength=len(edges) - 1)


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """`doc` (the row as a struct), `n_tokens`, and `sections` with the characters and tokens of each line.

    `vocabulary` is a file of byte-pair ranks (base64 token and rank on each line) that the driver can
    read; it is sent to the executors.  A null or empty text has no tokens and no sections.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]
    loaded: dict = {}

    @F.arrow_udf("struct<n_tokens:bigint,sections:array<struct<n_chars:int,n_tokens:int>>>")
    def sections(texts: pa.Array) -> pa.Array:
        import tiktoken

        if not loaded:
            with open(SparkFiles.get(name), "rb") as lines:
                ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
            size = np.zeros(max(ranks.values()) + 1, np.int64)
            size[list(ranks.values())] = [len(token) for token in ranks]
            loaded["size"] = size
            loaded["encode"] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        offsets, chars, tokens, totals = [0], [], [], []
        for text in texts:
            text = text.as_py() or ""
            data = text.encode()
            edges = line_edges(data)
            ids = np.array(loaded["encode"].encode_ordinary(text), np.int64)
            totals.append(len(ids))
            if len(edges) > 1:
                begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80  # bytes that begin a character
                chars.append(np.add.reduceat(begins, edges[:-1], dtype=np.int64))
                tokens.append(attribute(loaded["size"][ids], edges))
            offsets.append(offsets[-1] + len(edges) - 1)
        joined = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()).cast(pa.int32()) for x in (chars, tokens)]
        parts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(joined, ["n_chars", "n_tokens"]))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), parts], ["n_tokens", "sections"])

    return docs.select(F.struct("*").alias("doc"), sections(text_col).alias("found")).select("doc", "found.*")
