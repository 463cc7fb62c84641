"""Quality rules on what a text repeats, found through its suffix array.

All suffixes of a text, by words, are put in order.  The words that neighbours have in common (their longest
common prefix) give each maximal repeated passage, wherever it lies and however long it is.  The spans of
these passages are united; a text is dropped if they cover too much of it, or if one of them is too long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST_REPEAT = 5  # words; shorter repeats are ordinary language
MOST_COVERED = 0.2  # of the words
LONGEST_REPEAT = 50  # words; a longer passage is pasted, not written twice
FEWEST_WORDS = 10
WORDS_TOGETHER = 200_000  # words of short texts that are sorted at once; a longer text comes alone

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

COUNTS = "n_words word_chars n_symbols n_dup_lines n_repeat_words longest_repeat".split()
FOUND = f"struct<{''.join(f'{name}:bigint,' for name in COUNTS)}repeats:array<struct<start:int,n_words:int>>>"
SPAN = pa.struct([("start", pa.int32()), ("n_words", pa.int32())])


def repeat_lengths(words: np.ndarray, shortest: int) -> np.ndarray:
    """For each word, how long a passage that begins there and also elsewhere can be; 0 if below `shortest`.

    `words` are numbers, equal for equal words.  Suffixes are ranked by their first 1, 2, 4, ... words, and
    those that stand alone by then are left out, so memory grows with the logarithm of the longest repeat.
    """
    n = len(words)
    found = np.zeros(n, np.int64)
    if not n:
        return found
    _, rank, sizes = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[rank].astype(np.int32)
    tied, levels, step = np.arange(n), [], 1
    repeated = tied
    while len(tied):
        levels.append(rank.copy())  # equal where the first `step` words are
        if step <= shortest:
            repeated = tied
        after = tied + step
        then = np.where(after < n, rank[np.minimum(after, n - 1)] + np.int64(1), 0)
        now = rank[tied].astype(np.int64)
        order = np.argsort(now * (n + 1) + then, kind="stable")
        tied, now, then = tied[order], now[order], then[order]
        group = np.diff(now, prepend=-1) != 0
        begins = np.flatnonzero(group | (np.diff(then, prepend=-1) != 0))
        size = np.diff(begins, append=len(tied))
        group_begins = np.maximum.accumulate(np.where(group, np.arange(len(tied)), 0))
        rank[tied] += (np.repeat(begins, size) - group_begins).astype(np.int32)
        tied = tied[np.repeat(size > 1, size)]
        step *= 2
    ordered = repeated[np.argsort(rank[repeated], kind="stable")]
    left, right = ordered[:-1], ordered[1:]
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common += same.astype(np.int64) << level
    longest = np.maximum(np.append(common, 0), np.insert(common, 0, 0))
    found[ordered] = np.where(longest >= shortest, longest, 0)
    return found


def _spans(lengths: np.ndarray) -> np.ndarray:
    """(start, end) of the stretches of words that repeated passages cover."""
    starts = np.flatnonzero(lengths)
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    ends = np.maximum.accumulate(starts + lengths[starts])
    first = np.append(True, starts[1:] > ends[:-1])
    return np.stack([starts[first], ends[np.append(first[1:], True)]], axis=1)


def _together(texts: pa.Array) -> Iterator[tuple[list[str], list[int], np.ndarray]]:
    """(texts, their numbers of words, words): words are numbers that no two texts share."""
    batch, sizes, words, numbers = [], [], [], count()
    for text in texts:
        text = text.as_py() or ""
        own = defaultdict(numbers.__next__)
        found = text.encode().split()
        if words and len(words) + len(found) > WORDS_TOGETHER:
            yield batch, sizes, np.array(words, np.int64)
            batch, sizes, words = [], [], []
        batch.append(text)
        sizes.append(len(found))
        words.extend(map(own.__getitem__, found))
    if batch:
        yield batch, sizes, np.array(words, np.int64)


def _measured(texts: pa.Array, shortest: int) -> pa.Array:
    rows = []
    for batch, sizes, words in _together(texts):
        lengths, end = repeat_lengths(words, shortest), 0
        for text, size in zip(batch, sizes):
            own, end = lengths[end : end + size], end + size
            spans = _spans(own)
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            counts = (
                size,
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                int((spans[:, 1] - spans[:, 0]).sum()),
                int(own.max(initial=0)),
            )
            repeats = [{"start": int(a), "n_words": int(b - a)} for a, b in spans]
            rows.append({**dict(zip(COUNTS, counts)), "repeats": repeats})
    return pa.array(rows, pa.struct([*[(name, pa.int64()) for name in COUNTS], ("repeats", pa.list_(SPAN))]))


def measure_repetition(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST_REPEAT) -> DataFrame:
    """`doc` (the row as a struct) with what its text repeats, and some plain counts.

    `n_repeat_words` are the words that passages of `shortest` words or more cover which occur twice or more,
    the first time included; `repeats` are these stretches, and `longest_repeat` is the longest such passage.
    `n_words` and `word_chars` count words and their characters, `n_symbols` the characters in SYMBOLS, and
    `n_dup_lines` the lines with a word that equal an earlier one.  Words are divided by ASCII white space.  A
    null or empty text has only zeros.  Rows are measured one by one, so repeated rows and ids don't matter.
    """
    measured = F.arrow_udf(lambda texts: _measured(texts, shortest), FOUND)
    return docs.select(F.struct("*").alias("doc"), measured(text_col).alias("found")).select("doc", "found.*")


def is_too_short_or_repetitive() -> Column:
    """Fewer than FEWEST_WORDS words, or over a fifth of them in repeated passages."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def repeats_within_limits(most_covered: float = MOST_COVERED, longest: int = LONGEST_REPEAT) -> Column:
    """Repeated passages cover no more than this share of the words, and none is longer than `longest` words."""
    return (F.col("n_repeat_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
