"""Toxicity scores by a weighted finite-state grammar over clauses.

Words become symbols: insults (learned from labelled texts), threats, targets, negations and verbs of
reporting.  A cascade of four small transducers rewrites each clause's symbols: a negation denies the
insults or threats just after it, a verb of reporting marks those in the rest of its clause as quoted,
a target aims those that follow it.  The cascade is composed into one transducer once, and each clause
is read once.  What comes out is counted by kind, and a logistic model, fitted to the same labelled
texts, weighs the counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.buffers import pieces, spaced_punctuation
from ticketscope.llm.decontaminate import word_hashes, word_spans
from ticketscope.llm.language import trained_rows

FIT_TEXTS = 20_000  # labelled texts to learn from, at most
EVIDENCE = 8.0  # log-likelihood ratio from which a word counts as an insult; chance gives it to one word in 10,000

# Words that set the scene, in English, German, French and Spanish.
THREATS = (
    "kill kills killing murder murdering hurt hurting destroy destroying shoot shooting stab stabbing strangle strangling "
    "töten umbringen erschießen tuer frapper matar golpear disparar"
)
TARGETS = "you your yourself he she they them him her du dich dir ihr euch tu toi vous ils elles tú usted ustedes ellos"
NEGATIONS = "not never no isn aren wasn don nicht kein keine nie niemals pas jamais aucun nunca jamás ningún"
REPORTS = "said says told called wrote quoted claimed sagte nannte schrieb behauptete dit écrit déclaré dijo escribió llamó"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
DENIED, QUOTED, AIMED_INSULT, AIMED_THREAT = range(6, 10)
COUNTED = [INSULT, THREAT, DENIED, QUOTED, AIMED_INSULT, AIMED_THREAT]
SYMBOLS = range(10)


def _scope(opener: int, words: int, changes: dict[int, int]) -> dict:
    """A transducer that applies `changes` for `words` words after `opener` (for ever if 0)."""
    table = {}
    for left in range(max(words, 1) + 1):
        for symbol in SYMBOLS:
            then = max(words, 1) if symbol == opener else left if words == 0 else max(0, left - 1)
            table[left, symbol] = (then, changes.get(symbol, symbol) if left else symbol)
    return table


def compose(first: dict, second: dict) -> dict:
    """The transducer that feeds the output of `first` to `second`, from their start states 0."""
    table, names, todo = {}, {(0, 0): 0}, [(0, 0)]
    while todo:
        a, b = state = todo.pop()
        for symbol in SYMBOLS:
            a_next, between = first[a, symbol]
            b_next, out = second[b, between]
            if (a_next, b_next) not in names:
                names[a_next, b_next] = len(names)
                todo.append((a_next, b_next))
            table[names[state], symbol] = (names[a_next, b_next], out)
    return table


GRAMMAR = compose(
    compose(
        _scope(NEGATION, 3, {INSULT: DENIED, THREAT: DENIED}), _scope(REPORT, 0, {INSULT: QUOTED, THREAT: QUOTED})
    ),
    compose(_scope(TARGET, 4, {INSULT: AIMED_INSULT}), _scope(TARGET, 4, {THREAT: AIMED_THREAT})),
)

ENDS_CLAUSE = np.isin(np.arange(256), np.frombuffer(b".!?;:\n", np.uint8))


def _scene() -> dict[int, int]:
    """Symbols of the words listed above, by word hash."""
    found = {}
    for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
        data = np.frombuffer(words.encode(), np.uint8)
        found |= dict.fromkeys(word_hashes(data, np.array([0, len(data)]))[0].tolist(), symbol)
    return found


class Lexicon:
    """Word hashes and their symbols, looked up for many words at once."""

    def __init__(self, symbols: dict[int, int]):
        self.hashes = np.array(sorted(symbols), np.uint64)
        self.symbols = np.array([symbols[int(h)] for h in self.hashes], np.int8)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.hashes >> np.uint64(48)).astype(np.int64)] = True

    def read(self, words: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(words), np.int8)
        at = np.flatnonzero(self.maybe[(words >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        hit = self.hashes[place] == words[at]
        symbols[at[hit]] = self.symbols[place[hit]]
        return symbols


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """For each text, how often each kind in COUNTED comes out of the grammar, and its words."""
    counts = np.zeros((len(texts), len(COUNTED) + 1))
    column = {symbol: i for i, symbol in enumerate(COUNTED)}
    for rows, data, edges in pieces(texts):
        data = spaced_punctuation(data)
        words, word_edges = word_hashes(data, edges)
        counts[rows, -1] = np.diff(word_edges)
        symbols = lexicon.read(words)
        hits = np.flatnonzero((symbols == INSULT) | (symbols == THREAT))
        if not len(hits):
            continue
        text = np.repeat(np.arange(len(edges) - 1), np.diff(word_edges))
        clause = np.cumsum(ENDS_CLAUSE[data])[word_spans(data, edges)[0]] + text
        for first in hits[np.flatnonzero(np.diff(clause[hits], prepend=-1))]:
            state = 0
            start, end = np.searchsorted(clause, [clause[first], clause[first] + 1])
            for symbol in symbols[start:end].tolist():
                state, out = GRAMMAR[state, symbol]
                if out in column:
                    counts[rows.start + text[first], column[out]] += 1
    return counts


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Features of the logistic model: log counts, whether there is any hit, hits for each 100 words."""
    hits = counts[:, :-1].sum(axis=1)
    rate = 100 * hits / np.maximum(counts[:, -1], 1)
    return np.column_stack([np.ones(len(counts)), hits > 0, np.log1p(counts[:, :-1]), np.log1p(rate)])


def score(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_scaled(counts) @ weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> tuple[dict[int, int], np.ndarray]:
    """(symbols, weights) learned from at most `fit_texts` labelled documents, chosen by a hash.

    A word's evidence is counted over the distinct words before it, so a passage that many documents
    copy counts once.  Without labels of both kinds nothing is learned, and all scores are low.
    """
    usable = labels.where(F.col("toxic").isNotNull() & trained_rows()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_texts)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))

    def contexts(batches):
        for batch in batches:
            for toxic in (0, 1):
                texts = pa.array(batch.text[batch.toxic == toxic], pa.string())
                for _, data, edges in pieces(texts):
                    words, word_edges = word_hashes(spaced_punctuation(data), edges)
                    before = np.concatenate([np.zeros(1, np.uint64), words])[:-1]
                    before[word_edges[:-1][word_edges[:-1] < len(words)]] = 0
                    pairs = np.unique(np.column_stack([words, before]).view(np.int64), axis=0)
                    yield pd.DataFrame({"word": pairs[:, 0], "before": pairs[:, 1], "toxic": toxic})

    pairs = sample.mapInPandas(contexts, "word long, before long, toxic int").groupBy("word", "before").agg(
        F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("good")
    )
    words = pairs.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = words.agg(F.sum("bad"), F.sum("good")).first()
    symbols, weights = _scene(), np.array([-5.0, *[0.0] * (len(COUNTED) + 2)])
    if not total[0] or not total[1]:
        return symbols, weights
    share = total[0] / (total[0] + total[1])
    seen = F.col("bad") + F.col("good")
    ratio = F.col("bad") * F.log(F.col("bad") / (seen * share)) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / (seen * (1 - share)))
    ).otherwise(0.0)
    insults = words.where((F.col("bad") > 4 * F.col("good")) & (ratio > EVIDENCE)).select("word").toPandas().word
    symbols = dict.fromkeys(insults.to_numpy(np.int64).view(np.uint64).tolist(), INSULT) | symbols
    names = [f"f{i}" for i in range(len(COUNTED) + 1)]

    def counted(batches):
        lexicon = Lexicon(symbols)
        for batch in batches:
            found = pd.DataFrame(features(pa.array(batch.text, pa.string()), lexicon), columns=names)
            yield found.assign(toxic=batch.toxic.to_numpy())

    table = sample.mapInPandas(counted, ", ".join(f"{n} double" for n in names) + ", toxic int").toPandas()
    return symbols, _logistic(_scaled(table[names].to_numpy()), table.toxic.to_numpy(float))


def scorer(symbols: dict[int, int], weights: np.ndarray):
    """A column function: text -> score from 0 to 1; null and empty texts have no hit and score low."""

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        return pa.array(score(features(texts, Lexicon(symbols)), weights))

    return toxic.asNondeterministic()
