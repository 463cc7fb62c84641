"""From raw documents to a training mix, in five stages that each read the last one's Parquet output.

A stage takes (spark, docs, source_dir) and returns a DataFrame with the columns of `docs`.  `run`
writes every stage's result to the session's shared checkpoint folder, so a lost executor costs no
more than a task of the stage at work.

Every stage takes any number of rows, none included.  A null text counts as empty: the first stage drops it, as it
has no language.  Of rows that repeat a text, or a near duplicate of it, the one with the smallest id stays, and of
wholly equal rows one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm import decontaminate, exact_copies, frames, language, mixture, reports, simhash, token_counts


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in `lang` where it is missing."""
    predict = language.predictor(spark, language.fit(docs.where(language.trained_rows())))
    found = docs.select(F.struct("*").alias("doc"), predict("text").alias("found"))
    known = found.where(F.col("found.lang") != language.UNKNOWN)
    return known.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang")).alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is shared with the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their weights; each repetition is a row."""
    mixed = mixture.mix_sources(docs, mixture.cycling_weights(3, 1, 2), epochs=1.5, max_epochs=2)
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
]


def results(spark: SparkSession, source_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """(name, documents left) of each stage, applied in turn to the `documents` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, source_dir), f"pipeline-{name}")
        yield name, docs


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all stages leave of the `documents` table."""
    *_, (_, docs) = results(spark, source_dir)
    return docs


def source_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, languages and losses by stage of each source; tokens are those of the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary)
    columns = counted.select("doc.doc_id", "doc.source", "doc.lang", "doc.text", "n_tokens")
    return reports.source_report(columns, list(results(spark, source_dir)))
