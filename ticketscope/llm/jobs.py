"""Corpus jobs: each takes (spark, source_dir), reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm import (
    decontaminate,
    exact_copies,
    language,
    lexical_search,
    licenses,
    main_text,
    mixture,
    repetition,
    reports,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    whitening,
)


def _read(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet").select(*columns)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, the one that stays for its text, and how many share it."""
    marked = exact_copies.mark_exact_copies(_read(spark, source_dir, "documents", "doc_id", "text"))
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of 1.5 epochs takes of each document; sources weigh 3, 1, 2 in turn."""
    docs = _read(spark, source_dir, "documents", "doc_id", "text", "source")
    mixed = mixture.mix_sources(docs, mixture.cycling_weights(3, 1, 2), epochs=1.5, max_epochs=2)
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(_read(spark, source_dir, "documents", "doc_id", "text"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from learning."""
    docs = _read(spark, source_dir, "documents", "doc_id", "text", "lang")
    predict = language.predictor(spark, language.fit(docs.where(language.trained_rows())))
    return docs.select("doc_id", language.held_out().alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in passages shared with benchmark items."""
    docs = _read(spark, source_dir, "documents", "doc_id", "text")
    marked = decontaminate.mark_contaminated(docs, _read(spark, source_dir, "benchmark", "item_id", "text"))
    return marked.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of the documents is held out from learning."""
    docs = _read(spark, source_dir, "documents", "doc_id", "text")
    score = toxicity.scorer(*toxicity.fit(docs, _read(spark, source_dir, "labels", "doc_id", "toxic")))
    return docs.select("doc_id", language.held_out().alias("held_out"), score("text").alias("score")).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    found = main_text.extract_main_text(_read(spark, source_dir, "pages", "page_id", "url", "html"))
    return found.select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))


def section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines, with the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = token_counts.count_tokens(_read(spark, source_dir, "documents", "doc_id", "text"), vocabulary)
    return found.select("doc.doc_id", "n_tokens", "sections")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of each document."""
    found = licenses.find_licenses(_read(spark, source_dir, "documents", "doc_id", "text"))
    return found.select("doc.doc_id", "licenses")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with surrogates in place of personal data.

    The key comes from SURROGATE_KEY; without it, surrogates are the same for everyone who runs this.
    """
    key = os.environ.get("SURROGATE_KEY", "unkeyed").encode()
    found = surrogates.replace_personal_data(_read(spark, source_dir, "documents", "doc_id", "text"), key)
    return found.select("doc.doc_id", F.col("safe_text").alias("text"), "n_replaced")


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    docs = _read(spark, source_dir, "documents", "doc_id", "text")
    return lexical_search.search(docs, _read(spark, source_dir, "benchmark", "item_id", "text"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings on the leading components of their covariance, one row for each vector and component."""
    found = whitening.whiten(_read(spark, source_dir, "embeddings", "vec_id", "embedding"))
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "doc.vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )


def repetitive_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document repeats, and whether it may stay."""
    found = repetition.measure_repetition(_read(spark, source_dir, "documents", "doc_id", "text"))
    failed = repetition.is_too_short_or_repetitive()
    return found.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & repetition.repeats_within_limits()).alias("kept"),
        "longest_repeat",
    )


def pii_rate_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mentions of personal data per thousand documents, by source and kind."""
    return reports.personal_data_rates(_read(spark, source_dir, "documents", "text", "source"))
