"""Reports on a corpus by source, for those who review it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.mixture import source_key

_GROUP = r"[\p{L}0-9-]+"
_NUMBER = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# What counts as a mention of each kind of personal data.
PERSONAL_DATA = {
    # An @ after a sign and before a name with a dot.
    "email": rf"(?<=[^\s\x85\p{{Z}}])@(?={_GROUP}\.{_GROUP})",
    # A plus sign and eight digits or more, with little between them.
    "phone": r"\+(?=(?:[ .()-]{0,2}[0-9]){8})",
    # Sixteen digits, also in fours.
    "card_number": r"(?<![\p{L}0-9])(?:[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3})(?![\p{L}0-9])",
    # Four numbers up to 255, not part of a longer chain such as a version.
    "ip_address": rf"(?<![0-9])(?<![0-9]\.){_NUMBER}(?:\.{_NUMBER}){{3}}(?!\.?[0-9])",
}


def personal_data_rates(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(source, kind, documents, documents_affected, mentions, per_thousand) for every source and kind.

    All rows count, repeated ones too, and kinds without a mention are listed with 0.  A null text mentions nothing;
    rows without a source form one of their own.
    """
    found = docs.select(
        F.col(source_col).alias("source"),
        *[F.coalesce(F.regexp_count(text_col, F.lit(rule)), F.lit(0)).cast("long").alias(kind) for kind, rule in PERSONAL_DATA.items()],
    )
    kinds = [
        F.struct(F.lit(kind).alias("kind"), F.count_if(F.col(kind) > 0).alias("documents_affected"), F.sum(kind).alias("mentions"))
        for kind in PERSONAL_DATA
    ]
    counted = found.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.array(*kinds).alias("kinds"))
    return counted.select("source", "documents", F.inline("kinds")).select(
        "source", "kind", "documents", "documents_affected", "mentions", (1000 * F.col("mentions") / F.col("documents")).alias("per_thousand")
    )


def n_words(text: Column) -> Column:
    """Runs of characters other than white space, Unicode's included."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\s\x85\p{Z}]+")), F.lit(0)).cast("long")


def source_report(docs: DataFrame, stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Size, languages and the fate of each source's documents in a pipeline.

    `docs` has the columns doc_id, source, lang, text and n_tokens, and `stages` what each stage left of them, in
    running order.  A stage has dropped a document if no row with its id is left.  Rows without a source are one.
    """
    key = source_key(F.col("source")).alias("key")
    sizes = docs.groupBy(key, "source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(n_words(F.col("text"))).alias("words"), F.sum("n_tokens").alias("tokens")
    )
    by_lang = docs.groupBy(key, "lang").agg(F.count(F.lit(1)).alias("documents"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col("lang").isNull().alias("last"), "lang", "documents")))
    languages = by_lang.groupBy("key").agg(
        F.transform(ordered, lambda x: F.struct(x["lang"].alias("lang"), x["documents"].alias("documents"))).alias("languages")
    )
    found = sizes.join(languages, "key")
    for place, (_, kept) in enumerate(stages):
        left = kept.select(key, "doc_id").distinct().groupBy("key").agg(F.count(F.lit(1)).alias(f"left_{place}"))
        found = found.join(left, "key", "left")
    reaching, fates = F.col("documents"), []
    for place, (name, _) in enumerate(stages):
        left = F.coalesce(f"left_{place}", F.lit(0)).cast("long")
        dropped = reaching - left
        fates.append(
            F.struct(
                F.lit(name).alias("stage"),
                reaching.alias("documents_in"),
                dropped.alias("dropped"),
                F.try_divide(dropped, reaching).cast("double").alias("share_dropped"),
            )
        )
        reaching = left
    return found.select("source", "documents", "words", "tokens", "languages", F.array(*fates).alias("stages"))
