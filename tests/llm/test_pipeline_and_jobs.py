"""The corpus pipeline's stages and the corpus jobs on a small corpus.  All texts are made up for the tests."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketscope.llm import jobs, mixture, reports, simhash

ENGLISH = "the house and they were walking through this old town where nothing ever changed much before".split()
GERMAN = "das haus und sie gingen durch diese alte stadt in der sich nichts mehr änderte über nacht".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents, benchmark and labels; planted rows have ids from 1000 on."""
    draw = random.Random(9)
    fresh = lambda words, n: " ".join(f"{draw.choice(words)}" if k % 4 else f"w{draw.randrange(10**6)}" for k in range(n))
    rows = [(i, fresh(GERMAN if i % 3 == 0 else ENGLISH, 40), "de" if i % 3 == 0 else "en", f"s{i % 4}") for i in range(300)]
    item = fresh(ENGLISH, 20)
    rows += [
        (1000, None, None, "s0"),
        (1001, "12 34 !!", None, "s0"),
        (1002, rows[1][1].replace(" ", "  \n"), "en", None),  # an exact copy, but for white space
        (1003, fresh(ENGLISH, 10) + " " + item.upper() + " " + fresh(ENGLISH, 10), None, "s1"),
        (1004, fresh(ENGLISH, 10) + " " + " ".join(item.split()[:12]), "en", "s1"),  # a word short of a window
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS)
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, i % 5 == 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic boolean").withColumn("toxic", F.col("toxic").cast("int")).write.parquet(
        f"{folder}/labels.parquet"
    )
    return folder


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_language_stage_drops_texts_without_letters(spark, corpus):
    docs = documents(spark, corpus)
    kept = corpus_pipeline.identify_language(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {1000, 1001}
    assert kept.where("doc_id = 1003").first().lang == "en"


def test_exact_copies_stage(spark, corpus):
    docs = documents(spark, corpus)
    kept = corpus_pipeline.drop_exact_copies(spark, docs.union(docs.where("doc_id = 5")), corpus)
    assert kept.columns == docs.columns and ids(kept) == [i for i in ids(docs) if i != 1002]


def test_near_duplicates_stage_keeps_one_of_each_group(spark, corpus):
    docs = documents(spark, corpus).where("doc_id not in (1002, 1001)")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: simhash.fingerprint(text) for i, text in texts.items()}
    groups = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((groups[a], groups[b]))
            groups = {i: low if g == high else g for i, g in groups.items()}
    repeated = docs.where("doc_id in (3, 4)")
    unnamed = docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("no id here but three words"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(repeated).union(unnamed).union(unnamed), corpus)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *set(groups.values())])


def test_decontamination_stage(spark, corpus):
    docs = documents(spark, corpus)
    kept = corpus_pipeline.drop_contaminated(spark, docs, corpus)
    assert kept.columns == docs.columns and set(ids(docs)) - set(ids(kept)) == {1003}


def test_mixture_stage_repeats_rows(spark, corpus):
    docs = documents(spark, corpus)
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus).collect()
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    assert words(mixed) == pytest.approx(1.5 * words(docs.collect()), rel=0.01)
    assert max(Counter(r.doc_id for r in mixed).values()) == 2


def test_whole_pipeline(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    assert mixed.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    left = {r.doc_id for r in mixed.collect()}
    assert left and not left & {1000, 1001, 1002, 1003}


def test_mixture_job(spark, corpus):
    rows = jobs.source_mixture(spark, corpus).collect()
    taken, target = Counter(), {}
    source = {r.doc_id: r.source for r in documents(spark, corpus).collect()}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r["size"]
    assert len(rows) == 305 and all(abs(taken[s] - t) <= 0.01 * t + 1 for s, t in target.items())


def test_fingerprint_job(spark, corpus):
    texts = {r.doc_id: r.text for r in documents(spark, corpus).collect()}
    rows = jobs.near_duplicates(spark, corpus).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{simhash.fingerprint(t):016x}" for i, t in texts.items()}
    assert next(r for r in rows if r.doc_id == 1002).component_id == 1


def test_exact_copies_job(spark, corpus):
    rows = {r.doc_id: r for r in jobs.exact_duplicates(spark, corpus).collect()}
    assert len(rows) == 305 and (rows[1002].keep_id, rows[1002].group_size, rows[1002].kept) == (1, 2, False)
    assert rows[1000].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_benchmark_job(spark, corpus):
    rows = {r.doc_id: r for r in jobs.benchmark_overlap(spark, corpus).collect()}
    assert (rows[1003].n_words, rows[1003].n_hit, rows[1003].n_items, rows[1003].contaminated) == (40, 20, 1, True)
    assert rows[1003].items_sha256 == hashlib.sha256(b"7").hexdigest()
    assert (rows[1004].n_hit, rows[1004].items_sha256, rows[1004].contaminated) == (0, hashlib.sha256(b"").hexdigest(), False)


def test_language_and_toxicity_jobs(spark, corpus):
    languages = {r.doc_id: r for r in jobs.document_languages(spark, corpus).collect()}
    assert languages[1000].lang_pred == languages[1001].lang_pred == "und"
    assert all(languages[i].lang_pred == ("de" if i % 3 == 0 else "en") for i in range(300))
    for r in jobs.toxic_documents(spark, corpus).collect():
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) and r.held_out == languages[r.doc_id].held_out


def test_nearest_subset_against_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        sizes = np.array([draw.randint(0, 30) for _ in range(draw.randint(0, 9))], np.int64)
        wanted = draw.uniform(0, sizes.sum() + 5)
        best = min(abs(sum(c) - wanted) for n in range(len(sizes) + 1) for c in combinations(sizes.tolist(), n))
        taken = mixture.nearest_subset(sizes, wanted)
        assert abs(sizes[taken].sum() - wanted) == pytest.approx(best) and not (taken & (sizes == 0)).any()
    large = np.array([draw.randint(10**8, 10**9) for _ in range(mixture.BINS)], np.int64)
    assert large[mixture.nearest_subset(large, large.sum() / 3)].sum() == pytest.approx(large.sum() / 3, rel=0.002)


@pytest.mark.parametrize(
    "kind, text, mentions",
    [
        # made-up addresses and numbers
        ("email", "ann@mail.example, bob @mail.example x@localhost a@b.c@d.e ü@ä.ö @x.y", 4),
        ("phone", "+44 20 7946 0958 +1 (555) 010-99 +123  456.78 +12   345678 ++12345678", 4),
        ("card_number", "4111111111111111 4111 1111 1111 1111 4111-1111 1111-1111 x4111111111111111 41111111111111112", 2),
        ("card_number", "1111 2222 3333 4444 5555 6666 7777 8888 9999", 2),
        ("ip_address", "10.0.0.1 256.1.1.1 1.2.3.4.5 1.2.3 v1.2.3.4. 001.2.3.255, 1..2.3.4.5 0001.2.3.4", 4),
    ],
)
def test_mentions_of_personal_data(spark, kind, text, mentions):
    docs = spark.createDataFrame([("a", text), ("a", None), ("a", text), (None, "x")], "source string, text string")
    rows = {(r.source, r.kind): tuple(r)[2:] for r in reports.personal_data_rates(docs).collect()}
    assert rows["a", kind] == (3, 2, 2 * mentions, pytest.approx(2000 * mentions / 3))
    assert rows[None, kind] == (1, 0, 0, 0) and len(rows) == 8


def test_source_report(spark, corpus):
    rows = {r.source: r for r in corpus_pipeline.source_report(spark, corpus).collect()}
    docs = documents(spark, corpus).collect()
    assert set(rows) == {r.source for r in docs}
    for source, r in rows.items():
        own = [d for d in docs if d.source == source]
        assert (r.documents, r.words) == (len(own), sum(len((d.text or "").split()) for d in own)) and r.tokens >= r.words
        assert {x.lang: x.documents for x in r.languages} == Counter(d.lang for d in own)
        assert [s.stage for s in r.stages] == [name for name, _ in corpus_pipeline.STAGES]
        assert r.stages[0].documents_in == r.documents
        assert all(a.documents_in - a.dropped == b.documents_in for a, b in zip(r.stages, r.stages[1:]))
    assert rows["s0"].stages[0].dropped == 2 and [x.lang for x in rows["s0"].languages] == ["de", "en", None]
    assert (rows[None].stages[1].dropped, rows[None].stages[1].share_dropped, rows[None].stages[2].share_dropped) == (1, 1.0, None)
