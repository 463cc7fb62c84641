"""The corpus operators on small tables, against brute force.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ticketscope.llm import (
    decontaminate,
    exact_copies,
    frames,
    graph,
    language,
    licenses,
    main_text,
    mixture,
    simhash,
    surrogates,
    token_counts,
    toxicity,
)

ENGLISH = "the house and they were walking through this old town where nothing ever changed much".split()
GERMAN = "das haus und sie gingen durch diese alte stadt in der sich nichts mehr änderte über nacht".split()
DOCS = "doc_id long, text string, source string, doc string, id int, n int"


def documents(spark, rows):
    """Documents with columns whose names could clash with those that the operators use."""
    return spark.createDataFrame([(i, text, source, "x", 7, 8) for i, text, source in rows], DOCS)


def some_texts(n, words=ENGLISH, seed=1, length=30):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(1, length))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, ties and repeated rows."""
    texts = [None, "", " ", "a", "A", "a  b", "a\tb", "a b", "word " * 50_000, "é ü", "!!!", *some_texts(20)]
    rows = [(i, t, ["s1", "s2", None][i % 3]) for i, t in enumerate(texts)]
    return documents(spark, [*rows, rows[5], (None, "a b", None), (None, None, "s1"), (3, "another text", "s1")])


def test_exact_copies(spark, odd):
    marked = exact_copies.mark_exact_copies(odd, filter_bits=1 << 15)  # so small that many texts collide
    groups = defaultdict(list)
    clean = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    for r in odd.collect():
        groups[clean(r.text)].append(r.doc_id)
    found = marked.collect()
    assert len(found) == odd.count()
    for r in found:
        ids = groups[clean(r.doc.text)]
        smallest = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (smallest, len(ids), r.doc.doc_id == smallest)
        assert r.text_sha256 == hashlib.sha256(clean(r.doc.text).encode()).hexdigest()
    kept = exact_copies.drop_exact_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups)


def test_fingerprints_and_groups(spark, odd):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in odd.collect() if len(r.text or "") < 1000]
    small = spark.createDataFrame(rows, odd.schema)
    found = simhash.near_duplicate_groups(small, max_bits=20).collect()  # wide, so that chains form
    prints = [plain(r.text) for r in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 20:
            group = [group[a] if g == group[b] else g for g in group]
    ids = defaultdict(list)
    for r, g in zip(rows, group):
        ids[g].append(r.doc_id)
    want = sorted(
        ((r.doc_id, np.uint64(p).astype(np.int64), min(i for i in ids[g] if i is not None)) for r, p, g in zip(rows, prints, group)),
        key=repr,
    )
    assert sorted(((r.id, r.fingerprint, r.component_id) for r in found), key=repr) == [tuple(map(lambda x: x if x is None else int(x), w)) for w in want]
    assert simhash.drop_near_duplicates(small).columns == odd.columns


def test_large_files_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 4)
    base = 0x0123456789ABCDEF
    values = [base ^ (1 << i) for i in range(20)] + [~base & 0x7FFFFFFFFFFFFFFF]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    linked = graph.components(simhash.near_links(table, 3)).collect()
    assert {r.b for r in linked} == {min(values[:20])} and len(linked) == 19


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = {r.a: r.b for r in graph.components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_attach_serves_hot_and_null_keys(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("key"))
    facts = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    found = frames.attach(rows, facts, "key", "n", ["id"]).collect()
    assert len(found) == 3000
    assert all(r.first == (None if r.key is None else 0 if r.key == "hot" else r.id) for r in found)


def test_decontamination(spark, odd):
    draw = random.Random(5)
    items = [(1, " ".join(draw.choices(ENGLISH, k=20))), (2, "Über den Fluss"), (3, None), (4, "?!"), (5, "Über den Fluss")]
    texts = [None, "", "über-den  FLUSS!", "über den", items[0][1], "so " + items[0][1][10:] + " end", "x " * 100 + items[0][1], *some_texts(30)]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(None, "ÜBER über den fluss", "s")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    want = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for i in range(len(w)):
            for n in range(1, 14):
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want.append((r.doc_id, len(w), len(hit), sorted(found)))
    marked = decontaminate.mark_contaminated(docs, benchmark)
    assert sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in marked.collect()), key=repr) == sorted(want, key=repr)
    assert any(w[2] for w in want)
    assert decontaminate.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()


def test_language_on_held_out_texts(spark):
    rows = [(t, "en") for t in some_texts(60)] + [(t, "de") for t in some_texts(60, GERMAN, 2)] + [(None, "fr"), ("x", None)]
    predict = language.predictor(spark, language.fit(spark.createDataFrame(rows, "text string, lang string")))
    new = [(t, "en") for t in some_texts(50, seed=8, length=60)] + [(t, "de") for t in some_texts(50, GERMAN, 9, 60)]
    found = spark.createDataFrame(new, "text string, lang string").select("lang", "text", predict("text").alias("p")).collect()
    assert sum(r.p.lang == r.lang for r in found) >= 95 and all(0 <= r.p.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("ж",)], "text string").select(predict("text").alias("p")).collect()
    assert [r.p.lang == "und" for r in odd] == [True, True, True, False]


def test_code_lengths_follow_the_escape_rule():
    # After "a" came "b" three times and "c" once: 4 bytes, 2 distinct.
    import pandas as pd

    gram = lambda s: int.from_bytes(b"\1" + s, "big")
    counts = {b"a": 4, b"b": 3, b"c": 1, b"ab": 3, b"ac": 1}
    trees = language.build_trees(pd.DataFrame([("x", gram(k), n) for k, n in counts.items()], columns=["lang", "gram", "n"]), 1)
    cost = lambda s: trees.code_lengths(np.frombuffer(s, np.uint8), np.array([0, len(s)]))[0, 0]
    first = -np.log2(4 / 11)
    assert cost(b"ab") == pytest.approx(first - np.log2(3 / 6), rel=1e-5)
    assert cost(b"aa") == pytest.approx(first - np.log2(2 / 6) + first, rel=1e-5)  # escape, then the shorter context
    assert cost(b"z") == pytest.approx(-np.log2(3 / 11) + 8, rel=1e-5)


def test_mixture_reaches_its_targets(spark, odd):
    texts = some_texts(900)
    docs = documents(spark, [(i, t, f"s{i % 10 if i < 600 else 0}") for i, t in enumerate(texts)])
    mix = lambda: mixture.mix_sources(docs, mixture.cycling_weights(3, 1, 2), epochs=1.5, max_epochs=2, seed=3)
    rows = mix().collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.doc.source] += r.size * r.copies
        target[r.doc.source], size[r.doc.source] = r.target, r.source_size
        assert r.size == len(r.doc.text.split()) and r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 15 and target[s] <= 2 * size[s] for s in target)
    free = {s: target[s] / (3, 1, 2)[i % 3] for i, s in enumerate(sorted(target)) if target[s] < 2 * size[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert sorted(r.doc.doc_id for r in rows if r.copies == 2) == sorted(r.doc.doc_id for r in mix().collect() if r.copies == 2)
    for table in (odd, odd.limit(0)):
        assert mixture.mix_sources(table, mixture.cycling_weights(1), 1.5, 2).count() == table.count()


def test_toxicity_on_held_out_texts(spark):
    draw, rows = random.Random(4), []
    vocabulary = ["".join(draw.choices("aeioubdgklmnrst", k=5)) for _ in range(300)]
    for i, text in enumerate(some_texts(900, vocabulary, seed=6, length=40)):
        words = text.split()
        if i % 4 == 0:
            words.insert(draw.randint(0, len(words)), draw.choice(["dimwit", "nitwit"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    symbols, weights = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = table.where(language.held_out()).select("toxic", toxicity.scorer(symbols, weights)("text").alias("score")).collect()
    assert len(found) > 200 and all((r.score >= 0.7) == bool(r.toxic) for r in found)
    none = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.scorer(symbols, weights)("text").alias("s"))
    assert all(0 <= r.s < 0.7 for r in none.collect())
    toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))


def test_grammar_tells_kinds_of_clauses_apart():
    hashed = lambda w: int(decontaminate.word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0])
    lexicon = toxicity.Lexicon(toxicity._scene() | {hashed("dimwit"): toxicity.INSULT})
    texts = ["a dimwit", "you dimwit", "not a dimwit", "he said dimwit", "I will kill you", "not so. A dimwit"]
    counts = toxicity.features(pa.array(texts), lexicon)[:, :-1]
    kinds = [toxicity.COUNTED[row.argmax()] for row in counts]
    assert kinds == [toxicity.INSULT, toxicity.AIMED_INSULT, toxicity.DENIED, toxicity.QUOTED, toxicity.THREAT, toxicity.INSULT]


def test_main_text(spark):
    menu, note = "<ul><li>home and news</li><li>about us here today</li></ul>", "we use small files to remember what you chose on this site"
    page = lambda body: f"<html><head><title>t</title><script>var a='<p>';</script></head><body>{body}</body></html>"
    rows = [
        (1, "http://a.example/1", page(f"<nav>{menu}</nav><article><h1>One &amp; two</h1><p>first<br>line <b>bold</b></p><div class='comments'>no</div></article><div>{note}</div>")),
        (2, "http://a.example/2", page(f"<div>{menu}</div><div>{note}</div><p>a plain page that nobody else has written so far</p>")),
        (3, "http://a.example/3", page(f"<div>{note}</div><p>something else entirely, written only for this page</p>")),
        (4, "http://b.example/1", page("<nav>x</nav><p>alone</p><footer>y</footer>")),
        (5, None, None),
        (6, "no url", ""),
        (7, "http://c.example", "<article><p>same text on two pages of a site, word for word</p></article>"),
        (8, "http://c.example", "<article><p>same text on two pages of a site, word for word</p></article>"),
    ]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.doc.page_id: r.text for r in found.collect()}
    same = "same text on two pages of a site, word for word"
    assert texts == {
        1: "One & two first line bold", 2: "home and news about us here today a plain page that nobody else has written so far",
        3: "something else entirely, written only for this page", 4: "alone", 5: "", 6: "", 7: same, 8: same,
    }


def test_passages_are_compared_over_the_whole_host(spark):
    notes = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(1200)]
    rows = [(i, "http://large.example/", f"<p>{notes[i % 1200]}</p><p>t{i} own text</p>") for i in range(2400)]
    rows += [(2400, "http://other.example/", f"<p>{notes[0]}</p>"), (2401, "http://third.example/", f"<p>{notes[1]}</p><article>a</article>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7))
    texts = {r.doc.page_id: r.text for r in found.collect()}
    assert texts == {**{i: f"t{i} own text" for i in range(2400)}, 2400: notes[0], 2401: "a"}


def test_boilerplate_against_brute_force(spark):
    """Every block, by counting the pages of all its passages one by one."""
    draw = random.Random(6)
    shared = [" ".join(draw.choices(ENGLISH, k=draw.randint(8, 14))) for _ in range(6)]
    pages = [
        [*draw.sample(shared, draw.randint(0, 3)), *(" ".join(draw.choices(ENGLISH, k=draw.randint(1, 12))) for _ in range(3))]
        for _ in range(60)
    ]
    menu = " ".join(draw.choices(ENGLISH, k=9))
    pages = [[menu, *page] if i % 4 else page for i, page in enumerate(pages)]
    pages += [pages[0]] * 5  # a copied page
    run, on = main_text.RUN_WORDS, defaultdict(set)
    for i, page in enumerate(pages):
        words = " ".join(page).split()
        for k in range(len(words) - run + 1):
            on[tuple(words[k : k + run])].add(i)

    def main(page):
        words, kept, rare, start = " ".join(page).split(), [], [], 0
        around = [max(len(on.get(tuple(words[k : k + run]), "x")) for k in range(max(0, i - run + 1), i + 1)) for i in range(len(words))]
        own = sorted(around)[int(len(words) * main_text.OWN_SHARE)]
        mostly_own = sum(n >= 2 * own for n in around) * 2 < len(words)
        for block in page:
            end = start + len(block.split())
            repeated = [n for n in around[start:end] if n >= 2 * own]
            common = [n for n in repeated if 2 * n >= len(pages)]
            if 2 * len(common) < end - start:
                rare.append(block)
            if 2 * len(repeated) < end - start or mostly_own and block in rare:
                kept.append(block)
            start = end
        return " ".join(kept or rare)

    rows = [(i, "http://a.example/", "".join(f"<p>{block}</p>" for block in page)) for i, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4))
    texts = {r.doc.page_id: r.text for r in found.collect()}
    assert texts == {i: main(page) for i, page in enumerate(pages)}
    assert texts[0] == texts[64] and any(texts[i] != " ".join(page) for i, page in enumerate(pages))
    assert any(menu not in texts[i] and any(block in texts[i] for block in shared) for i, page in enumerate(pages) if menu in page)


def test_paragraphs_that_few_articles_share_stay(spark):
    """Without any article element: a quotation within two articles stays, the same words in a box of their own go."""
    quoted = " ".join(f"q{i}" for i in range(10))
    footer = " ".join(f"f{i}" for i in range(10))
    own = [" ".join(f"p{page}w{i}" for i in range(30)) for page in range(9)]
    rows = [(i, "http://a.example/", f"<div><p>{text}</p>{f'<blockquote>{quoted}</blockquote>' * (i < 2)}<p>{footer}</p></div>") for i, text in enumerate(own)]
    rows.append((9, "http://a.example/", f"<div>{quoted}</div><div><p>{' '.join(reversed(own[0].split()))}</p></div>"))
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    texts = {r.doc.page_id: r.text for r in found.collect()}
    assert texts == {i: f"{text} {quoted}" if i < 2 else text for i, text in enumerate(own)} | {9: " ".join(reversed(own[0].split()))}


def test_notices_within_declared_articles_go(spark):
    """A notice that half of a host's articles have goes; a shared quotation, copied articles and small hosts stay."""
    notice, quoted = (" ".join(f"{c}{i}" for i in range(10)) for c in "nq")
    own = [" ".join(f"p{page}w{i}" for i in range(30)) for page in range(24)]
    article = lambda *blocks: f"<article>{''.join(f'<p>{block}</p>' for block in blocks)}</article>"
    rows = [(i, "http://a.example/", article(own[i], *[quoted] * (i < 9), *[notice] * (i % 4 > 0))) for i in range(24)]
    rows += [(100 + i, "http://small.example/", article(own[i], notice)) for i in range(9)]
    rows += [(200 + i, "http://copies.example/", article(own[0], notice)) for i in range(12)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5))
    assert {r.doc.page_id: r.text for r in found.collect()} == {
        **{i: f"{own[i]} {quoted}" if i < 9 else own[i] for i in range(24)},
        **{100 + i: f"{own[i]} {notice}" for i in range(9)},
        **{200 + i: f"{own[0]} {notice}" for i in range(12)},
    }


ARTICLE = "<article><h1>Head</h1><p>Real text.</p></article>"


@pytest.mark.parametrize(
    "html",
    [
        f'<main class="site-main no-sidebar">{ARTICLE}</main>',
        '<article class="post comments-open"><h1>Head</h1><p>Real text.</p></article>',
        f'<div id="page" class="has-sidebar"><nav>x</nav>{ARTICLE}</div>',
        f'<form id="aspnetForm"><div class="menu">x</div>{ARTICLE}</form>',
        '<article><header class="entry-header"><h1>Head</h1></header><p>Real text.</p></article>',
        '<article><h1>Head</h1><p class="ad">Buy<p>Real text.</article>',
        f'<div class="sidebar-page">{ARTICLE}<div id="comments"><article class="comment">Nice</article></div></div>',
        f"{ARTICLE}<aside><article>Another one</article></aside>",
        '<form id="all"><div class="ad">Buy</div><h1>Head</h1><div>Real text.</div></form>',
        f'<main>x<div class="share-box">{ARTICLE}</div></main>'.replace("Real text.", "Real text." + " More." * 9),
    ],
)
def test_markup_never_hides_the_article(html):
    kept = " ".join(text for text, zone, _ in main_text.blocks(html) if zone in (main_text.ARTICLE, main_text.OPEN))
    assert kept.removeprefix("x ").replace(" More.", "") == "Head Real text."


def test_section_tokens_add_up(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = odd.unionByName(documents(spark, [(90, "one\n\ntwo ü\n \nend\n", "s")]))
    for r in token_counts.count_tokens(docs, path).collect():
        text = r.doc.text or ""
        assert sum(s.n_tokens for s in r.sections) == r.n_tokens
        assert [s.n_chars for s in r.sections] == [len(line) + 1 for line in text.split("\n")[:-1]] + [len(x) for x in [text.split("\n")[-1]] if x]


def test_crossing_tokens_go_to_the_larger_share():
    edges = np.array([0, 4, 6, 10])
    assert token_counts.attribute(np.array([3, 4, 3]), edges).tolist() == [1, 1, 1]
    assert token_counts.attribute(np.array([3, 2, 5]), edges).tolist() == [2, 0, 1]  # a tie goes to the earlier


def test_licenses(spark, odd):
    mit = licenses.TEMPLATES["MIT-text"]
    changed = " ".join(w for i, w in enumerate(mit.split()) if i % 12)
    texts = ["x " * 50 + "Licensed under CC BY-NC 4.0. y", "Licensed under CC BY 4.0", changed, "licensed to drive under the bridge", "All rights reserved. all RIGHTS reserved"]
    found = licenses.find_licenses(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).orderBy("doc.doc_id").collect()
    names = [[x.license for x in r.licenses] for r in found]
    assert names == [["CC-BY-NC-4.0"], ["CC-BY-4.0"], ["MIT-text"], [], ["All-rights-reserved"] * 2]
    assert found[0].licenses[0].word == 50 and 0.8 <= found[2].licenses[0].coverage < 1
    assert licenses.find_licenses(odd).count() == odd.count()


def test_similar_licenses_are_told_apart():
    known = [(name, licenses.words_of(text)) for name, text in licenses.TEMPLATES.items()]
    names = lambda text: [hit["license"] for hit in licenses.scan_text(licenses.words_of(text), known)]
    for name, text in licenses.TEMPLATES.items():
        assert names(f"some words {text} and more") == [name]
    assert names("Licensed under CC BY 3.0") == names("Licensed under CC BY-XY 4.0") == []
    assert names("This work is licensed under the GNU General Public License, version 1") == []


def test_surrogates(spark, odd):
    texts = [
        "Mail ann@site.example or ANN@SITE.EXAMPLE, card 4111 1111 1111 1111.", "Mr John Smith met Mrs Smith. Mr Smith left.",
        "+1 (212) 555-0100 and 10.1.2.3", "Господин Иванов", "nothing here", *[f"Mr Q{chr(97 + i)}x" for i in range(26)],
    ]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    found = {r.doc.doc_id: r.safe_text for r in surrogates.replace_personal_data(docs, b"key").collect()}
    mail = re.fullmatch(r"Mail (\S+@\S+) or (\S+@\S+), card (\d{4} \d{4} \d{4} \d{4})\.", found[0])
    assert mail and mail[1] == mail[2].lower() != "ann@site.example" and mail[2].isupper()
    card = mail[3].replace(" ", "")
    assert card != "4111111111111111" and surrogates._check_digit(card[:-1]) == card[-1]
    names = re.fullmatch(r"Mr (\S+) (\S+) met Mrs (\S+)\. Mr (\S+) left\.", found[1])
    assert names[2] == names[3] == names[4] and names[1] in surrogates.NAMES["latin"][0] and "Smith" not in found[1]
    assert re.fullmatch(r"\+1 \(212\) \d{3}-\d{4} and \d+\.\d+\.\d+\.\d+", found[2]) and "10.1.2.3" not in found[2]
    assert found[3].split()[1] in surrogates.NAMES["cyrillic"][2] and found[4] == texts[4]
    assert len({found[i] for i in range(5, 31)}) == 26  # more people than names, and all stay apart
    assert surrogates.replace_personal_data(odd, b"key").count() == odd.count()


def test_more_kinds_of_personal_data_and_untitled_names(spark):
    # All numbers, keys and people here are made up for the test.
    private = [
        "+44 20 7946 0958", "+33 1 23 45 67 89", "(212) 555-0100", "212-555-0100", "020 7946 0958", "3782 822463 10005",
        "2001:db8::8a2e:370:7334", "GB82 WEST 1234 5698 7654 32", "sk-Zx81kQpLm27TtYvB90aa", "q7RtY2uIoP4aSdF6gHjK8lZx",
    ]
    plain = ["on 01-02-2024 12:30:45", "about 1,234,567.89 of 2024", "std::vector", "version 10.2"]
    people = "Mr John Smith came. Smith left, and SMITH's friend John stayed with a smith."
    texts = [*(f"see {x}, please" for x in private), *plain, people]
    found = surrogates.replace_personal_data(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), b"key").collect()
    safe = [r.safe_text for r in sorted(found, key=lambda r: r.doc.doc_id)]
    for value, text in zip(private, safe):
        new = re.fullmatch("see (.+), please", text)[1]
        assert new != value and (":" in value or re.sub(r"\w", "x", new) == re.sub(r"\w", "x", value))
        assert not set(re.findall(r"\w{5,}", value)) & set(re.findall(r"\w{5,}", new))
    assert safe[len(private) : -1] == plain
    names = re.fullmatch(r"Mr (\S+) (\S+) came\. (\S+) left, and (\S+)'s friend (\S+) stayed with a smith\.", safe[-1])
    assert names[1] == names[5] != "John" and names[2] == names[3] == names[4].title() != "Smith"


def test_empty_tables(spark, odd):
    empty = odd.limit(0)
    assert exact_copies.mark_exact_copies(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert decontaminate.mark_contaminated(empty, spark.createDataFrame([(1, "a b")], "item_id int, text string")).count() == 0
    assert surrogates.replace_personal_data(empty, b"k").count() == 0
    trees = language.fit(empty.select("text", F.lit("en").alias("lang")))
    assert {r.p.lang for r in odd.select(language.predictor(spark, trees)("text").alias("p")).collect()} == {"und"}
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("SPDX-License-Identifier: MIT", "MIT-tag"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-tag"),
        (licenses.GPL_HEADER.format(3), "GPL-3.0-header"),
        ("photo: CC BY-SA 4.0", "CC-BY-SA-4.0-name"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under the “MIT” License", "MIT"),
    ],
)
def test_headers_tags_and_names_of_licenses(text, expected):
    known = [(name, licenses.words_of(template)) for name, template in licenses.TEMPLATES.items()]
    assert [hit["license"] for hit in licenses.scan_text(licenses.words_of(text), known)] == [expected]


def test_curly_quotes_and_dashes_end_words_of_clauses():
    hashed = lambda word: int(decontaminate.word_hashes(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))[0][0])
    lexicon = toxicity.Lexicon(toxicity._scene() | {hashed("dimwit"): toxicity.INSULT})
    counts = toxicity.features(pa.array(["you “dimwit”", "you aren’t a dimwit", "they are killing—us"]), lexicon)[:, :-1]
    assert [toxicity.COUNTED[row.argmax()] for row in counts] == [toxicity.AIMED_INSULT, toxicity.DENIED, toxicity.AIMED_THREAT]


def test_titles_without_a_gender_are_replaced(spark):
    # a made-up person
    [row] = surrogates.replace_personal_data(documents(spark, [(1, "Dr Anna Winterfold came. Winterfold left.", "s")]), b"key").collect()
    given, family, again = re.fullmatch(r"Dr (\S+) (\S+) came\. (\S+) left\.", row.safe_text).groups()
    assert family == again != "Winterfold" and row.n_replaced == 3 and given in sum(surrogates.NAMES["latin"][:2], [])
