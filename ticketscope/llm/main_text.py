"""Main text of web pages, told from boilerplate by what the pages of a host repeat.

The words of pages are put end to end and their suffixes sorted by the first RUN_WORDS words, so equal
passages become neighbours.  Each task counts the pages that have a passage, and the counts are added up
over the whole host.  What more pages have than the rest of a page's text is a menu, notice or footer: blocks
that such passages cover are dropped, and the rest is kept.  So an article that other pages copy stays, as
all its text is on equally many pages.  A paragraph that a few articles share stays too: in a section that is
mostly the page's own, only what half of the host's pages have goes.  The page's markup settles what
repetition cannot: a declared menu or advert goes even if it is the only page of its host, and a declared
article loses only blocks that half of the host's articles have, such as a notice under each of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.buffers import pieces
from ticketscope.llm.decontaminate import gram_hashes, hash_filter, in_filter, word_hashes
from ticketscope.llm.frames import attach, stored

RUN_WORDS = 8  # shortest repeated passage
OWN_SHARE = 0.2  # of a page's words, those that the fewest pages have show how often its own text is copied
MANY_ARTICLES = 10  # what fewer articles of a host share may be a quotation, however few the host has
# Text that a task sorts at once; it bounds memory, not what is compared.
BYTES_TOGETHER = 8_000_000

ARTICLE, OPEN, FORM, CHROME, HIDDEN = range(5)
ELEMENTS = {
    HIDDEN: "script style template noscript title textarea select button svg iframe object canvas audio video",
    CHROME: "nav footer aside menu dialog",
    FORM: "form",
    ARTICLE: "article main",
}
ZONE = {tag: zone for zone, tags in ELEMENTS.items() for tag in tags.split()}
CONTAINERS = {*ZONE, *"header div section ul ol dl table blockquote figure body".split()}
# What belongs to the section around it.
INNER = {*"ul ol dl table blockquote figure".split()}
BLOCKS = CONTAINERS | {*"p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption option".split()}
VOID = {*"br hr img input link meta wbr".split()}
# Parts of class, id or role that name something other than the article.
HINTS = {
    *"nav navigation navbar menu breadcrumb breadcrumbs sidebar footer header contentinfo complementary".split(),
    *"ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert".split(),
    *"popup modal newsletter subscribe share social related search login comment comments disqus".split(),
}
# Names such as "no-sidebar" or "comments-open" tell how an element looks, not what it is.
LOOKS = re.compile(r"^(no|has|with|without|is|hide|show)[-_]|[-_](open|closed|left|right|enabled|disabled|on|off)$")
NAME_PART = re.compile(r"[a-z0-9]+")


def is_hinted(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether class, id or role names a menu, notice, advert or the like; an article has a header of its own."""
    names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]
    parts = {part for name in names if not LOOKS.search(name) for part in NAME_PART.findall(name)} & HINTS
    return bool(parts - {"header"} if in_article else parts)


class _Blocks(HTMLParser):
    """Collects the text blocks of a page, each with its zone, the doubts about it and the number of its section.

    A doubt is an element around it that is named like a menu or advert.  It may yet hold the article, so
    an article inside only counts less than one without doubts.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[str, int, int, int]] = []
        self.sections = 0

    def place(self) -> tuple[int, int, int]:
        return self.open[-1][1:] if self.open else (OPEN, 0, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, *self.place()))

    def close_left_open(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item or cell the one before it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ("p", tag) and self.open[i][0] not in CONTAINERS:
                del self.open[i:]
                return
            if self.open[i][0] in CONTAINERS:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            self.close_left_open(tag)
        elif tag == "br":
            self.parts.append(" ")
        zone, doubts, section = self.place()
        hinted = bool(attrs) and tag != "body" and is_hinted(attrs, zone == ARTICLE)
        if tag in VOID or tag not in CONTAINERS and not hinted:
            return
        if hinted and tag not in BLOCKS:
            self.end_block()
        own = ZONE.get(tag, zone)
        if hinted or tag == "header" and zone != ARTICLE:
            doubts += 1
            own = own if own in (ARTICLE, HIDDEN) and tag in ZONE else CHROME
        # Menus and hidden parts stay what they are, whatever lies inside.
        settled = zone == HIDDEN or any(ZONE.get(above) == CHROME for above, *_ in self.open)
        if tag not in INNER:
            self.sections += 1
            section = self.sections
        self.open.append((tag, max(zone, own) if settled else own, doubts, section))

    def handle_endtag(self, tag):
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag in BLOCKS or place is not None:
            self.end_block()
        if place is not None:
            del self.open[place:]

    def handle_data(self, data):
        if self.place()[0] != HIDDEN:
            self.parts.append(data)


def blocks(html: str | None) -> list[tuple[str, int, int]]:
    """(text, zone, section) of each block in page order, references decoded and white space made single.

    The zone is ARTICLE for the declared article; OPEN for text outside menus, adverts and the like if no article
    is declared; CHROME for all else.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    found = parser.blocks
    article = [(doubts, len(text)) for text, zone, doubts, _ in found if zone == ARTICLE]
    if article:
        # Of several articles, those with fewer doubts count, unless they are only scraps.
        enough = sum(size for _, size in article) / 20
        most = next(d for d, _ in sorted(article) if sum(size for doubts, size in article if doubts <= d) >= enough)
        return [(text, ARTICLE if zone == ARTICLE and doubts <= most else CHROME, section) for text, zone, doubts, section in found]
    plain, in_forms = (sum(len(text) for text, zone, *_ in found if zone == wanted) for wanted in (OPEN, FORM))
    # Some pages lie in one form as a whole.
    kept = (OPEN, FORM) if in_forms > plain else (OPEN,)
    return [(text, OPEN if zone in kept else CHROME, section) for text, zone, _, section in found]


def ranked_passages(words: np.ndarray, page: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passages of `run` words within one page, equal ones together, and where each such group begins.

    `page` rises along the words, and so within a group.  Suffixes are ranked by their first 1, 2, 4, ...
    words until `run`.
    """
    nothing = np.zeros(0, np.int64)
    if len(words) < run:
        return nothing, nothing
    rank, depth = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while depth < run:
        step = min(depth, run - depth)
        rank = np.unique(rank[:-step] * (rank.max() + 1) + rank[step:], return_inverse=True)[1]
        depth += step
    start = np.flatnonzero(page[: len(rank)] == page[run - 1 :])
    suffixes = start[np.argsort(rank[start], kind="stable")]
    return suffixes, np.flatnonzero(np.diff(rank[suffixes], prepend=-1))


def pages_around(words: np.ndarray, page: np.ndarray, known: np.ndarray, pages: np.ndarray, run: int) -> np.ndarray:
    """For each word, how many pages have the most frequent passage of `run` words around it.

    `known` are the rising hashes of repeated passages, and `pages` says how many pages have each.
    """
    found = np.ones(len(words), np.int64)
    starts = max(0, len(words) - run + 1)
    if not starts or not len(known):
        return found
    hashes = gram_hashes(words, run)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    inside = page[:starts] == page[run - 1 :]
    counts = np.where(inside & (known[place] == hashes), pages[place], 1)
    for i in range(run):
        np.maximum(found[i : i + starts], counts, out=found[i : i + starts])
    return found


def is_boilerplate(pages: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Whether twice as many pages have a word's passage as have the page's own text; `page` rises."""
    if not len(page):
        return np.zeros(0, bool)
    order = np.lexsort((pages, page))
    first = np.flatnonzero(np.diff(page, prepend=-1))
    size = np.diff(first, append=len(page))
    own = pages[order[first + (size * OWN_SHARE).astype(np.int64)]]
    return pages >= 2 * np.repeat(own, size)


def _together(texts: pa.ListArray) -> Iterator[slice]:
    """Consecutive pages of up to BYTES_TOGETHER; a longer page comes alone."""
    edges = texts.offsets.to_numpy()
    lengths = pc.binary_length(texts.flatten()).to_numpy(zero_copy_only=False)
    size = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[edges - edges[0]]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(size, size[row] + BYTES_TOGETHER, "right")) - 1)
        yield slice(row, end)
        row = end


def _page_words(texts: pa.ListArray, hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, page, edges): word hashes that only pages of one host share, their pages, and the edges of blocks."""
    found = [word_hashes(data, edges) for _, data, edges in pieces(texts.flatten())]
    n = np.concatenate([np.zeros(0, np.int64), *[np.diff(edges) for _, edges in found]])
    page = np.repeat(np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy())), n)
    words = np.concatenate([np.zeros(0, np.uint64), *[words for words, _ in found]])
    return words ^ hosts.view(np.uint64)[page], page, np.concatenate([[0], np.cumsum(n)])


def _passages(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, page, hash, first): each page's distinct passages, and where each group of equal ones begins."""
    texts, hosts = batch.column("texts"), batch.column("host").to_numpy()
    for rows in _together(texts):
        words, page, _ = _page_words(texts[rows], hosts[rows])
        suffixes, first = ranked_passages(words, page, RUN_WORDS)
        if len(suffixes):
            own = page[suffixes]
            new = np.diff(own, prepend=-1) != 0
            new[first] = True
            hashes = gram_hashes(words, RUN_WORDS)[suffixes[new]].view(np.int64)
            yield rows, own[new], hashes, np.cumsum(new)[first] - 1


def _passages_in(batch: pa.RecordBatch, wanted: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, page, hash): each page's distinct passages that may be among those that the filter `wanted` was made of."""
    texts, hosts = batch.column("texts"), batch.column("host").to_numpy()
    for rows in _together(texts):
        words, page, _ = _page_words(texts[rows], hosts[rows])
        hashes = gram_hashes(words, RUN_WORDS)
        kept = (page[: len(hashes)] == page[RUN_WORDS - 1 :]) & in_filter(wanted, hashes)
        found = np.unique(np.stack([page[: len(hashes)][kept], hashes[kept].view(np.int64)]), axis=1)
        yield rows, found[0], found[1]


def _parsed(html: pa.Array) -> pa.Array:
    pages = [blocks(page.as_py()) for page in html]
    kinds = {"texts": pa.string(), "zones": pa.int8(), "sections": pa.int32()}
    found = [pa.array([[block[i] for block in page] for page in pages], pa.list_(kind)) for i, kind in enumerate(kinds.values())]
    return pa.StructArray.from_arrays(found, list(kinds))


def is_kept(own: np.ndarray, common: np.ndarray, size: np.ndarray, section: np.ndarray) -> np.ndarray:
    """Whether blocks of `size` words stay, if `own` of them are the page's own and half of the host has `common`.

    A block stays if most of its words are the page's own, or if most of its `section` are and the block isn't common.
    """
    place = np.unique(section, return_inverse=True)[1]
    in_section = np.bincount(place, 2 * own - size)[place] > 0 if len(size) else np.zeros(0, bool)
    return (2 * own > size) | (size == 0) | in_section & (2 * common < size)


def _unrepeated(texts: pa.Array, zones: pa.Array, sections: pa.Array, host: pa.Array, known: pa.Array) -> pa.Array:
    """The plain blocks of pages without an article, less the boilerplate."""
    found: list[str] = []
    for rows in _together(texts):
        hosts = host.to_numpy()[rows]
        words, page, edges = _page_words(texts[rows], hosts)
        passages = known[rows].flatten()
        hashes, first = np.unique(passages.field("passage").to_numpy().view(np.uint64), return_index=True)
        pages = passages.field("n").to_numpy()[first]
        around = pages_around(words, page, hashes, pages, RUN_WORDS)
        on_host = dict(zip(hashes.view(np.int64).tolist(), pages.tolist()))
        host_pages = np.array([on_host.get(h, 1) for h in hosts.tolist()], np.int64)
        repeated = is_boilerplate(around, page)
        own, common = (np.diff(np.concatenate([[0], np.cumsum(x)])[edges]) for x in (~repeated, repeated & (2 * around >= host_pages[page])))
        numbers = sections[rows].flatten().to_numpy().astype(np.int64)
        block_page = np.repeat(np.arange(len(hosts)), np.diff(texts[rows].offsets.to_numpy()))
        size = np.diff(edges)
        stays = is_kept(own, common, size, block_page << 32 | numbers)
        # No page is emptied for what less than half of the host has.
        plain = zones[rows].flatten().to_numpy() == OPEN
        left = np.bincount(block_page, stays & plain & (size > 0), len(hosts)) > 0
        keep = iter(stays | ~left[block_page] & (2 * common < size))
        for page_texts, page_zones in zip(texts[rows].to_pylist(), zones[rows].to_pylist()):
            kept = [text for text, zone, stays in zip(page_texts, page_zones, keep) if stays and zone == OPEN]
            found.append(" ".join(kept))
    return pa.array(found, pa.string())


def _repeated_passages(parsed: DataFrame) -> DataFrame:
    """(page, known): for open pages, their passages that other pages of the host have too, and on how many.

    The host itself counts as a passage that all its pages have.
    """
    undecided, share = parsed.where("open"), parsed.sparkSession.sparkContext.broadcast
    hosts = share(hash_filter(undecided.select(F.col("host").alias("hash"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(hosts.value, batch.column("host").to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_struct_array(batch.column("host").value_counts()).rename_columns(["passage", "n"])
            for _, page, hashes, first in _passages(batch):
                n = np.diff(first, append=len(page))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(n)], ["passage", "n"])

    counts = parsed.select("host", "texts").mapInArrow(count, "passage long, n long")
    repeated = stored(counts.groupBy("passage").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-passages")
    passages = share(hash_filter(repeated.select(F.col("passage").alias("hash"))))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hosts = batch.column("page").to_numpy(), batch.column("host").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hosts)], ["page", "passage"])
            for rows, page, hashes in _passages_in(batch, passages.value):
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows][page]), pa.array(hashes)], ["page", "passage"])

    found = attach(undecided.select("page", "host", "texts").mapInArrow(own, "page long, passage long"), repeated, "passage", "n", ["page", "passage"])
    return found.where("n is not null").groupBy("page").agg(F.collect_list(F.struct("passage", "n")).alias("known"))


def _common_passages(articles: DataFrame) -> DataFrame:
    """(page, known): passages of declared articles that half of their host's articles have, and on how many.

    What half of all articles have, half of those in some task have too, so each task names only the passages
    that are so frequent among its own.  These are then counted over the whole host.
    """
    share = articles.sparkSession.sparkContext.broadcast
    sizes = articles.groupBy("host").agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= MANY_ARTICLES)
    large = share(hash_filter(sizes.select(F.col("host").alias("hash"))))

    def on_large_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(large.value, batch.column("host").to_numpy().view(np.uint64))))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in on_large_hosts(batches):
            for rows, page, hashes, first in _passages(batch):
                _, host, size = np.unique(batch.column("host").to_numpy()[rows], return_inverse=True, return_counts=True)
                n = np.diff(first, append=len(page))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first][2 * n >= size[host[page[first]]]])], ["passage"])

    named = articles.select("host", "texts").mapInArrow(frequent, "passage long")
    passages = share(hash_filter(named.select(F.col("passage").alias("hash"))))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in on_large_hosts(batches):
            for rows, page, hashes in _passages_in(batch, passages.value):
                ids, hosts = (batch.column(c).to_numpy()[rows][page] for c in ("page", "host"))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hosts), pa.array(hashes)], ["page", "host", "passage"])

    found = stored(articles.mapInArrow(own, "page long, host long, passage long"), "article-passages")
    counts = found.groupBy("host", "passage").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MANY_ARTICLES)
    common = stored(counts.join(sizes, "host").where("2 * n >= articles").select("passage", "n"), "common-passages")
    known = attach(found.select("page", "passage"), common, "passage", "n", ["page", "passage"]).where("n is not null")
    return known.groupBy("page").agg(F.collect_list(F.struct("passage", "n")).alias("known"))


def _without_common(texts: pa.Array, host: pa.Array, known: pa.Array) -> pa.Array:
    """Articles less the blocks that common passages cover; one that they cover for the most part is a copy and stays."""
    found: list[str] = []
    for rows in _together(texts):
        words, page, edges = _page_words(texts[rows], host.to_numpy()[rows])
        passages = known[rows].flatten()
        hashes, first = np.unique(passages.field("passage").to_numpy().view(np.uint64), return_index=True)
        common = pages_around(words, page, hashes, passages.field("n").to_numpy()[first], RUN_WORDS) > 1
        is_copy = 2 * np.bincount(page, common, rows.stop - rows.start) > np.bincount(page, minlength=rows.stop - rows.start)
        covered = 2 * np.diff(np.concatenate([[0], np.cumsum(common)])[edges]) > np.diff(edges)
        drops = iter(covered)
        for blocks_of_page, copied in zip(texts[rows].to_pylist(), is_copy):
            found.append(" ".join([text for text, drop in zip(blocks_of_page, drops) if copied or not drop]))
    return pa.array(found, pa.string())


def _article_texts(articles: DataFrame) -> DataFrame:
    """`doc` and the text of its declared article, less what is common to the host's articles."""
    known = stored(_common_passages(articles.select("page", "host", "texts")), "known-passages")
    touched = articles.sparkSession.sparkContext.broadcast(hash_filter(known.select(F.xxhash64("page").alias("hash"))))

    @F.arrow_udf("boolean")
    def may_have_common(page: pa.Array) -> pa.Array:
        return pa.array(in_filter(touched.value, page.to_numpy().view(np.uint64)))

    # Only pages with common passages are shuffled to meet them.
    marked = articles.withColumn("touched", may_have_common(F.xxhash64("page")))
    whole = marked.where("not touched").select("doc", F.concat_ws(" ", "texts").alias("text"))
    none = F.array().cast("array<struct<passage:bigint,n:bigint>>")
    shared = marked.where("touched").join(known, "page", "left").withColumn("known", F.coalesce("known", none))
    return whole.unionByName(shared.select("doc", F.arrow_udf(_without_common, "string")("texts", "host", "known").alias("text")))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`doc` (the row of `pages` as a struct) and its main `text`, empty if there is none.

    A page is compared with all pages of its host; a page without a url belongs to the host with the
    empty name.  Null html is an empty page.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = [c for c in pages.columns if c != html_col]
    parse = F.arrow_udf(_parsed, "struct<texts:array<string>,zones:array<tinyint>,sections:array<int>>")
    # An open page has no declared article, but text outside its menus and adverts.
    is_open = ~F.array_contains("found.zones", F.lit(ARTICLE).cast("byte")) & F.array_contains("found.zones", F.lit(OPEN).cast("byte"))
    parsed = stored(
        pages.select(F.struct(*rest).alias("doc"), F.xxhash64(host).alias("host"), parse(html_col).alias("found")).select(
            "doc", "host", F.monotonically_increasing_id().alias("page"), is_open.alias("open"), "found.*"
        ),
        "page-blocks",
    )
    article = F.filter("texts", lambda _, i: F.get("zones", i) == ARTICLE)
    decided = _article_texts(parsed.where("not open").select("doc", "page", "host", article.alias("texts")))
    if parsed.where("open").isEmpty():
        return decided
    known = F.coalesce("known", F.array().cast("array<struct<passage:bigint,n:bigint>>"))
    undecided = parsed.where("open").join(_repeated_passages(parsed), "page", "left")
    unrepeated = F.arrow_udf(_unrepeated, "string")("texts", "zones", "sections", "host", known)
    return decided.unionByName(undecided.select("doc", unrepeated.alias("text")))
