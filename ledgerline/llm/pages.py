"""Main text of web pages, by markup and by what the pages of a host repeat.

A page is cut into blocks. Text in a declared article is kept, also where
other pages quote it. All other text of a host's pages is laid end to end and
sorted as a suffix array; a long run of words that differing pages share
is the host's boilerplate, and blocks made of it go. The same decides about parts of
an article whose class name only hints at an advert or a comment. Near copies of
a page share most of their text, so what they share is kept. The pages of a large host are
sorted in parts; hashes of their runs tell what pages of all parts share. Of what then remains
outside an article, text in elements that are no article by their markup
(menus, forms, adverts, comments) goes as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.llm.words import SHINGLE_CODES, mix, word_hashes

# Words in a row that make a repetition boilerplate; the end of a block counts as a word.
REPEATED_WORDS = 6
# Pages of one host sorted together; the parts of a larger host exchange what they repeat.
PAGES_TOGETHER = 2_000
# And their markup, in characters; bounds the memory of a task.
MARKUP_TOGETHER = 24_000_000
# A page that shares more than this with a few others is a near copy of them.
COPIED_SHARE = 2 / 3

# Text of an article whose class name is doubtful, of an article, of the open page, of an
# element that may still hold the article, and of one that never does.
DOUBTFUL, ARTICLE, OPEN, ASIDE, NEVER = 3, 2, 1, 0, -1
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
# Elements that are never part of an article's text.
NO_TEXT = set("head script style noscript template iframe object svg math canvas audio video nav aside footer "
              "button select textarea dialog menu".split())
IN_HEAD = set("title base link meta script style noscript template".split())
# Elements that may stand in a paragraph; any other ends it.
IN_PARAGRAPH = INLINE | VOID - {"hr"} | NO_TEXT - set("head nav aside footer dialog menu".split()) | {"label"}
# What a new element of a kind ends, and the element that it can't reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
# Names that mark an element as no article, if they stand alone or with words for a place or shape.
NO_ARTICLE = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
                 "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription "
                 "signup login search nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
                 "sidebar sidebars complementary widget share sharing social footer contentinfo copyright masthead".split())
# The same for elements that often hold articles of their own: teasers and readers' comments.
OTHER_ARTICLES = set("related recommended comment comments commentlist disqus reply replies respond".split())
PLACE_OR_SHAPE = set("area bar block body bottom box btn button buttons col column container content form global group "
                     "header holder inner item items left link links list main module outer page panel primary region "
                     "right row secondary section site slot text title top unit wrap wrapper".split())
MARK = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def marks_of(values: dict[str, str | None]) -> tuple[set[str], bool]:
    """The names in class, id and role that mark an element as no article, and whether others only hint at it."""
    marks, hinted = set(), False
    for name in " ".join(values.get(k) or "" for k in ("class", "id", "role")).split():
        words = {w.lower() for w in MARK.findall(name)}
        found = words & (NO_ARTICLE | OTHER_ARTICLES)
        if found and words - found <= PLACE_OR_SHAPE:
            marks |= found
        else:
            hinted |= bool(found)
    return marks, hinted


class _Blocks(HTMLParser):
    """Collects (kind, words) of each block in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, list[str]]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int]] = [("", OPEN)]

    def flush(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append((max(self.open[-1][1], ASIDE), words))
        self.text = []

    def _end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the last open element of ``tags``, unless one of ``within`` was opened after it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.flush()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def _kind(self, tag: str, values: dict[str, str | None]) -> int:
        kind = self.open[-1][1]
        if kind == NEVER or tag in NO_TEXT or "hidden" in values:
            return NEVER
        marks, hinted = (set(), False) if tag in ("html", "body") else marks_of(values)
        if marks & OTHER_ARTICLES:
            return NEVER
        if tag in ("article", "main") or values.get("role") == "main" or values.get("itemprop") == "articleBody":
            return ARTICLE  # also in a form or a layout element that spans the page
        if marks or tag == "form":
            return ASIDE
        if kind == OPEN and tag == "header":
            return ASIDE  # the page's header; an article's own header holds its title
        return DOUBTFUL if hinted and kind == ARTICLE else kind

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end({"head"})
        if tag not in IN_PARAGRAPH:
            self._end({"p"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in INLINE and not attrs or tag in VOID:
            self.text.append(" " if tag == "br" else "")
            if tag not in INLINE:
                self.flush()
            if tag not in VOID:
                self.open.append((tag, self.open[-1][1]))
            return
        new = self._kind(tag, dict(attrs))
        if tag not in INLINE or new != self.open[-1][1]:
            self.flush()
        self.open.append((tag, new))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag not in INLINE or at and self.open[at][1] != self.open[at - 1][1]:
            self.flush()
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end({"head"})
        self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """The blocks of a page as (kind, text), with white space made single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return [(kind, " ".join(words)) for kind, words in parser.blocks]


def repeated_words(streams: list[list[str]], run: int = REPEATED_WORDS, pages: list | None = None) -> list[np.ndarray]:
    """For each page's words, whether they lie in a run of ``run`` words that differing pages have too.

    Pages differ if their words do, or their ``pages`` where the words are only a part of them.
    Each result has two rows: words that at least half of the pages (and three) share, and
    words that any two share. Builds the suffix array of all streams by prefix doubling, up to the order
    by the first ``run`` words: suffixes of equal rank share that many.
    """
    sizes = [len(s) for s in streams]
    codes: dict[str, int] = {}
    ranks = np.array([codes.setdefault(w, len(codes) + 1) for s in streams for w in s], dtype=np.int64)
    # Copies of one page are not a sign of boilerplate.
    same: dict[tuple, int] = {}
    page = np.repeat([same.setdefault(tuple(p), i) for i, p in enumerate(streams if pages is None else pages)], sizes)
    end = np.repeat(np.cumsum(sizes), sizes)
    place, length = np.arange(len(ranks)), 1
    while length < run:
        step = min(length, run - length)
        following = np.where(place + step < end, ranks[np.minimum(place + step, len(ranks) - 1)], 0)
        ranks = np.unique(ranks * (following.max(initial=0) + 1) + following, return_inverse=True)[1] + 1
        length += step
    whole = np.flatnonzero(place + run <= end)
    pairs = np.unique(ranks[whole] * len(streams) + page[whole]) // max(1, len(streams))
    n_pages = np.bincount(pairs, minlength=ranks.max(initial=0) + 1)[ranks[whole]]
    covered = []
    for least in (max(3, len(same) / 2), 2):
        begins = whole[n_pages >= least]
        steps = np.zeros(len(ranks) + 1, dtype=np.int64)
        np.add.at(steps, begins, 1)
        np.add.at(steps, begins + run, -1)
        covered.append(np.cumsum(steps[:-1]) > 0)
    return np.split(np.stack(covered), np.cumsum(sizes)[:-1], axis=1)


def outside_words(blocks: list[tuple[int, str]]) -> list[list[str]]:
    """The words of each block that is not surely of an article, and a line feed for the block's end."""
    return [text.split(" ") + ["\n"] for kind, text in blocks if kind != ARTICLE]


def _as_bytes(blocks: list[list[str]]) -> bytes:
    # The end of a block becomes a byte that no text holds.
    return " ".join(w for b in blocks for w in b).encode("utf-8", "surrogatepass").replace(b"\n", b"\xff")


def run_hashes(blocks: list[list[str]], run: int = REPEATED_WORDS) -> np.ndarray:
    """A hash of every run of ``run`` words of a page, in page order."""
    words, _ = word_hashes([_as_bytes(blocks)])
    n = max(0, len(words) - run + 1)
    sums = np.zeros(n, dtype=np.uint64)
    for i in range(run):
        sums += words[i:i + n] * SHINGLE_CODES[i]
    return mix(sums).view(np.int64)


def _in_runs(blocks: list[list[str]], repeated: np.ndarray, run: int = REPEATED_WORDS) -> np.ndarray:
    """For each word of a page, whether it lies in one of the ``repeated`` runs."""
    hits = np.isin(run_hashes(blocks, run), repeated)
    marks = np.zeros(sum(map(len, blocks)), dtype=bool)
    for i in range(run if len(hits) else 0):
        marks[i:i + len(hits)] |= hits
    return marks


def needs_repeats(blocks: list[tuple[int, str]]) -> bool:
    """Whether what the host repeats has a say in the page's text."""
    return all(kind < ARTICLE for kind, _ in blocks) or any(kind == DOUBTFUL for kind, _ in blocks)


def host_texts(pages: list[list[tuple[int, str]]], repeated: Iterable[int] = ()) -> list[str]:
    """The main text of each page of one host, from the blocks of all of them.

    ``repeated`` has the hashes of runs that the host's pages elsewhere share with these.
    """
    outside = [outside_words(blocks) for blocks in pages]
    covered = repeated_words([[w for block in blocks for w in block] for blocks in outside], pages=pages)
    known = np.array(list(repeated), dtype=np.int64)
    texts = []
    for blocks, others, (common, shared) in zip(pages, outside, covered):
        wanted = {ARTICLE, DOUBTFUL} if any(kind >= ARTICLE for kind, _ in blocks) else {OPEN}
        if len(known) and needs_repeats(blocks):
            shared = shared | _in_runs(others, known)
        # Words that could be the page's text, were they not shared.
        own = np.repeat([kind in wanted for kind, _ in blocks if kind != ARTICLE], [len(b) for b in others]).astype(bool) & ~common
        near_copy = own.any() and shared[own].mean() > COPIED_SHARE
        ends = np.cumsum([len(b) for b in others]).tolist()
        marks = common if near_copy else common | shared
        shares = iter([marks[e - len(b):e].mean() for b, e in zip(others, ends)])
        # Without its repeated blocks, and without what the markup rules out.
        unique = [kind == ARTICLE or next(shares) < 0.5 for kind, _ in blocks]
        kept = [text for (kind, text), is_unique in zip(blocks, unique) if is_unique and kind in wanted]
        # A page that only repeats others is a copy of an article, not boilerplate.
        texts.append("\n".join(kept or [text for kind, text in blocks if kind in wanted]))
    return texts


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _repeated_runs(parted: DataFrame) -> DataFrame:
    """``host``, ``part`` and ``run``: what a part needs to know of the runs that differing pages of its host share.

    Only pages without a plain article need it, but all pages tell what is repeated.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, part, html in _rows(batches):
            blocks = page_blocks(html)
            outside = outside_words(blocks)
            found = np.unique(run_hashes(outside))
            whole = "\n".join(text for _, text in blocks).encode("utf-8", "surrogatepass")
            page = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little", signed=True)
            needed = needs_repeats(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([host] * len(found), pa.string()), pa.array([part] * len(found), pa.int64()), pa.array(found),
                 pa.array([page] * len(found), pa.int64()), pa.array([needed] * len(found), pa.bool_())],
                ["host", "part", "run", "page", "needed"])

    by_part = (parted.select("host", "part", "html")
               .mapInArrow(runs, "host string, part bigint, run bigint, page bigint, needed boolean")
               .groupBy("host", "run", "part")
               .agg(F.min("page").alias("low"), F.max("page").alias("high"), F.max("needed").alias("needed")))
    return (by_part.groupBy("host", "run")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                 F.collect_list(F.when(F.col("needed"), F.col("part"))).alias("parts"))
            .where("low < high").select("host", F.explode("parts").alias("part"), "run"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by line feeds in page order. A NULL or empty html, or
    a page without an article, gives an empty text. Pages without a host are
    compared among themselves. Repeated rows each give a row. Pages of a host
    meet in groups of bounded size, which learn from each other what the host
    repeats, so a host may hold any share of all pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PAGES_TOGETHER, F.sum(F.length("html")) / MARKUP_TOGETHER))
    large = broadcast_if_small(pages.groupBy("host").agg(parts.alias("parts")).where(F.col("parts") > 1))
    parted = pages.join(large, "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))))
    repeated = _repeated_runs(parted.where("parts is not null"))
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), itemgetter(0, 1)):
            page_ids, urls, blocks, runs = [], [], [], []
            for _, _, page_id, url, html, run in group:
                if run is not None:
                    runs.append(run)
                    continue
                page_ids.append(page_id)
                urls.append(url)
                blocks.append(page_blocks(html))
            yield pa.RecordBatch.from_arrays(
                [pa.array(page_ids), pa.array(urls, pa.string()), pa.array(host_texts(blocks, runs), pa.string())],
                ["page_id", "url", "text"])

    return (parted.select("host", "part", "page_id", "url", "html", F.lit(None).cast("bigint").alias("run"))
            .unionByName(repeated, allowMissingColumns=True).repartition("host", "part")
            .sortWithinPartitions("host", "part")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string"))
