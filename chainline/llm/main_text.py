"""Extract the main text of web pages.

Markup tells menus, footers, adverts, forms, comments and the like apart.  All other
text, that of ``article`` and ``main`` elements too, is judged against the other pages
of its host.  In a suffix array of all their words, text that pages share stands
together.  A block whose every word lies in a long run that many different pages have is
a notice and goes.  Where hardly anything of a page would be left, the shared text is
an article published again, and the page keeps it all.

The suffix array is never in one place: only suffixes that share their first words
need to meet, so suffixes are grouped by host and those words, however many pages
a host has.  Of neighbouring suffixes only one is looked up at first, the one whose first
words have the smallest hash; pages that share a long run choose the same one in it.
All suffixes are compared where that one is shared.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainline.llm.likely import with_likely
from chainline.llm.storage import store
from chainline.llm.url_rules import url_parts
from chainline.llm.workers import vectorised

#: Words of a run, and the different pages of a host that must have it: at least so many, and such a part of all.
SHARED_WORDS = 10
SHARED_PAGES, SHARED_PART = 3, 0.001
#: The part that must have a block which markup declares main text; stories may quote the same lines.
SHARED_STORY_PART = 0.1
#: Words of the shorter runs that are looked up first.
SEED_WORDS = 6
#: A story of which less would be left is one published again.
OWN_PART = 0.25

_FACTORS = np.random.default_rng(21).integers(1, 2**62, SHARED_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title|select|button)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|\Z)", re.I | re.S)
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset(("nav", "footer", "aside", "form", "dialog", "menu", "head"))
_INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
                     "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Words in a class, id or role that mark an element as no part of the main text.
_ASIDE_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:ads?|advert(?:s|isements?)?|banner|breadcrumbs?|comments?|complementary|"
    r"consent|contentinfo|cookies?|disqus|footer|masthead|menu|nav(?:bar|igation)?|newsletter|notices?|popup|promo|"
    r"related|share|sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])", re.I)


_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tr", "tbody", "tfoot", "thead"))
#: Elements whose end tag may be left out, and the tags that end them.
_ENDED_BY = {
    "p": frozenset(("address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption",
                    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav",
                    "ol", "p", "pre", "section", "table", "ul")),
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
    "td": _CELLS | _ROWS, "th": _CELLS | _ROWS, "tr": _ROWS}


def _end_implied(opened: list[str], name: str) -> None:
    """Close the element that the start tag ``name`` ends, if any."""
    at = len(opened) - 1
    while at >= 0 and opened[at] in _INLINE:
        at -= 1
    while at >= 0 and name in _ENDED_BY.get(opened[at], ()):
        del opened[at:]
        at -= 1


def _close(opened: list[str], name: str) -> bool:
    """Close the innermost element of this name and all within it; whether there was one."""
    for at in range(len(opened) - 1, -1, -1):
        if opened[at] == name:
            del opened[at:]
            return True
    return False


def _holds_main(tags: Sequence[re.Match], at: int) -> bool:
    """Whether the element that opens at this tag is or contains an ``article`` or ``main``."""
    name, depth = tags[at][3].lower(), 0
    for place in range(at, len(tags)):
        tag = tags[place]
        other = (tag[3] or "").lower()
        if depth == 1 and not tag[2] and other in _ENDED_BY.get(name, ()):
            return False
        if other in _MAIN and not tag[2]:
            return True
        if other == name:
            depth += -1 if tag[2] else 1
            if not depth:
                return False
    return False


def split_page(page: str) -> Iterator[tuple[bool, str]]:
    """The blocks of a page that may be main text, each with whether markup declares it so.

    White space within a block becomes one space.  An element left out by its name or
    attributes takes all it contains along, but attributes never take an ``article`` or
    ``main``.  It ends at its end tag, where HTML lets that be left out, or with the element
    around it.  A tag cut off at the page's end is markup.
    """
    text: list[str] = []
    main: list[str] = []
    opened: list[str] = []
    aside: list[str] = []
    at = 0

    def block() -> Iterator[tuple[bool, str]]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield bool(main), words

    tags = list(_MARKUP.finditer(page))
    last_main = max((place for place, tag in enumerate(tags) if not tag[2] and (tag[3] or "").lower() in _MAIN), default=-1)
    for place, tag in enumerate(tags):
        if not aside:
            text.append(page[at:tag.start()])
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if not name:
            continue
        if aside:
            if closing:
                if _close(aside, name) or name not in opened:
                    continue
                aside.clear()
            else:
                _end_implied(aside, name)
                if aside:
                    if name not in _VOID:
                        aside.append(name)
                    continue
        if name in _INLINE and not tag[4]:
            continue
        leaves = not closing and name not in _VOID and (
            name in _ASIDE or name == "header" and not main or bool(tag[4]) and _ASIDE_NAMES.search(tag[4]) is not None
            and not (place <= last_main and _holds_main(tags, place)))
        if name not in _INLINE or leaves:
            yield from block()
        if closing:
            _close(opened, name)
        else:
            _end_implied(opened, name)
        if leaves and name not in ("body", "html"):
            aside.append(name)
        elif not closing and name not in _VOID and name not in _INLINE:
            opened.append(name)
        if name in _MAIN and not leaves:
            if closing and name in main:
                main.remove(name)
            elif not closing:
                main.append(name)
    if not aside:
        text.append(page[at:])
    yield from block()


class PageRuns:
    """The runs of words of a page's blocks.

    A run has ``SHARED_WORDS`` words of one block.  A shorter block is one run, unless
    markup declares it main text; then it has none.  ``places`` tell a run's block, and in the
    three lowest bits whether it is declared so and whether the run is its last or first.
    """

    def __init__(self, blocks: Sequence[tuple[bool, str]]):
        split = [text.split() for _, text in blocks]
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        ends = np.cumsum(sizes)
        firsts, count = ends - sizes, int(sizes.sum())
        whole = np.array([size < SHARED_WORDS and not declared for size, (declared, _) in zip(sizes, blocks)], dtype=bool)
        room = np.repeat(ends, sizes) - np.arange(count)
        long = np.flatnonzero(room >= SHARED_WORDS)
        declared = np.array([declared for declared, _ in blocks], dtype=bool)
        number = np.repeat(np.arange(len(blocks)), sizes)[long]
        first, last = long == firsts[number], room[long] == SHARED_WORDS
        self.places = np.concatenate([number << 3 | declared[number].astype(np.int64) << 2 | last.astype(np.int64) << 1 | first,
                                      np.flatnonzero(whole) << 3 | 3])
        hashes = pd.util.hash_array(np.array([word for words in split for word in words], dtype=object), categorize=False)
        mixed = np.append(hashes ^ hashes >> np.uint64(31), np.zeros(SHARED_WORDS, dtype=np.uint64))
        seeds, keys = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=np.uint64)
        for k in range(SHARED_WORDS):
            if k == SEED_WORDS:
                seeds = keys.copy()
            keys += mixed[k:count + k] * _FACTORS[k]
        short = np.array([(mixed[first:first + size] * _FACTORS[:size]).sum() for first, size in zip(firsts[whole], sizes[whole])],
                         dtype=np.uint64)
        self.keys = np.concatenate([keys[long], short]).view(np.int64)
        smallest = seeds[long]
        for k in range(1, SHARED_WORDS - SEED_WORDS + 1):
            smallest = np.minimum(smallest, seeds[long + k])
        self.seeds = np.concatenate([smallest, short])

    def host_seeds(self, host: int) -> np.ndarray:
        """For each run its shorter run with the smallest hash, told apart by host; 48 bits, as chance matches do no harm."""
        return ((self.seeds ^ np.uint64(int(host) % 2**64)) * _FACTORS[0] >> np.uint64(16)).view(np.int64)


def own_text(page: str | None, shared: Sequence[int] | None) -> str:
    """The text of a page without the blocks of these numbers.

    If these are nearly all that markup declares main text, or all of a page where it declares none, they stay.
    """
    blocks = list(split_page(page or ""))
    if shared is None:
        return " ".join(text for _, text in blocks)
    sizes = np.array([len(text.split()) for _, text in blocks])
    declared, gone = np.array([declared for declared, _ in blocks]), np.zeros(len(blocks), dtype=bool)
    gone[np.asarray(shared)] = True
    story = declared if declared.any() else ~declared
    if sizes[story & ~gone].sum() < OWN_PART * sizes[story].sum():
        gone &= ~story
    return " ".join(text for (_, text), left_out in zip(blocks, gone) if not left_out)


def _seeds(pages: pd.Series, hosts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(PageRuns(list(split_page(page or ""))).host_seeds(host)) for page, host in zip(pages, hosts)], dtype=object)


def _runs(pages: pd.Series, hosts: pd.Series) -> pd.DataFrame:
    runs = [PageRuns(list(split_page(page or ""))) for page in pages]
    return pd.DataFrame({"seeds": [page.host_seeds(host) for page, host in zip(runs, hosts)], "keys": [page.keys for page in runs],
                         "places": [page.places for page in runs]})


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``.

    The text is what markup does not exclude, less the blocks that many different pages
    of the host share, a tenth of them at least for blocks within an article.  A null or empty page has an empty text.  Pages without a host in
    their URL count as one host; equal pages of a host count as one.
    """
    host, _ = url_parts(F.col("url"))
    read = pages.select("page_id", "url", "html", F.xxhash64(host).alias("_host")).withColumn("_page", F.xxhash64("_host", "html"))
    copied = store(read.groupBy("_page").agg(F.min("page_id").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1"), "repeated-pages")
    once = read.join(copied, "_page", "left").where("_rows IS NULL OR page_id <=> _first")

    seeds = store(once.select(F.explode(vectorised(_seeds, "array<long>")("html", "_host")).alias("_seed"))
                  .groupBy("_seed").count().where(F.col("count") >= SHARED_PAGES).select("_seed"), "shared-seeds")
    runs = once.select("_host", "_page", vectorised(_runs, "struct<seeds: array<long>, keys: array<long>, places: array<long>>")("html", "_host").alias("_runs"))
    runs = runs.select("_host", "_page", F.posexplode(F.arrays_zip("_runs.seeds", "_runs.keys", "_runs.places")).alias("_at", "_run"))
    runs = runs.select("_host", "_page", "_at", F.col("_run.seeds").alias("_seed"), F.col("_run.keys").alias("_key"),
                       F.col("_run.places").alias("_in_block"))
    near = store(with_likely(runs, "_seed", seeds, "_likely").where("_likely").join(seeds, "_seed", "left_semi")
                 .select("_host", "_page", "_at", "_key", "_in_block"), "likely-runs")
    hosts = once.groupBy("_host").agg(F.count("*").alias("_all"))
    shared = (near.select("_host", "_key", "_page").distinct().groupBy("_host", "_key").agg(F.count("*").alias("_pages"))
              .where(F.col("_pages") >= SHARED_PAGES).join(hosts, "_host").where(F.col("_pages") >= F.col("_all") * SHARED_PART)
              .select("_host", "_key", (F.col("_pages") >= F.col("_all") * SHARED_STORY_PART).alias("_common")))
    in_story = F.col("_in_block").bitwiseAND(4) != 0
    blocks = (near.join(shared, ["_host", "_key"]).where(~in_story | F.col("_common"))
              .groupBy("_page", F.shiftright("_in_block", 3).cast("int").alias("_block"))
              .agg(F.bit_or(F.col("_in_block").bitwiseAND(3)).alias("_edges"), F.sort_array(F.collect_set("_at")).alias("_runs")))
    steps = F.zip_with("_runs", F.expr("slice(_runs, 2, size(_runs))"), lambda run, following: F.coalesce(following - run, F.lit(0)))
    covered = store(blocks.where(F.col("_edges") == 3).where(F.forall(steps, lambda step: step <= SHARED_WORDS))
                    .groupBy("_page").agg(F.collect_list("_block").alias("_shared")), "shared-blocks")

    text = vectorised(lambda pages, shared: pd.Series([own_text(*row) for row in zip(pages, shared)], dtype=object), "string")
    return (read.join(covered, "_page", "left").withColumn("text", text("html", "_shared"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
