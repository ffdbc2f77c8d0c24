"""Main text of web pages, found through the template that the pages of a host share.

Every container element is a token, told by its path. Tokens that occur equally often on
every page of a host form an equivalence class. A class is valid if its tokens stand in one
order and in one place of the page on all its pages; valid classes nest into the template.
Between their tokens lie slots. A slot with the same text on all pages is part of the
template (a menu, a notice), the others hold what a page has of its own: there lies the main
text. If a page marks its articles, they are taken whole.

Side matter that differs from page to page, like comments, is told by its element, and by
class names that consist of nothing else but words for such parts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.frames import map_texts
from outreach.session import checkpoint_root, ship_package

#: Share of a host's pages on which a class of tokens must occur to be in the template.
TEMPLATE_SHARE = 0.3
#: Different pages that must hold the same text in a slot before it counts as part of the template.
FIXED_PAGES = 3
#: Numbers in templates that may be sent to every task.
BROADCAST_NUMBERS = 2 << 20
#: Parts that each host's pages are dealt to when the templates of all hosts are larger than that.
HOST_PARTS = 64

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
                    r"|<([/!?]?)([a-z][\w:-]*)?((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that hold other blocks; all others only part or mark up text.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form menu dialog button "
                       "fieldset ul ol dl table figure blockquote details".split())
#: Elements inside which text goes on in the same block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDES = frozenset("head nav footer aside form menu dialog button fieldset".split())
#: Words in classes, ids and roles of elements that never hold main text.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
                        "notice gdpr popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
                        "masthead comment comments respond disqus related share sharing social newsletter subscribe signup "
                        "login search widget pagination pager toolbar".split())
#: Words that may stand beside them in a name: where or in what form the part appears.
PLACE_NAMES = frozenset("top bottom left right upper lower main site page primary secondary list area box container wrapper "
                        "wrap section block item items bar link links form forms button buttons panel inner outer content "
                        "header global mobile desktop sticky fixed".split())


@dataclass
class Page:
    """Containers in page order, and text blocks with what stands before them.

    ``parent`` numbers the container around each one (the first, nameless one is its own);
    ``key`` tells its path. A token is a container's number, or its complement where it ends.
    """

    parent: list[int] = field(default_factory=lambda: [0])
    element: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])
    key: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    #: The tokens in page order, and how many of them stand before each block.
    tokens: list[int] = field(default_factory=list)
    before: list[int] = field(default_factory=list)


def read_page(text: str) -> Page:
    """Take a page apart; elements that are never closed end with the one around them."""
    page, path, opened, block, at = Page(), [0], Counter(), [], 0

    def close_block() -> None:
        words = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if words:
            page.blocks.append((path[-1], words))
            page.before.append(len(page.tokens))

    for m in _TOKEN.finditer(text):
        block.append(text[at:m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if name not in CONTAINERS or m[2] not in ("", "/"):
            if name == "br":
                block.append(" ")
            elif name and name not in INLINE:
                close_block()
            continue
        close_block()
        if not m[2]:
            names = " ".join(sorted({w for g in _NAMES.findall(m[4]) for w in "".join(g).lower().split()}))
            digest = blake2b(f"{page.key[path[-1]]} {name} {names}".encode(errors="replace"), digest_size=8).digest()
            page.parent.append(path[-1])
            page.element.append(name)
            page.names.append(names)
            page.key.append(int.from_bytes(digest, "big", signed=True))
            path.append(len(page.key) - 1)
            opened[name] += 1
            page.tokens.append(path[-1])
        elif opened[name]:
            while True:
                ended = path.pop()
                opened[page.element[ended]] -= 1
                page.tokens.append(~ended)
                if page.element[ended] == name:
                    break
    block.append(text[at:])
    close_block()
    return page


def named_aside(names: str) -> bool:
    """Whether a class, id or role says that an element is side matter, and nothing else ("comment-list", not "login-design")."""
    for name in names.split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLACE_NAMES:
            return True
    return False


def text_owners(page: Page) -> tuple[list[bool], list[int]]:
    """For each container: whether it is side matter, and how clearly it is marked as main text.

    The marks are 3 for an article in the main part, 2 for another article, 1 for the main
    part, and 0. What stands around the page's main article is never side matter; that is
    the longest article, those outside of side matter first.
    """
    count = len(page.parent)
    size, own, inside, mark = [0] * count, [False] * count, [False] * count, [0] * count
    for owner, text in page.blocks:
        size[owner] += len(text)
    for i in range(count - 1, 0, -1):
        size[page.parent[i]] += size[i]
    for i in range(1, count):
        element, around = page.element[i], page.parent[i]
        mark[i] = mark[around]
        if element == "article":
            mark[i] = 2 + mark[around] % 2
        elif element == "main":
            mark[i] = mark[around] or 1
        elif element not in ("html", "body"):
            own[i] = element in ASIDES or element == "header" and not mark[around] or named_aside(page.names[i])
        inside[i] = own[i] or inside[around]
    articles = [i for i in range(1, count) if page.element[i] in ("article", "main") and size[i]]
    i = max(articles, key=lambda i: (not inside[i], size[i], -i), default=0)
    while i:
        own[i] = False
        i = page.parent[i]
    for i in range(1, count):
        inside[i] = own[i] or inside[page.parent[i]]
    return inside, mark


def slots(page: Page, template: dict[int, int]) -> list[int]:
    """The slot of each block: the last token of the template before it (its path's key, turned over where it ends)."""
    found, slot, at = [], 0, 0
    for before in page.before:
        for token in page.tokens[at:before]:
            key = page.key[token if token >= 0 else ~token]
            if key in template:
                slot = key if token >= 0 else ~key
        at = before
        found.append(slot)
    return found


def main_blocks(text: str, template: dict[int, int], fixed: frozenset[int] = frozenset()) -> list[str]:
    """The text blocks of all articles of a page, else of its main part, else all that are its own.

    ``template`` holds the tokens of the host's template and ``fixed`` the slots with the
    same text on all pages.
    """
    page = read_page(text)
    aside, mark = text_owners(page)
    left = [i for i, (owner, _) in enumerate(page.blocks) if not aside[owner]]
    best = max((mark[page.blocks[i][0]] for i in left), default=0)
    if best:
        return [page.blocks[i][1] for i in left if mark[page.blocks[i][0]] == best]
    slot = slots(page, template) if fixed else []
    own = [i for i in left if slot[i] not in fixed] if fixed else left
    # A page without anything of its own has nothing but its template to tell.
    return [page.blocks[i][1] for i in own or left]


def digest(*parts: object) -> int:
    """A 64-bit number that tells sequences apart."""
    return int.from_bytes(blake2b(repr(parts).encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def class_places(page: Page, template: dict[int, int]) -> dict[int, int | None]:
    """For each class on the page, a digest of its tokens' order and of the template's container around them.

    A class that occurs several times must repeat the same order each time; its digest is
    None otherwise.
    """
    found: dict[int, list[tuple[int, int]]] = {}
    # The nearest container of the template around each one, and the nearest of another class.
    around, outer = [0] * len(page.key), [0] * len(page.key)
    for i in range(1, len(page.key)):
        parent, own = page.parent[i], template.get(page.key[i])
        around[i] = parent if page.key[parent] in template else around[parent]
        outer[i] = around[i] if template.get(page.key[around[i]]) != own else outer[around[i]]
        if own is not None:
            found.setdefault(own, []).append((page.key[i], page.key[outer[i]]))
    places: dict[int, int | None] = {}
    for name, tokens in found.items():
        cycle = len(set(tokens))
        places[name] = digest(tokens[:cycle]) if tokens == tokens[:cycle] * (len(tokens) // cycle) else None
    return places


def candidate_classes(pages: DataFrame) -> DataFrame:
    """The equivalence classes of each host: ``host``, ``keys`` and ``classes``, the class of each key.

    Occurrence vectors are compared through a sum over pages that merges in any order, so no
    page list is ever gathered. Tokens on fewer than the required share of pages are
    dropped, which bounds a template by the tokens of a few pages.
    """

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [(host, number, key, times)
                    for host, number, text in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "_html")))
                    for key, times in Counter(read_page(text).key[1:]).items()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                names=["host", "page", "key", "times"])
        return count

    found = map_texts(pages.select("host", "page", "_html"), "_html", "host string, page long, key long, times long", make)
    vectors = found.groupBy("host", "key").agg(F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("all"))
    return (vectors.join(sizes, "host").where((F.col("pages") >= FIXED_PAGES) & (F.col("pages") >= TEMPLATE_SHARE * F.col("all")))
            .groupBy("host").agg(F.collect_list(F.struct("key", "vector")).alias("t"))
            .select("host", F.col("t.key").alias("keys"), F.col("t.vector").alias("classes")))


def fixed_slots(pages: DataFrame) -> DataFrame:
    """Per host, the slots after tokens of valid classes that hold the same text on all their pages, as ``fixed``.

    ``pages`` come with their host's candidate classes.
    """

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def look(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for host, text, keys, classes in zip(*(batch.column(c).to_pylist() for c in ("host", "_html", "keys", "classes"))):
                if not keys:
                    continue
                template, page = dict(zip(keys, classes)), read_page(text)
                rows += [(host, name, None, place, None) for name, place in class_places(page, template).items()]
                said: dict[int, list[str]] = {}
                for slot, (_, block) in zip(slots(page, template), page.blocks):
                    said.setdefault(slot, []).append(block)
                whole = digest(page.blocks)
                rows += [(host, template[slot if slot in template else ~slot], slot, digest(blocks), whole)
                         for slot, blocks in said.items() if slot in template or ~slot in template]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                              names=["host", "class", "slot", "said", "page"])
        return look

    seen = map_texts(pages.select("host", "_html", "keys", "classes"), "_html",
                     "host string, class long, slot long, said long, page long", make)
    same = (F.min("said") == F.max("said")) & (F.count("said") == F.count("*"))
    kept = (seen.groupBy("host", "class", "slot").agg(same.alias("same"), F.approx_count_distinct("page").alias("pages"))
            .where("same").checkpoint())
    valid = kept.where("slot is null").select("host", "class")
    return (kept.where(F.col("slot").isNotNull() & (F.col("pages") >= FIXED_PAGES)).join(valid, ["host", "class"], "left_semi")
            .groupBy("host").agg(F.collect_list("slot").alias("fixed")))


def with_hosts(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the columns of ``templates``, arrays of numbers for each host, to every page; null if its host has none.

    Templates go to the pages while they are small together. Otherwise both meet by host
    and part, so that a host with very many pages is no single task's work.
    """
    numbers = sum((F.size(c) for c in templates.columns if c != "host"), F.lit(0))
    if (templates.agg(F.sum(numbers)).first()[0] or 0) <= BROADCAST_NUMBERS:
        return pages.join(F.broadcast(templates), "host", "left")
    copies = templates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    return pages.withColumn("part", F.pmod("page", F.lit(HOST_PARTS))).join(copies, ["host", "part"], "left").drop("part")


def extract_main_text(df: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """The main text of every page: its blocks in page order, parted by empty lines.

    Returns ``key``, ``url``, ``text`` and ``n_chars``. A null or empty page has an empty
    text; a page without a host or whose host has no template is read by itself.
    """
    ship_package(df.sparkSession)
    checkpoint_root(df.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    pages = df.select(F.col(key).alias("_id"), F.col(url).alias("_url"), host.alias("host"),
                      F.coalesce(F.col(page), F.lit("")).alias("_html"), F.xxhash64(key, url).alias("page"))
    kinds = [df.schema[c].dataType.simpleString() for c in (key, url)]
    classes = candidate_classes(pages.where("host != ''")).checkpoint()
    fixed = fixed_slots(with_hosts(pages.where("host != ''"), classes)).join(classes, "host").checkpoint()

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = ["\n\n".join(main_blocks(text, dict(zip(keys or (), names or ())), frozenset(same or ())))
                     for text, keys, names, same in zip(*(batch.column(c).to_pylist() for c in ("_html", "keys", "classes", "fixed")))]
            return pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=[key, url, "text", "n_chars"])
        return extract

    joined = with_hosts(pages, fixed).select("_id", "_url", "_html", "keys", "classes", "fixed")
    return map_texts(joined, "_html", f"`{key}` {kinds[0]}, `{url}` {kinds[1]}, text string, n_chars long", make)
