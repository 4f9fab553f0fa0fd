"""Extract the main text of web pages by agreement among a host's pages.

Pages of one host share a template, so the container that holds the article has
the same place on most of them:

1. each page scores its containers (much text, few links) and names the best by
   a generalised path of tags and classes;
2. the pages of a host vote, and the path with most support wins;
3. every page is read again, taking the text below the winning path. A page
   without that container, or with more text around it, keeps its own best one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import map_texts, read, store

# Comments, declarations, elements whose content is no markup, whole graphics and controls, then
# tags (quoted attribute values may hold ">"). A graphic or control that closes itself, or is never
# closed before the next of its kind, counts as a mere tag: what follows is not its content.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(svg|select|button|object|math)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?<!/)>(?:(?!<\2\b).)*?</\2\s*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = frozenset("html body div article section main nav header footer aside form ul ol dl table tr td th figure dialog details".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("nav footer aside form dialog".split())
HEADINGS = frozenset("h1 h2 h3".split())
# Classes, ids and roles of what is not part of the article. The whole name must consist of such
# words and of words for place or shape: "site-header" does, "has-sidebar" and "entry-header" do not.
ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|nav|navbar|navigation|menu|breadcrumbs?"
    r"|header|masthead|footer|sidebar|comments?|disqus|respond|replies|share|sharing|social|related|recommended|widget|pagination|pager|complementary|contentinfo)"
)
PLACE_WORD = r"(?:site|global|top|bottom|left|right|main|primary|secondary|bar|box|block|area|wrapper|wrap|container|inner|list|links?|icons?|buttons?|form|posts?|articles?|thread|section|\d+)"
ASIDE_NAME = re.compile(rf"(?:{PLACE_WORD}[-_]+)*{ASIDE_WORD}(?:[-_]+(?:{ASIDE_WORD}|{PLACE_WORD}))*", re.I)
ENTRY_NAME = re.compile(r"(?:^|\s)(?:entry|post|article|story)[-_]", re.I)


class Container:
    """An element that can hold the article; ``links`` counts the text of blocks that hold only links."""

    __slots__ = ("aside", "counts", "links", "path", "size", "tag", "text", "upper")

    def __init__(self, tag: str, path: str, aside: bool, upper: Container | None):
        self.tag, self.path, self.aside, self.upper = tag, path, aside, upper
        self.size = self.links = 0
        self.text: list[str] = []
        # Characters outside links, ``main``, ``article`` and headings, first of its own, then of all below it.
        self.counts = [0, int(tag == "main"), int(tag == "article"), 0]


def is_aside(tag: str, names: list[tuple[str, str]], upper: Container) -> bool:
    """Whether tag or names speak against an element being part of the article."""
    if tag in ("html", "body", "article", "main"):
        return False
    inside = "article" in upper.path or "/main" in upper.path
    if tag == "header" and (inside or any(ENTRY_NAME.search(name) for _, name in names)):
        return False  # holds the title
    if tag in ASIDE or tag == "header":
        return True
    # Sections of an article have ids made from their headings.
    return any(ASIDE_NAME.fullmatch(word) for kind, name in names if not (inside and tag == "section" and kind.lower() == "id") for word in name.split())


def free_articles(found: list[Container]) -> None:
    """Take the mark of page furniture from elements that stand around the article.

    Such an element holds the only ``main`` or articles of the page, or most of its
    text outside links while no heading stands elsewhere. Long comments or a side
    column next to a short article keep their mark.
    """
    for c in reversed(found[1:]):
        c.upper.counts = [a + b for a, b in zip(c.upper.counts, c.counts, strict=True)]

    def outermost() -> tuple[list[Container], list[int]]:
        hidden, marked, rest = set(), [], found[0].counts
        for c in found[1:]:
            if c.aside or id(c.upper) in hidden:
                hidden.add(id(c))
                if id(c.upper) not in hidden:
                    marked.append(c)
                    rest = [a - b for a, b in zip(rest, c.counts, strict=True)]
        return marked, rest

    while True:
        marked, (_, mains, articles, headings) = outermost()
        for c in marked:
            size, own_mains, own_articles, own_headings = c.counts
            most = 2 * size > found[0].counts[0]
            if not mains and (own_mains or (not articles and (most or own_articles) and (not headings or (most and own_articles and own_headings)))):
                c.aside = False
                break
        else:
            return


def read_containers(page: str) -> list[Container]:
    """Containers of a page in document order; each has the readable text below it, in pieces.

    Line breaks between pieces mark where blocks begin. Elements that are never
    closed end with the one around them.
    """
    top = Container("", "", False, None)
    found, pieces, at, inner, link = [top], [], 0, top, 0
    block, sizes = [], [0, 0, 0]  # text since the last line break; its characters outside and in links, and whether words are outside

    def add(text: str) -> None:
        block.append(text)
        if not text.isspace():
            sizes[link] += len(text) - text.count(" ")
            sizes[2] = sizes[2] or (not link and (len(text) > 200 or any(map(str.isalnum, html.unescape(text)))))

    def end_block(heading: bool = False) -> None:
        size = sum(sizes[:2])
        # Only links, with spaces and ornaments between them; a title may link to its own page.
        only_links = not heading and not sizes[2]
        pieces.append((inner, "".join(block) + "\n", size, size * only_links))
        inner.counts[0] += sizes[0]
        block.clear()
        sizes[:] = 0, 0, 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        closes, tag = m[3], (m[4] or "").lower()
        if tag == "a":
            link = 0 if closes else 1
        if tag in INLINE or not (tag or m[1] or m[2]):
            continue
        end_block(tag in ("h1", "h2"))
        inner.counts[3] += tag in HEADINGS and not closes
        if tag not in CONTAINERS:
            continue
        if not closes:
            names = [(kind, a or b or c) for kind, a, b, c in NAMES.findall(m[5])]
            classes = ".".join(sorted(set(re.sub(r"\d+", "", " ".join(name for _, name in names).lower()).split())))
            inner = Container(tag, f"{inner.path}/{tag}{'.' * bool(classes)}{classes}", is_aside(tag, names, inner), inner)
            found.append(inner)
        else:
            box = inner
            while box.upper and box.tag != tag:
                box = box.upper
            if box.upper:
                inner = box.upper
    if at < len(page):
        add(page[at:])
    end_block()

    if any(c.aside for c in found):
        free_articles(found)
        for c in found[1:]:
            c.aside = c.aside or c.upper.aside
    for box, text, size, linked in pieces:
        if not box.aside:
            while box:
                box.text.append(text)
                box.size += size
                box.links += linked
                box = box.upper
    return found


def best_container(found: list[Container]) -> Container:
    """The container with most text outside lists of links.

    An inner one is taken instead only if it leaves out nothing but such lists.
    """
    value = lambda c: (c.size - c.links) * (1.2 if c.tag in ("article", "main") else 1.0)
    best = max(found, key=value)
    if value(best) <= 0:
        return found[0]
    return [c for c in found if c.size - c.links == best.size - best.links and is_below(c, best)][-1]


def is_below(c: Container | None, outer: Container) -> bool:
    """Whether a container is ``outer`` or stands in it."""
    while c and c is not outer:
        c = c.upper
    return c is outer


def article_text(found: list[Container], path: str | None) -> str:
    """Text below the containers with this path, or below the page's own best one.

    The own one also counts if it stands around them and has more text outside
    lists of links, so a page that differs from its host's others stays whole.
    """
    own = best_container(found)
    chosen = [c for c in found if c.path == path and c.size] if path else []
    if not chosen or (all(is_below(c, own) for c in chosen) and sum(c.size - c.links for c in chosen) < own.size - own.links):
        chosen = [own]
    return clean([t for c in chosen for t in [*c.text, "\n"]])


def clean(pieces: list[str]) -> str:
    """Character references decoded and all white space turned into single spaces."""
    return " ".join(html.unescape("".join(pieces)).split())


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def vote_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's votes: pages and text behind every host's paths."""
    votes: dict[tuple[str, str], list[int]] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            best = best_container(read_containers(page))
            if best.path:
                vote = votes.setdefault((host, best.path), [0, 0])
                vote[0] += 1
                vote[1] += best.size
    hosts, paths = zip(*votes, strict=True) if votes else ((), ())
    counts = [pa.array([v[i] for v in votes.values()], pa.int64()) for i in (0, 1)]
    yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), *counts], ["host", "path", "pages", "size"])


def extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text below the winning path of each page's host."""
    for incoming in batches:
        for at in range(0, incoming.num_rows, 500):
            part = incoming.slice(at, 500)
            texts = []
            for page, path in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                texts.append(article_text(read_containers(page), path))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, broadcast_hosts: int = 1_000_000) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Blocks are joined in page order
    by one space. A null or empty page gives an empty text; pages without a host
    vote together; repeated rows give one row each. Winning paths (one per host)
    are broadcast while there are at most ``broadcast_hosts``, else joined by host.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    votes = map_texts(rows.select("host", "html"), vote_paths, "host string, path string, pages long, size long")
    votes = votes.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("size").alias("size"))
    winners = store(votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "size", "path")).alias("path")))
    if winners.count() <= broadcast_hosts:
        winners = F.broadcast(winners)
    return map_texts(rows.join(winners, "host", "left").select("page_id", "url", "html", "path"), extract_pages, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
