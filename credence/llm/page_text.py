"""Main text of web pages by a vote of each host's pages.

Pages of one host mostly share a template.  Each page names the container that
holds its article, as a path of tags and classes without numbers.  The path
that most pages of a host name wins, and the text is taken from there again, so
that a page with a long menu or a short article follows its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credence.llm.texts import slices
from credence.session import stored
from credence.sources.tables import table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
DROPPED = frozenset("""
    head title script style noscript template svg iframe object canvas audio video
    nav footer aside button select textarea dialog menu
""".split())
#: All that a head can hold; anything else ends a head left open.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Elements that hold other blocks; a path is made of these.
CONTAINERS = frozenset("html body main article section div td center header".split())
INLINE = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var
""".split())
#: Elements that by their tag hold the main text.
SECTIONS = frozenset(["main", "article"])
#: Words in a class, id or role that mark page furniture and reader comments.
FURNITURE = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter
    notice popup promo recommended related search share sharing sidebar signup social sponsor
    sponsored subscribe subscription widget
""".split())
COMMENTS = frozenset(["comment", "comments", "disqus"])
#: Words that say nothing of the content of an element, in names such as ad-slot.
NEUTRAL = frozenset("""
    area aside bar block bottom box button buttons container content group inline inner item items left
    links list module panel right section slot top unit wrap wrapper
""".split())
#: Names such as has-sidebar tell of a page's layout, not of the element itself.
LAYOUT = re.compile(r"(?<![\w-])(?:has|with|no|without)[-_][\w-]*")
#: An element that may stay open ends where one of these begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


class Block(NamedTuple):
    """Text of one block, the number of its container's path and of the
    doubtful element around it.

    ``links`` tells that at least half of the text is links.
    """

    text: str
    path: int
    doubt: int
    heading: bool
    links: bool


@dataclass
class Doubt:
    """An element that is page furniture, unless the whole page tells otherwise.

    ``above`` is the doubtful element around it, and ``header`` the path around
    a header.  ``plain`` tells that nothing speaks for the element itself.
    ``title`` tells that it holds any title or article, ``main`` that it holds
    main or an article's title, and ``menu`` that it holds a menu.
    """

    above: int
    plain: bool = False
    header: int | None = None
    title: bool = False
    main: bool = False
    menu: bool = False
    size: int = 0
    linked: int = 0


class _Element(NamedTuple):
    """An open element; all but ``tag`` also holds for the elements in it."""

    tag: str = ""
    dropped: bool = False
    path: int = 0
    doubt: int = 0
    heading: bool = False
    linked: bool = False
    named: bool = False
    in_head: bool = False
    in_article: bool = False


def furniture_words(names: str) -> tuple[set[str], bool]:
    """Words of a class, id and role that mark furniture, and whether one of the
    names says nothing else."""
    found, plain = set(), False
    for name in LAYOUT.sub(" ", names).split():
        words = set(re.findall("[a-z]+", name))
        found |= FURNITURE & words
        plain |= bool(FURNITURE & words) and words <= FURNITURE | NEUTRAL
    return found, plain


class Page(HTMLParser):
    """A page as text blocks, without furniture.

    Containers with equal tags and classes on the way to them share a path.  A
    path is held as the number of the path above it and its last part, and
    doubtful elements refer to the one around them in the same way, so time and
    memory are linear in the page, however deep its markup.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.above, self.part, self.depth = [0], ["body"], [0]
        self.numbers: dict[tuple[int, str], int] = {}
        self.doubts = [Doubt(0)]
        self.menus: set[int] = set()
        self.open: list[_Element] = []
        self.tags = Counter()
        self.words: list[str] = []
        self.linked = self.named = 0
        self.feed(html)
        self.close()
        self._flush()
        self._drop_furniture()

    def _over(self) -> _Element:
        return self.open[-1] if self.open else _Element()

    def _flush(self) -> None:
        text = " ".join("".join(self.words).split())
        # A block goes if all of it is in inline elements named like furniture.
        if text and self.named < len(text) - text.count(" "):
            over = self._over()
            self.blocks.append(Block(text, over.path, over.doubt, over.heading, 2 * self.linked >= len(text)))
        self.words.clear()
        self.linked = self.named = 0

    def _close(self, at: int) -> None:
        closed = self.open[at:]
        if any(over.tag not in INLINE for over in closed):
            self._flush()
        self.tags.subtract(over.tag for over in closed)
        del self.open[at:]

    def _close_tag(self, tag: str) -> None:
        if self.tags[tag] > 0:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self._close(at)

    def _close_before(self, tag: str) -> None:
        """A new block ends an open paragraph, or an open item of its kind."""
        for at in range(len(self.open) - 1, -1, -1):
            over = self.open[at].tag
            if over == "p" or tag in CLOSED_BY.get(over, ()):
                self._close(at)
                return
            if over not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        over = self._over()
        if over.in_head and (tag == "body" or over.tag == "head" and tag not in IN_HEAD):
            self._close_tag("head")
        if tag not in INLINE:
            self._flush()
            self._close_before(tag)
        over = self._over()
        named = dict(attrs)
        path, doubt, inline_furniture = over.path, over.doubt, over.named
        if tag == "nav":
            self.menus.add(path)
            self.doubts[doubt].menu = True
        dropped = over.dropped or tag in DROPPED or "hidden" in named
        if not dropped:
            names = " ".join(named.get(key) or "" for key in ("class", "id", "role")).lower()
            words, plain = furniture_words(names)
            if tag in ("html", "body", "main"):
                words = set()
            elif tag == "article":
                words &= COMMENTS
            header = (tag == "header" or "header" in names.split()) and not over.in_article
            if tag in INLINE:
                inline_furniture |= bool(words)
            else:
                if tag in SECTIONS and not words or tag == "h1":
                    self.doubts[doubt].title = True
                    self.doubts[doubt].main |= tag == "main" or tag == "h1" and over.in_article
                if words or header or tag == "form":
                    # Within an article, a name that also tells of its content is weak evidence.
                    plain |= not over.in_article or tag == "form" or bool(words & COMMENTS)
                    self.doubts.append(Doubt(doubt, plain, over.path if header else None))
                    doubt = len(self.doubts) - 1
        if tag in CONTAINERS:
            classes = sorted(re.sub(r"\d+", "#", (named.get("class") or "").lower().replace(">", "")).split())
            path = self._path(path, ".".join([tag, *classes]))
        self.tags[tag] += 1
        self.open.append(_Element(
            tag, dropped, path, doubt, tag == "h1" or over.heading and tag in INLINE, over.linked or tag == "a",
            inline_furniture, over.in_head or tag == "head", over.in_article or tag in SECTIONS))

    def _path(self, above: int, part: str) -> int:
        number = self.numbers.setdefault((above, part), len(self.part))
        if number == len(self.part):
            self.above.append(above)
            self.part.append(part)
            self.depth.append(self.depth[above] + 1)
        return number

    def handle_endtag(self, tag: str) -> None:
        self._close_tag(tag)

    def handle_data(self, data: str) -> None:
        if self._over().tag == "head" and data.strip():
            self._close_tag("head")
        over = self._over()
        if not over.dropped:
            self.words.append(data)
            if over.linked:
                self.linked += len(data)
            if over.named:
                self.named += len("".join(data.split()))

    def _drop_furniture(self) -> None:
        """Keep the blocks that lie in no furniture.

        A doubtful element is a wrapper of the article if it holds main or an
        article's title, or if it holds any title or article and as much text as
        is kept without it; the largest are looked at first.  A header has to
        hold the page's only title, in a container that has no menu.  In an
        article, an element whose name is weak evidence goes only if it is
        mostly links.
        """
        doubts, own = self.doubts, Counter()
        in_header = [False] * len(doubts)
        for number, doubt in enumerate(doubts):
            in_header[number] = doubt.header is not None or in_header[doubt.above]
        for block in self.blocks:
            own[block.doubt] += len(block.text)
            doubts[block.doubt].linked += len(block.text) * block.links
        inside: list[list[int]] = [[] for _ in doubts]
        for number in range(len(doubts) - 1, -1, -1):
            doubt = doubts[number]
            doubt.size += own[number]
            if number:
                above = doubts[doubt.above]
                above.size += doubt.size
                above.linked += doubt.linked
                above.title |= doubt.title
                above.main |= doubt.main
                above.menu |= doubt.menu
                inside[doubt.above].append(number)
        free_title = any(block.heading and not in_header[block.doubt] for block in self.blocks)

        def is_wrapper(doubt: Doubt) -> bool:
            if doubt.header is not None:
                return (doubt.title and not free_title and not doubt.menu and doubt.header not in self.menus
                        and self.part[doubt.header].split(".")[0] not in ("html", "body"))
            return doubt.main or not doubt.plain and 2 * doubt.linked < doubt.size

        wrappers = {number for number, doubt in enumerate(doubts) if not number or is_wrapper(doubt)}
        kept, total = set(), 0

        def keep(number: int) -> int:
            """Text that is kept once this element is known to be a wrapper."""
            found, waiting = 0, [number]
            while waiting:
                number = waiting.pop()
                kept.add(number)
                found += own[number]
                waiting += wrappers.intersection(inside[number])
            return found

        total = keep(0)
        likely = [number for number, doubt in enumerate(doubts)
                  if doubt.title and doubt.header is None and number not in wrappers]
        for number in sorted(likely, key=lambda n: (-doubts[n].size, n)):
            if doubts[number].size < total:
                break
            wrappers.add(number)
            if doubts[number].above in kept:
                total += keep(number)
        self.blocks = [block for block in self.blocks if block.doubt in kept]

    def under(self, path: int) -> list[Block]:
        """The blocks in the containers of one path."""
        held = [False] * len(self.part)
        for number, above in enumerate(self.above):
            held[number] = number == path or number > 0 and held[above]
        return [block for block in self.blocks if held[block.path]]

    def name(self, path: int) -> str:
        """Tags and classes on the way to a path, the same on all pages."""
        parts = [self.part[path]]
        while path:
            path = self.above[path]
            parts.append(self.part[path])
        return ">".join(reversed(parts))

    def find(self, name: str) -> int | None:
        """The path of that name, if the page has it."""
        path: int | None = 0
        for part in name.split(">")[1:]:
            path = self.numbers.get((path, part))
            if path is None:
                return None
        return path

    def article(self) -> int | None:
        """The innermost path around all blocks of the article.

        Lists of links and copyright lines don't count.  Where main or article
        holds the title, or half of the text of a page without one, nothing
        outside counts, and all that it holds belongs to the article.
        """
        body = [b for b in self.blocks if not b.links and not b.text.startswith("©")] or self.blocks
        if not body:
            return None
        sections = [n for n, part in enumerate(self.part) if part.split(".")[0] in SECTIONS]
        titles = [b for b in body if b.heading]
        held = self._sums((block.path, 1) for block in titles) if titles \
            else self._sums((block.path, 2 * len(block.text)) for block in body)
        least = 1 if titles else sum(len(block.text) for block in body)
        sections = [n for n in sections if held[n] >= least]
        if sections:
            outer = min(sections, key=lambda n: (self.depth[n], self.part[n], n))
            within = set(self.under(outer))
            body = [block for block in body if block in within]
        count = self._sums((block.path, 1) for block in body)
        common = [n for n in sections or range(len(self.part)) if count[n] == len(body)]
        return max(common, key=self.depth.__getitem__, default=0)

    def _sums(self, sizes: Iterable[tuple[int, int]]) -> list[int]:
        """The sum over all that lies under each path."""
        sums = [0] * len(self.part)
        for path, size in sizes:
            sums[path] += size
        for number in range(len(sums) - 1, 0, -1):
            sums[self.above[number]] += sums[number]
        return sums


def article_path(html: str) -> str | None:
    """Name of the path that holds a page's article; None for a page without text."""
    page = Page(html)
    path = page.article()
    return None if path is None else page.name(path)


def page_text(html: str, path: str | None = None) -> str:
    """Blocks under a path, one line each; under the page's own if it has none there."""
    page = Page(html)
    number = page.find(path) if path is not None else None
    blocks = page.under(number) if number is not None else []
    if not blocks and page.blocks:
        blocks = page.under(page.article())
    return "\n".join(block.text for block in blocks)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning article path of each host: host and path."""
    def vote(batches):
        for batch in slices(batches, "html"):
            paths = [article_path(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())],
                                             ["host", "path"])

    votes = (pages.select("host", "html").mapInArrow(vote, "host string, path string")
             .where("path IS NOT NULL").groupBy("host", "path").count())
    # One row for each path that a host's pages name.
    best = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return votes.withColumn("place", F.row_number().over(best)).where("place = 1").select("host", "path")


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each page; the text is empty if there is none.

    A missing page counts as empty.  Pages without a host vote together, and
    repeated rows each vote and get their text.  Pages may be of any length, and
    their markup may be broken.  Columns other than page_id, url and html are
    ignored.
    """
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://([^/?#]*)", 1)),
                                   F.lit("")).alias("host"))
    # Stored, so that Spark knows its size and can choose how to join it.
    winners = stored(host_paths(read), "host-paths")

    def extract(batches):
        for batch in slices(batches, "html"):
            texts = [page_text(html, path) for html, path in
                     zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    key = pages.schema["page_id"].dataType.simpleString()
    return (read.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(extract, f"page_id {key}, url string, text string"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
