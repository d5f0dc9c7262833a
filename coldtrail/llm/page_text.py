"""The main text of web pages, without the parts that a site repeats around it.

Every element's subtree gets a hash, and Spark counts in how many pages of a host each hash
occurs.  Subtrees that recur across many pages of their host are the site's template and are
deleted; what remains is the page's own text.

Two things keep an article whole.  Copies of an article count once, so a passage does not
become template by being copied.  And beside an ``article`` or ``main`` element, which holds
the text by definition, subtrees are hashed without their words: a menu or an advert has the
same shape on every page, whatever it says there.  Parts that say what they are (``nav``,
``class="cookie-notice"``) also go on hosts with too few pages to count anything.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coldtrail.session import cut_lineage

MIN_PAGES = 5        # a template part occurs in so many different pages of its host at least,
MIN_SHARE = 0.2      # and in this share of them

SPREAD = 32          # places that the pages of one host are dealt to

# Elements within a line of text; every other element starts a block of its own.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark optgroup option q s samp small "
                   "span strike strong sub sup td th time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT = frozenset("button canvas datalist iframe math noscript object script select style svg template textarea "
                   "title".split())
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
                            .split())
# Words in class names and ids by which pages call their menus, notices, adverts and comments.
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split())
PROSE = frozenset("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody tr ul".split())
TEXT_ROOTS = frozenset(["article", "main"])
PAGE = frozenset(["html", "head", "body"])
SIBLINGS = frozenset(["dd", "dt", "li", "tr"])       # each closes the one before it
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    """An open element: what it is, and the hashes of what it holds so far."""
    __slots__ = ("tag", "names", "start", "stop", "shape", "exact", "named", "root", "holds_root", "inside", "links",
                 "shapes", "hashes")

    def __init__(self, tag: str, attrs: list, start: int, parent: _Element | None):
        self.tag, self.start = tag, start
        self.names, role = _names(attrs)
        self.inside = parent is not None and (parent.inside or parent.root)
        furniture = _is_furniture(self.names, role) or tag in FURNITURE and not (tag == "header" and self.inside)
        self.named = parent is not None and parent.named or furniture and tag not in PAGE
        self.root = not (self.named or self.inside) and (tag in TEXT_ROOTS or role in TEXT_ROOTS)
        self.holds_root, self.links = self.root, False
        self.shapes, self.hashes = [], []


def _names(attrs: list) -> tuple[str, str]:
    found = dict(attrs)
    return f"{found.get('class') or ''} {found.get('id') or ''}".strip(), (found.get("role") or "").lower()


def _is_furniture(names: str, role: str) -> bool:
    return role in FURNITURE_ROLES or any(w.lower() in FURNITURE_NAMES for w in NAME_WORD.findall(names))


class _Page(HTMLParser):
    """Text blocks of a page in order, and its elements as ranges of blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.line = [], []
        self.open, self.elements = [], []
        # While muted, text is ignored: the muting tag, how deep it is nested, and the open elements it lies in.
        self.muted, self.depth, self.level = None, 0, 0

    def end_block(self):
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.blocks.append(text)
            if self.open:
                self.open[-1].hashes.append(text)

    def finish(self):
        self.close()
        self.end_block()
        while self.open:
            self.pop()

    def pop(self):
        e = self.open.pop()
        e.stop = len(self.blocks)
        head = f"{e.tag} {e.names}"
        e.shape = xxh64_intdigest(f"{head}({','.join(map(str, e.shapes))})")
        e.exact = xxh64_intdigest(f"{head}({chr(0).join(map(str, e.hashes))})")
        if self.open:
            above = self.open[-1]
            if not above.shapes or above.shapes[-1] != e.shape:      # a run of equal shapes counts once
                above.shapes.append(e.shape)
            above.hashes.append(e.exact)
            above.holds_root |= e.holds_root
            above.links |= e.links
        if len(self.open) < self.level:
            self.muted = None                    # never closed: it ends with the element around it
        if e.stop > e.start:
            self.elements.append(e)

    def close_to(self, tag: str, barrier: tuple = ()):
        """Close the innermost open ``tag`` and all in it, unless one of ``barrier`` is in between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                while len(self.open) > at:
                    self.pop()
                return
            if self.open[at].tag in barrier:
                return

    def handle_starttag(self, tag, attrs):
        if tag in INLINE or tag in SILENT:
            if tag in ("br", "td", "th"):
                self.line.append(" ")
            if tag == "a" and self.open:
                self.open[-1].links = True
            if self.muted is not None:
                self.depth += tag == self.muted
            elif tag not in VOID and (tag in SILENT or attrs and _is_furniture(*_names(attrs))):
                self.muted, self.depth, self.level = tag, 1, len(self.open)
            return
        self.end_block()
        if self.muted not in SILENT:
            self.close_to("p", ("table",))
        if tag in SIBLINGS:
            self.close_to(tag, ("ul", "ol", "dl", "table"))
        if tag == "body":
            self.close_to("head")
        if tag not in VOID:
            self.open.append(_Element(tag, attrs, len(self.blocks), self.open[-1] if self.open else None))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)              # as in <svg/>; elsewhere browsers ignore the slash

    def handle_endtag(self, tag):
        if tag in INLINE or tag in SILENT:
            if tag == self.muted:
                self.depth -= 1
                if not self.depth:
                    self.muted = None
        elif tag not in PAGE:
            self.end_block()
            self.close_to(tag)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)       # as in <![if IE]>

    def handle_data(self, data):
        if self.muted is None:
            self.line.append(data)


def parse_page(html: str | None) -> tuple[list[str], list[dict], int]:
    """Text blocks; the subtrees that may be template, as ranges of blocks with their hash and
    whether their name alone condemns them; and a hash of the page's own text, by which copies are known."""
    page = _Page()
    page.feed(html or "")
    page.finish()
    has_root = any(e.root for e in page.elements)
    parts, gone = [], set()
    for e in page.elements:
        if e.holds_root or e.tag in PAGE:
            continue
        if e.named:
            gone.update(range(e.start, e.stop))
        elif e.inside and (e.tag in PROSE or not e.links):
            continue        # inside the text only link boxes can be template: prose stays however often it recurs
        by_shape = e.named or has_root and not e.inside and e.tag != "h1"
        parts.append({"key": (e.shape if by_shape else e.exact) - (1 << 63), "named": e.named,
                      "start": e.start, "stop": e.stop})
    text = {i for e in page.elements if e.root for i in range(e.start, e.stop)} if has_root else range(len(page.blocks))
    own = "\n".join(b for i, b in enumerate(page.blocks) if i in text and i not in gone)
    return page.blocks, parts, xxh64_intdigest(own) - (1 << 63)


PARSED = "page_id bigint, url string, blocks array<string>, " \
         "parts array<struct<key: bigint, named: boolean, start: int, stop: int>>, own bigint"
_PART = pa.struct([("key", pa.int64()), ("named", pa.bool_()), ("start", pa.int32()), ("stop", pa.int32())])


def _parse(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 200):          # few pages at a time, however many a batch holds
            some = batch.slice(at, 200)
            blocks, parts, own = zip(*[parse_page(html.as_py()) for html in some.column(2)])
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(1), pa.array(blocks, pa.list_(pa.string())),
                 pa.array(parts, pa.list_(_PART)), pa.array(own, pa.int64())], ["page_id", "url", "blocks", "parts", "own"])


def host_of(url: Column) -> Column:
    """The host in a web address, in lower case; '' if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]*://(?:[^@/?#]*@)?([^:/?#]*)", 1)), F.lit(""))


def template_parts(parsed: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``host, template``: the hashes of each host's template parts.

    A host's list is short: at most ``1 / min_share`` times the parts of its average page.
    All counts are aggregates, so a host with most of the pages is still many tasks' work.
    """
    page = F.lit(0).cast("bigint")               # this key counts the host's different pages
    keys = F.array_distinct(F.concat(F.array(page), F.col("parts.key")))
    counts = cut_lineage(parsed.where("host <> ''").select("host", "own", F.explode(keys).alias("key")).distinct()
                         .groupBy("host", "key").agg(F.count("*").alias("found")).where(F.col("found") >= min_pages))
    pages = counts.where("key = 0").select("host", F.col("found").alias("pages"))
    return (counts.where("key <> 0").join(pages, "host").where(F.col("found") >= min_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("key").alias("template")))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The text of each row of ``pages`` (``page_id, url, html``), with its length in code points.

    White space within a block becomes one space, and blocks are joined by a line break in page
    order.  A null or empty ``html``, or one that holds nothing but template, gives an empty
    text.  Repeated rows give repeated results; pages without a host are judged by names
    alone; broken markup is read as browsers read it; very long pages are read whole.  Other columns of
    ``pages`` are ignored, and an empty table gives an empty result.
    """
    parsed = (pages.select("page_id", "url", "html").mapInArrow(_parse, PARSED)
              .withColumn("host", host_of(F.col("url"))))
    # Each host's list goes to several places, so that the pages of a large host need not meet in one.
    spread = F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>")
    templates = template_parts(parsed, min_pages, min_share).withColumn("place", F.explode(spread))
    found = (parsed.withColumn("place", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("bigint"))
             .join(templates, ["host", "place"], "left"))
    cut = F.filter("parts", lambda p: p["named"] | F.coalesce(F.array_contains("template", p["key"]), F.lit(False)))
    kept = F.filter("blocks", lambda b, i: ~F.exists("cut", lambda p: (p["start"] <= i) & (i < p["stop"])))
    return (found.withColumn("cut", cut).select("page_id", "url", F.array_join(kept, "\n").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
