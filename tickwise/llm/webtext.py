"""Main text of web pages, by wrapper induction over the pages of a host."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import small_batches, stage_table
from tickwise.sources.tables import read_table

# Pages of one host that a task handles together, about.
PAGES_TOGETHER = 256
# Clearly different pages of a host that others are aligned with, and those of them that must
# repeat a text of its template: so many, and such a share.
REFERENCES, LEAST_REPEATS, LEAST_SHARE = 8, 3, 0.75

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SECTIONS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
# Elements, roles and names in class or id of what surrounds an article.
LEFT_OUT_TAGS = {"script", "style", "noscript", "template", "head", "nav", "header", "footer", "aside", "form", "button", "select",
                 "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu"}
LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
LEFT_OUT_NAMES = re.compile(
    r"(^|[\s_-])(ads?|adverts?|advertisement|advertising|sponsor(ed)?|promo|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|share|social|comments?|disqus|login|signup|search)($|[\s_-]|\d)", re.I)
# These may themselves be a header within the article, with its headline.
ARTICLE = {"article", "main"}
HEADER_NAMES = re.compile(r"header|masthead|banner", re.I)
# Headings and paragraphs are left out only if a whole name says so: "share", but not "share-price".
PLAIN = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "td", "blockquote", "figcaption"}
# Open elements that a start tag closes, unless one of the others lies between.
CLOSES = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CLOSED_WITHIN = ("ul", "ol", "dl", "table", "div", "article", "section", "td")
# Plain markup: a text, a start or end tag, a script or style with its content, a comment or doctype.
ATTRIBUTES = r"""((?:[ \t\n]++[a-z][a-z0-9:_-]*+(?:="[^"]*+")?+)*+)"""
PLAIN_MARKUP = re.compile(
    rf"([^<]++)|<(?!(?:script|style)[^a-z0-9])([a-z][a-z0-9]*+){ATTRIBUTES}( ?/)?>|</([a-z][a-z0-9]*+)>"
    rf"|<(script|style){ATTRIBUTES}>(.*?)</\s*\6\s*>|<!--(?![>-])[^-]*+(?:-[^-]++)*+-->|<!doctype[^>]*+>", re.I | re.A | re.S)
ATTRIBUTE = re.compile(r"""([a-z][a-z0-9:_-]*+)(?:="([^"]*+)")?+""", re.I | re.A)
# Elements nested deeper become neighbours, as in browsers, which also bounds all recursion.
DEEPEST = 200


class Node:
    """An element; children are elements and texts in order."""

    __slots__ = ("tag", "names", "role", "children", "parent", "shape", "content", "depth", "beside")

    def __init__(self, tag: str, attributes: dict, parent: Node | None):
        self.tag, self.parent, self.children, self.shape, self.content, self.beside = tag, parent, [], None, None, None
        self.names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        self.role = attributes.get("role") or ""
        self.depth = parent.depth + 1 if parent else 0

    def left_out(self) -> bool:
        if self.beside is None:
            self.beside = self.lies_beside()
        return self.beside

    def lies_beside(self) -> bool:
        if self.tag in LEFT_OUT_TAGS:
            return not (self.tag == "header" and inside(self, ARTICLE))
        return self.role in LEFT_OUT_ROLES or self.tag not in ("html", "body", "article", "main") and self.telling_name()

    def telling_name(self) -> bool:
        """Whether a class or id names something beside the article. In it, a header holds the headline."""
        names = self.names.split() if self.names and LEFT_OUT_NAMES.search(self.names) else []
        if names and inside(self, ARTICLE):
            names = [n for n in names if not HEADER_NAMES.search(n)]
        if self.tag in PLAIN:
            names = [n for n in names if "-" not in n and "_" not in n]
        return any(LEFT_OUT_NAMES.search(n) for n in names)


def inside(node: Node, tags: set[str]) -> bool:
    while node := node.parent:
        if node.tag in tags:
            return True
    return False


class Builder(HTMLParser):
    """Builds the tree of a page; open elements are closed where HTML implies it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", {}, None)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in INLINE:
            self.leave(CLOSES.get(tag, ("p",)), CLOSED_WITHIN if tag != "td" else ("tr", "table"))
        parent = self.at if self.at.depth < DEEPEST else self.at.parent
        node = Node(tag, dict(attrs), parent)
        parent.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_endtag(self, tag):
        self.leave((tag,), ())

    def handle_data(self, data):
        self.at.children.append(data)

    def leave(self, tags, limits):
        node = self.at
        while node.parent and node.tag not in limits:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent


def parse(html: str) -> Node:
    """The tree of a page. Plain markup is split by one expression, which is faster; from the
    first thing it doesn't know on, the page is left to ``HTMLParser``."""
    builder, end = Builder(), 0
    while token := PLAIN_MARKUP.match(html, end):
        end = token.end()
        text, tag, attributes, closed, ended, raw, raw_attributes, code = token.groups()
        if text:
            builder.handle_data(unescape(text))
        elif tag:
            builder.handle_starttag(tag.lower(), attribute_list(attributes))
            if closed:
                builder.handle_endtag(tag.lower())
        elif ended:
            builder.handle_endtag(ended.lower())
        elif raw:
            builder.handle_starttag(raw.lower(), attribute_list(raw_attributes))
            if code:
                builder.handle_data(code)
            builder.handle_endtag(raw.lower())
    if end < len(html):
        builder.feed(html[end:])
        builder.close()
    return builder.root


def attribute_list(attributes: str) -> list[tuple[str, str]]:
    return [(name.lower(), unescape(value)) for name, value in ATTRIBUTE.findall(attributes)] if attributes else []


def shape(node) -> int:
    """Equal for subtrees with the same elements."""
    if isinstance(node, str):
        return 1
    if node.shape is None:
        node.shape = hash((node.tag, node.names, *map(shape, node.children)))
    return node.shape


def content(node) -> int:
    """Equal for subtrees with the same elements and texts."""
    if isinstance(node, str):
        return hash(node.strip())
    if node.content is None:
        node.content = hash((node.tag, node.names, *map(content, node.children)))
    return node.content


def kind(node) -> str:
    return "" if isinstance(node, str) else node.tag


def match(a: Node, b: Node, same: set[int], sized: bool = True) -> int:
    """Simple tree matching of two elements of one tag: the size of the largest matching that
    keeps order and parents. Adds to ``same`` the ids of texts of ``a`` that the matched text
    of ``b`` repeats, except those inside an article element. Unless the size is wanted,
    articles and what is left out anyway are matched with each other but not looked into."""
    x, y = a.children, b.children
    lo, end, most = 0, 0, min(len(x), len(y))
    # Children of equal shape at both ends match each other, those that repeat a last text
    # before all others; only the rest needs a table.
    while end < most and content(x[-1 - end]) == content(y[-1 - end]):
        end += 1
    while lo < most - end and shape(x[lo]) == shape(y[lo]):
        lo += 1
    while end < most - lo and shape(x[-1 - end]) == shape(y[-1 - end]):
        end += 1
    pairs = [*zip(x[:lo], y[:lo]), *zip(x[len(x) - end:], y[len(y) - end:])]
    pairs += aligned(x[lo:len(x) - end], y[lo:len(y) - end])
    size = 1
    for u, v in pairs:
        if isinstance(u, str):
            size += 1
            if u.strip() == v.strip():
                same.add(id(u))
        elif sized or u.tag not in ARTICLE and not u.left_out():
            size += match(u, v, set() if u.tag in ARTICLE else same, sized)
    return size


def aligned(x: list, y: list) -> list[tuple]:
    """The pairs of children in the heaviest order-preserving matching."""
    if not x or not y:
        return []
    if len(x) == len(y) == 1:
        return [(x[0], y[0])] if kind(x[0]) == kind(y[0]) else []
    weight = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    value = {}
    for i, u in enumerate(x):
        for j, v in enumerate(y):
            w = 0
            if kind(u) == kind(v):
                key = shape(u), shape(v)
                if key not in value:
                    value[key] = 1 if isinstance(u, str) else match(u, v, set())
                w = value[key]
            weight[i + 1][j + 1] = max(weight[i][j + 1], weight[i + 1][j], weight[i][j] + w if w else 0)
    out, i, j = [], len(x), len(y)
    while i and j:
        if weight[i][j] == weight[i - 1][j]:
            i -= 1
        elif weight[i][j] == weight[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((x[i], y[j]))
    return out


def text_size(node, template: set[int]) -> int:
    """Characters of the varying texts below a node, without what surrounds articles."""
    if isinstance(node, str):
        return 0 if id(node) in template else len(node.strip())
    return 0 if node.left_out() else sum(text_size(c, template) for c in node.children)


def content_root(root: Node, template: set[int]) -> Node:
    """The article element that holds nearly all varying text of the page, or else the whole page.

    Other sections are not singled out: a title or lead may stand beside the one with most text.
    """
    node, total = root, text_size(root, template)
    while total and node.tag not in ARTICLE:
        inner = [c for c in node.children if not isinstance(c, str) and c.tag in SECTIONS and text_size(c, template) >= 0.9 * total]
        if not inner:
            break
        node = inner[0]
    return node if node.tag in ARTICLE else root


def blocks(root: Node, template: set[int]) -> list[str]:
    """Texts of the blocks below ``root`` in page order, white space made single."""
    out, held = [], []

    def end():
        if text := " ".join("".join(held).split()):
            out.append(text)
        held.clear()

    def walk(node):
        for c in node.children:
            if isinstance(c, str):
                if id(c) not in template:
                    held.append(c)
            elif c.tag == "br":
                held.append(" ")
            elif not c.left_out():
                if c.tag not in INLINE:
                    end()
                walk(c)
                if c.tag not in INLINE:
                    end()

    walk(root)
    end()
    return out


class Page:
    """A parsed page with its texts as far as the page alone shows them."""

    def __init__(self, html: str):
        self.tree = parse(html)
        self.texts = blocks(content_root(self.tree, set()), set())
        # A hash of each text above its length, to compare pages by.
        self.marks = {zlib.crc32(t.encode()) << 20 | min(len(t), 0xFFFFF) for t in self.texts}


def clearly_different(a: set[int], b: set[int]) -> bool:
    """False for near copies: pages that share most texts of the smaller one, and most of its length."""
    shared = a & b
    length = lambda marks: sum(m & 0xFFFFF for m in marks)
    return 2 * len(shared) <= min(len(a), len(b)) or 2 * length(shared) <= min(length(a), length(b))


def different_pages(marks: list[set[int]]) -> list[int]:
    """Places of the first ``REFERENCES`` pages with text that are clearly different from each other."""
    chosen: list[int] = []
    for i, m in enumerate(marks):
        if len(chosen) < REFERENCES and m and all(clearly_different(m, marks[j]) for j in chosen):
            chosen.append(i)
    return chosen


def main_text(page: Page, references: list[Page]) -> str:
    """Main text of a page, given clearly different pages of its host.

    The page is aligned with those that are no near copies of it. Texts that nearly all of
    them repeat in the same place belong to the host's template; the others are content,
    unless their element is a menu, advert, form or the like. With fewer than
    ``LEAST_REPEATS`` such pages, a repeated text may be a coincidence and stays.
    """
    others = [r for r in references if clearly_different(page.marks, r.marks)]
    if len(others) < LEAST_REPEATS:
        return "\n\n".join(page.texts)
    repeats: Counter = Counter()
    for other in others:
        same: set[int] = set()
        match(page.tree, other.tree, same, sized=False)
        repeats.update(same)
    template = {t for t, n in repeats.items() if n >= max(LEAST_REPEATS, LEAST_SHARE * len(others))}
    return "\n\n".join(blocks(content_root(page.tree, template), template) if template else page.texts)


def main_texts(pages: list[str]) -> list[str]:
    """Main text of each of some pages of one host."""
    read = [Page(p) for p in pages]
    references = [read[i] for i in different_pages([p.marks for p in read])]
    return [main_text(p, references) for p in read]


def choose_references(table: pa.Table) -> pa.Table:
    """The rows of ``table`` (``key``, ``marks``) that are clearly different from each other, the first by key."""
    table = table.sort_by("key")
    return table.take(pa.array(different_pages([set(m) for m in table["marks"].to_pylist()]), pa.int64()))


def host_references(marked: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, key)`` of the pages that the others of each of ``hosts`` are aligned with.

    They are chosen from all pages of the host, first within buckets that depend on the pages
    alone, so neither the tasks nor the order of the rows matter.
    """
    found = marked.where(F.size("marks") > 0).select("host", "key", "marks").dropDuplicates(["host", "key"]).join(hosts, "host")
    kind = "host string, bucket long, key long, marks array<long>"
    found = found.select("host", F.pmod("key", "parts").alias("bucket"), "key", "marks").groupBy("host", "bucket").applyInArrow(choose_references, kind)
    return found.groupBy("host").applyInArrow(choose_references, kind).select("host", "key")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` per page: its article, blocks joined by an empty line.

    Every page is aligned with the clearly different pages of its host, wherever they lie.
    These are chosen by hashes of their texts; after that each page travels once. NULL and
    empty pages, and pages without an article, have an empty text. A NULL or odd url counts
    as a host of its own. Repeated rows are all returned.
    """
    small_batches(pages.sparkSession)
    types = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^/]*//([^/?#]*)", 1)).alias("host"))
    rows = rows.withColumn("key", F.xxhash64("html"))

    def mark(batches):
        for batch in batches:
            marks = [list(Page(h).marks) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks, pa.list_(pa.int64()))], ["host", "key", "marks"])

    marked = stage_table(spread_for_cpu(rows.select("host", "key", "html")).mapInArrow(mark, "host string, key long, marks array<long>"), "page-marks")
    hosts = stage_table(marked.groupBy("host").agg(F.ceil(F.count("*") / PAGES_TOGETHER).alias("parts")), "page-hosts")
    chosen = stage_table(host_references(marked, hosts), "page-references")
    references = rows.join(chosen, ["host", "key"]).dropDuplicates(["host", "key"]).join(hosts, "host").select(
        "host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("own"),
        F.lit(None).cast(types[0]).alias("id"), F.lit(None).cast(types[1]).alias("url"), "html")
    # Dealt by a running number, so that repeated rows spread too.
    dealt = rows.withColumn("n", F.xxhash64(F.monotonically_increasing_id())).join(hosts, "host").select(
        "host", F.pmod("n", "parts").alias("part"), F.lit(True).alias("own"), "id", "url", "html")
    together = dealt.union(references).repartition("host", "part").sortWithinPartitions("host", "part", "own")

    def align(batches):
        at, known = None, []
        for batch in batches:
            texts, places = [], []
            for i, (host, part, own, html) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 5)))):
                if at != (host, part):
                    at, known = (host, part), []
                if own:
                    texts.append(main_text(Page(html), known))
                    places.append(i)
                else:
                    known.append(Page(html))
            rest = batch.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([rest.column(3), rest.column(4), pa.array(texts, pa.string())], ["id", "url", "text"])

    return together.mapInArrow(align, f"id {types[0]}, url {types[1]}, text string").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
