"""Main text of web pages, by wrappers induced from pages of the same host.

Every page becomes a tree of all its block elements, menus and footers included,
in which neighbours of the same kind (paragraphs, list items) count as one
repeating node.  The trees of a host's pages are aligned by simple tree matching
and merged into a template that knows, for each node, on how many pages it stands
and which of its texts all of these pages share.  Shared texts are the host's
furniture, whatever their elements are called; the rest are slots for content.
A page is then aligned with its host's template.

What the markup itself declares is a hint for texts that vary from page to page:
menus, forms, adverts, reader comments and the like are no content either.  Text
in an ``article`` or ``main`` element counts as furniture only if most of the
host's pages have it, so a story that stands at a few addresses stays.  A heading
that many pages share, such as "Conclusion", stays with the text below it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import bounded, slices, staged
from storelens.sources.tables import read_table

#: A node must stand on so many of a host's pages before its text can count as constant.
TEMPLATE_PAGES = 3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")
#: Elements that run on within a line of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that repeat as one node although they have no class of their own.
_REPEATING = frozenset("p li tr td th dt dd h2 h3 h4 h5 h6 blockquote pre figure".split())
#: Elements that never hold the main text.
_APART = frozenset("aside button dialog footer form menu nav select head".split())
#: The same by an element's class, id or role, see ``_named_apart``.
_APART_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices popup promo promoted promotion related reply replies search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Elements that a further one of the same group closes, and the elements that limit it.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


def _named_apart(name: str, names: list[tuple[str, str]], inside: bool) -> bool:
    """Whether an element's class, id or role says that it is no main text.

    Inside an article only a whole class or role says so: ids there are mostly
    made from headings, and longer names tell what a part is about.  Elsewhere
    a word of a class or role is enough, or a whole id that is not a heading's.
    """
    for attribute, value in names:
        if attribute != "id":
            found = value.split() if inside else re.split(r"[\s_-]+", value)
        else:
            found = [] if inside or re.fullmatch("h[1-6]", name) else [value.strip()]
        if not _APART_WORDS.isdisjoint(found):
            return True
    return False


class Node:
    """A block element, or several neighbouring ones of the same kind."""

    __slots__ = ("label", "parent", "children", "texts", "constant", "inside")

    def __init__(self, label: str, parent: Node | None = None):
        self.label, self.parent, self.children, self.texts = label, parent, [], []
        self.constant, self.inside = frozenset(), False

    def child(self, label: str) -> Node:
        again = "." in label or label in _REPEATING
        if not (again and self.children and self.children[-1].label == label):
            self.children.append(Node(label, self))
        return self.children[-1]

    def is_heading(self) -> bool:
        return re.match(r"h[1-6]\b", self.label) is not None

    def is_below(self, other: Node) -> bool:
        node = self.parent
        while node and node is not other:
            node = node.parent
        return node is other


def _digest(text: str) -> str:
    return xxhash.xxh3_64_hexdigest(text)


def parse(html: str) -> tuple[Node, list[tuple[str, Node, bool]]]:
    """The page's tree, and its text blocks in page order: text, node, and whether the markup sets it apart."""
    root = Node("")
    blocks: list[tuple[str, Node, bool]] = []
    # open elements: name, node, whether set apart, whether inside an article
    stack = [("", root, False, False)]
    held: list[str] = []

    def close_block() -> None:
        if held:
            text = _SPACE.sub(" ", unescape("".join(held))).strip()
            held.clear()
            if text:
                _, node, apart, inside = stack[-1]
                node.texts.append(_digest(text))
                node.inside = inside
                blocks.append((text, node, apart))

    def close(names, limits) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                if any(s[0] not in _INLINE or s[2] for s in stack[i:]):
                    close_block()
                del stack[i:]
                return
            if stack[i][0] in limits:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            held.append(html[at:token.start()])
        at = token.end()
        name = token[3]
        if not name:
            continue
        name = name.lower()
        if token[2]:
            close({name}, ())
            continue
        if name == "br":
            held.append(" ")
        elif name == "hr":
            close_block()
        if name in _VOID:
            continue
        inline = name in _INLINE
        if not inline:
            close({"p"}, {"table", "article", "section", "div", "li", "td", "blockquote"})
            if name in _CLOSES:
                close(*_CLOSES[name])
        _, node, apart, inside = stack[-1]
        names = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in _NAMES.finditer(token[4] or "")]
        inside = inside or name in ("article", "main") or any(value == "main" for _, value in names)
        set_apart = apart or name in _APART or name == "header" and not inside or (
            name not in ("html", "body", "article", "main") and _named_apart(name, names, inside))
        if not inline or set_apart and not apart:
            close_block()
            # ids, and classes with numbers, mostly name one page's part and would keep pages from aligning
            kind = " ".join(c for attribute, value in names if attribute != "id" for c in value.split()
                            if not re.search(r"\d", c))
            node = node.child(f"{name}.{kind}" if kind else name)
        stack.append((name, node, set_apart, inside))
    if at < len(html):
        held.append(html[at:])
    close_block()
    return root, blocks


def align(a: list, b: list, label_a, label_b, children_a, children_b) -> list[tuple[int, int]]:
    """Pairs of positions in two lists of sibling trees that simple tree matching puts together."""
    if len(a) == len(b) and all(label_a(x) == label_b(y) for x, y in zip(a, b)):
        return [(i, i) for i in range(len(a))]

    def weight(x, y) -> int:
        if label_a(x) != label_b(y):
            return 0
        return 1 + table(children_a(x), children_b(y))[-1][-1]

    def table(xs, ys) -> list[list[int]]:
        best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
        for i, x in enumerate(xs, 1):
            for j, y in enumerate(ys, 1):
                w = weight(x, y)
                best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + w if w else 0)
        return best

    best, pairs, i, j = table(a, b), [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def as_template(node: Node) -> list:
    """A page's tree as a template of one page: [label, pages, digests of texts that all pages share, children]."""
    return [node.label, 1, list(dict.fromkeys(node.texts)), [as_template(c) for c in node.children]]


def merge(a: list, b: list) -> list:
    """Merge template ``b`` into ``a``: aligned nodes become one, others are added in their place."""
    a[1] += b[1]
    common = set(b[2])
    a[2] = [digest for digest in a[2] if digest in common]
    pairs = dict((j, i) for i, j in align(a[3], b[3], *[lambda t: t[0]] * 2, *[lambda t: t[3]] * 2))
    merged, done = [], 0
    for j, child in enumerate(b[3]):
        if j in pairs:
            merged += a[3][done:pairs[j]]
            merged.append(merge(a[3][pairs[j]], child))
            done = pairs[j] + 1
        else:
            merged.append(child)
    a[3] = merged + a[3][done:]
    return a


def mark_constant(node: Node, template: list, pages: int) -> None:
    """Align a page with its host's template, merged from ``pages``, and note each node's texts that never vary."""
    least = max(TEMPLATE_PAGES, pages // 2 + 1) if node.inside else TEMPLATE_PAGES
    if template[1] >= least:
        node.constant = frozenset(template[2])
    for i, j in align(node.children, template[3], lambda n: n.label, lambda t: t[0],
                      lambda n: n.children, lambda t: t[3]):
        mark_constant(node.children[i], template[3][j], pages)


def main_text(html: str, template: list | None) -> str:
    """The page's content blocks, joined by empty lines."""
    root, blocks = parse(html)
    if template:
        mark_constant(root, template, template[1])
    kept = [not apart and _digest(text) not in node.constant for text, node, apart in blocks]
    if not any(kept):
        return "\n\n".join(text for text, _, apart in blocks if not apart)
    first, below = kept.index(True), None
    for i in range(len(blocks) - 1, -1, -1):
        _, node, apart = blocks[i]
        if not node.is_heading():
            below = node if kept[i] else None
        elif not kept[i] and not apart and below and below.is_below(node.parent):
            kept[i] = node.inside or i > first
    return "\n\n".join(text for (text, _, _), stays in zip(blocks, kept) if stays)


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]+)", 1))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` for every host, merged from all of its pages.

    Each task first merges the pages it reads, so a host sends one template
    per task, however many pages it has.
    """
    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in slices(batches, "html"):
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                template = as_template(parse(html or "")[0])
                found[host] = merge(found[host], template) if host in found else template
            if len(found) > 10_000:
                yield _rows(found)
                found = {}
        yield _rows(found)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by host."""
        current: dict[str, list] = {}
        for batch in batches:
            done = {}
            for host, text in zip(*(c.to_pylist() for c in batch.columns)):
                template = json.loads(text)
                if host in current:
                    merge(current[host], template)
                else:
                    done.update(current)
                    current = {host: template}
            yield _rows(done)
        yield _rows(current)

    schema = "host string, template string"
    return (bounded(pages).select(_host().alias("host"), "html").mapInArrow(induce, schema)
            .repartition("host").sortWithinPartitions("host").mapInArrow(combine, schema))


def _rows(templates: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(templates, pa.string()),
                                       pa.array([json.dumps(t) for t in templates.values()], pa.string())],
                                      names=["host", "template"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; text is empty where a page has none.

    Character references are decoded and white space inside a block becomes
    one space; blocks are joined by empty lines.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list | None] = {None: None}
        for batch in slices(batches, "html"):
            templates = batch.column("template").to_pylist()
            if len(known) > 1000:
                known = {None: None}
            for text in set(templates) - known.keys():
                known[text] = json.loads(text)
            texts = [main_text(html or "", known[t]) for html, t in zip(batch.column("html").to_pylist(), templates)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    templates = staged(host_templates(pages), "host_templates")
    return (pages.select("page_id", "url", "html", _host().alias("host")).join(templates, "host", "left")
            .select("page_id", "url", "html", "template")
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page of the folder."""
    return extract_text(read_table(spark, folder, "pages"))
