"""Main text of web pages, by wrappers learned from the pages of each host.

A page's elements form a tree in which like siblings share a node. Every page of a host is aligned
with the host's most frequent tree by simple tree matching. Text that the aligned pages all have at
one node is template; what varies is content, unless its element is a menu, advert or another part
that isn't the article. A wrapper is one tree and the texts found on all pages, so it stays small
however many pages a host has, and no host's pages are gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

RAW = "script|style|title|noscript|template|textarea|select|svg|math|iframe|object|video|audio|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd link mark meta nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("hr area base col embed param source track".split())
#: Open elements that a new element ends, and those beyond which it doesn't look for them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements, and words in classes, ids and roles, of what isn't the article.
ASIDE = set("nav footer aside form button dialog menu fieldset".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription signup login sidebar complementary menu menus nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager toolbar footer contentinfo copyright comment comments disqus reply replies "
    "respond related recommended share sharing social widget widgets search skip".split()
)
HEAD_WORDS = {"header", "masthead"}  # a page's header isn't content, an article's is
#: Pages with different texts that must all have a text before it counts as template, and those for text of an article.
LEAST_PAGES, LEAST_ARTICLES = 3, 8

BLOCKS = "host string, tree string, slot int, text long, page long"


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Node:
    __slots__ = ("label", "tag", "children", "number")

    def __init__(self, label: str):
        self.label, self.tag, self.children, self.number = label, label.split(".")[0], {}, 0


def numbered(node: Node, numbers: Iterator[int]) -> str:
    """The tree as text, with its nodes numbered in the order in which they stand there."""
    stack, out = [node], []
    while stack:
        node = stack.pop()
        if node is None:
            out.append(")")
            continue
        node.number = next(numbers)
        out.append(f"{node.label}(")
        stack += [None, *reversed(node.children.values())]
    return "".join(out)


def parse(html: str) -> tuple[str, list[tuple[int, str, bool]]]:
    """A page's tree as text, and its blocks of text in order: node, text, whether all of it is a link."""
    root = Node("")
    stack, parts, blocks, at, link, linked = [root], [], [], 0, False, True

    def end_block():
        nonlocal parts, linked
        if text := " ".join("".join(parts).split()):
            blocks.append((stack[-1], text, linked))
        parts, linked = [], True

    def read(text: str):
        nonlocal linked
        parts.append(unescape(text))
        linked = linked and (link or not text.strip())

    for token in TOKEN.finditer(html):
        read(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p":
            stack.pop()
        ended, limit = ENDS.get(tag, ((), ()))
        depth = len(stack) - 1
        while depth and ended and stack[depth].tag not in limit:
            if stack[depth].tag in ended:
                del stack[depth:]
            depth -= 1
        names = {re.sub(r"\d+", "0", n) for found in NAMES.findall(attributes) for n in "".join(found).split()}
        label = re.sub(r"[()]", "", ".".join([tag, *sorted(names)]))
        node = stack[-1].children.setdefault(label, Node(label))
        if tag not in VOID:
            stack.append(node)
    read(html[at:])
    end_block()
    tree = numbered(root, iter(range(1 << 31)))
    return tree, [(node.number, text, all_link) for node, text, all_link in blocks]


@lru_cache(maxsize=4096)
def nodes(tree: str) -> tuple[list[str], list[list[int]], list[str | None]]:
    """Labels, children and parts of the nodes of a tree. A part is ``aside``, ``article``, ``main`` or None."""
    labels, children, parts, stack = [], [], [], []
    for end in re.finditer(r"([^()]*)\(|\)", tree):
        if end.group(1) is None:
            stack.pop()
            continue
        label, number = end.group(1), len(labels)
        parent = parts[stack[-1]] if stack else None
        if stack:
            children[stack[-1]].append(number)
        labels.append(label)
        children.append([])
        parts.append(part(label, parent))
        stack.append(number)
    return labels, children, parts


def part(label: str, parent: str | None) -> str | None:
    """Which part of a page an element belongs to, by its label and its parent's part."""
    tag, *names = label.split(".")
    whole = {n.lower() for n in names}
    words = {w.lower() for n in names for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", n)}
    if parent == "aside" or tag in ASIDE:
        return "aside"
    if tag == "article":
        return "aside" if whole & ASIDE_WORDS else "article"
    if tag in ("", "html", "body"):
        return parent
    if tag == "main" or "main" in whole and parent is None:
        return parent or "main"
    if words & ASIDE_WORDS or parent != "article" and (tag == "header" or words & HEAD_WORDS):
        return "aside"
    return parent


@lru_cache(maxsize=4096)
def aligned(tree: str, reference: str) -> dict[int, int]:
    """The reference's node for each node of a tree, by simple tree matching: most pairs, in order, under paired parents."""
    if tree == reference:
        return {k: k for k in range(len(nodes(tree)[0]))}
    (labels, children, _), (other_labels, other_children, _) = nodes(tree), nodes(reference)
    same = [(0, 0)]  # pairs of equal labels under paired parents, parents first
    for a, b in same:
        same += [(x, y) for x in children[a] for y in other_children[b] if labels[x] == other_labels[y]]
    weight, tables = {}, {}
    for a, b in reversed(same):
        left, right = children[a], other_children[b]
        table = tables[a, b] = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + weight.get((x, y), 0))
        weight[a, b] = table[-1][-1] + 1
    pairs, stack = {}, [(0, 0)]
    while stack:
        a, b = stack.pop()
        pairs[a] = b
        table = tables[a, b]
        i, j = len(table) - 1, len(table[0]) - 1
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                stack.append((children[a][i], other_children[b][j]))
    return pairs


def article(tree: str, blocks: list[tuple[int, str, bool]]) -> list[tuple[int, str]]:
    """Blocks of the article, or of the page's main part, or else all that belong to no other part."""
    labels, _, parts = nodes(tree)
    found = {parts[slot] for slot, _, _ in blocks}
    wanted = "article" if "article" in found else "main" if "main" in found else None
    menu = lambda slot, all_link: wanted is None and all_link and not re.match(r"h\d", labels[slot])
    return [(slot, text) for slot, text, all_link in blocks if parts[slot] == wanted and not menu(slot, all_link)]


def main_text(html: str, wrapper: dict | None) -> str:
    """The page's article without the texts that the host's wrapper holds for the same nodes."""
    tree, blocks = parse(html)
    kept = article(tree, blocks)
    if wrapper and wrapper["texts"] is not None and len(wrapper["texts"]):
        pairs, parts = aligned(tree, wrapper["tree"]), nodes(tree)[2]
        known = {(t["slot"], t["text"]): t["pages"] for t in wrapper["texts"]}
        least = lambda slot: LEAST_ARTICLES if parts[slot] == "article" else LEAST_PAGES
        kept = [(s, t) for s, t in kept if known.get((pairs.get(s), digest(t)), 0) < least(s)]
    return "\n\n".join([text for _, text in kept])


def host(url: Column | str) -> Column:
    """Lower-case host of a URL, null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) of every host: its most frequent tree, and the texts that all its different articles have at one node."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, html in zip(batch["host"], batch["html"]):
                tree, blocks = parse(html)
                kept = article(tree, blocks)
                page = digest("\n\n".join([text for _, text in kept]))
                rows += [(name, tree, slot, digest(text), page) for slot, text in kept]
            yield pd.DataFrame(rows, columns=["host", "tree", "slot", "text", "page"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(h, t, a, b) for h, t, r in zip(batch["host"], batch["tree"], batch["reference"]) for a, b in aligned(t, r).items()]
            yield pd.DataFrame(pairs, columns=["host", "tree", "slot", "node"])

    found = pages.select(host("url").alias("host"), "html").dropna().mapInPandas(read, BLOCKS).distinct()
    found = stored(found, "page-blocks")
    trees = found.groupBy("host", "tree").agg(F.count_distinct("page").alias("pages"))
    reference = trees.groupBy("host").agg(F.max(F.struct("pages", "tree"))["tree"].alias("reference"))
    pairs = trees.join(reference, "host").select("host", "tree", "reference").mapInPandas(align, "host string, tree string, slot int, node int")
    at_nodes = found.join(pairs, ["host", "tree", "slot"]).select("host", "node", "text", "page").distinct()
    have_node = at_nodes.groupBy("host", "node").agg(F.count_distinct("page").alias("all"))
    texts = at_nodes.groupBy("host", "node", "text").agg(F.count("*").alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    template = texts.join(have_node, ["host", "node"]).filter("pages = all").groupBy("host").agg(
        F.collect_list(F.struct(F.col("node").alias("slot"), "text", "pages")).alias("texts")
    )
    # Stored, their size is known: few wrappers then go to the pages, and no page has to move.
    return stored(template.join(reference, "host").select("host", F.struct(F.col("reference").alias("tree"), "texts").alias("wrapper")), "wrappers")


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    ``pages`` has page_id, url and html; other columns are ignored. The text is the article without
    menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments; its blocks are
    joined by an empty line, and white space in a block counts as one blank. Text of the article
    goes only if at least 8 pages of the host with different articles all have it at that place.
    A null or empty page gives empty text. Pages without a host in their URL are read without a
    wrapper. Repeated rows are read each.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series, wrapper: pd.DataFrame) -> pd.Series:
        return pd.Series([main_text(h, w) for h, w in zip(html, wrapper.to_dict("records"))], dtype=object)

    known = wrappers(pages).withColumnRenamed("host", "of_host")
    joined = pages.select("page_id", "url", "html").join(known, host("url") == F.col("of_host"), "left")
    found = joined.select("page_id", "url", text_of(F.coalesce("html", F.lit("")), "wrapper").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
