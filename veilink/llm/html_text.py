"""Main text of web pages by a style tree for each site.

The pages of one host are merged into a tree whose nodes are elements with the same path of
tags, classes and ids. A node is important if its content differs from page to page and its layout varies, measured by entropy:

* content: 1 minus the mean of ``log(c) / log(m)`` over its text blocks, where ``c`` of the node's ``m`` pages have that block;
* presentation: the entropy, to the base ``m``, of the sequences of child elements that it has.

With ``l`` different layouts, presentation counts ``1 - DAMPING ** l`` and content the rest. What an
element says about itself is evidence as well:

* ``article`` and ``main`` add 1 for the text directly in them; unmarked elements inside are judged by entropy;
* ``nav``, ``footer`` and the like, and hidden elements, take 1 off, for everything inside;
* names such as ``class="cookie-notice"`` take ``NAMED`` off. They are often about looks, so content and layout that
  both differ on every page outweigh them, and an ``article`` or ``main`` inside is judged by entropy alone;
* a ``form`` counts like a name, but only for the text directly in it, as some sites put whole pages into one.

Nodes whose sum stays below ``LEAST_IMPORTANCE`` are cut from every page of the host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.llm.exact_copies import repeated_keys, with_mark
from veilink.session import checkpoint_root

LEAST_IMPORTANCE = 0.3
DAMPING = 0.9
# Comments and advertisements differ from page to page but keep one layout, which gives an entropy of 0.9 at most.
NAMED = 0.65
# On a few pages repeated content shows little, so an entropy counts as if this many more pages had the unknown one.
UNKNOWN_PAGES = 4
UNKNOWN_ENTROPY = 0.5
MAX_BROADCAST_NODES = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title|noscript|iframe|svg|select|button)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
_NOT_SHOWN = re.compile(r"(?:^|[;\s])display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text; those in _CONTAINERS are nodes of the tree.
_CONTAINERS = frozenset(
    "address article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table ul".split()
)
_BLOCKS = _CONTAINERS | frozenset(
    "caption center dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li option p pre summary tbody td tfoot th thead tr".split()
)
_OPTIONAL_END = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}
_OTHER_TAGS = frozenset("aside dialog footer menu nav".split())
_OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus dialog footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promoted recommended related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
_MAIN_TAGS = frozenset(("article", "main"))
_PAGE_TAGS = frozenset(("html", "body"))
# What an element says about its text.
MAIN, UNMARKED, NAMED_OTHER, OTHER = 1, 0, -1, -2


@dataclass
class _Element:
    """An open element; ``inner`` is the role of unmarked containers in it, ``within`` the main tags around its content."""

    tag: str
    node: int
    role: int
    inner: int = UNMARKED
    within: frozenset[str] = frozenset()
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A block of text with its node and the role of the node."""

    node: int
    role: int
    text: str


def _attributes(source: str) -> dict[str, str]:
    """Attributes of a tag by name in lower case; the first of equal names counts."""
    given: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        given.setdefault(name.lower(), "".join(values))
    return given


def _hidden(given: dict[str, str]) -> bool:
    return (
        given.get("hidden", "false").lower() != "false"
        or given.get("aria-hidden", "").lower() == "true"
        or bool(_NOT_SHOWN.search(given.get("style", "")))
    )


def _roles(tag: str, given: dict[str, str], parent: _Element) -> tuple[int, int]:
    """Role of an element's own text and of unmarked containers in it."""
    outer = parent.inner if tag in _CONTAINERS else parent.role
    if OTHER in (outer, parent.role) or tag in _OTHER_TAGS or (tag == "header" and not parent.within):
        return OTHER, OTHER
    if tag in _PAGE_TAGS:
        return outer, outer
    if _hidden(given):
        return OTHER, OTHER
    names = f"{given.get('class', '')} {given.get('role', '')}"
    # Headings and sections have ids as targets of links, which say nothing about their kind.
    if tag in _CONTAINERS and tag != "section":
        names += " " + given.get("id", "")
    words = [set(_WORD.findall(name)) for name in names.lower().split()]
    if tag in _MAIN_TAGS:
        if outer >= UNMARKED:
            return MAIN, UNMARKED
        # Single comments and teasers are articles too.
        single = "article" in parent.within or any(w & _OTHER_WORDS for w in words)
        return (outer, outer) if single else (UNMARKED, UNMARKED)
    # An article's own header holds its title.
    known = _OTHER_WORDS - {"header"} if parent.within else _OTHER_WORDS
    if any(w and w <= known for w in words):
        return NAMED_OTHER, NAMED_OTHER
    return (NAMED_OTHER if tag == "form" else outer), outer


def parse_page(html: str) -> tuple[list[Block], dict[int, str]]:
    """Text blocks of a page in order, and the layout (child elements) of every node."""
    root = _Element("", 0, UNMARKED)
    stack, blocks, parts, layouts = [root], [], [], {}

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(stack[-1].node, stack[-1].role, text))

    def close(depth: int) -> None:
        for element in stack[depth:]:
            if element.tag in _CONTAINERS:
                layouts[element.node] = layouts.get(element.node, "") + "|" + ",".join(dict.fromkeys(element.children))
        del stack[depth:]

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, attributes = token[3].lower(), token[4]
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _BLOCKS:
            end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                if tag not in _BLOCKS and stack[depth].role != stack[depth - 1].role:
                    end_block()
                close(depth)
            continue
        if tag in _EMPTY:
            continue
        if tag in _BLOCKS:
            # A new block ends an open paragraph, and a new item the one before it.
            ended = _OPTIONAL_END.get(tag, "p").split()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended or stack[i].tag == "p":
                    close(i)
                    break
                if stack[i].tag in _CONTAINERS:
                    break
        parent = stack[-1]
        given = _attributes(attributes)
        role, inner = _roles(tag, given, parent)
        if tag in _CONTAINERS:
            words = _WORD.findall(" ".join(given.get(name, "") for name in ("class", "id", "role")).lower())
            parent.children.append(tag)
            node = xxhash.xxh3_64_intdigest(f"{parent.node}/{tag}.{'.'.join(sorted(words))}.{role}") >> 1
            within = parent.within | {tag} if tag in _MAIN_TAGS else parent.within
            stack.append(_Element(tag, node, role, inner, within))
        elif tag in _BLOCKS or role != parent.role:
            if tag not in _BLOCKS:
                end_block()
            node = parent.node if role == parent.role else parent.node ^ -role
            stack.append(_Element(tag, node, role, parent.inner if role == parent.role else role, parent.within))
    if at < len(html):
        parts.append(html[at:])
    end_block()
    close(1)
    return blocks, layouts


def _node_features(html: Column) -> Column:
    """Array of (node, role, layout, feature), each once per page: a hash of every layout and text block."""

    @F.arrow_udf("array<struct<node:bigint,role:int,layout:boolean,feature:bigint>>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(
            pa.struct([("node", pa.int64()), ("role", pa.int32()), ("layout", pa.bool_()), ("feature", pa.int64())])
        )
        for batch in batches:
            rows = []
            for html in batch.to_pylist():
                blocks, layouts = parse_page(html or "")
                roles = {b.node: b.role for b in blocks}
                found = {(b.node, False, b.text) for b in blocks} | {(n, True, layouts.get(n, "")) for n in roles}
                rows.append([(n, roles[n], f, xxhash.xxh3_64_intdigest(t) >> 1) for n, f, t in found])
            yield pa.array(rows, kind)

    return features(html)


def site_trees(pages: DataFrame) -> DataFrame:
    """Importance of every node that holds text: ``host``, ``node``, ``pages``, ``importance``.

    ``pages`` has ``host`` and ``html``. ``importance`` runs from -1 (known to be no main text) to 2. Copies of a page
    count once, or an article that was saved several times would look like a menu.
    """
    page = F.xxhash64("host", "html")
    repeated = repeated_keys(pages.select(page.alias("page"))).checkpoint()
    marked = with_mark(pages, page, repeated, "repeated")
    features = F.inline(_node_features(F.col("html")))
    copies = marked.where("repeated").select("host", page.alias("page"), features).distinct().drop("page")
    features = marked.where(~F.col("repeated")).select("host", features).unionByName(copies)
    counted = features.groupBy("host", "node", "role", "layout", "feature").agg(F.count(F.lit(1)).alias("c"))
    layouts = F.col("layout")
    nodes = counted.groupBy("host", "node", "role").agg(
        F.sum(F.when(layouts, F.col("c"))).alias("pages"),
        F.count(F.when(layouts, 1)).alias("kinds"),
        F.sum(F.when(layouts, F.col("c") * F.ln("c"))).alias("layout_logs"),
        F.avg(F.when(~layouts, F.ln("c"))).alias("block_logs"),
    )
    log_pages = F.ln("pages")
    presentation = 1 - F.col("layout_logs") / F.col("pages") / log_pages
    content = 1 - F.col("block_logs") / log_pages
    kept = F.pow(F.lit(DAMPING), F.col("kinds"))
    measured = F.when(F.col("pages") > 1, (1 - kept) * presentation + kept * content).otherwise(UNKNOWN_ENTROPY)
    entropy = (F.col("pages") * measured + UNKNOWN_PAGES * UNKNOWN_ENTROPY) / (F.col("pages") + UNKNOWN_PAGES)
    said = F.when(F.col("role") == OTHER, -1.0).when(F.col("role") == NAMED_OTHER, -NAMED).otherwise(F.col("role"))
    return nodes.select("host", "node", "pages", (said + entropy).alias("importance"))


def _main_text(html: Column, cut: Column) -> Column:
    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, nodes in batches:
            texts = []
            for html, removed in zip(pages.to_pylist(), nodes.to_pylist()):
                removed = set(removed or ())
                texts.append("\n".join(b.text for b in parse_page(html or "")[0] if b.node not in removed))
            yield pa.array(texts, pa.string())

    return text(html, cut)


def extract_main_text(df: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """``df`` with the main text of each page in column ``output``, one line per block.

    Null and empty pages have an empty text. Pages without a host in their ``url`` form one site. Other columns
    and repeated rows stay as they are; a column named ``output`` is replaced.
    """
    checkpoint_root(df.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    trees = site_trees(df.select(host.alias("host"), F.col(html).alias("html")))
    cut = trees.where(F.col("importance") < LEAST_IMPORTANCE).select("host", "node").checkpoint()
    # Names that no column of the table has.
    site, nodes = ("_" * (1 + max(map(len, df.columns))) + name for name in ("site", "cut"))
    by_host = cut.groupBy(F.col("host").alias(site)).agg(F.collect_list("node").alias(nodes))
    if cut.count() <= MAX_BROADCAST_NODES:
        by_host = F.broadcast(by_host)
    joined = df.join(by_host, host == F.col(site), "left")
    return joined.withColumn(output, _main_text(F.col(html), F.col(nodes))).drop(site, nodes)
