"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, scaled down by its link ratio. The element with the largest sum of child
densities contains the main text. The minimum density on the path from that element to the body is the threshold for
including other regions. Density alone cannot distinguish an article from other prose such as reader comments, so
elements whose markup identifies them as boilerplate contribute to the densities but are never selected.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from parcelstar.llm.batches import Batches, Columns, split_batches, map_batches
from parcelstar.llm.documents import doc_text

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = set("article body center div form main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_OTHER_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _HEADING_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
) - {"button"}
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dl figure ol p pre section ul".split())

# An article below this fraction of the largest density sum may be a teaser, so it is kept without excluding others.
_TEASER_SHARE = 0.3

# The open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or ARIA role that identify an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore auto-generated names and names that describe an element's contents or topic rather than its role.
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b\w{0,20}\d[a-z]\w*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the id, URL, main ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, and whitespace and block boundaries collapse to a single space. A region or
    paragraph next to the densest region is kept, however small, if it meets the threshold or continues its ``<main>``.

    NULL or empty HTML yields empty text. Unclosed and unmatched tags are repaired at any nesting depth. NULL ids and
    URLs pass through, and neither rows nor identical regions are deduplicated. No shuffle is required.
    """

    def extract(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, "html"):
            texts = [main_text(html) for html in chunk["html"].to_pylist()]
            yield {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": texts,
                "n_chars": list(map(len, texts)),
            }

    rows = pages.select("page_id", pages["url"].cast("string"), doc_text("html"))
    return map_batches(
        rows, extract, "page_id bigint, url string, text string, n_chars bigint"
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(html)
    _compute_densities(page.nodes)
    _mark_content_nodes(page.nodes)
    return " ".join(
        "".join(text if node.selected else " " for node, text in page.texts).split()
    )


def composite_density(
    chars: float, tags: int, link_chars: float, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero counts are treated as one."""
    if chars < 1:
        return 0.0
    plain_chars, link_chars, tags, links = (
        max(count, 1) for count in (chars - link_chars, link_chars, tags, links)
    )
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / links, base)


@dataclass(eq=False)
class _Node:
    """An HTML element. After ``_compute_densities`` runs, its counts include all descendants."""

    tag: str
    parent: _Node | None = None
    block: _Node | None = None
    article: _Node | None = None
    in_link: bool = False
    unseen: bool = False
    furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    # Character and link character counts for each line of a block's own text.
    lines: list[list[int]] = field(default_factory=list)
    has_headline: bool = False
    has_main: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    densest: _Node | None = None
    selected: bool = False


class _Page(HTMLParser):
    """A parsed page, with its elements (parents before children) and text fragments in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        body = _Node("body")
        body.block = body
        self.nodes, self.texts = [body], []
        self._open = [body]
        self._open_tags = Counter()
        self._in_line = False
        # Browsers treat marked sections as comments, but HTMLParser may reject them.
        self.feed(html.replace("<![", "<!-["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                open_block := self._open[-1].block.tag
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_block)
        if tag in _BLOCK_TAGS or tag == "br":
            self._break_line()
        parent, attributes = self._open[-1], dict(attrs)
        node = _Node(
            tag, parent, in_link=parent.in_link or tag == "a" and "href" in attributes
        )
        node.block = node if tag in _BLOCK_TAGS else parent.block
        node.article = node if tag == "article" else parent.article
        node.unseen = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        node.furniture = _is_boilerplate(node, attributes)
        if not node.unseen:
            self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self._open.append(node)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1
        if tag in _BLOCK_TAGS:
            self._break_line()

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if node.unseen:
            return
        self.texts.append((node, data))
        if chars := len(data.strip()):
            if not self._in_line or not node.block.lines:
                node.block.lines.append([0, 0])
            self._in_line = True
            node.chars += chars
            node.link_chars += chars * node.in_link
            node.block.lines[-1][0] += chars
            node.block.lines[-1][1] += chars * node.in_link

    def _break_line(self) -> None:
        if self._in_line:
            self.texts.append((self._open[0], " "))
        self._in_line = False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _is_boilerplate(node: _Node, attributes: dict[str, str | None]) -> bool:
    """Return whether the element's tag, class, id or role identifies it as boilerplate.

    Headers inside an article are exempt because they contain its headline. Attributes of inline markup inside a
    paragraph are ignored because that markup is part of the sentence.
    """
    matches = {node.tag} & _BOILERPLATE_TAGS
    if attributes and (node.block is node or node.block.tag in _CONTAINER_TAGS):
        names = _IGNORED_NAME_PATTERN.sub(
            "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        )
        matches |= _BOILERPLATE_KEYWORDS.intersection(
            word.lower() for word in _NAME_WORD_PATTERN.findall(names)
        )
    return bool(matches - {"header"} if node.article else matches)


def _compute_densities(nodes: list[_Node]) -> None:
    """Aggregate counts bottom-up, then compute each node's density and the sum of its children's densities."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + 1
        parent.links += node.links + (node.tag == "a")
        node.has_headline |= node.tag == "h1"
        node.has_main |= (
            node.tag == "main" or node.tag == "article" and node.has_headline
        )
        parent.has_headline |= node.has_headline
        parent.has_main |= node.has_main
    for node in nodes[1:]:
        # A page-level wrapper is not boilerplate, even if it is a form or has a class such as "sidebar-layout".
        is_wrapper = (
            node.has_main
            or (
                node.has_headline
                and node.tag != "header"
                and node.chars > 0.5 * body.chars
            )
            or (node.tag == "form" and node.chars > 0.9 * body.chars)
        )
        node.furniture = node.parent.furniture or node.furniture and not is_wrapper
    link_ratio = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, link_ratio
        )
        # Treat untagged lines as implicit children when they appear alongside other lines or blocks.
        if node.density_sum or len(node.lines) > 1:
            node.density_sum += sum(
                composite_density(chars, 1, linked, 1, link_ratio)
                for chars, linked in node.lines
            )
        if node.parent and node.block is node and not node.furniture:
            node.parent.block.density_sum += node.density


def _mark_content_nodes(nodes: list[_Node]) -> None:
    """Set ``selected`` on the nodes that make up the main text."""
    body = nodes[0]
    candidates = [node for node in nodes if not node.furniture]
    for node in reversed(candidates):
        if node.densest is None or node.density_sum > node.densest.density_sum:
            node.densest = node
        if (parent := node.parent) and (
            not parent.densest or node.densest.density_sum >= parent.densest.density_sum
        ):
            parent.densest = node.densest
    threshold = min(node.density for node in _path_to_body(body.densest))
    regions = _find_content_regions(candidates, threshold)
    teaser_cutoff = _TEASER_SHARE * body.densest.density_sum
    # If the main content is marked up as an article, exclude regions that are not inside an article.
    has_main_article = any(
        region.article and region.densest.density_sum >= teaser_cutoff
        for region in regions
    )
    for region in regions:
        region.selected = bool(region.article) or not has_main_article
    for node in candidates[1:]:
        node.selected |= node.parent.selected and not (
            _is_menu(node, threshold) and node.block.tag != "p"
        )
        if node.tag == "h1" and node.parent is body.densest.parent:
            node.selected = True


def _find_content_regions(candidates: list[_Node], threshold: float) -> set[_Node]:
    """Return the densest part of each element that meets the threshold, plus qualifying sections and paragraphs."""
    densest = candidates[0].densest
    ancestors = list(_path_to_body(densest))
    main_index = next(
        (index for index, node in enumerate(ancestors) if node.tag == "main"), -1
    )
    path = set(ancestors)
    in_main = set(ancestors[: main_index + 1])
    visited, regions, containers = {None}, set(), {}
    for node in candidates:
        containers[node] = (
            node if node.tag in _CONTAINER_TAGS else containers[node.parent]
        )
    for node in candidates:
        # Density grows with text length, so short sections fall below the threshold on pages with few links.
        is_continuation = (
            node.parent in in_main
            and node.tag in _PROSE_TAGS
            and node.density
            and not _is_menu(node, threshold)
        )
        if node.parent not in visited or not (
            node.density >= threshold or is_continuation
        ):
            continue
        visited.add(node)
        if node not in path and (node.tag in _PROSE_TAGS or node.parent in in_main):
            regions.add(node)
        elif node.densest.density_sum or not densest.density_sum:
            # Expand a paragraph or list to its container, unless it only sits next to the densest region there.
            container = containers[node.densest]
            regions.add(node if container in path and node not in path else container)
    # Expand each region to its enclosing article, if any.
    return {region.article or region for region in regions}


def _is_menu(node: _Node, threshold: float) -> bool:
    return (
        node.links > 1
        and node.link_chars > 0.8 * node.chars
        and node.density < threshold
    )


def _path_to_body(node: _Node | None) -> Iterator[_Node]:
    while node:
        yield node
        node = node.parent
