"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each node is scored by its characters per tag, with a penalty for links. The node with the highest
sum of child densities is the core of the article, and the lowest density on its path to the body is
the threshold that other nodes must reach. Anything the markup identifies as boilerplate counts as
link text and is never returned.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.partitioning import repartition_if_small
from gistmill.llm.html_tree import Node, parse

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies share sidebar signup social sponsor sponsored subscribe teaser widget".split()
)
HEADING_TAGS = frozenset(("h2", "h3", "h4", "h5", "h6"))
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments|responses|replies)( \(\d+\))?|1 (comment|response|reply)"
)
_MAX_BYLINE_CHARS = 40
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full page in ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. A null, empty or all-boilerplate page yields an empty string,
    and a page without tags yields its own text. Pages are processed independently, so no shuffle is needed.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "") for page in html_batch], pa.string()
        )

    return repartition_if_small(pages).withColumn(
        "text", extract(F.make_valid_utf8("html"))
    )


def extract_page_text(page: str) -> str:
    """Return the article text of a single HTML page."""
    nodes = parse(page)
    _accumulate_counts(nodes, set())
    boilerplate = _find_boilerplate(nodes)
    _accumulate_counts(nodes, boilerplate)
    content = [node for node in nodes if node not in boilerplate]
    density = {node: composite_density(node, nodes[0]) for node in content}
    headline_containers = _with_ancestors(
        [node for node in content if node.tag == "h1"]
    )
    candidates = _filter_to_headlined_articles(content, headline_containers) or content
    core = max(
        candidates,
        key=lambda node: sum(density.get(child, 0) for child in node.children),
    )
    path = _path_to_body(core)
    threshold = min(density[node] for node in path)

    # An article element or a headline's container bounds the article. Otherwise any dense node may belong to it.
    article_root = next((node for node in path[:-1] if node.tag == "article"), None)
    article_root = article_root or next(
        (node for node in path[:-1] if node in headline_containers), None
    )
    link_list_containers = _with_ancestors(
        [node for node in content if node.text and 2 * node.link_chars > node.chars]
    )
    selected = {article_root or nodes[0]}
    article_nodes = {article_root or core}
    path_nodes = set(path)
    for node in content:
        if node.parent in selected:
            # Inside the article, only nodes with link-heavy text can be dropped, so short paragraphs are kept.
            is_article_text = (
                node.parent in article_nodes and node not in link_list_containers
            )
            if (
                node in path_nodes
                or is_article_text
                or density[node] >= threshold
                and 2 * node.link_chars <= node.chars
            ):
                selected.add(node)
            if node.parent in article_nodes:
                article_nodes.add(node)
    return " ".join(node.text for node in content if node.text and node in selected)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that grows as the share of link characters and tags falls."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    weighted_link_chars = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    return (
        node.chars
        / tags
        * math.log(
            inverse_link_ratio,
            math.log(weighted_link_chars + expected_link_chars + math.e),
        )
    )


def _accumulate_counts(nodes: list[Node], boilerplate: set[Node]) -> None:
    """Set each element's counts to the sums over its children, counting boilerplate as links."""
    for node in reversed(nodes):
        if node.tag:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
            for child in node.children:
                tags = child.tags + bool(child.tag)
                node.chars += child.chars
                node.tags += tags
                node.link_chars += (
                    child.chars if child in boilerplate else child.link_chars
                )
                node.link_tags += tags if child in boilerplate else child.link_tags


def _find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return boilerplate nodes and their descendants.

    A wrapper around the headline and most of the non-link text is exempt, unless it is a ``header`` element.
    """
    wrappers = _with_ancestors([node for node in nodes if node.tag in ("h1", "main")])
    non_link_chars = nodes[0].chars - nodes[0].link_chars
    boilerplate: set[Node] = set()
    for node in nodes[1:]:
        if node.parent in boilerplate:
            boilerplate.add(node)
        elif node in wrappers:
            if _is_declared_boilerplate(node) and (
                node.tag == "header"
                or 2 * (node.chars - node.link_chars) <= non_link_chars
            ):
                boilerplate.add(node)
        elif node.tag and (
            _is_declared_boilerplate(node) or _is_dialog_or_comment_list(node)
        ):
            boilerplate.add(node)
    return boilerplate


def _is_declared_boilerplate(node: Node) -> bool:
    if node.tag == "header" and node.parent.tag == "article":
        return False
    return (
        node.tag in BOILERPLATE_TAGS
        or bool(node.attributes)
        and _has_boilerplate_attributes(node.attributes)
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_attributes(attributes: str) -> bool:
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+",
        " ".join(values.get(name, "") for name in ("class", "id", "role")),
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden or not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))


def _is_dialog_or_comment_list(node: Node) -> bool:
    """Return whether the node is a single message with buttons or a form, or a list of comments or teasers."""
    if len(node.children) < 2 or node.tag in ("p", "article"):
        return False
    first = node.children[0]
    if (
        first.tag in HEADING_TAGS
        and first.children
        and _COMMENTS_HEADING.fullmatch(first.children[0].text.lower())
    ):
        return True
    items = [child for child in node.children if child.tag not in HEADING_TAGS]
    if len(items) > 1 and all(map(_starts_with_link, items)):
        return True
    return (
        sum(child.tag not in ("button", "form") for child in node.children) == 1
        and first.tags < 4
    )


def _starts_with_link(item: Node) -> bool:
    """Return whether the item starts with a short line containing a link, such as a byline or teaser headline."""
    if item.tag not in ("article", "div", "li") or len(item.children) < 2:
        return False
    line = item.children[0]
    return (
        line.tag not in ("", "p")
        and line.link_chars > 0
        and line.chars - line.link_chars < _MAX_BYLINE_CHARS
    )


def _filter_to_headlined_articles(
    content: list[Node], headline_containers: set[Node]
) -> list[Node]:
    """Return the nodes of article elements with a headline and other content. These take priority over denser nodes."""
    article_nodes: dict[Node, None] = {}
    for node in content:
        if (
            node.parent in article_nodes
            or node.tag == "article"
            and node in headline_containers
            and len(node.children) > 1
        ):
            article_nodes[node] = None
    return list(article_nodes)


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _with_ancestors(nodes: list[Node]) -> set[Node]:
    """Return the nodes and all their ancestors."""
    visited: set[Node] = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited
