"""Layout-based extraction of a web page's main content (its story), regardless of how elements are named.

Each page is split into sections at every structural tag. Link text and boilerplate repeated across
a site's pages do not count as prose. The container with the most prose in its own paragraphs is
selected as the story, and widgets nested inside it are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.cluster.joins import skew_join
from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays, html
from gistmill.functions.links import url_host

STRUCTURAL_TAGS = tuple(
    "body div section article main aside header form figure table td ul ol".split()
)
IGNORED_ELEMENTS = (
    *html.HIDDEN_ELEMENTS,
    *html.BOILERPLATE_ELEMENTS,
    "title",
    "noscript",
    "select",
    "figcaption",
)

LINK_PENALTY = 2
# Short text without sentence-ending punctuation, e.g. "Share". An element with only a label is not a paragraph.
LABEL_PATTERN = r"^[^.!?\n]{1,20}$"
# Minimum count and fraction of a site's URLs that a section must appear on to be treated as template text.
TEMPLATE_MIN_URLS = 3
TEMPLATE_MIN_SHARE = 0.3
# Reader comments follow the story and may be longer, so prefer the first container with this fraction of the top prose score.
EARLIER_SHARE = 0.25


def _split_sections(page: Column) -> Column:
    """Split a page at structural tags into sections with a ``tag``, ``text`` and content classification features."""

    def parse_section(markup: Column) -> Column:
        link_text_length = F.length(
            html.visible_text(F.array_join(html.extract_all_elements(markup, "a"), " "))
        )
        return arrays.bind(
            html.extract_visible_lines(markup),
            lambda lines: arrays.make_struct(
                text=F.array_join(lines, "\n"),
                tag=F.lower(
                    F.regexp_extract(
                        markup, rf"(?i)^<(/?(?:{'|'.join(STRUCTURAL_TAGS)}))>", 1
                    )
                ),
                lines=F.size(lines),
                prose=F.length(F.array_join(lines, "\n"))
                - LINK_PENALTY * link_text_length,
                is_label=F.array_join(lines, "\n").rlike(LABEL_PATTERN),
                has_headline=html.has_element(markup, "h1"),
                has_control=html.has_element(markup, "(?:button|input)"),
            ),
        )

    fragments = F.split(
        html.sanitize_html(page, IGNORED_ELEMENTS),
        f"(?i)(?=</?(?:{'|'.join(STRUCTURAL_TAGS)})>)",
    )
    return F.transform(fragments, parse_section)


def _detect_site_templates(pages: DataFrame) -> DataFrame:
    """Return the hashes of each ``host``'s ``template`` sections. ``TEMPLATE_MIN_SHARE`` bounds the array size."""
    url_counts_df = materialize(
        pages.groupBy("host").agg(F.count_distinct("url").alias("site_urls"))
    )
    repeated_df = (
        pages.select(
            "host", "url", F.explode(F.array_remove("sections.text", "")).alias("text")
        )
        .groupBy("host", F.xxhash64("text").alias("section"))
        .agg(F.count_distinct("url").alias("n_urls"))
        .filter(F.col("n_urls") >= TEMPLATE_MIN_URLS)
    )
    template_df = skew_join(repeated_df, url_counts_df, ["host"]).filter(
        F.col("n_urls") >= TEMPLATE_MIN_SHARE * F.col("site_urls")
    )
    return template_df.groupBy("host").agg(F.collect_list("section").alias("template"))


@dataclass
class _Container:
    """An HTML element and the indices of its paragraph ``sections``. ``is_box`` flags widgets with links or controls."""

    tag: str
    sections: list[int] = field(default_factory=list)
    lines: int = 0
    prose: int = 0
    has_headline: bool = False
    is_box: bool = False


def _find_story_sections(sections: list[dict]) -> list[int]:
    """Return the indices of the sections that make up a page's story."""
    stack, closed = [_Container("")], []

    def close_container() -> str:
        child, parent = stack.pop(), stack[-1]
        # Merge wrapped paragraphs and lists into their parent, along with any plain text under a headline.
        is_mergeable = (
            child.lines <= 1
            or child.tag in ("ul", "ol")
            or parent.has_headline
            and parent.tag not in ("", "body")
        )
        is_label = (
            child.lines == 1
            and sections[child.sections[0]]["is_label"]
            and not child.has_headline
        )
        if is_mergeable and not (child.is_box or is_label or child.tag == "aside"):
            parent.sections += child.sections
            parent.lines, parent.prose = (
                parent.lines + child.lines,
                parent.prose + child.prose,
            )
            parent.has_headline |= child.has_headline
        else:
            parent.is_box |= child.is_box and parent.lines <= 1
            closed.append(child)
        return child.tag

    for idx, section in enumerate(sections):
        if section["tag"].startswith("/"):
            if any(
                section["tag"][1:] == container.tag for container in reversed(stack)
            ):
                while close_container() != section["tag"][1:]:
                    pass
        elif section["tag"]:
            stack.append(_Container(section["tag"]))
        current = stack[-1]
        current.is_box |= section["has_control"] or section["prose"] < 0
        current.has_headline |= section["has_headline"]
        if section["prose"] > 0:
            current.sections.append(idx)
            current.lines, current.prose = (
                current.lines + section["lines"],
                current.prose + section["prose"],
            )
    while len(stack) > 1:
        close_container()
    max_prose = max(container.prose for container in closed + stack)
    candidates = [
        c
        for c in closed + stack
        if c.prose >= EARLIER_SHARE * max_prose or c.has_headline and c.lines > 2
    ]
    story = min(
        candidates,
        key=lambda c: (
            not c.has_headline,
            c.lines < 2 and c.prose < max_prose,
            c.sections[-1:],
        ),
    )
    return story.sections


def extract_stories(pages: DataFrame) -> DataFrame:
    """Extract each page's story as ``article``, with counts of its non-empty and retained sections."""
    sections = _split_sections(F.col("html")).alias("sections")
    parsed_df = materialize(
        pages.select("page_id", "url", url_host(F.col("url")).alias("host"), sections)
    )

    def build_outline(max_prose: Column) -> Column:
        def extract_features(section: Column) -> Column:
            # Never treat the top-scoring section as template text: a site may serve one story under several URLs.
            is_template = F.array_contains("template", F.xxhash64(section["text"])) & (
                section["prose"] < max_prose
            )
            return section.withField(
                "prose", F.when(is_template, 0).otherwise(section["prose"])
            ).dropFields("text")

        return F.transform("sections", extract_features)

    @F.arrow_udf("array<int>")
    def find_story_indices(outlines: pa.Array) -> pa.Array:
        return pa.array(
            [_find_story_sections(page.as_py()) for page in outlines],
            pa.list_(pa.int32()),
        )

    # Python UDFs cannot take nested lambda expressions, so use explode to turn the outline into a plain column.
    outline = F.explode(
        F.array(arrays.bind(F.array_max("sections.prose"), build_outline))
    )
    return (
        skew_join(parsed_df, materialize(_detect_site_templates(parsed_df)), ["host"])
        .withColumn("outline", outline)
        .withColumn("kept", find_story_indices("outline"))
        .select(
            "page_id",
            F.array_join(
                F.transform("kept", lambda idx: F.col("sections")[idx]["text"]), "\n"
            ).alias("article"),
            F.size(F.array_remove("sections.text", "")).alias("n_sections"),
            F.size("kept").alias("n_kept"),
        )
    )
