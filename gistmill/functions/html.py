"""Text extraction from HTML that tolerates malformed markup.

A tag extends from ``<`` to the next ``>``, and an element to the next closing tag with the same
name. Unclosed tags and elements extend to the end of the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions import arrays
from gistmill.functions.text import WHITE_SPACE

HIDDEN_ELEMENTS = ("script", "style")
BOILERPLATE_ELEMENTS = ("nav", "footer")
LINE_BREAKING_TAGS = ("p", "div", "br", "li", "blockquote", "h[1-6]")
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\u00a0",
}

_ANY_TAG = r"<[^>]*+>?"
_TAG_TAIL = r"(?![^\s/>])[^>]*+>?"
_ENTITY_START = (
    rf"&(?=(?:{'|'.join(NAMED_ENTITIES)}|#0*+[0-9]{{1,7}}|#[xX]0*+[0-9a-fA-F]{{1,6}});)"
)


def _regex_alternation(names: Sequence[str]) -> str:
    return f"({'|'.join(names)})"


def sanitize_html(html: Column, excluded_elements: Sequence[str]) -> Column:
    """Strip comments, attributes and the excluded elements in a single left-to-right pass.

    The other functions expect sanitized input, in which no tag is embedded inside another tag.
    """
    comment = r"<!--.*?(?:-->|\z)"
    element = (
        rf"<{_regex_alternation(excluded_elements)}{_TAG_TAIL}.*?(?:</\1{_TAG_TAIL}|\z)"
    )
    other_tag = r"(</?[^\s/<>]*+)[^>]*+(>?)"
    return F.regexp_replace(
        F.coalesce(html, F.lit("")),
        f"(?is)(?=<)(?:{comment}|{element}|{other_tag})",
        "$2$3",
    )


def has_element(html: Column, name: str) -> Column:
    """Return whether the HTML contains an opening tag with this name."""
    return html.rlike(f"(?i)<{name}{_TAG_TAIL}")


def _element_pattern(name: str) -> str:
    return rf"(?is)<{name}{_TAG_TAIL}(.*?)(?:</{name}{_TAG_TAIL}|\z)"


def extract_first_element(html: Column, name: str) -> Column:
    """Extract the inner HTML of the first element with this name."""
    return F.regexp_extract(html, _element_pattern(name), 1)


def extract_all_elements(html: Column, name: str) -> Column:
    """Extract the inner HTML of each element with this name."""
    return F.regexp_extract_all(html, F.lit(_element_pattern(name)), 1)


def split_at_tags(html: Column, tag_names: Sequence[str]) -> Column:
    """Split HTML on the opening and closing tags with these names."""
    return F.split(html, f"(?i)</?{_regex_alternation(tag_names)}{_TAG_TAIL}")


def _decode_entity(name: Column) -> Column:
    """Decode the entity ``&name;``, leaving references to invalid code points unchanged."""
    is_hex = F.lower(name).startswith("#x")
    digits = F.when(is_hex, F.conv(F.substr(name, F.lit(3)), 16, 10)).otherwise(
        F.substr(name, F.lit(2))
    )
    code_point = digits.try_cast("int")
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )
    entity_map = F.create_map(
        *(F.lit(part) for entry in NAMED_ENTITIES.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(entity_map, name),
        F.when(is_valid_code_point, character),
        F.concat(F.lit("&"), name, F.lit(";")),
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric and basic named entities once, so that ``&amp;lt;`` becomes ``&lt;``."""

    def decode_segment(segment: Column, idx: Column) -> Column:
        remainder = F.substr(segment, F.instr(segment, ";") + 1)
        return F.when(idx == 0, segment).otherwise(
            F.concat(
                arrays.bind(F.substring_index(segment, ";", 1), _decode_entity),
                remainder,
            )
        )

    return F.array_join(F.transform(F.split(text, _ENTITY_START), decode_segment), "")


def visible_text(html: Column) -> Column:
    """Convert HTML to one line of text by stripping tags, decoding entities and collapsing whitespace."""
    text = decode_entities(F.regexp_replace(html, _ANY_TAG, ""))
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]++", " "))


def extract_visible_lines(html: Column) -> Column:
    """Extract the non-empty lines of text from an HTML fragment."""
    return F.array_remove(
        F.transform(split_at_tags(html, LINE_BREAKING_TAGS), visible_text), ""
    )
