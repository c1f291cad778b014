"""Extract elements and text from generated HTML pages.

Every repeated group in these patterns is possessive. Java then matches it in a loop instead of
recursing, so a very long cell or page cannot overflow the stack.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from tillroll.functions.entities import decode_entities

_NAME_END = r"(?=[\s/>])"
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ANY_TAG = rf"</?[A-Za-z!?]{_REST_OF_TAG}"
_HIDDEN_MARKUP = (
    rf"<(?=[!sS])(?is:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*>|\z))"
)


def _tag_name_pattern(tags: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(map(re.escape, tags))}){_NAME_END}"


def _content_before_pattern(name_pattern: str) -> str:
    return rf"((?:[^<]++|<(?!/?{name_pattern}))*+)"


def opening_tag_pattern(*tags: str) -> str:
    """Build a case-insensitive regex for any of these opening tags, allowing attributes."""
    return f"<{_tag_name_pattern(tags)}{_REST_OF_TAG}"


def closing_tag_pattern(*tags: str) -> str:
    """Build a case-insensitive regex for any of these closing tags."""
    return f"</{_tag_name_pattern(tags)}[^>]*+>"


def visible(html: Column) -> Column:
    """Strip comments, scripts and styles. An unclosed one extends to the end of the page."""
    return regexp_replace(html, _HIDDEN_MARKUP, "")


def extract_elements(html: Column, *tags: str) -> Column:
    """Extract the inner HTML of matching elements in document order.

    Elements that are not closed before the next matching one opens are skipped.
    """
    pattern = (
        opening_tag_pattern(*tags)
        + _content_before_pattern(_tag_name_pattern(tags))
        + closing_tag_pattern(*tags)
    )
    return regexp_extract_all(html, lit(pattern), 1)


def extract_elements_lenient(html: Column, *tags: str) -> Column:
    """Like `extract_elements`, but the next matching tag or end of input also closes an element."""
    pattern = opening_tag_pattern(*tags) + _content_before_pattern(
        _tag_name_pattern(tags)
    )
    return regexp_extract_all(html, lit(pattern), 1)


def table_rows(html: Column) -> Column:
    """Extract the rows of all tables as arrays of cell HTML, skipping unclosed rows and cells."""
    return transform(
        extract_elements(visible(html), "tr"),
        lambda row: extract_elements(row, "td", "th"),
    )


def extract_texts(fragments: Column) -> Column:
    """Strip tags and decode entities in each HTML fragment, preserving whitespace."""

    def strip_tags(html: Column) -> Column:
        return when(html.contains("<"), regexp_replace(html, _ANY_TAG, "")).otherwise(
            html
        )

    return decode_entities(transform(fragments, strip_tags))


def text_of(markup: Column) -> Column:
    """Apply `extract_texts` to a single HTML fragment."""
    return extract_texts(array(markup))[0]
