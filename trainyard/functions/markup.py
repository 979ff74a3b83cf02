"""Plain-text extraction from HTML and wiki markup."""

from __future__ import annotations

import html
import html.entities
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from trainyard.functions.core import ColumnOrName, as_column
from trainyard.functions.text import collapse_whitespace, join_texts, lower_ascii

_ENTITY_PATTERN = "&(?:#[0-9]{1,32}|#[xX][0-9a-fA-F]{1,32}|[A-Za-z][A-Za-z0-9]{0,31});"
_COMMENT_OR_TAG_PATTERN = "(?s)<!--.*?-->|</?[A-Za-z][^>]*+>"

# Wiki markup patterns and their replacements, applied in order.
_WIKI_RULES = (
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    (r"<ref[^<]*</ref>", ""),  # footnotes
    (r"<[^>]*>", ""),  # other tags
    (r"\[http:[^\] ]*", "["),  # external link URLs
    (r"(?i)\|thumb", ""),  # image options
    (r"(?i)\|left", ""),
    (r"(?i)\|right", ""),
    (r"(?i)\|[0-9]+px", ""),
    (r"(?i)\[\[image:[^\[\]]*\|", ""),  # image markup before the caption
    (r"(?i)\[\[category:([^|\]]*)[^\]]*\]\]", "[[$1]]"),
    (r"\[\[[a-z-]*:[^\]]*\]\]", ""),  # interlanguage links
    (r"\[\[[^|\]]*\|", "[["),  # targets of piped links
    (r"\{\{[^}]*\}\}", ""),  # templates
    (r"\{[^}]*\}", ""),  # tables
    (r"[\[\]]", ""),
    (r"&[^;]*;", " "),  # remaining entities
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)


def _decode_entity(match: re.Match) -> str:
    entity = match[0]
    if entity.startswith("&#"):
        return html.unescape(entity)
    return html.entities.html5.get(entity[1:], entity)


def decode_entities(text: ColumnOrName) -> Column:
    """Decode semicolon-terminated named and numeric HTML entities in a single pass.

    Spark has no built-in entity decoder. Only values containing an entity are sent to the Python UDF.
    """

    @arrow_udf("string")
    def decode(texts: pa.Array) -> pa.Array:
        decoded = (
            text and re.sub(_ENTITY_PATTERN, _decode_entity, text)
            for text in texts.to_pylist()
        )
        return pa.array(decoded, pa.string())

    text = as_column(text)
    return coalesce(decode(when(text.rlike(_ENTITY_PATTERN), text)), text)


def clean_html(*texts: ColumnOrName) -> Column:
    """Concatenate texts into one lowercase line, stripping comments and tags and decoding entities."""
    stripped = regexp_replace(join_texts(" ", *texts), _COMMENT_OR_TAG_PATTERN, "")
    return collapse_whitespace(lower(decode_entities(stripped)))


def _extract_first_group(text: ColumnOrName, pattern: str) -> Column:
    """Return group 1 of the first match. Unlike ``regexp_extract``, no match gives null, not ''."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def extract_html_title(page: ColumnOrName) -> Column:
    """Return the decoded text of the first ``<title>`` element, or null if there is none."""
    return decode_entities(
        _extract_first_group(page, r"(?s)\A(?>.*?<title>)(.*?)</title>")
    )


def extract_wiki_body(page_xml: ColumnOrName) -> Column:
    """Return the content of a dump page's first ``<text>`` element, or null if there is none."""
    return _extract_first_group(page_xml, r"(?s)<text(?:\s[^>]*)?>(.*?)</text>")


def is_redirect(body: ColumnOrName) -> Column:
    """Check whether a wiki page is a redirect."""
    return as_column(body).rlike("(?i)#redirect")


def clean_wiki(body: ColumnOrName) -> Column:
    """Normalize XML-escaped wiki markup to space-separated a-z words, with digits spelt out.

    Keeps captions and link text; removes footnotes, templates, tables and URLs.
    """
    text = as_column(body)
    for pattern, replacement in _WIKI_RULES:
        text = regexp_replace(text, pattern, replacement)
    for digit, name in enumerate(_DIGIT_NAMES):
        text = replace(text, lit(str(digit)), lit(f" {name} "))
    return trim(regexp_replace(lower_ascii(text), "[^a-z]+", " "))
