"""A lenient, linear-time HTML parser that extracts a page's text, title, meta tags and links."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Block-level elements, which start a new line of text.
_BLOCKS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] header hr li main nav"
    " ol option p pre section table td th title tr ul"
).replace(" ", "|")
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?+)*+"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(rf"</?(?i:{_BLOCKS})(?![\w-]){_ATTRIBUTES}>", re.ASCII)
_ANY_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}>")
_METADATA_TAG = re.compile(
    rf"<((?i:a|img|link|meta|title))(?![\w-])({_ATTRIBUTES})>([^<]*)", re.ASCII
)
_ATTRIBUTE = re.compile(
    r"""(?<![\w-])([\w-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*))"""
)


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse a page, skipping comments, scripts, styles and templates. The text has one line per non-empty block."""
    visible_html = _HIDDEN.sub("", html)
    title, metas, links = None, [], []
    for tag, raw_attributes, raw_text in _METADATA_TAG.findall(visible_html):
        attributes = {
            key.lower(): unescape(a or b or c)
            for key, a, b, c in _ATTRIBUTE.findall(raw_attributes)
        }
        tag = tag.upper()
        tag_text = " ".join(unescape(raw_text).split())
        url_attribute = "src" if tag == "IMG" else "href"
        if tag == "TITLE":
            title = title or tag_text
        elif tag == "META":
            metas.append(attributes)
        elif url_attribute in attributes:
            link_text = tag_text if tag == "A" else attributes.get("alt", "")
            links.append(
                {
                    "path": f"{tag}@/{url_attribute}",
                    "url": attributes[url_attribute],
                    "text": link_text,
                }
            )
    blocks = (
        " ".join(unescape(_ANY_TAG.sub("", block)).split())
        for block in _BLOCK_TAG.split(visible_html)
        if block
    )
    return Page("\n".join(filter(None, blocks)), title, metas, links)
