"""Tokenize HTML pages into well-nested streams of block-level tags and text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Class, id and role keywords that mark an element for removal, even if it is inline.
UNWANTED_NAMES = set(
    "ad ads advert adverts advertisement advertising hidden sponsored".split()
)

# Element categories from the HTML standard.
_INLINE_TAGS = set(
    "a abbr area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd "
    "link mark meta nobr param picture q ruby s samp small source span strike strong sub sup time "
    "track tt u var wbr".split()
)
_NON_RENDERED_TAGS = (
    "script style title textarea template noscript iframe svg select button".split()
)
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE_CONTAINER_TAGS = {"a", "ins", "small", "span"}
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE) for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "category-social" do not describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:category|has|no|tag|with|without)[-_]|(?=[\w-]*?layout))[\w-]*",
    re.IGNORECASE,
)


class OpenTag(NamedTuple):
    """An opening tag and the keywords from its class, id and role attributes."""

    tag: str
    names: tuple[str, ...]


class TextBlock(NamedTuple):
    """A block of text and the number of its characters that are inside links."""

    text: str
    linked: int


CLOSE_TAG = None

# (preceding text, is closing tag, tag name, raw attributes)
_RawToken = tuple[str, bool, str, str]


def tokenize(page: str) -> Iterator[OpenTag | TextBlock | None]:
    """Yield ``OpenTag``, ``TextBlock`` and ``CLOSE_TAG`` tokens, auto-closing unclosed elements.

    Inline markup is flattened into its enclosing block, and a line break ends a block. Non-rendered
    content and inline ads are skipped. Any input is accepted, with no limit on nesting depth.
    """
    stack: list[str] = []
    text_parts: list[str] = []
    link_chars, in_link = 0, False

    def close_to_depth(depth: int) -> Iterator[None]:
        yield from [CLOSE_TAG] * (len(stack) - depth)
        del stack[depth:]

    for text, is_closing, tag, attributes in _strip_unwanted_inlines(
        _scan_markup(page)
    ):
        if text:
            text_parts.append(html.unescape(text))
            link_chars += in_link * len(text_parts[-1].strip())
        if tag in _INLINE_TAGS:
            in_link = (
                (not is_closing and "href" in attributes.lower())
                if tag == "a"
                else in_link
            )
            continue
        if block := " ".join("".join(text_parts).split()):
            yield TextBlock(block, min(link_chars, len(block)))
        text_parts, link_chars = [], 0
        if is_closing and tag in stack:
            in_link = False
            depth = next(i for i in reversed(range(len(stack))) if stack[i] == tag)
            yield from close_to_depth(depth)
        elif not is_closing and tag not in _BREAK_TAGS:
            while stack and (
                stack[-1] == "p" or stack[-1] in _CLOSED_BY_SIBLING.get(tag, ())
            ):
                yield from close_to_depth(len(stack) - 1)
            stack.append(tag)
            yield OpenTag(
                tag, _extract_element_names(tag, attributes) if attributes else ()
            )
    yield from close_to_depth(0)


def _scan_markup(page: str) -> Iterator[_RawToken]:
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        text, pos = page[pos : match.start()], match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if (
            tag in _END_TAG_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            pos = _END_TAG_PATTERNS[tag].search(page, pos).end()
        # Emit comments and non-rendered elements as inline "wbr" so they do not end the block.
        yield text, bool(closing_slash), (
            tag if tag and tag not in _END_TAG_PATTERNS else "wbr"
        ), attributes
    yield page[pos:], True, "html", ""


def _strip_unwanted_inlines(tokens: Iterator[_RawToken]) -> Iterator[_RawToken]:
    """Remove the text of hidden and ad inline elements, never past the end of their block."""
    unwanted_tag, depth = "", 0
    for text, is_closing, tag, attributes in tokens:
        yield "" if depth else text, is_closing, tag, attributes
        if tag not in _INLINE_TAGS:
            depth = 0
        elif depth:
            depth += (tag == unwanted_tag) * (-1 if is_closing else 1)
        elif (
            tag in _INLINE_CONTAINER_TAGS
            and not is_closing
            and not attributes.endswith("/")
        ):
            if attributes and not UNWANTED_NAMES.isdisjoint(
                _extract_element_names(tag, attributes)
            ):
                unwanted_tag, depth = tag, 1


def _extract_element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """Return an element's class, id and role keywords, plus "hidden" if it is hidden.

    Heading ids are ignored because they only repeat the heading text.
    """
    names = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            names.update(
                map(
                    str.lower,
                    _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value)),
                )
            )
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            names.add("hidden")
    return tuple(sorted(names))
