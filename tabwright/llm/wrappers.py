"""Wrapper induction with union-free regular expressions, following Crescenzi et al. (2001).

A wrapper is a sequence of terms over page tokens. A term is a text slot, an element containing a
sequence, or a group of terms, and may be optional or repeated; alternation is not supported. An
initial wrapper is built from a single page. Aligning two wrappers generalises both: mismatched
texts share a slot, and mismatched tags become repeated groups if they recur and optional
otherwise. Alignment also accumulates slot statistics, so a host's pages can be merged in any
grouping.

Unclosed tags can nest beyond Python's recursion limit, so elements are traversed iteratively.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from tabwright.llm.html_tokens import CLOSE_TAG, OpenTag, TextBlock

SLOT, GROUP, PAGE = "#text", "#group", "#page"

_MAX_GROUP_LENGTH = 4
_MAX_SEQUENCE_LENGTH = 40
_MAX_SLOT_HASHES = 16
_GENERIC_CONTAINER_TAGS = {"div", "section", "td", "tr", "table", "tbody"}


@dataclass(slots=True, eq=False)
class Term:
    """A node in a wrapper tree. Slots also hold statistics for the ``count`` texts they matched.

    ``shape`` distinguishes unnamed containers by their leading content. ``hashes`` holds the
    smallest text hashes (a k-minimum-values sketch). ``blocks`` holds (token index, text) pairs
    and is retained only for single-page wrappers.
    """

    tag: str
    names: tuple[str, ...] = ()
    shape: str = ""
    optional: bool = False
    repeated: bool = False
    count: int = 0
    chars: int = 0
    linked: int = 0
    hashes: list[int] = field(default_factory=list)
    children: list[Term] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def key(self) -> tuple:
        return self.tag, self.names, self.shape

    @property
    def variety(self) -> float:
        """The estimated fraction of a slot's texts that are distinct."""
        distinct_count = len(self.hashes)
        if distinct_count == _MAX_SLOT_HASHES:
            distinct_count = max(
                distinct_count, (distinct_count - 1) * 2**32 / self.hashes[-1]
            )
        return min(1.0, distinct_count / self.count)

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def __str__(self) -> str:
        content = " ".join(map(str, self.children))
        element = f"<{'.'.join([self.tag, *self.names])}>{content}</{self.tag}>"
        pattern = {SLOT: SLOT, PAGE: content, GROUP: f"({content})"}.get(
            self.tag, element
        )
        return pattern + ["", "?", "+", "*"][self.optional + 2 * self.repeated]


def build_page_wrapper(
    tokens: Iterable[OpenTag | TextBlock | None], keep_blocks: bool = False
) -> Term:
    """Build the wrapper for a single page, collapsing adjacent repeats into repeated terms."""
    stack = [Term(PAGE)]
    for token_index, token in enumerate(tokens):
        if token is CLOSE_TAG:
            element = stack.pop()
            if element.children:
                element.children = _collapse_repeats(element.children)
                if element.tag in _GENERIC_CONTAINER_TAGS and not element.names:
                    element.shape = _leading_shape(element.children[0])
                stack[-1].children.append(element)
        elif isinstance(token, OpenTag):
            stack.append(Term(*token))
        else:
            slot = Term(SLOT, count=1, chars=len(token.text), linked=token.linked)
            slot.hashes = [zlib.crc32(token.text.encode())]
            slot.blocks = [(token_index, token.text)] if keep_blocks else []
            stack[-1].children.append(slot)
    return Term(PAGE, children=_collapse_repeats(stack[0].children))


def generalise(wrapper: Term, other: Term) -> Term:
    """Generalise ``wrapper`` in place so that it also matches everything ``other`` matches.

    ``other`` is consumed by the merge and must not be reused.
    """
    _merge_all([(wrapper, other)])
    return wrapper


def align(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing unmatched terms with ``None``.

    A mismatch is first tried as a single occurrence of a group that the other sequence repeats.
    """
    if _term_keys(left) == _term_keys(right):
        yield from zip(left, right)
        return
    left, right = _group_matching_runs(left, right), _group_matching_runs(right, left)
    matcher = SequenceMatcher(None, _term_keys(left), _term_keys(right), autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
        else:
            yield from ((term, None) for term in left[left_start:left_end])
            yield from ((None, term) for term in right[right_start:right_end])


def dump_wrapper(wrapper: Term) -> str:
    """Serialize a wrapper to JSON as a flat list of terms with statistics and child counts."""

    def serialize_term(term: Term) -> list:
        stats = term.count, term.chars, term.linked, term.hashes
        return [*term.key, term.optional, term.repeated, *stats, len(term.children)]

    return json.dumps(list(map(serialize_term, wrapper.walk())), separators=(",", ":"))


def load_wrapper(text: str) -> Term:
    stack: list[Term] = []
    for tag, names, *rest, num_children in reversed(json.loads(text)):
        children = [stack.pop() for _ in range(num_children)]
        stack.append(Term(tag, tuple(names), *rest, children))
    return stack[0]


def without_one_offs(wrapper: Term) -> Term:
    """Prune terms seen only once, such as page-specific containers, from unordered groups.

    Their statistics can be recomputed from the source page alone. Call this only after all pages
    are merged, since occurrence counts are incomplete until then.
    """

    def is_recurring(term: Term) -> bool:
        return any(node.count > 1 or node.repeated for node in term.walk())

    for term in wrapper.walk():
        if term.tag != GROUP and is_unordered(term.children):
            (group,) = term.children
            group.children = list(filter(is_recurring, group.children))
    return wrapper


def is_unordered(terms: Sequence[Term]) -> bool:
    """Return whether the sequence is a single group of distinct terms that match in any order."""
    return len(terms) == 1 and terms[0].tag == GROUP and not terms[0].shape


def find_group_member(group: Term, key: tuple) -> Term | None:
    """Binary search an unordered group for ``key``. Its children are stored sorted by key."""
    index = bisect_left(group.children, key, key=lambda term: term.key)
    return next(
        (term for term in group.children[index : index + 1] if term.key == key), None
    )


def flatten_groups(terms: Iterable[Term]) -> Iterator[Term]:
    for term in terms:
        yield from flatten_groups(term.children) if term.tag == GROUP else [term]


def _term_keys(terms: Sequence[Term]) -> list[tuple]:
    return [term.key for term in terms]


def _leading_shape(term: Term) -> str:
    if term.tag == SLOT:
        return "link" if 2 * term.linked > term.chars else SLOT
    return (
        _leading_shape(term.children[0])
        if term.tag == GROUP
        else term.shape or term.tag
    )


def _group(terms: Sequence[Term]) -> Term:
    return Term(GROUP, shape=" ".join(term.tag for term in terms), children=list(terms))


def _merge_all(queue: list[tuple[Term, Term]]) -> None:
    """Merge the queued pairs breadth-first, including the child pairs appended during merging."""
    for wrapper, other in queue:
        _merge_level(wrapper, other, queue)


def _merge_level(wrapper: Term, other: Term, queue: list[tuple[Term, Term]]) -> None:
    """Merge one level of two terms, including nested groups, and enqueue matched child pairs."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.tag == SLOT:
        wrapper.count += other.count
        wrapper.chars += other.chars
        wrapper.linked += other.linked
        wrapper.hashes = sorted({*wrapper.hashes, *other.hashes})[:_MAX_SLOT_HASHES]
        wrapper.blocks += other.blocks
        return
    if is_unordered(wrapper.children) or is_unordered(other.children):
        wrapper.children = [
            _build_unordered_group(wrapper.children + other.children, queue)
        ]
        return
    terms = []
    for left, right in align(wrapper.children, other.children):
        terms.append(left or right)
        if not (left and right):
            terms[-1].optional = True
        elif left.tag == GROUP:
            _merge_level(left, right, queue)
        else:
            queue.append((left, right))
    wrapper.children = (
        terms
        if len(terms) <= _MAX_SEQUENCE_LENGTH
        else [_build_unordered_group(terms, queue)]
    )


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse ``a a`` into ``a+``, ``a b a b`` into ``(a b)+``, and so on for longer patterns."""
    for length in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * length:
            break
        keys, collapsed, start = _term_keys(terms), [], 0
        while start < len(terms):
            end = start + length
            while keys[end : end + length] == keys[start : start + length]:
                end += length
            if end == start + length:
                collapsed.append(terms[start])
                start += 1
                continue
            pattern = terms[start : start + length]
            for offset, duplicate in enumerate(terms[start + length : end]):
                generalise(pattern[offset % length], duplicate)
            collapsed.append(_group(pattern) if length > 1 else pattern[0])
            collapsed[-1].repeated, start = True, end
        terms = collapsed
    if len(terms) > _MAX_SEQUENCE_LENGTH:
        queue: list[tuple[Term, Term]] = []
        terms = [_build_unordered_group(terms, queue)]
        _merge_all(queue)
    return terms


def _group_matching_runs(
    terms: Sequence[Term], reference: Sequence[Term]
) -> list[Term]:
    """Group each run in ``terms`` that matches the children of a group in ``reference``."""
    patterns = [_term_keys(term.children) for term in reference if term.tag == GROUP]
    keys, grouped, start = _term_keys(terms), [], 0
    while start < len(terms):
        length = next(
            (len(p) for p in patterns if keys[start : start + len(p)] == p), 1
        )
        grouped.append(
            _group(terms[start : start + length]) if length > 1 else terms[start]
        )
        start += length
    return grouped


def _build_unordered_group(
    terms: Sequence[Term], queue: list[tuple[Term, Term]]
) -> Term:
    """Build ``(a? b? c?)+``, a union-free fallback for sequences with no short pattern.

    If the first term is already an unordered group, it is extended in place so that its size does
    not slow down the merge.
    """
    group, *remaining = (
        terms if is_unordered(terms[:1]) else [Term(GROUP, repeated=True), *terms]
    )
    for term in flatten_groups(remaining):
        term.optional = True
        if existing := find_group_member(group, term.key):
            queue.append((existing, term))
        else:
            insort(group.children, term, key=lambda term: term.key)
    return group
