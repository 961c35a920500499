"""Wrapper induction: union-free regular expressions that describe a site's page template.

Based on Crescenzi, Mecca and Merialdo ("RoadRunner", VLDB 2001). Each page starts as a wrapper
that matches only itself. Two wrappers are aligned token by token and generalised at every
mismatch: differing text becomes a slot, extra tags that repeat their neighbours become a repeated
group, and other extra tags become optional. Wrappers are mergeable, so each task can generalise
its own pages before the partial results are combined.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

# Pseudo-tags for non-element terms: text, link-only text, a repeated group, and a repeated group
# of prose whose members are optional and unordered.
TEXT, LINKS, GROUP, FLOW = "#text", "#links", "#group", "#flow"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
    TEXT,
    LINKS,
    FLOW,
}

# Maximum number of terms in the body of a repeated group.
MAX_GROUP_TERMS = 4

# Sequences of up to this many children keep their individual slots when a term is compacted.
SHORT_SEQUENCE = 16


class Slot(NamedTuple):
    """Statistics for ``count`` text blocks at one position, across about ``pages`` distinct pages.

    The text and page hashes are each None once differing values have been merged. ``blocks``
    holds the index and text of each block of the page currently being processed.
    """

    count: int
    pages: int
    plain_chars: int
    text_hash: int | None
    page_hash: int | None
    blocks: tuple[tuple[int, str], ...] = ()

    @property
    def fixed(self) -> bool:
        """Whether the slot was seen on multiple pages, always with the same text."""
        return self.text_hash is not None and self.page_hash is None


class Term(NamedTuple):
    """An element with its class, a group, or a slot. ``furniture`` flags boilerplate markup."""

    tag: str
    label: str = ""
    furniture: bool = False
    children: Sequence["Term"] = ()
    optional: bool = False
    slot: Slot | None = None

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all of its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def members(self) -> Iterator["Term"]:
        """Yield the children, recursively flattening groups."""
        for child in self.children:
            yield from child.members() if child.tag in (GROUP, FLOW) else [child]

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.slot:
            pattern = "#fixed" if self.slot.fixed else self.tag
        elif self.tag in (GROUP, FLOW):
            pattern = f"({inner})+"
        else:
            pattern = (
                f"<{self.tag}{self.label and '.'}{self.label}>{inner}</{self.tag}>"
            )
        return f"({pattern})?" if self.optional else pattern


def to_json(wrapper: Term) -> str:
    """Serialise a wrapper to JSON, omitting per-page text blocks."""

    def encode_term(term: Term) -> list:
        slot_stats = term.slot and term.slot[:-1]
        return [
            *_key(term),
            [*map(encode_term, term.children)],
            term.optional,
            slot_stats,
        ]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialise a wrapper produced by ``to_json``."""

    def decode_term(
        tag: str,
        label: str,
        furniture: bool,
        children: list,
        optional: bool,
        slot: list,
    ):
        child_terms = [decode_term(*child) for child in children]
        return Term(tag, label, furniture, child_terms, optional, slot and Slot(*slot))

    return decode_term(*json.loads(text))


def _key(term: Term) -> tuple:
    return term[:3]


def _terms_match(one: Term, other: Term) -> bool:
    """Return whether two terms match. Unlabelled containers must also share a member key."""
    if _key(one) != _key(other):
        return False
    if one.tag == GROUP:
        return _sequences_match(one.children, other.children)
    if one.label or one.furniture or one.tag in PROSE:
        return True
    return not set(map(_key, one.members())).isdisjoint(map(_key, other.members()))


def _sequences_match(ones: Sequence[Term], others: Sequence[Term]) -> bool:
    return len(ones) == len(others) and all(map(_terms_match, ones, others))


def _mark_optional(terms: Sequence[Term]) -> list[Term]:
    return [term._replace(optional=True) for term in terms]


def _merge_slots(slots: list[Slot]) -> Slot:
    counts, pages, chars, *hashes, blocks = zip(*slots)
    text_hash, page_hash = (
        values[0] if len(set(values)) == 1 else None for values in hashes
    )
    page_count = sum(pages) if page_hash is None else 1
    return Slot(
        sum(counts), page_count, sum(chars), text_hash, page_hash, tuple(chain(*blocks))
    )


def merge(*terms: Term) -> Term:
    """Merge terms that share a tag into their least general generalisation."""
    first, slot = terms[0], None
    if len(terms) == 1:
        return first
    sequences = [term.children for term in terms]
    if first.slot:
        children = ()
        slot = _merge_slots([term.slot for term in terms])
    elif first.tag == FLOW:
        children = _build_flow(list(chain(*sequences))).children
    elif all(_sequences_match(first.children, sequence) for sequence in sequences[1:]):
        children = list(map(merge, *sequences))
    else:
        children = reduce(_resolve_mismatches, sequences)
    return Term(*_key(first), children, any(term.optional for term in terms), slot)


def fold(term: Term) -> Term:
    """Recursively collapse repeats in long sequences, such as menus and tables, into groups."""
    children = [*map(fold, term.children)]
    if len(children) > SHORT_SEQUENCE and term.tag != FLOW:
        children = _collapse_repeats(_group_prose_runs(children), [])
    return term._replace(children=children)


def _resolve_mismatches(ones: Sequence[Term], others: Sequence[Term]) -> list[Term]:
    """Merge two sequences, resolving mismatches as repeated groups or else as optional terms."""
    ones, others = _collapse_repeats(_group_prose_runs(ones), []), _collapse_repeats(
        _group_prose_runs(others), []
    )
    if not _sequences_match(ones, others):
        patterns = [term.children for term in chain(ones, others) if term.tag == GROUP]
        ones, others = _collapse_repeats(ones, patterns), _collapse_repeats(
            others, patterns
        )
    merged, i, j = [], 0, 0
    while i < len(ones) and j < len(others):
        left_skip, right_skip = _find_resync_offsets(ones, i, others, j)
        if left_skip or right_skip:
            merged += _mark_optional(
                ones[i : i + left_skip] + others[j : j + right_skip]
            )
            i, j = i + left_skip, j + right_skip
        else:
            merged.append(merge(ones[i], others[j]))
            i, j = i + 1, j + 1
    return merged + _mark_optional(ones[i:] + others[j:])


def _find_resync_offsets(
    ones: list[Term], i: int, others: list[Term], j: int
) -> tuple[int, int]:
    """Return how many terms to skip in each sequence to realign them at the nearest match."""
    for offset in range(max(len(ones) - i, len(others) - j)):
        if i + offset < len(ones) and _terms_match(ones[i + offset], others[j]):
            return offset, 0
        if j + offset < len(others) and _terms_match(ones[i], others[j + offset]):
            return 0, offset
    return (
        (0, 0) if _key(ones[i]) == _key(others[j]) and ones[i].tag != GROUP else (1, 1)
    )


def _build_flow(run: list[Term]) -> Term:
    by_key = defaultdict(list)
    for term in Term(FLOW, children=run).members():
        by_key[_key(term)].append(term)
    members = [merge(*by_key[key]) for key in sorted(by_key)]
    members = members if len(members) == 1 else _mark_optional(members)
    return Term(FLOW, children=members, optional=all(term.optional for term in run))


def _group_prose_runs(terms: Sequence[Term]) -> list[Term]:
    """Collapse each run of prose into one group so that its variations don't grow the wrapper."""
    runs = groupby(terms, lambda term: term.tag in PROSE)
    return [
        term
        for is_prose, run in runs
        for term in ([_build_flow(list(run))] if is_prose else run)
    ]


def _collapse_repeats(
    terms: list[Term], known_patterns: list[Sequence[Term]]
) -> list[Term]:
    """Collapse consecutive repeats, and matches of ``known_patterns``, into repeated groups."""
    collapsed, pos = [], 0
    while pos < len(terms):
        term, consumed = terms[pos], 1
        max_length = (
            0 if term.tag == GROUP else min(MAX_GROUP_TERMS, (len(terms) - pos) // 2)
        )
        candidates = [
            (terms[pos : pos + length], 2) for length in range(1, max_length + 1)
        ]
        for pattern, min_repeats in [
            (pattern, 1) for pattern in known_patterns
        ] + candidates:
            end = pos
            while _sequences_match(pattern, terms[end : end + len(pattern)]):
                end += len(pattern)
            if end - pos >= min_repeats * len(pattern):
                members = [
                    merge(*terms[pos + n : end : len(pattern)])
                    for n in range(len(pattern))
                ]
                term = Term(GROUP, children=members)
                consumed = end - pos
                break
        if collapsed and term.tag == GROUP and _terms_match(collapsed[-1], term):
            term = merge(collapsed.pop(), term)
        collapsed.append(term)
        pos += consumed
    return collapsed
