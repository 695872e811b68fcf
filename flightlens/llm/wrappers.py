"""Induce a site's wrapper by aligning its pages with simple tree matching (Yang, 1991; Zhai and Liu, 2005).

The wrapper is a tree of slots, and every node of every page is aligned to one. A slot whose text is constant across
pages is classified as template. The rest are content, unless they are link menus or their markup identifies them as
boilerplate such as adverts or comments. The article is the subtree in which the content is concentrated.
"""

import json
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise
from operator import attrgetter
from typing import NamedTuple

from flightlens.llm.html_tree import (
    FURNITURE,
    BOILERPLATE_TAGS,
    HEADER,
    HEADINGS,
    PROSE_TAGS,
    STORY,
)

# Text is template if it appears on at least this many distinct pages, and these shares of the slot's and site's pages.
MIN_AGREEING_PAGES = 3
MIN_SHARE_OF_SLOT = 0.8
MIN_SHARE_OF_SITE = 0.25
MAX_LINK_SHARE = 0.6
# Minimum share of its parent's content for a child to be selected as the article, without and with the headline.
DOMINANT_SHARE = 0.7
HEADLINED_SHARE = 0.25

# Sibling paragraphs with the same shape share one slot, as do same-shaped containers beyond this limit.
_MAX_EQUAL_CONTAINERS = 8
_ORDER = attrgetter("order")
_SIZE = attrgetter("size")
_TEXT = "#text"
_LAYOUT_TAGS = ("table", "tbody", "tr", "td")
# Headings that start a comment section, in English, French, German and Spanish.
_DISCUSSION_HEADING = re.compile(
    r"(\d+ )?(reader |user )?(comments?|commentaires?|kommentare?|comentarios?)( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)

Shape = tuple[str, tuple["Shape", ...]]
Placement = tuple["Slot", list["Placement"]]


class Node:
    """A page block. ``shape`` is its structure with repeats collapsed; ``places`` holds each child's index in it."""

    def __init__(self, block: list, doubt_names: bool = False):
        self.slot = None
        self.places = []
        self.text = ""
        self.link_chars = 0
        if len(block) == 2:
            label, self.role, self.children, (self.text, self.link_chars) = (
                _TEXT,
                None,
                [],
                block,
            )
        else:
            label = block[0]
            self.role = block[1]
            self.children = [Node(child, doubt_names) for child in block[2]]
        self.tag, _, self.name = label.partition(" ")
        self.is_prose = self.tag in PROSE_TAGS or self.tag == _TEXT
        self._mark_discussion()

        shapes = {}
        counts = {}
        self.holds = {self.tag, self.role} & {"h1", "p", "main", STORY}
        for child in self.children:
            occurrence = (
                0
                if child.is_prose
                else min(counts.get(child.shape, 0) + 1, _MAX_EQUAL_CONTAINERS)
            )
            counts[child.shape] = occurrence
            self.places.append(
                shapes.setdefault((child.shape, occurrence), len(shapes))
            )
            if child.role != FURNITURE:
                self.holds |= child.holds
        self.shape = label, tuple(shape for shape, _ in shapes)
        # Avoid dropping the article as boilerplate when it is nested in an unclosed menu or a page-wide form.
        if self.role in (HEADER, FURNITURE) and self._wraps_article(doubt_names):
            self.role = None

    @classmethod
    def of_page(cls, tree: list) -> "Node":
        """Build a page's root node from its block tree.

        A class like "comments-open" can mislabel the article as boilerplate, so name-based roles are relaxed if no
        article is found and relaxing them more than doubles the non-link text.
        """
        page = cls(tree)
        if STORY in page.holds or page.holds >= {"h1", "p"}:
            return page
        relaxed_page = cls(tree, doubt_names=True)
        return relaxed_page if relaxed_page._n_chars() > 2 * page._n_chars() else page

    def _n_chars(self) -> int:
        return sum(len(leaf.text) - leaf.link_chars for leaf in self.leaves())

    def _wraps_article(self, doubt_names: bool) -> bool:
        is_relaxed = self.tag == "form" or (
            doubt_names and self.role == FURNITURE and self.tag not in BOILERPLATE_TAGS
        )
        return "main" in self.holds or self.holds >= {
            "h1",
            "p" if is_relaxed else STORY,
        }

    def _opens_discussion(self) -> bool:
        is_subheading = self.tag in HEADINGS and self.tag != "h1"
        return is_subheading and any(
            _DISCUSSION_HEADING.fullmatch(child.text) for child in self.children
        )

    def _mark_discussion(self) -> None:
        """Mark a heading such as "3 comments" and the containers and lists after it as boilerplate.

        A heading directly followed by a paragraph is left unmarked.
        """
        in_thread = False
        for prev, child in pairwise(self.children):
            in_thread = (not child.is_prose or child.tag in ("ol", "ul")) and (
                in_thread or prev._opens_discussion()
            )
            if in_thread:
                prev.role = child.role = FURNITURE

    def leaves(self) -> Iterator["Node"]:
        """Yield the text nodes, skipping headers and boilerplate."""
        for child in self.children:
            if child.text:
                yield child
            elif child.role not in (HEADER, FURNITURE):
                yield from child.leaves()

    def fillings(self) -> dict["Slot", list["Node"]]:
        """Group the :meth:`leaves` by their assigned slot."""
        by_slot = defaultdict(list)
        for leaf in self.leaves():
            by_slot[leaf.slot].append(leaf)
        return by_slot


def serialize_layout(shape: Shape) -> str:
    """Serialize a shape to compact ASCII JSON."""
    return json.dumps(shape, separators=(",", ":"))


def shape_of(layout: str) -> Shape:
    """Deserialize a shape from the output of :func:`serialize_layout`."""

    def to_tuple(label: str, children: list) -> Shape:
        return label, tuple(to_tuple(*child) for child in children)

    return to_tuple(*json.loads(layout))


def is_content(n_identical, n_filled, n_pages, n_chars, link_chars):
    """Return whether a slot's own text is neither template nor menu. The counts may be numbers or Spark columns."""
    varies = (
        (n_identical < MIN_AGREEING_PAGES)
        | (n_identical < MIN_SHARE_OF_SLOT * n_filled)
        | (n_identical < MIN_SHARE_OF_SITE * n_pages)
    )
    return varies & (link_chars <= MAX_LINK_SHARE * n_chars)


class Slot:
    """A node of the wrapper. After :meth:`settle`, ``content`` is the number of content characters in its subtree."""

    def __init__(self, label: str, order: tuple[int, ...] = ()):
        self.label = label
        self.order = order
        self.by_label = {}
        self.fillings = Counter()
        self.n_chars = 0
        self.link_chars = 0
        self.content = 0
        self._n_merges = 0

    @property
    def children(self) -> list["Slot"]:
        """The direct child slots, in page order."""
        return sorted(chain.from_iterable(self.by_label.values()), key=_ORDER)

    def merge(
        self, shapes: Sequence[Shape], matches: dict[int, "Slot"]
    ) -> list["Slot"]:
        """Return a child slot for each shape: its match, or a new slot inserted right after the previous shape's."""
        self._n_merges += 1
        slots, last_match_order = [], ()
        for index, (label, _) in enumerate(shapes):
            if slot := matches.get(index):
                last_match_order = slot.order
            else:
                # This key sorts between the last match and its successors, so no sibling has to be renumbered.
                slot = Slot(label, (*last_match_order, -self._n_merges, index))
                insort(self.by_label.setdefault(label, []), slot, key=_ORDER)
            slots.append(slot)
        return slots

    def observe(self, leaves: list[Node]) -> None:
        """Update this slot's statistics with the text nodes from one page."""
        self.fillings[tuple(leaf.text for leaf in leaves)] += 1
        self.n_chars += sum(len(leaf.text) for leaf in leaves)
        self.link_chars += sum(leaf.link_chars for leaf in leaves)

    def settle(self, n_pages: int) -> int:
        """Classify each slot in this subtree as template or content, and return the content character count."""
        n_identical = max(self.fillings.values(), default=0)
        n_filled = self.fillings.total()
        own_chars = (
            self.n_chars
            if is_content(n_identical, n_filled, n_pages, self.n_chars, self.link_chars)
            else 0
        )
        self.content = own_chars + sum(child.settle(n_pages) for child in self.children)
        return self.content


class _Matching(NamedTuple):
    """A linked list of matches covering ``size`` nodes. The last pairs child ``at`` with ``slot`` at ``order``."""

    size: int = 0
    order: tuple[int, ...] = ()
    at: int | None = None
    slot: Slot | None = None
    before: "_Matching | None" = None


def align(shape: Shape, slot: Slot) -> Placement:
    """Align ``shape`` with the wrapper subtree at ``slot``, inserting new slots for unmatched nodes.

    Each child is compared with every slot that has the same label. Labels found on only one side need no comparisons.
    """

    @cache
    def find_best_matching(subtree: Shape, parent: Slot) -> _Matching:
        """Return the maximum ordered top-down matching of the descendants. Ties go to earlier slots."""
        # Entries are strictly increasing in both last slot order and size.
        best = [_Matching()]
        for index, child in enumerate(subtree[1]):
            for candidate in reversed(parent.by_label.get(child[0], ())):
                start = bisect_left(best, candidate.order, key=_ORDER)
                size = (
                    best[start - 1].size + 1 + find_best_matching(child, candidate).size
                )
                if (
                    size
                    > best[
                        bisect_right(best, candidate.order, start, key=_ORDER) - 1
                    ].size
                ):
                    extended = _Matching(
                        size, candidate.order, index, candidate, best[start - 1]
                    )
                    best[start : bisect_right(best, size, start, key=_SIZE)] = [
                        extended
                    ]
        return best[-1]

    def build_placement(subtree: Shape, parent: Slot) -> Placement:
        matches = {}
        matching = find_best_matching(subtree, parent)
        while matching.slot:
            matches[matching.at], matching = matching.slot, matching.before
        return parent, [
            build_placement(*pair)
            for pair in zip(subtree[1], parent.merge(subtree[1], matches))
        ]

    placement = build_placement(shape, slot)
    find_best_matching.cache_clear()
    return placement


def _assign_slots(node: Node, placement: Placement) -> None:
    node.slot, child_placements = placement
    for child, index in zip(node.children, node.places):
        _assign_slots(child, child_placements[index])


def slot_paths(placement: Placement) -> dict[Slot, list[int]]:
    """Assign pre-order IDs to a placement's slots and map each slot to its path of IDs from the root."""
    paths = {}

    def visit(slot: Slot, children: list[Placement], parent_path: list[int]) -> None:
        paths[slot] = [*parent_path, len(paths)]
        for child in children:
            visit(*child, paths[slot])

    visit(*placement, [])
    return paths


def assign_page_slots(page: Node) -> dict[Slot, list[int]]:
    """Assign empty slots to ``page`` and return their :func:`slot_paths`.

    They map one-to-one to the page's slots in any wrapper.
    """

    def build_empty_placement(label: str, children: Sequence[Shape]) -> Placement:
        return Slot(label), [build_empty_placement(*child) for child in children]

    placement = build_empty_placement(*page.shape)
    _assign_slots(page, placement)
    return slot_paths(placement)


def induce_wrapper(pages: Sequence[Node]) -> Slot:
    """Build the wrapper for ``pages`` and assign every node a classified slot.

    Pages are deduplicated by text so that a repeated article is not mistaken for template.
    """
    wrapper, seen = Slot("page"), set()
    layouts = sorted(
        {serialize_layout(page.shape) for page in pages},
        key=lambda layout: (-len(layout), layout),
    )
    placements = {shape: align(shape, wrapper) for shape in map(shape_of, layouts)}
    for page in pages:
        _assign_slots(page, placements[page.shape])
    for page in sorted(pages, key=lambda page: serialize_layout(page.shape)):
        if (texts := tuple(leaf.text for leaf in page.leaves())) not in seen:
            seen.add(texts)
            for slot, leaves in page.fillings().items():
                slot.observe(leaves)
    wrapper.settle(len(seen))
    return wrapper


def _find_article_child(node: Node, in_article: bool) -> Node | None:
    """Return the child that contains the whole article, or None if no single child does."""
    children = [
        child for child in node.children if child.role not in (HEADER, FURNITURE)
    ]
    if node.tag == "article" or (
        in_article
        and any(child.tag == "h1" and child.slot.content for child in children)
    ):
        return None
    if articles := [child for child in children if STORY in child.holds]:
        return max(
            articles,
            key=lambda child: (
                "main" in child.holds,
                "h1" in child.holds,
                child.slot.content,
            ),
        )
    children = [
        c
        for c in children
        if c.slot.content or c.tag == "h1" or (in_article and c.is_prose)
    ]
    if not children or any(
        child.is_prose and child.tag not in _LAYOUT_TAGS for child in children
    ):
        return None
    if len(children) == 1:
        return children[0]
    best = max(children, key=lambda child: ("h1" in child.holds, child.slot.content))
    min_content = (
        HEADLINED_SHARE if "h1" in best.holds else DOMINANT_SHARE
    ) * node.slot.content
    is_repeated = (
        sum(
            child.slot is best.slot or child.tag == best.tag == "section"
            for child in children
        )
        > 1
    )
    return (
        best
        if "p" in best.holds and best.slot.content >= min_content and not is_repeated
        else None
    )


def _iter_text_blocks(
    node: Node, in_article: bool, headline_only: bool = False
) -> Iterator[str]:
    """Yield the content text blocks under ``node``.

    Inside an explicitly marked article, unnamed paragraphs are kept even if they are constant or consist of links.
    """
    for child in node.children:
        if child.role == FURNITURE or (headline_only and "h1" not in child.holds):
            continue
        if (
            child.slot.content
            or "h1" in child.holds
            or (in_article and child.is_prose and not child.name)
        ):
            if child.text:
                yield child.text
            elif child.tag == "h1":
                yield from _iter_text_blocks(child, True)
            elif child.role != HEADER or node.tag != "page":
                yield from _iter_text_blocks(
                    child, in_article, headline_only or child.role == HEADER
                )


def extract_article_text(page: Node) -> str:
    """Return the article text in page order, one block per line. The page's slots must already be classified."""
    region, in_article = page, False
    while child := _find_article_child(region, in_article):
        region = child
        in_article = in_article or child.role == STORY
    return "\n".join(_iter_text_blocks(region, in_article))


def extract_site_articles(trees: Sequence[list]) -> list[str]:
    """Induce a site's wrapper and run :func:`extract_article_text` on each page. The site must fit in memory."""
    pages = [Node.of_page(tree) for tree in trees]
    induce_wrapper(pages)
    return [extract_article_text(page) for page in pages]
