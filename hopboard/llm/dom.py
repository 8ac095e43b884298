"""Parse HTML pages into flattened trees of block elements with text leaves, and extract node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import numpy as np

# Keywords that hint at a node's role, matched against tags and the tokens of class, id and role attributes.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc toolbar topbar",
    "header": "banner head header logo masthead",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar tags teaser trending widget",
    "advert": "ad ads adsbygoogle advert advertisement promo share sharing social sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment comments discussion feedback replies reply respond responses thread",
}
TAG_CATEGORIES = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "caption table tbody td tfoot th thead tr",
    "quote": "blockquote figcaption figure pre",
    "box": "address center details div fieldset hgroup legend section summary",
    "article": "article",
    "main": "main",
    "landmark": "aside dialog footer form header menu nav",
}
# Elements with no readable text, void elements, and the void elements that break a line.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
ROOT_TAGS = frozenset(["html", "body"])
# Elements that usually contain blocks rather than text. The empty name is the page root.
CONTAINER_TAGS = frozenset(["", "article", "div", "main", "section"])
# Each start tag implicitly closes open elements with the listed tags.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HINT_BIT_BY_TOKEN = {
    token: 1 << bit
    for bit, tokens in enumerate(HINT_KEYWORDS.values())
    for token in tokens.split()
}
_CATEGORY_BY_TAG = {
    tag: category
    for category, tags in enumerate(TAG_CATEGORIES.values())
    for tag in tags.split()
}
_CONTENT_HINT_BIT = _HINT_BIT_BY_TOKEN["content"]
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Compound names such as "topnav", and modifier classes that describe a state or topic rather than a role.
_COMPOUND_HINT_PATTERN = re.compile(
    "(comment|content|footer|header|menu|nav|sidebar)s?(?:area|box|container|list|wrap|wrapper)?$"
)
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)-\S+")
_NUMERIC_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _hints(tag: str, attributes: dict[str, str | None]) -> int:
    """Return a bitmask of role hints from an element's tag and its class, id, role and itemprop attributes."""
    hints = _HINT_BIT_BY_TOKEN.get(tag, 0) if tag in _CATEGORY_BY_TAG else 0
    for name in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for token in map(
            str.lower,
            _TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", attributes[name] or "")),
        ):
            compound_match = (
                token not in _HINT_BIT_BY_TOKEN and _COMPOUND_HINT_PATTERN.search(token)
            )
            hints |= _HINT_BIT_BY_TOKEN.get(
                compound_match[1] if compound_match else token, 0
            )
    return hints


class _Node(NamedTuple):
    """A DOM node. ``hints`` is its role bitmask, ``inherited`` also includes its ancestors' hints, and ``hinted`` is
    the index of the nearest ancestor-or-self with hints. The last four fields are counts for text blocks.
    """

    parent: int
    depth: int
    shape: int
    hints: int
    inherited: int
    hinted: int
    characters: int = 0
    linked: int = 0
    punctuation: int = 0
    inline_tags: int = 0


class _PageParser(HTMLParser):
    """Appends a page's ``nodes`` and ``blocks`` in document order, and records subtree end indices in ``ends``."""

    def __init__(self, nodes: list[_Node], ends: dict[int, int], blocks: list[str]):
        super().__init__()
        self._nodes = nodes
        self._ends = ends
        self._blocks = blocks
        self._open = [("", len(nodes))]
        self._counts = Counter()
        self._pieces = []
        self._linked = 0
        self._inline = 0
        # Depth of the open element stack when the current link started; 0 outside links.
        self._link_depth = 0
        self._unseen, self._unseen_open = None, Counter()
        nodes.append(
            _Node(
                parent=len(nodes),
                depth=0,
                shape=_CATEGORY_BY_TAG["div"],
                hints=0,
                inherited=0,
                hinted=len(nodes),
            )
        )

    def read(self, html: str) -> None:
        # Unlike a browser, HTMLParser fails on unknown marked sections and very long numeric character references.
        self.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<!?[")))
        self.close()
        while self._open:
            self._leave()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent_node = self._nodes[parent := self._open[-1][1]]
            counts = (
                len(text),
                min(self._linked, len(text)),
                text.count(".") + text.count(","),
                self._inline,
            )
            self._nodes.append(
                _Node(
                    parent,
                    parent_node.depth + 1,
                    parent_node.shape,
                    0,
                    parent_node.inherited,
                    parent_node.hinted,
                    *counts,
                )
            )
            self._blocks.append(text)
        self._pieces, self._linked, self._inline = [], 0, 0

    def _leave(self) -> str:
        self._end_block()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, node = self._open.pop()
        self._counts[tag] -= 1
        self._ends[node] = len(self._nodes)
        return tag

    def _enter(self, tag: str, hints: int) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        parent = self._open[-1][1]
        node = len(self._nodes)
        category = _CATEGORY_BY_TAG.get(tag, _CATEGORY_BY_TAG["div"])
        parent_node = self._nodes[parent]
        nearest_hinted = node if hints else parent_node.hinted
        self._nodes.append(
            _Node(
                parent,
                parent_node.depth + 1,
                category,
                hints,
                parent_node.inherited | hints,
                nearest_hinted,
            )
        )
        self._open.append((tag, node))
        self._counts[tag] += 1

    def _acts_as_block(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Return whether an inline element is hinted boilerplate between blocks, or is nested in one with the same tag."""
        if self._counts[tag]:
            return True
        between_blocks = self._open[-1][0] in CONTAINER_TAGS and not any(
            map(str.strip, self._pieces)
        )
        return (
            between_blocks
            and tag not in VOID_TAGS | ROOT_TAGS
            and _hints(tag, attributes) > _CONTENT_HINT_BIT
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = attrs and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if self._unseen:
            self._unseen_open[tag] += 1
        elif tag in IGNORED_TAGS or is_hidden and tag not in VOID_TAGS | ROOT_TAGS:
            self._unseen, self._unseen_open = tag, Counter([tag])
        elif tag in _CATEGORY_BY_TAG or self._acts_as_block(tag, attributes):
            self._enter(tag, _hints(tag, attributes))
        elif tag in BREAK_TAGS:
            self._end_block()
        else:
            self._inline += 1
            if tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._unseen_open[tag]:
            self._unseen_open[tag] -= 1
            self._unseen = self._unseen if self._unseen_open[self._unseen] else None
        elif self._counts[tag]:
            self._unseen = None
            while self._leave() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag in ("p", "br") and not self._unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._linked += len(data) if self._link_depth else 0


class DomForest:
    """The nodes of a batch of pages in document order. Node ``i``'s subtree is the index range ``[i, end[i])``."""

    def __init__(self, pages: Iterable[str | None]):
        nodes, ends, self.blocks = [], {}, []
        for html in pages:
            _PageParser(nodes, ends, self.blocks).read(html or "")
        columns = (
            np.fromiter(chain.from_iterable(nodes), np.int64)
            .reshape(len(nodes), -1)
            .T.copy()
        )
        (
            self.parent,
            self._depth,
            self._shape,
            self._hints,
            self._inherited,
            self._hinted,
        ) = columns[:6]
        self._characters, self._linked, self._punctuation, self._inline = columns[6:]
        self.end = np.arange(1, len(nodes) + 1)
        self.end[list(ends)] = list(ends.values())
        self.is_text, self.roots = self._characters > 0, np.flatnonzero(
            self._depth == 0
        )
        self.page = np.cumsum(self._depth == 0) - 1

    def beneath(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def texts(self, keep_mask: np.ndarray) -> list[list[str]]:
        """Return the text blocks selected by ``keep_mask``, grouped by page."""
        pages = [[] for _ in self.roots]
        for page, block, keep in zip(
            self.page[self.is_text].tolist(),
            self.blocks,
            keep_mask[self.is_text].tolist(),
        ):
            if keep:
                pages[page].append(block)
        return pages

    def marked_article(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the pages with a single, content-only article element and of the nodes inside any article."""
        is_article = (self._shape == _CATEGORY_BY_TAG["article"]) & ~self.is_text
        in_article = self.above(is_article) > 0
        conflicts = self.beneath(
            in_article & (self._inherited != _CONTENT_HINT_BIT)
            | ~in_article & (self._shape == _CATEGORY_BY_TAG["h1"])
        )
        return (self.beneath(is_article)[self.roots] == 1) & (
            conflicts[self.roots] == 0
        ), in_article

    def _main_container(self, prose_chars: np.ndarray) -> np.ndarray:
        """Score each node as a paragraph container, normalized by the highest score on its page."""
        grandparent = self.parent[self.parent]
        ancestor_weights = (
            (self.parent, 0.6),
            (grandparent, 1),
            (self.parent[grandparent], 0.4),
        )
        scores = sum(
            np.bincount(ancestors, prose_chars * weight, len(prose_chars))
            for ancestors, weight in ancestor_weights
        )
        return scores / np.maximum.reduceat(scores, self.roots)[self.page].clip(
            min=1e-9
        )

    def _titled_container(self, prose_chars: np.ndarray) -> np.ndarray:
        """Flag the element on each page that starts with a heading and has the most depth-weighted prose."""
        first_text = np.minimum.accumulate(
            np.where(self.is_text, np.arange(len(prose_chars)), len(prose_chars) - 1)[
                ::-1
            ]
        )[::-1]
        heading_weight = (
            2 * (self._shape == _CATEGORY_BY_TAG["h1"])
            + (self._shape == _CATEGORY_BY_TAG["h2"])
        ) * (prose_chars > 0)
        weighted_chars = np.zeros(len(prose_chars))
        level_chars = prose_chars
        for weight in (1, 1, 1, 0.7, 0.4):
            level_chars = np.bincount(
                self.parent, level_chars * (self._depth > 0), len(prose_chars)
            )
            weighted_chars += weight * level_chars
        scores = heading_weight[first_text] * weighted_chars
        return (scores > 0) & (
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        parent = self.parent
        root = self.roots[self.page]
        node_idx = np.arange(len(self.parent))
        num_chars = self.beneath(self._characters)
        num_blocks = self.beneath(self.is_text)
        inv_chars = 1 / num_chars.clip(min=1)
        link_density = self.beneath(self._linked) * inv_chars
        text_share = num_chars * inv_chars[root]
        is_title = (self._shape == _CATEGORY_BY_TAG["h1"]) & self.is_text
        has_title = self.beneath(is_title) > 0
        is_content = self._hints == _CONTENT_HINT_BIT
        has_content = self.beneath(is_content) > 0
        # Ignore boilerplate hints on wrappers around the main content, such as "sidebar-layout".
        has_all_content = has_content & (
            self.beneath(is_content) == self.beneath(is_content)[root]
        )
        is_wrapper = np.where(
            has_title[root],
            has_title & (has_content | (text_share > 0.5)),
            has_all_content & (text_share > 0.7),
        )
        is_boilerplate = (self._hints > _CONTENT_HINT_BIT) & ~is_wrapper
        boilerplate_depth = self.above(is_boilerplate)
        content_depth = self.above(is_content)
        prose_chars = (self._characters - self._linked) * (boilerplate_depth == 0)
        prose_share = self.beneath(prose_chars) / self.beneath(prose_chars)[root].clip(
            min=1
        )
        container_score = self._main_container(prose_chars)
        is_headline = is_title & (self._linked == 0) & (boilerplate_depth == 0)
        is_headline_container = (
            np.bincount(parent[parent[is_headline]], minlength=len(node_idx)) > 0
        )
        is_main_section = self._titled_container(prose_chars)
        headline_cumsum = np.cumsum(is_headline)
        char_offset = np.cumsum(self._characters) - self._characters

        num_siblings = np.bincount(parent, minlength=len(node_idx))[parent]
        sibling_group = parent * len(TAG_CATEGORIES) + self._shape
        next_sibling = np.where(self.end < self.end[parent], self.end, node_idx)
        prev_sibling = node_idx.copy()
        prev_sibling[next_sibling[next_sibling > node_idx]] = node_idx[
            next_sibling > node_idx
        ]

        density = [
            num_chars,
            num_blocks,
            link_density,
            text_share,
            num_chars / num_blocks.clip(min=1),
            num_chars / self.beneath(self._inline + 1),
        ]
        density += [
            self.beneath(self._punctuation) * inv_chars,
            self.beneath(prose_chars) * inv_chars,
        ]
        density += [
            prose_share,
            link_density[root],
            container_score,
            self.above(container_score == 1),
            self.beneath(container_score == 1),
        ]
        position = [
            self._depth,
            (char_offset - char_offset[root]) * inv_chars[root],
            headline_cumsum - headline_cumsum[root],
        ]
        position += [
            has_title,
            self.above(is_headline_container),
            self.beneath(is_headline)[root],
        ]
        position += [
            self.above(is_main_section),
            self.beneath(is_main_section),
            np.cumsum(is_main_section)
            - (np.cumsum(is_main_section) - is_main_section)[root],
        ]
        context = [
            num_siblings,
            np.bincount(sibling_group)[sibling_group] / num_siblings,
            (node_idx - parent) / (self.end - node_idx)[parent],
        ]
        context += [
            num_chars * inv_chars[parent],
            num_chars[parent] / num_siblings,
            text_share[parent],
            link_density[parent],
        ]
        context += [
            values[ancestor]
            for values in (prose_share, container_score, is_main_section)
            for ancestor in (parent, parent[parent])
        ]
        context += [
            num_chars[prev_sibling],
            num_chars[next_sibling],
            link_density[prev_sibling],
            link_density[next_sibling],
        ]
        hints = [
            boilerplate_depth,
            content_depth,
            has_content,
            has_content[root],
            text_share[self._hinted],
            is_content[self._hinted],
        ]
        hints += [
            is_boilerplate,
            is_content,
            *(self._inherited >> bit & 1 for bit in range(1, len(HINT_KEYWORDS))),
        ]
        tags = [
            self.is_text,
            *(self._shape == category for category in range(len(TAG_CATEGORIES))),
        ]
        is_article = (
            (self._shape == _CATEGORY_BY_TAG["article"])
            & ~self.is_text
            & (boilerplate_depth == 0)
        )
        tags += [
            self.above(is_article),
            self.beneath(is_article),
            self.beneath(is_article)[root],
        ]
        return np.array([*density, *position, *context, *hints, *tags], np.float32)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask in which every kept node's ancestors are also kept.

        Scores are computed bottom-up: a node's score is its log odds plus its children's positive scores.
        """
        scores = log_odds.tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(scores))):
            if scores[node] > 0 and parents[node] != node:
                scores[parents[node]] += scores[node]
        return self.above(np.array(scores) <= 0) == 0
