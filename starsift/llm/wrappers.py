"""Wrapper induction: learn a site's template from its pages and extract each page's article.

Pages are aligned incrementally to a tree of layout slots using simple tree matching (Yang, 1991).
Text that appears in the same slot on nearly all pages is template text. The article is the variable
region with the most non-link text across all pages. Ads, menus and comments also vary, so they are
removed as boilerplate when the markup identifies them.
"""

import zlib
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import numpy as np

from starsift.llm.page_outline import PROSE_TAGS, Block, Node

# Tags and class, id or role keywords that identify boilerplate around an article.
FURNITURE_TAGS = frozenset("nav menu aside header footer dialog".split())
FURNITURE_HINTS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo sidebar aside complementary widget related share social notice alert cookie "
    "cookies consent popup modal newsletter subscribe ad ads advert adverts advertisement sponsor "
    "sponsored promo search login comment comments reply replies hidden".split()
)

CONSTANT_SHARE = 0.9
# Two pages suffice to mark a container as template. Plain prose can repeat by chance, so needs more.
MIN_PAGES_FOR_BOX = 2
MIN_PAGES_FOR_PROSE = 8
# The article search descends into a child that holds at least this fraction of the variable text.
DOMINANT_SHARE = 0.6
# At this many sibling pairs or more, NumPy finds the same matching faster than a Python loop.
MIN_PAIRS_FOR_ARRAYS = 400


class LayoutSlot:
    """A position in a site's layout, with a count of distinct pages per text hash."""

    def __init__(self, node: Node):
        self.tag, self.hints = node.tag, node.hints
        self.children: list[LayoutSlot] = []
        self.texts: Counter[int] = Counter()
        self.weight = 0


Alignment = dict[Node, LayoutSlot]


def _tree_signature(tree: LayoutSlot | Node) -> tuple:
    return tree.tag, tree.hints, *map(_tree_signature, tree.children)


def _align_long_sibling_lists(
    slots: Sequence[LayoutSlot], nodes: Sequence[Node]
) -> Iterator[Alignment]:
    """Yield the optimal subtree alignments of two long sibling lists, memoized by signature."""
    slot_signatures = list(map(_tree_signature, slots))
    node_signatures = list(map(_tree_signature, nodes))
    if slot_signatures[: len(nodes)] == node_signatures:
        yield from map(match_trees, slots, nodes)
        return
    node_by_signature = dict(zip(node_signatures, nodes))
    signature_to_id = {signature: i for i, signature in enumerate(node_by_signature)}
    signature_ids = np.array(
        [signature_to_id[signature] for signature in node_signatures]
    )
    sizes = {}
    best_matches = {}
    backpointers = []
    prev_row = np.zeros(len(nodes) + 1, np.int32)
    for slot, signature in zip(slots, slot_signatures):
        if signature not in sizes:
            submatches = [
                match_trees(slot, node) for node in node_by_signature.values()
            ]
            # Cache the largest match; recomputing it would double the work at every nesting level.
            sizes[signature], best_matches[slot] = np.int32(
                list(map(len, submatches))
            ), max(submatches, key=len)
        row = prev_row.copy()
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + sizes[signature][signature_ids]),
            out=row[1:],
        )
        # Store two bits per cell for backtracking: whether its node and its slot improve the score.
        backpointers.append(
            zlib.compress(np.packbits([row[1:] > row[:-1], row[1:] > prev_row[1:]]), 1)
        )
        prev_row = row
    end = len(nodes)
    for slot, packed in zip(reversed(slots), reversed(backpointers)):
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).tobytes()
        end = bits.rfind(1, 0, end) + 1
        if end and bits[len(nodes) + end - 1]:
            end -= 1
            yield (
                best_matches[slot]
                if nodes[end] in best_matches.get(slot, ())
                else match_trees(slot, nodes[end])
            )


def match_trees(slot: LayoutSlot, node: Node) -> Alignment:
    """Return the maximum matching of two trees that preserves ancestry and sibling order."""
    if slot.tag != node.tag or (
        slot.hints != node.hints and slot.hints.isdisjoint(node.hints)
    ):
        return {}
    matching = {node: slot}
    if len(slot.children) * len(node.children) >= MIN_PAIRS_FOR_ARRAYS:
        for submatch in _align_long_sibling_lists(slot.children, node.children):
            matching.update(submatch)
        return matching
    # Each DP cell holds the size of the best matching so far and a linked list of subtree matches.
    prev_row = [(0, None)] * (len(node.children) + 1)
    for slot_child in slot.children:
        row = [(0, None)]
        for column, child in enumerate(node.children):
            best = (
                row[-1]
                if row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            if slot_child.tag == child.tag:
                submatch, (size, prev_matches) = (
                    match_trees(slot_child, child),
                    prev_row[column],
                )
                if size + len(submatch) > best[0]:
                    best = size + len(submatch), (submatch, prev_matches)
            row.append(best)
        prev_row = row
    submatches = prev_row[-1][1]
    while submatches:
        submatch, submatches = submatches
        matching.update(submatch)
    return matching


def _add_missing_slots(node: Node, alignment: Alignment) -> None:
    """Insert a slot for each unmatched descendant, directly after its previous sibling's slot."""
    siblings, position = alignment[node].children, 0
    for child in node.children:
        if child not in alignment:
            alignment[child] = LayoutSlot(child)
            siblings.insert(position, alignment[child])
        position = siblings.index(alignment[child], position) + 1
        _add_missing_slots(child, alignment)


def _unlinked_text_size(node: Node) -> int:
    return sum(
        block.n_unlinked for descendant in node.walk() for block in descendant.blocks
    )


def _contains_title(node: Node) -> bool:
    return any(descendant.tag in ("h1", "main") for descendant in node.walk())


def _is_body_text(node: Node) -> bool:
    return node.repeats and node.tag != "tr"


def _remove_boilerplate(node: Node, page_size: int, in_article: bool = False) -> None:
    def is_boilerplate(child: Node) -> bool:
        has_boilerplate_tag = child.tag in FURNITURE_TAGS
        if not (
            has_boilerplate_tag or child.tag == "form" or child.hints & FURNITURE_HINTS
        ):
            return False
        # Keep the article's own heading, and a form or "with-sidebar" container wrapping the page.
        wraps_page = (
            not has_boilerplate_tag and 2 * _unlinked_text_size(child) > page_size
        )
        return not ((in_article or wraps_page) and _contains_title(child))

    node.children = [child for child in node.children if not is_boilerplate(child)]
    for child in node.children:
        _remove_boilerplate(
            child, page_size, in_article or child.tag in ("article", "main")
        )


class SiteWrapper:
    """A layout template learned from one site's pages. Duplicate pages are counted once.

    Call ``learn`` on all pages, then ``weigh`` on all pages, then ``main_text`` on any of them.
    Duplicates share a key. Only slots and hashes are stored, so the pages need not fit in memory.
    """

    def __init__(self) -> None:
        self._root = LayoutSlot(Node("body"))
        self._layouts: dict[Hashable, list[LayoutSlot]] = {}
        self._seen: set[int] = set()
        self._weighed: set[Hashable] = set()
        self._n_pages = self._n_varying = self._constant_among_varying = 0
        # State for the page currently being processed.
        self._slots: Alignment = {}
        self._weights: dict[Node, int] = {}

    def learn(self, key: Hashable, page: Node) -> None:
        """Remove a page's boilerplate, align it to the slots and update their text counts."""
        _remove_boilerplate(page, _unlinked_text_size(page))
        if key in self._layouts:
            return
        alignment = match_trees(self._root, page)
        _add_missing_slots(page, alignment)
        self._layouts[key] = [alignment[node] for node in page.walk()]
        slot_hashes = frozenset(
            (slot, hash(b.text)) for n, slot in alignment.items() for b in n.blocks
        )
        if slot_hashes and hash(slot_hashes) not in self._seen:
            self._seen.add(hash(slot_hashes))
            self._n_pages += 1
            for slot, text_hash in slot_hashes:
                slot.texts[text_hash] += 1

    def weigh(self, key: Hashable, page: Node) -> None:
        """Add the size of a page's variable text to the weights of its slots."""
        if key in self._weighed:
            return
        self._weighed.add(key)
        self._take_up(key, page)
        for node, weight in self._weights.items():
            self._slots[node].weight += weight
            if own_weight := weight - sum(
                self._weights[child] for child in node.children
            ):
                self._n_varying += own_weight
                self._constant_among_varying += (
                    sum(b.n_unlinked for b in node.blocks) - own_weight
                )

    @property
    def _are_near_copies(self) -> bool:
        """Whether pages are near-duplicates: even the variable slots hold mostly constant text."""
        return self._constant_among_varying > self._n_varying

    def _take_up(self, key: Hashable, page: Node) -> None:
        """Record each node's slot and the size of the variable, non-link text in its subtree."""
        self._slots, self._weights = dict(zip(page.walk(), self._layouts[key])), {}
        for node in reversed(self._slots):
            own_weight = sum(
                b.n_unlinked for b in node.blocks if not self._is_constant(node, b)
            )
            self._weights[node] = own_weight + sum(
                self._weights[child] for child in node.children
            )

    def _is_constant(
        self, node: Node, block: Block, min_pages: int = MIN_PAGES_FOR_BOX
    ) -> bool:
        n_pages_with_text = self._slots[node].texts[hash(block.text)]
        return (
            n_pages_with_text >= min_pages
            and n_pages_with_text >= CONSTANT_SHARE * self._n_pages
        )

    def _article(self, page: Node) -> Node:
        """Return the largest ``article`` or ``main`` element if valid, else the induced article."""
        induced = self._induced_article(page)
        for tag in ("article", "main"):
            if candidates := [node for node in page.walk() if node.tag == tag]:
                largest = max(candidates, key=_unlinked_text_size)
                if self._is_borne_out(largest, induced, page):
                    return largest
        return induced

    def _is_borne_out(self, candidate: Node, induced: Node, page: Node) -> bool:
        """Return whether the candidate element is the main article rather than a teaser."""
        weights = self._weights
        subtree = set(candidate.walk())
        titles = {node for node in weights if node.tag == "h1" and weights[node]}
        # Unmarked comments can outweigh the article, but the article still holds the only title.
        if (
            titles
            and titles <= subtree
            and weights[candidate] > sum(map(weights.get, titles))
        ):
            return True
        # The article barely varies across near-duplicates, so fall back to its text size.
        may_be_duplicate = self._are_near_copies or self._n_pages < MIN_PAGES_FOR_PROSE
        if may_be_duplicate and 2 * _unlinked_text_size(
            candidate
        ) > _unlinked_text_size(page):
            return True
        is_disjoint = subtree.isdisjoint(induced.walk())
        return not is_disjoint and 4 * weights[candidate] >= weights[page]

    def _induced_article(self, page: Node) -> Node:
        """Return the deepest node that contains the bulk of the site's variable text."""
        weights, node = self._weights, page
        while variable_children := [child for child in node.children if weights[child]]:
            best = max(variable_children, key=lambda child: self._slots[child].weight)
            others = [child for child in variable_children if child is not best]
            total = sum(self._slots[child].weight for child in variable_children)
            splits_text = (
                weights[node] > sum(weights[child] for child in variable_children)
                or any(map(_is_body_text, variable_children))
                or any(
                    descendant.tag == "h1" and weights[descendant]
                    for c in others
                    for descendant in c.walk()
                )
                or any(best.hints and child.hints == best.hints for child in others)
            )
            if splits_text or self._slots[best].weight < DOMINANT_SHARE * total:
                break
            node = best
        return node

    def _content(self, node: Node, in_text: bool = False) -> Iterator[Block]:
        """Yield a subtree's blocks, skipping template text and containers where only links vary."""
        is_plain = node.tag in PROSE_TAGS and not node.hints
        min_pages = MIN_PAGES_FOR_PROSE if is_plain else MIN_PAGES_FOR_BOX
        yield from (
            block
            for block in node.blocks
            if not self._is_constant(node, block, min_pages)
        )
        for child in node.children:
            is_text = in_text or _is_body_text(child)
            if is_text or self._weights[child] or _contains_title(child):
                yield from self._content(child, is_text or child.tag == "table")

    def main_text(self, key: Hashable, page: Node) -> str:
        """Extract a page's article text, one block per line."""
        self._take_up(key, page)
        article = self._article(page)
        may_be_duplicate = (
            not self._weights[article] and self._n_pages < MIN_PAGES_FOR_PROSE
        )
        if self._are_near_copies or may_be_duplicate:
            blocks = (block for node in article.walk() for block in node.blocks)
        else:
            blocks = self._content(article)
        return "\n".join(block.text for block in sorted(blocks))


def extract_articles(pages: Sequence[Node]) -> list[str]:
    """Extract the main text of each page from a single site."""
    wrapper = SiteWrapper()
    for step in (wrapper.learn, wrapper.weigh):
        for entry in enumerate(pages):
            step(*entry)
    return [wrapper.main_text(*entry) for entry in enumerate(pages)]
