"""Extract features for each leaf block of a page from its ancestors, text and position."""

from bisect import bisect
from collections import Counter
from collections.abc import Callable

import numpy as np

from cabledger.llm.html_blocks import Block, Element, Page

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    promotion recommended related replies reply respond responses search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)

# Tags and tokens that indicate the main content.
LANDMARK_TAGS = ("article", "main")
CONTENT_NAMES = frozenset("article body content entry main post story text".split())

_HEADER_NAMES = frozenset("banner header masthead topbar".split())
_NON_HEADER_BOILERPLATE_TAGS = BOILERPLATE_TAGS - {"form", "header"}
# Inside these tags, tokens on inline elements mark anchors or syntax highlighting, not boilerplate.
_ANNOTATED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 pre".split())
_TRACKED_TAGS = (
    """article aside blockquote button div dl figure footer form h1 h2 h3 h4 header li
    main nav p pre section table td""".split()
)
_WORD_STEPS = (2, 4, 8, 16, 32, 64)
_LINK_STEPS = (0.01, 0.4, 0.9)

FEATURES = (
    *(f"within {tag}" for tag in _TRACKED_TAGS),
    *(f"is {tag}" for tag in _TRACKED_TAGS),
    *(f"words {bucket}" for bucket in range(len(_WORD_STEPS) + 1)),
    *(f"links {bucket}" for bucket in range(len(_LINK_STEPS) + 1)),
    *(
        "furniture",
        "content name",
        "in landmark",
        "beside landmark",
        "in story",
        "beside story",
    ),
    *(
        "in core",
        "headline",
        "before headline",
        "ends sentence",
        "copyright",
        "first",
        "last",
    ),
    "always",
)
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_WITHIN_TAG_BITS = {tag: _FEATURE_BITS[f"within {tag}"] for tag in _TRACKED_TAGS}
_IS_TAG_BITS = {tag: _FEATURE_BITS[f"is {tag}"] for tag in _TRACKED_TAGS}

# Number of tree relations between consecutive blocks: siblings, cousins or more distant.
N_RELATIONS = 3


class Outline:
    """The structure of a page: its boilerplate (`furniture`), landmark, story and core elements.

    The *landmark* is the element the page marks as its main content. The *story* is the smallest
    element containing both the headline and prose. The *core* is the element whose children
    contain the most prose.
    """

    def __init__(self, page: Page):
        self.page = page
        landmarks = self._nearest(lambda element: element.tag in LANDMARK_TAGS)
        self.headline = self._find_headline(landmarks)
        headline_ancestors = _ancestor_path(self.headline and self.headline.box)
        self.furniture = self._find_furniture(set(headline_ancestors))

        prose_lengths = [
            (block, _prose_length(block))
            for block in page.blocks
            if not self.is_furniture(block) and block is not self.headline
        ]
        chars_by_parent = Counter()
        chars_by_landmark = Counter()
        subtree_chars = self._sum_upwards(prose_lengths)
        for block, chars in prose_lengths:
            chars_by_parent[block.box.parent or block.box] += chars
            chars_by_landmark[landmarks[block.box.number]] += chars
        headline_landmark = self.headline and landmarks[self.headline.box.number]
        if headline_landmark or not self.headline:
            # Prose outside all landmarks is a candidate only if the headline is also outside them.
            del chars_by_landmark[None]
        landmark = (
            headline_landmark
            if headline_landmark and headline_landmark.tag == "article"
            else _top_element(chars_by_landmark)
        )
        core = _top_element(chars_by_parent)
        story = next(
            (
                e
                for e in headline_ancestors
                if subtree_chars[e.number] > min(80, subtree_chars[0] / 10)
            ),
            core,
        )
        self.landmark = landmark and [nearest is landmark for nearest in landmarks]
        self.core = self._nearest(lambda element: element is core)
        self.story = self._nearest(lambda element: element is story)

    def is_furniture(self, block: Block) -> bool:
        """Return whether the block is marked as boilerplate. Always false for the headline."""
        element = block.box if block.box.tag in _ANNOTATED_TAGS else block.wrapper
        return bool(self.furniture[element.number]) and block is not self.headline

    def features(self) -> np.ndarray:
        """Return a binary matrix with one row per block and one column per entry in `FEATURES`."""
        blocks = self.page.blocks
        inherited = [_FEATURE_BITS["always"]]
        for element in self.page.elements[1:]:
            content_bit = (
                0
                if CONTENT_NAMES.isdisjoint(element.names)
                else _FEATURE_BITS["content name"]
            )
            inherited.append(
                inherited[element.parent.number]
                | _WITHIN_TAG_BITS.get(element.tag, 0)
                | content_bit
            )

        rows = bytearray()
        bytes_per_row = -(-len(FEATURES) // 8)
        before_headline_bit = _FEATURE_BITS["before headline"] if self.headline else 0
        for block in blocks:
            text, box, link_density, _ = block
            bits = inherited[box.number] | _IS_TAG_BITS.get(box.tag, 0)
            bits |= _FEATURE_BITS["words 0"] << bisect(_WORD_STEPS, text.count(" ") + 1)
            bits |= _FEATURE_BITS["links 0"] << bisect(_LINK_STEPS, link_density)
            if self.is_furniture(block):
                bits |= _FEATURE_BITS["furniture"]
            elif self.landmark:
                bits |= _FEATURE_BITS[
                    "in landmark" if self.landmark[box.number] else "beside landmark"
                ]
            else:
                bits |= _FEATURE_BITS[
                    "in story" if self.story[box.number] else "beside story"
                ]
                bits |= _FEATURE_BITS["in core"] * bool(self.core[box.number])
            if block is self.headline:
                bits = bits | _FEATURE_BITS["headline"]
                before_headline_bit = 0
            bits |= before_headline_bit | _FEATURE_BITS["ends sentence"] * (
                text[-1] in ".!?…。"
            )
            bits |= _FEATURE_BITS["copyright"] * ("©" in text)
            bits |= _FEATURE_BITS["first"] * (block is blocks[0]) | _FEATURE_BITS[
                "last"
            ] * (block is blocks[-1])
            rows += bits.to_bytes(bytes_per_row, "little")
        packed = np.frombuffer(rows, np.uint8).reshape(len(blocks), bytes_per_row)
        return np.unpackbits(packed, axis=1, count=len(FEATURES), bitorder="little")

    def relations(self) -> list[int]:
        """Return each block's tree relation to the previous one, in `range(N_RELATIONS)`."""
        relation_ids, prev_ancestors = [], (None, None)
        for block in self.page.blocks:
            parent = block.box.parent or block.box
            ancestors = (parent, parent.parent or parent)
            shares_ancestor = (
                ancestors[0] in prev_ancestors or ancestors[1] in prev_ancestors
            )
            relation_ids.append(
                0 if parent is prev_ancestors[0] else 1 if shares_ancestor else 2
            )
            prev_ancestors = ancestors
        return relation_ids

    def _find_headline(self, landmarks: list[Element | None]) -> Block | None:
        """Return the candidate heading least likely to be the site name.

        Candidates are `h1` blocks, plus `h2` blocks whose text appears in the page title.
        """
        headers = self._nearest(_is_header)
        boilerplate = self._nearest(
            lambda element: element.tag in _NON_HEADER_BOILERPLATE_TAGS
        )
        content_containers = self._nearest(
            lambda element: not CONTENT_NAMES.isdisjoint(element.names)
        )

        def is_candidate(block: Block) -> bool:
            tag, index = block.box.tag, block.box.number
            valid_location = (
                not headers[index] or landmarks[index] or content_containers[index]
            )
            is_top_heading = tag == "h1" or (
                tag == "h2" and block.text in self.page.title
            )
            return is_top_heading and bool(valid_location) and not boilerplate[index]

        def score_candidate(block: Block) -> tuple:
            index = block.box.number
            in_title = block.text in self.page.title
            return (
                block.link_share < 0.9,
                bool(landmarks[index]),
                not headers[index],
                in_title,
            )

        return max(
            filter(is_candidate, self.page.blocks), key=score_candidate, default=None
        )

    def _find_furniture(self, headline_ancestors: set[Element]) -> list[Element | None]:
        """Return each element's nearest boilerplate ancestor (including itself), or None.

        An element such as a form or "has-sidebar" container is treated as a layout wrapper rather
        than boilerplate if it contains the headline and most of the prose.
        """
        boilerplate = {
            element
            for element in self.page.elements
            if element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(element.names)
        }
        main = next(
            (element for element in self.page.elements if element.tag == "main"), None
        )
        wrapper_candidates = {
            e
            for e in boilerplate & {*headline_ancestors, *_ancestor_path(main)}
            if not _is_header(e)
        }
        if wrapper_candidates:
            confirmed_boilerplate = self._nearest(
                (boilerplate - wrapper_candidates).__contains__
            )
            prose_lengths = [
                (b, _prose_length(b))
                for b in self.page.blocks
                if not confirmed_boilerplate[b.box.number]
            ]
            subtree_chars = self._sum_upwards(prose_lengths)
            boilerplate -= {
                element
                for element in wrapper_candidates
                if subtree_chars[element.number] > subtree_chars[0] / 2
            }
        return self._nearest(boilerplate.__contains__)

    def _nearest(self, predicate: Callable[[Element], bool]) -> list[Element | None]:
        """Return each element's nearest matching ancestor (including itself), or None."""
        matches = []
        for element in self.page.elements:
            inherited = element.parent and matches[element.parent.number]
            matches.append(element if predicate(element) else inherited)
        return matches

    def _sum_upwards(self, block_values: list[tuple[Block, float]]) -> list[float]:
        """Sum the block values over each element's subtree."""
        sums = [0.0] * len(self.page.elements)
        for block, value in block_values:
            sums[block.box.number] += value
        for element in reversed(self.page.elements[1:]):
            sums[element.parent.number] += sums[element.number]
        return sums


def _is_header(element: Element) -> bool:
    return element.tag == "header" or not _HEADER_NAMES.isdisjoint(element.names)


def _prose_length(block: Block) -> float:
    """Return the number of characters outside links, or 0 if the link density is too high."""
    return len(block.text) * (1 - block.link_share) if block.link_share < 0.7 else 0


def _top_element(scores: Counter) -> Element | None:
    return max(+scores, key=scores.get, default=None)


def _ancestor_path(element: Element | None) -> list[Element]:
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path
