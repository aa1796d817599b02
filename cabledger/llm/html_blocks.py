"""Parse HTML into leaf blocks: runs of text between block-level tags, with their elements.

Real pages contain unclosed tags and duplicate end tags. The parser recovers from these much as
browsers do, never fails, and runs in linear time regardless of nesting depth.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Raw-text content is not parsed as markup; non-text content is never rendered as text.
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Maps each element with an optional end tag to (tags it implicitly closes, container tags).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | (?:[!?]|/(?![A-Za-z]))[^>]*+>?
           | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An element in the parsed HTML tree.

    `names` holds the tokens from its class, id, role and itemprop attributes. `box` is the element
    itself if it is block-level, or else its nearest block-level ancestor.
    """

    __slots__ = ("box", "names", "number", "parent", "tag", "unseen", "within_link")

    def __init__(
        self, number: int, tag: str, attributes: str, parent: "Element | None"
    ):
        self.number = number
        self.tag = tag
        self.parent = parent
        self.names = []
        self.box = self if tag in BLOCK_TAGS else parent.box
        self.within_link = tag == "a" or bool(parent and parent.within_link)
        self.unseen = tag in NON_TEXT_TAGS or bool(parent and parent.unseen)
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            name = name.lower()
            if name in ("class", "id", "role", "itemprop"):
                self.names += map(str.lower, _NAME_PART.findall(value))
            elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
                self.unseen = True


class Block(NamedTuple):
    """A run of `text` directly inside the block-level element `box`.

    `link_share` is the link density: the fraction of the text inside links. `wrapper` is the
    innermost element enclosing all of the text, either `box` or one of its inline descendants.
    """

    text: str
    box: Element
    link_share: float
    wrapper: Element


class Page:
    """A parsed HTML page with its `title`, and its `elements` and leaf `blocks` in document order.

    Block text has character references decoded and whitespace collapsed to single spaces.
    """

    def __init__(self, html: str):
        self.title = ""
        self.blocks = []
        self.elements = [Element(0, "html", "", None)]
        self._open = [self.elements[0]]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0
        # `_still_open` counts the elements that have stayed open since the block's first text node.
        self._wrapper, self._still_open = None, 0
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TAGS and not attributes.endswith("/"):
                start = position
                position = _RAW_END_PATTERNS[tag].search(html, position).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[start:position]).split()
                    )
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            if self._open[-1].within_link:
                self._link_chars += len(self._pieces[-1].strip())
            if self._pieces[-1].strip():
                if self._wrapper is None:
                    self._still_open = len(self._open)
                self._wrapper = self._open[self._still_open - 1]

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(1.0, self._link_chars / len(text))
                self.blocks.append(
                    Block(text, self._open[-1].box, link_density, self._wrapper)
                )
            self._pieces, self._link_chars, self._wrapper = [], 0, None

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open[-1].box.tag == "p" and not self._open[-1].unseen:
                self._close(self._depth("p"))
            if tag in IMPLIED_END_TAGS:
                close_depth, container_depth = (
                    self._depth(*tags) for tags in IMPLIED_END_TAGS[tag]
                )
                self._close(close_depth if close_depth > container_depth else 0)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a" and self._open[-1].within_link:
            self._end("a")
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if not (is_self_closing or tag in VOID_TAGS or tag in ("html", "head", "body")):
            self._depths[tag].append(len(self._open))
            self._open.append(
                Element(len(self.elements), tag, attributes, self._open[-1])
            )
            self.elements.append(self._open[-1])

    def _end(self, tag: str) -> None:
        depth, box = self._depth(tag), self._open[-1].box
        if tag in BLOCK_TAGS:
            self._end_block()
        elif depth and self._open[depth].box is not box:
            # An inline end tag closes a nested block only if that block is a paragraph or the
            # inline element is hidden.
            if box.tag != "p" and not self._open[depth].unseen:
                return
            self._end_block()
        self._close(depth)

    def _depth(self, *tags: str) -> int:
        """Return the stack depth of the innermost open element matching `tags`, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()
        self._still_open = min(self._still_open, len(self._open))


def _decode_entities(text: str) -> str:
    # Truncate numeric references to stay under Python's digit limit for integer parsing.
    # Eight digits already exceed the largest code point.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
