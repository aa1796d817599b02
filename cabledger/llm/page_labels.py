"""Automatic labelling of training pages for main-text extraction.

Pages that mark their article with `<article>` or `<main>` are labelled from that markup. Most web
pages do not, so page text is also used to generate synthetic layouts with known labels. These train
the model to work without semantic tags or descriptive class names.
"""

import random
from collections.abc import Callable
from html import escape
from itertools import cycle

from cabledger.llm.html_blocks import Page
from cabledger.llm.html_features import Outline

# Maps each page section to its semantic tag and common CSS class names.
_PAGE_SECTIONS = {
    "article": ("article", "post entry-content story article-body content"),
    "header": ("header", "header masthead site-header topbar"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "sidebar": ("aside", "sidebar related widget recommended"),
    "notice": ("dialog", "cookie-notice consent alert popup"),
    "advert": ("aside", "ad advert sponsored promo banner"),
    "share": ("footer", "share social tags byline"),
    "form": ("form", "newsletter subscribe login search"),
    "comments": ("section", "comments replies discussion"),
    "footer": ("footer", "footer site-footer copyright legal"),
}

LabelledFragment = tuple[str, list[bool]]


def labels_from_markup(html: str) -> list[bool] | None:
    """Flag non-boilerplate leaf blocks in the page's content landmark; return None if it has none."""
    outline = Outline(Page(html))
    if not outline.landmark:
        return None
    return [
        outline.landmark[block.box.number] and not outline.is_furniture(block)
        for block in outline.page.blocks
    ]


def generate_synthetic_page(paragraphs: list[str], seed: int) -> LabelledFragment:
    """Generate a random page from the words in `paragraphs`, with a label for each leaf block."""
    return _LayoutGenerator(paragraphs, seed).page()


class _LayoutGenerator:
    def __init__(self, paragraphs: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = cycle(
            [word for paragraph in paragraphs for word in paragraph.split()]
        )
        self._style = self._random.choice(["tags", "names", "names", "bare"])

    def page(self) -> LabelledFragment:
        headline = self._text(2, 10)
        maybe = self._maybe
        article = self._part("article", *self._article(headline))
        siblings = [
            maybe(0.5, self._comments),
            maybe(0.3, self._form),
            maybe(0.3, self._advert),
        ]
        wrapper_tag = self._random.choice(
            ["main" if self._style == "tags" else None, "div", None]
        )
        middle = (
            [_wrap(wrapper_tag, article, *siblings)]
            if wrapper_tag
            else [article, *siblings]
        )
        middle.insert(self._random.choice([0, len(middle)]), maybe(0.6, self._sidebar))
        top = [
            maybe(0.4, self._notice),
            maybe(0.7, self._header),
            maybe(0.6, self._menu),
        ]
        top.append(maybe(0.3, self._advert))
        html, labels = _wrap("body", *top, *middle, maybe(0.8, self._footer))
        title = self._random.choice([headline, f"{headline} | {self._text(1, 2)}", ""])
        return f"<html><head><title>{title}</title></head>{html}</html>", labels

    def _article(self, headline: str) -> list[LabelledFragment]:
        tag = self._random.choice(["h1", "h1", "h1", "h2"])
        fragments = [self._maybe(0.85, lambda: (f"<{tag}>{headline}</{tag}>", [True]))]
        if self._style == "tags" and self._random.random() < 0.3:
            fragments = [_wrap("header", *fragments, self._block("p", 2, 6))]
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        body = [self._block(paragraph_tag, 15, 80, True)]
        for _ in range(self._random.choice([0, 1, 3, 6, 12])):
            body.append(self._passage(paragraph_tag))
            if self._style != "bare":
                factory = self._random.choice(
                    [self._advert, self._share, self._form, self._sidebar]
                )
                body.append(self._maybe(0.12, factory))
        if self._style != "bare":
            body.append(self._maybe(0.15, self._comments))
        return fragments + (
            [_wrap("div", *body)] if self._random.random() < 0.3 else body
        )

    def _passage(self, paragraph_tag: str) -> LabelledFragment:
        def make_blocks(tag: str) -> list[LabelledFragment]:
            return [
                self._block(tag, 1, 12, True) for _ in range(self._random.randint(2, 4))
            ]

        def make_paragraph_with_link() -> LabelledFragment:
            link = f"<a href=x>{self._text(1, 5)}</a>"
            return f"<p>{self._text(1, 20)} {link} {self._text(1, 9)}</p>", [True]

        factories = [
            lambda: self._block(paragraph_tag, 10, 90, True),
            lambda: self._block(paragraph_tag, 1, 9, True),
            lambda: self._block(self._random.choice(["h2", "h3", "h4"]), 1, 8, True),
            lambda: self._block(
                self._random.choice(["blockquote", "pre"]), 3, 40, True
            ),
            lambda: _wrap(
                self._random.choice(["blockquote", "section", "figure"]),
                *make_blocks("p"),
            ),
            lambda: _wrap("ul", *make_blocks("li")),
            lambda: _wrap("table", _wrap("tr", *make_blocks("td"))),
            make_paragraph_with_link,
        ]
        return self._random.choices(factories, [10, 3, 2, 1, 1, 1, 1, 2])[0]()

    def _header(self) -> LabelledFragment:
        site_name = self._block(self._random.choice(["div", "div", "h1"]), 1, 3)
        return self._part("header", site_name, self._maybe(0.5, self._links))

    def _menu(self) -> LabelledFragment:
        return self._part("menu", self._links())

    def _sidebar(self) -> LabelledFragment:
        blurb = self._maybe(0.5, lambda: self._block("p", 5, 40))
        return self._part("sidebar", self._block("h3", 1, 3), blurb, self._links())

    def _notice(self) -> LabelledFragment:
        return self._part(
            "notice", self._block("p", 8, 35), self._block("button", 1, 2)
        )

    def _advert(self) -> LabelledFragment:
        return self._part(
            "advert", self._block(self._random.choice(["p", "span"]), 3, 25)
        )

    def _share(self) -> LabelledFragment:
        return self._part("share", self._links())

    def _form(self) -> LabelledFragment:
        return self._part("form", self._block("p", 2, 20), self._block("button", 1, 2))

    def _comments(self) -> LabelledFragment:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "tags" else "div"]
        )
        comments = (
            _wrap(
                tag,
                self._maybe(0.7, lambda: self._block("div", 1, 4)),
                self._block("p", 3, 70),
            )
            for _ in range(self._random.randint(1, 5))
        )
        return self._part(
            "comments", self._maybe(0.7, lambda: self._block("h3", 1, 3)), *comments
        )

    def _footer(self) -> LabelledFragment:
        legal_notice = (
            f"<p>{self._random.choice(['© ', ''])}{self._text(2, 25)}</p>",
            [False],
        )
        return self._part("footer", self._maybe(0.5, self._links), legal_notice)

    def _links(self) -> LabelledFragment:
        links = [
            f"<a href=x>{self._text(1, 6)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        if self._random.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>", [False]
        return _wrap("ul", *((f"<li>{link}</li>", [False]) for link in links))

    def _part(self, section: str, *fragments: LabelledFragment) -> LabelledFragment:
        tag, class_names = _PAGE_SECTIONS[section]
        class_attr = f' class="{self._random.choice(class_names.split())}"'
        if self._style == "bare":
            return _wrap("div", *fragments)
        if self._style == "tags" and (
            section == "article" or self._random.random() < 0.8
        ):
            has_class = section == "comments" or self._random.random() < 0.3
            return _wrap(tag, *fragments, attributes=class_attr if has_class else "")
        return _wrap("div", *fragments, attributes=class_attr)

    def _block(
        self, tag: str, min_words: int, max_words: int, label: bool = False
    ) -> LabelledFragment:
        return f"<{tag}>{self._text(min_words, max_words)}</{tag}>", [label]

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        punctuation = "." if n_words > 6 and self._random.random() < 0.8 else ""
        return escape(" ".join(next(self._words) for _ in range(n_words))) + punctuation

    def _maybe(
        self, probability: float, factory: Callable[[], LabelledFragment]
    ) -> LabelledFragment:
        return factory() if self._random.random() < probability else ("", [])


def _wrap(
    tag: str, *fragments: LabelledFragment, attributes: str = ""
) -> LabelledFragment:
    inner_html = "".join(html for html, _ in fragments)
    return f"<{tag}{attributes}>{inner_html}</{tag}>", [
        label for _, labels in fragments for label in labels
    ]
