"""Synthetic labelled pages in common website layouts.

The content model uses only structure and text lengths, so placeholder text is enough. These pages
cover cases it cannot learn from a crawl's own markup: layouts without semantic tags or class names,
and boilerplate inside the article.
"""

import random
from functools import partial

from riskloom.llm.dom import LABEL_ATTRIBUTE

# Maps each page part to its semantic HTML tag, if any, and its common class names.
_PARTS = {
    "header": ("header", ["masthead", "topbar", "header"]),
    "menu": ("nav", ["nav", "main-menu", "breadcrumb"]),
    "notice": (None, ["cookie-banner", "notice", "consent"]),
    "advert": (None, ["ad", "promo", "sponsored-content"]),
    "links": (None, ["related", "share", "tags"]),
    "sidebar": ("aside", ["sidebar", "widget"]),
    "main": ("main", ["main", "content", "layout has-sidebar", "wrapper"]),
    "article": ("article", ["post", "article", "story"]),
    "prose": (None, ["entry-content", "article-body"]),
    "comments": (None, ["comments", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "item"]),
    "footer": ("footer", ["footer", "legal"]),
}


def generate_labelled_layouts(count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled pages, each with a random layout."""
    rng = random.Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(count)]


def generate_skewed_layouts(count: int, seed: int = 0) -> list[str]:
    """Generate pages where text length is misleading: tiny articles or very long comment threads."""
    rng = random.Random(seed)
    return [_SkewedLayoutGenerator(rng).page() for _ in range(count)]


class _LayoutGenerator:
    _STYLES = ("tags", "tags", "classes", "classes", "bare")

    def __init__(self, rng: random.Random):
        self._rng = rng
        self._style = rng.choice(self._STYLES)

    def page(self) -> str:
        article = self._article()
        sidebar = self._maybe(0.6, self._sidebar)
        comments = self._maybe(0.4, self._comments)
        main_column = article + comments
        columns = [self._part("main", main_column) if self._odds(0.5) else main_column]
        columns.insert(self._rng.randint(0, 1), sidebar)
        middle = "".join(columns)
        if self._odds(0.1):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self._odds(0.4):
            middle = self._part("main", middle)
        top = [
            self._maybe(0.7, part)
            for part in (self._header, self._notice, self._advert)
        ]
        bottom = [
            self._maybe(0.3, part) for part in (self._links, self._form, self._remark)
        ]
        body = "".join([*top, middle, *bottom, self._maybe(0.9, self._footer)])
        wrapper_tag = self._rng.choice(["span", "span", "span", "div", "div", "form"])
        return f'<{wrapper_tag} {LABEL_ATTRIBUTE}="0">{body}</{wrapper_tag}>'

    def _odds(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _maybe(self, probability: float, builder) -> str:
        return builder() if self._odds(probability) else ""

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return " ".join(
            builder() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return "lorem " * round(
            min_words * (max_words / min_words) ** self._rng.random()
        )

    def _part(self, name: str, inner_html: str, label: int | None = None) -> str:
        tag, classes = _PARTS[name]
        attrs = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        if self._style == "tags" and tag:
            return f"<{tag}{attrs}>{inner_html}</{tag}>"
        if self._style != "bare" and self._odds(0.95):
            attrs += f' class="{self._rng.choice(classes)}"'
        return f"<div{attrs}>{inner_html}</div>"

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 6)}</a>'

    def _link_list(self) -> str:
        if self._odds(0.3):
            return self._several(2, 6, self._link).replace("</a> <a", "</a> | <a")
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link()}</li>')}</ul>"

    def _heading(self) -> str:
        return f"<h2>{self._words(1, 8)}</h2>"

    def _paragraph(self) -> str:
        link_prefix = self._maybe(0.2, lambda: self._words(3, 30) + self._link())
        return f"<p>{link_prefix}{self._words(*self._rng.choice([(1, 30), (15, 150), (15, 150)]))}</p>"

    def _remark(self) -> str:
        text = self._words(3, 60) + self._maybe(0.5, self._link)
        return f"<p>{text}</p>" if self._odds(0.4) else text

    def _header(self) -> str:
        menu = self._part("menu", self._link_list())
        name_template = self._rng.choice(
            ["<div>{}</div>", "<p>{}</p>", '<h1><a href="/">{}</a></h1>']
        )
        header = self._part("header", name_template.format(self._words(1, 6)) + menu)
        return header if self._odds(0.7) else menu

    def _notice(self) -> str:
        return self._part("notice", self._remark(), 0)

    def _advert(self) -> str:
        return self._part("advert", self._remark(), 0)

    def _links(self) -> str:
        return self._part(
            "links", self._maybe(0.6, self._heading) + self._link_list(), 0
        )

    def _form(self) -> str:
        return f'<form {LABEL_ATTRIBUTE}="0">{self._remark()}<label>lorem</label><input></form>'

    def _sidebar(self) -> str:
        teasers = self._several(0, 3, self._paragraph) + self._maybe(
            0.8, self._link_list
        )
        return self._part("sidebar", self._maybe(0.7, self._heading) + teasers, 0)

    def _footer(self) -> str:
        return self._part(
            "footer", self._remark() + self._maybe(0.5, self._link_list), 0
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._maybe(
                0.7, lambda: f"<div>{self._maybe(0.5, self._link)} lorem</div>"
            )
            return self._part("comment", author + self._several(1, 2, self._paragraph))

        thread = self._several(1, self._rng.choice([3, 12]), build_comment)
        if self._style != "bare" and self._odds(0.3):
            thread = self._several(1, 30, self._paragraph)
        return self._part("comments", self._maybe(0.7, self._heading) + thread, 0)

    def _block(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._several(
                2, 4, lambda: f"<{tag}>{self._words(1, max_words)}</{tag}>"
            )

        build_text = partial(self._words, 2, 40)
        content_builders = [
            self._heading,
            lambda: f"<ul>{build_items('li', 20)}</ul>",
            lambda: f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 4)}</tr></table>",
            lambda: f"<blockquote>{self._maybe(0.5, self._paragraph) or build_text()}</blockquote>",
            lambda: f"<pre>{build_text()}</pre>",
        ]
        boilerplate_builders = [self._links, self._form]
        if self._style != "bare":
            boilerplate_builders += [
                self._advert,
                self._advert,
                self._notice,
                self._sidebar,
            ]
        (builders,) = self._rng.choices(
            [[self._paragraph], content_builders, boilerplate_builders],
            weights=[7, 2, 1],
        )
        return self._rng.choice(builders)()

    def _article(self) -> str:
        def build_section() -> str:
            return f"<section>{self._heading()}{self._several(1, 4, self._paragraph)}</section>"

        title = self._maybe(0.9, lambda: f"<h1>{self._words(1, 12)}</h1>")
        if self._style == "tags" and self._odds(0.3):
            byline = f'<p {LABEL_ATTRIBUTE}="0">{self._words(2, 8)}</p>'
            title = f"<header>{title}{byline * self._odds(0.5)}</header>"
        prose = self._paragraph() + self._several(
            0, self._rng.choice([2, 8, 16]), self._block
        )
        if self._odds(0.15):
            prose = self._maybe(0.5, self._paragraph) + self._several(
                2, 4, build_section
            )
        elif self._odds(0.12):
            prose = self._several(2, 8, lambda: f"<div>{self._words(4, 120)}</div>")
        if self._odds(0.3):
            prose = self._part("prose", prose)
        trailing_builders = (
            [self._footer, self._comments] if self._style != "bare" else []
        )
        return self._part(
            "article",
            title + prose + "".join(self._maybe(0.2, x) for x in trailing_builders),
            1,
        )


class _SkewedLayoutGenerator(_LayoutGenerator):
    _STYLES = ("tags", "tags", "classes")

    def _article(self) -> str:
        title = self._maybe(0.6, lambda: f"<h1>{self._words(1, 6)}</h1>")
        if self._style == "tags" and self._odds(0.6):
            return self._part("article", f"{title}<p>{self._words(1, 4)}</p>", 1)
        replies = self._several(50, 300, self._paragraph)
        thread = f'<div class="comments" {LABEL_ATTRIBUTE}="0">{replies}</div>'
        return self._part(
            "article", title + self._several(1, 4, self._paragraph) + thread, 1
        )
