"""Synthetic labelled pages for bootstrapping an extraction model when no labelled data is available.

Each page wraps a generated article in a random layout that uses semantic tags and descriptive or opaque class
names, with menus, notices, ads, sidebars, forms and reader comments around and inside the article. The model uses
only text lengths and structure, so the words are placeholders.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platescore.llm.tasks import Batches, map_partitions

# The semantic tag and common class names for each part of a page.
_PART_MARKUP = {
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs pagination tags"),
    "header": ("header", "header site-header masthead topbar main-header"),
    "footer": ("footer", "footer site-footer copyright main-footer entry-footer"),
    "sidebar": ("aside", "sidebar related-posts widget share popular-articles"),
    "advert": ("", "ad advert sponsored-content promo banner"),
    "notice": ("", "cookie-banner notice consent alert"),
    "form": ("form", "search newsletter login"),
    "comments": ("", "comments post-comments discussion responses"),
    "comment": ("article", "comment reply post item"),
    "column": ("main", "main content main-content"),
    "article": ("article", "article post entry story content"),
    "body": ("section", "entry-content article-body content text"),
    "heading": ("header", "entry-header title"),
    "wrapper": (
        "",
        "page wrapper container row inner layout site grid page wrapper has-sidebar",
    ),
}


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic = self._random.choice([0.0, 0.5, 1.0, 1.0])
        self._telling = self._random.choice([0.0, 0.7, 1.0, 1.0])
        self._article_words = self._random.choice([3, 15, 50, 50, 120, 120, 400])
        self.main_blocks: list[str] = []
        self.html = self._whole()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, max_words: int) -> str:
        length = self._random.randint(2, 6 * max_words)
        return self._random.randbytes(length).hex(" ", -3)[:length].strip()

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="#">{self._words(max_words)}</a>'

    def _box(self, part: str, content: str, always_named: bool = False) -> str:
        tag, class_names = _PART_MARKUP[part]
        tag = (
            tag
            if tag and self._chance(self._semantic)
            else self._random.choice(["div", "div", "div", "section"])
        )
        is_named = (
            self._chance(0.3)
            if tag == _PART_MARKUP[part][0]
            else always_named or self._chance(self._telling)
        )
        class_name = self._random.choice(class_names.split()) if is_named else "x1"
        return f'<{tag} class="{class_name}">{f"<div>{content}</div>" if self._chance(0.15) else content}</{tag}>'

    def _loose_text(self, max_words: int) -> str:
        text = self._words(max_words) + self._maybe(0.3, self._link)
        return self._random.choice(
            [text, f"<p>{text}</p>", f"<p>{text}</p>", f"<div>{text}</div>"]
        )

    def _title(self) -> str:
        return self._maybe(0.5, lambda: f"<h3>{self._words(3)}</h3>")

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._several(2, 8, lambda: self._link(max_words) + " | ")
        return f"<ul>{self._several(1, 8, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        site_name = (
            f"<h1>{self._random.choice([self._link(), self._words(3)])}</h1>"
            if self._chance(0.25)
            else ""
        )
        return self._box(
            "header", site_name + self._loose_text(8) + self._maybe(0.5, self._menu)
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._maybe(0.3, self._links)
            + self._several(1, 2, lambda: self._loose_text(40)),
        )

    def _banner(self, always_named: bool = False) -> str:
        return self._box(
            self._random.choice(["advert", "notice"]),
            self._loose_text(40),
            always_named,
        )

    def _form(self, always_named: bool = False) -> str:
        fields = (
            f"<label>{self._words(3)}</label><input><button>{self._words(1)}</button>"
        )
        return self._box(
            "form",
            self._title() + self._maybe(0.6, lambda: self._loose_text(20)) + fields,
            always_named,
        )

    def _sidebar(self, always_named: bool = False) -> str:
        def render_teaser() -> str:
            return self._box(
                "article", f"<h3>{self._link(8)}</h3>{self._loose_text(25)}"
            )

        renderers = [
            lambda: self._links(9),
            lambda: self._loose_text(70),
            lambda: self._several(1, 3, render_teaser),
        ]
        content = self._several(
            1, 2, lambda: self._title() + self._random.choice(renderers)()
        )
        return self._box("sidebar", content, always_named)

    def _comments(self, always_named: bool = False) -> str:
        max_words = self._random.choice([20, 60, 150])

        def render_comment() -> str:
            author = self._maybe(
                0.7,
                lambda: f"<div>{self._random.choice([self._link(), self._words(4)])}</div>",
            )
            body = self._several(1, 2, lambda: self._loose_text(max_words))
            return self._box(
                "comment",
                author + (self._box("body", body) if self._chance(0.3) else body),
            )

        content = (
            self._title()
            + self._several(1, 5, render_comment)
            + self._maybe(0.3, self._form)
        )
        return self._box("comments", content, always_named)

    def _main(self, tag: str, max_words: int, link_probability: float = 0.15) -> str:
        text = self._words(max_words)
        link = self._maybe(link_probability, lambda: " " + self._words(6))
        self.main_blocks.append(text + link)
        return f'<{tag}>{text}<a href="#">{link}</a></{tag}>'

    def _passage(self, tag: str) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._main('td', 4))}</tr>"

        renderers = [
            lambda: self._main("h2", 8, 0),
            lambda: self._main("h2", 8, 0) + self._main(tag, self._article_words),
            lambda: f"<ul>{self._several(2, 5, lambda: self._main('li', 20))}</ul>",
            lambda: f"<blockquote>{self._main('p', 40)}</blockquote>",
            lambda: self._main(self._random.choice(["pre", "blockquote"]), 40),
            lambda: f"<table>{self._several(1, 3, render_row)}</table>",
            lambda: f"<figure><img>{self._main('figcaption', 12)}</figure>",
            lambda: f"<section>{self._main('h2', 8, 0)}{self._several(1, 3, lambda: self._main(tag, 60))}</section>",
        ]
        return (
            self._random.choice(renderers)()
            if self._chance(0.2)
            else self._main(tag, self._article_words)
        )

    def _inset(self) -> str:
        return self._random.choice(
            [self._banner, self._banner, self._sidebar, self._form]
        )(True)

    def _article(self) -> str:
        headline = self._maybe(
            0.85, lambda: self._main("h1" if self._chance(0.9) else "h2", 12, 0)
        )
        wrap_headline = self._chance(0.15)
        headline_outside = self._chance(0.1)
        headline = (
            self._box("heading", headline)
            if wrap_headline and not headline_outside
            else headline
        )
        tag = self._random.choice(["p", "p", "p", "p", "p", "div", "br"])
        max_passages = self._random.choice([1, 3, 8, 20])
        body = self._several(
            1, max_passages, lambda: self._passage(tag) + self._maybe(0.06, self._inset)
        )
        body = self._box("body", body) if self._chance(0.3) else body
        body += self._maybe(0.15, self._menu) + self._maybe(
            0.1, lambda: self._comments(True)
        )
        body += self._maybe(
            0.1, lambda: self._box("footer", self._loose_text(15), True)
        )
        return (
            headline + self._box("article", body)
            if headline_outside
            else self._box("article", headline + body)
        )

    def _whole(self) -> str:
        column = (
            self._maybe(0.15, self._menu)
            + self._maybe(0.2, self._banner)
            + self._article()
        )
        column += self._maybe(0.15, self._sidebar) + self._maybe(0.35, self._comments)
        columns = [
            self._box("column", column) if self._chance(0.5) else column,
            self._maybe(0.45, self._sidebar),
        ]
        self._random.shuffle(columns)
        middle = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.08)
            else "".join(columns)
        )
        top = (
            self._maybe(0.2, self._banner)
            + self._maybe(0.55, self._header)
            + self._maybe(0.6, self._menu)
        )
        bottom = (
            self._maybe(0.15, self._form)
            + self._maybe(0.8, self._footer)
            + self._maybe(0.15, self._banner)
        )
        page = (
            top
            + (self._box("wrapper", middle) if self._chance(0.3) else middle)
            + bottom
        )
        while self._chance(0.3):
            page = self._box("wrapper", page)
        return (
            f"<html><head></head><body>{page}</body></html>"
            if self._chance(0.9)
            else page
        )


class _BarePageGenerator(_PageGenerator):
    """Generates an HTML fragment or plain page that contains only article content."""

    def _whole(self) -> str:
        tag = self._random.choice(["p", "p", "div", "br"])
        page = self._maybe(0.4, lambda: self._main("h1", 12, 0))
        page += self._several(
            1, self._random.choice([1, 5]), lambda: self._passage(tag)
        )
        page = self._box("article", page) if self._chance(0.3) else page
        return f"<html><body>{page}</body></html>" if self._chance(0.5) else page


class _NoArticlePageGenerator(_PageGenerator):
    def _article(self) -> str:
        return ""

    def _box(self, part: str, content: str, always_named: bool = False) -> str:
        return super()._box(part, content, True)


def generate_labelled_page(seed: int) -> dict[str, str]:
    """Generate the ``html`` and ``main_text`` of one page."""
    page = {
        0: _BarePageGenerator,
        1: _BarePageGenerator,
        2: _NoArticlePageGenerator,
    }.get(seed % 20, _PageGenerator)(seed)
    return {"html": page.html, "main_text": "\n".join(page.main_blocks)}


def generate_labelled_pages(spark: SparkSession, n_pages: int) -> DataFrame:
    """Deterministically generate the ``html`` and ``main_text`` of ``n_pages`` pages."""

    def generate_partition(batches: Batches) -> Batches:
        for seeds in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_labelled_page(seed) for seed in seeds["id"].to_pylist()]
            )

    return map_partitions(
        spark.range(n_pages), generate_partition, "html string, main_text string"
    )
