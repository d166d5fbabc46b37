"""Synthetic training pages with known main text, for corpora that have no labelled pages.

Each page is an article surrounded by typical site boilerplate. Not all sites use semantic elements
or descriptive class names, so both are randomly omitted to keep the model from relying on them.
The words are placeholders, since no feature depends on them.
"""

import random

from starforge.llm.dom import MAIN_WORDS, NOISE_WORDS

_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "related": ["aside", "section", "nav"],
    "comments": ["section"],
    "form": ["form"],
}
_WRAPPER_NAMES = [
    "",
    "",
    "wrap",
    "page",
    "row",
    "content",
    "main",
    "has-nav",
    "content-sidebar",
]


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).build() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._draw = rng
        self._main_blocks = []
        self._n_texts = 0
        self._semantic = rng.choice([0, 0, 0.6, 1, 1])
        self._named = rng.choice([0, 0, 0.7, 1, 1])

    def build(self) -> tuple[str, str]:
        top_html = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        bottom_html = self._some(0.2, self._form, self._notice) + self._some(
            0.9, self._footer
        )
        body = (self._in_table if self._chance(0.12) else self._in_blocks)(
            top_html, bottom_html
        )
        body = f"<form>{body}</form>" if self._chance(0.07) else body
        if self._chance(0.08):
            self._main_blocks = []
            body = self._draw.choice([self._article, self._body, self._main_prose])()
        if 1 in (self._named, self._semantic) and self._chance(0.08):
            self._main_blocks = []
            body = self._some(
                0.35, self._header, self._menu, self._sidebar, self._footer
            )
        html = f"<html><body>{body}</body></html>" if self._chance(0.8) else body
        return html, "\n\n".join(self._main_blocks)

    def _in_blocks(self, top_html: str, bottom_html: str) -> str:
        columns = [self._column(), self._some(0.6, self._sidebar)]
        self._draw.shuffle(columns)
        return self._wrapped(top_html + self._wrapped("".join(columns)) + bottom_html)

    def _in_table(self, top_html: str, bottom_html: str) -> str:
        """Render a table layout, whose cells may contain content with no wrapper element."""
        if self._chance(0.5):
            columns = [self._column(), self._sidebar()]
        else:
            top_html = self._links()
            bottom_html = self._remark()
            columns = [self._title() + self._body(), self._links()]
        self._draw.shuffle(columns)
        return f"<table><tr><td>{top_html}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom_html}</table>"

    def _column(self) -> str:
        trailing_html = self._some(0.4, self._related, self._comments, self._advert)
        return self._wrapped(
            self._some(0.2, self._menu) + self._article() + trailing_html
        )

    def _title(self) -> str:
        level = self._draw.choice("111111112")
        title = self._some(
            0.9, lambda: f"<h{level}>{self._main(self._words(1, 14))}</h{level}>"
        )
        linked_title = title.replace("</", "</a></").replace(">", "><a>", 1)
        return linked_title if self._chance(0.1) else title

    def _article(self) -> str:
        title = self._title() + self._some(
            0.15, lambda: f"<p>{self._main(self._words(2, 20))}</p>"
        )
        body = self._body()
        if self._chance(0.15):
            tag = self._draw.choice(["section", "div"])
            parts = [body, *(self._body() for _ in range(self._draw.randint(1, 3)))]
            body = "".join(f"<{tag}>{part}</{tag}>" for part in parts)
        if self._chance(0.25):
            body = f"<div{self._name(MAIN_WORDS)}>{body}</div>"
        if "<h1>" in title and self._chance(0.3):
            tag = "header" if self._chance(self._semantic) else "div"
            title = f"<{tag}{self._name(['', 'entry-header'])}>{title}</{tag}>"
        if self._chance(0.08):
            return title + self._part("article", body)
        return self._part(
            "article", title + body + self._some(0.2 * self._named, self._comments)
        )

    def _body(self) -> str:
        tag = self._draw.choice(["p"] * 9 + ["div"])
        parts = []
        inset_probability = self._draw.choice([0, 0.2, 0.5])
        for _ in range(self._draw.choice([1, 1, 2, 3, 5, 8, 14])):
            parts.append(f"<{tag}>{self._main_prose()}</{tag}>")
            if tag == "p" and self._chance(0.04):
                parts.append(f"<p><a>{self._main(self._words(1, 12))}</a></p>")
            if self._chance(inset_probability):
                parts.append(self._inset())
            if self._chance(0.12):
                parts.append(self._interruption())
        return "".join(parts)

    def _inset(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            texts = (self._words(1, max_words) for _ in range(self._draw.randint(2, 4)))
            return "".join(f"<{tag}>{self._main(text)}</{tag}>" for text in texts)

        return self._draw.choice(
            [
                lambda: f"<h2>{self._main(self._words(1, 8))}</h2>",
                lambda: f"<ul>{render_items('li', 15)}</ul>",
                lambda: f"<blockquote><p>{self._main_prose()}</p></blockquote>",
                lambda: f"<pre>{self._main_prose()}</pre>",
                lambda: f"<figure><img><figcaption>{self._main_prose()}</figcaption></figure>",
                lambda: f"<table><tr>{render_items('th', 2)}</tr><tr>{render_items('td', 4)}</tr></table>",
            ]
        )()

    def _interruption(self) -> str:
        """Render mid-article boilerplate that is identifiable by its markup or links."""
        if self._named == 1:
            return self._draw.choice(
                [self._advert, self._notice, self._related, self._form]
            )()
        if self._semantic == 1:
            return self._draw.choice([self._sidebar, self._form, self._footer])()
        return self._part("related", self._links())

    def _header(self) -> str:
        tag = self._draw.choice(["div", "div", "p", "h1"])
        site_name = self._words(1, 3)
        site_name = f"<a>{site_name}</a>" if self._chance(0.5) else site_name
        extra_html = self._some(0.5, self._remark, self._menu, self._form)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extra_html}")

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        action = self._draw.choice(
            ["", "<button>ok</button>", f" <a>{self._words(1, 3)}</a>"]
        )
        return self._part("notice", self._remark() + action)

    def _advert(self) -> str:
        ad_html = (
            f"<a>{self._words(2, 15)}</a>" if self._chance(0.3) else self._remark()
        )
        return self._part("advert", ad_html)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>go</button>"
        return self._part("form", self._some(0.5, self._heading, self._remark) + fields)

    def _sidebar(self) -> str:
        widgets = self._some(0.5, self._links, self._advert, self._related, self._form)
        prose = self._several(3, self._remark) if self._chance(0.6) else ""
        return self._part("sidebar", self._some(0.6, self._heading) + prose + widgets)

    def _related(self) -> str:
        tag = self._draw.choice(["div", "li", "article" if self._semantic else "div"])

        def render_teaser() -> str:
            return (
                f"<{tag}><h3><a>{self._words(3, 10)}</a></h3>{self._remark()}</{tag}>"
            )

        items = self._several(4, render_teaser) if self._chance(0.5) else self._links()
        return self._part("related", self._some(0.7, self._heading) + items)

    def _comments(self) -> str:
        tag = self._draw.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        class_attr = self._name(["comment", "comment-body", "item", "post"])
        author_template = self._draw.choice(
            ["<b>{}</b>", "<h4>{}</h4>", "<div><a>{}</a></div>", ""]
        )
        reply_template = self._draw.choice(["", "<a>{}</a>"])

        def render_comment() -> str:
            body = self._several(2, lambda: f"<p>{self._words(3, 120)}</p>")
            body = (
                author_template.format(self._words(1, 4))
                + body
                + reply_template.format(self._words(1, 1))
            )
            return f"<{tag}{class_attr}>{body}</{tag}>"

        thread = self._some(0.7, self._heading) + self._several(7, render_comment)
        return self._part("comments", thread + self._some(0.3, self._form))

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.4, self._links) + self._several(2, self._remark)
        )

    def _links(self) -> str:
        max_words = self._draw.choice([1, 2, 9])
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._draw.randint(2, 7))
        ]
        if self._chance(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._draw.choice([" ", " | "]).join(links)

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _remark(self) -> str:
        text = self._words(2, self._draw.choice([12, 25, 60]))
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _main_prose(self) -> str:
        parts = [
            self._words(1, self._draw.choice([2, 12, 40, 40, 150])) for _ in range(2)
        ]
        if not self._chance(0.2):
            return self._main(" ".join(parts[: self._draw.randint(1, 2)]))
        link = self._words(1, 5)
        self._main(f"{parts[0]} {link} {parts[1]}")
        return f"{parts[0]} <a>{link}</a> <b>{parts[1]}</b>"

    def _main(self, text: str) -> str:
        self._main_blocks.append(text)
        return text

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text that is unique within the page."""
        self._n_texts += 1
        return str(self._n_texts) + " lorem" * (
            self._draw.randint(min_words, max_words) - 1
        )

    def _part(self, kind: str, inner_html: str) -> str:
        tags = (
            _SEMANTIC_TAGS.get(kind, ["div"])
            if self._chance(self._semantic)
            else ["div"]
        )
        tag = self._draw.choice(tags)
        class_attr = self._name(
            MAIN_WORDS if kind == "article" else NOISE_WORDS[kind].split()
        )
        class_attr = (
            "" if tag not in ("div", "section") and self._chance(0.5) else class_attr
        )
        if kind != "article" and self._chance(0.15):
            inner_html = (
                f"<div{self._name(['inner', 'content', 'text'])}>{inner_html}</div>"
            )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            tag = "main" if self._chance(0.25 * self._semantic) else "div"
            inner_html = f"<{tag}{self._name(_WRAPPER_NAMES)}>{inner_html}</{tag}>"
        return inner_html

    def _name(self, class_names: list[str]) -> str:
        return (
            f' class="{self._draw.choice(class_names)}"'
            if self._chance(self._named)
            else ""
        )

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _several(self, max_count: int, render) -> str:
        return "".join(render() for _ in range(self._draw.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
