"""Synthetic page layouts with known main text, for training an extractor on designs missing from the labelled data.

The extractor uses only structure, length and punctuation features, so the words are random placeholders.
"""

from collections.abc import Callable
from random import Random

from hopboard.llm.dom import HINT_KEYWORDS

_LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_TITLE_TEMPLATES = [
    "<header>{}</header>",
    '<header class="post-header">{}</header>',
    '<div class="post-head">{}</div>',
]
_NEUTRAL_NAMES = ["wrapper", "container", "row", "col", "inner", "box", "c7"]
_MISLEADING_NAMES = ["sidebar-layout", "content-and-ads", "nav-open", "content", "main"]


class Layout:
    """A random site layout that marks its sections with semantic tags, class attributes, both or neither."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic, self._named = self._chance(0.55), self._chance(0.8)
        # Without markup hints, only the headline identifies the article, so boilerplate must not imitate it.
        self._marked = self._named or self._semantic
        # Whether the article's blocks are siblings of the boilerplate, with no container element.
        self._loose = self._chance(0.1)
        self._lines = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, fragment: str, probability: float) -> str:
        return fragment if self._chance(probability) else ""

    def _some(
        self, make_fragment: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, max_words: int = 4) -> str:
        return self._some(
            lambda: f" w{self._random.getrandbits(self._random.randint(4, 24))}",
            1,
            max_words,
        ).strip()

    def _prose(self, max_clauses: int = 3) -> str:
        clauses = self._some(
            lambda: self._phrase(16) + self._random.choice([". ", ", "]),
            0,
            max_clauses - 1,
        )
        return f"{clauses}{self._phrase(16)}."

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._phrase(max_words)}</a>'

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._some(lambda: self._link(max_words) + " | ", 2, 8)
        return (
            "<ul>"
            + self._some(lambda: f"<li>{self._link(max_words)}</li>", 2, 8)
            + "</ul>"
        )

    def _paragraphs(self, max_count: int) -> str:
        return (
            self._prose(4)
            if self._chance(0.4)
            else self._some(lambda: f"<p>{self._prose(4)}</p>", 1, max_count)
        )

    def _box(self, inner: str, role: str | None = None, tag: str | None = None) -> str:
        landmark = self._semantic and (tag or _LANDMARK_TAGS.get(role))
        has_class_hint = role and (
            self._named and self._chance(0.5) if landmark else self._marked
        )
        class_name = self._random.choice(
            HINT_KEYWORDS[role].split() if has_class_hint else _NEUTRAL_NAMES
        )
        tag = landmark or self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{class_name}">{self._box(inner) if self._chance(0.15) else inner}</{tag}>'

    def _widget(self) -> str:
        return self._links(9) if self._chance(0.6) else self._paragraphs(3)

    def _teaser(self) -> str:
        return self._box(
            f"<h3>{self._link(8)}</h3><p>{self._prose()}</p>",
            tag=self._random.choice(["article", None]),
        )

    def _unnamed(self) -> str:
        """Occasionally generate boilerplate that is identifiable only by its position outside the article."""
        teasers = self._maybe(f"<h2>{self._phrase()}</h2>", 0.6) + self._some(
            self._teaser, 1, 4
        )
        return self._maybe(
            self._box(teasers if self._chance(0.5) else self._prose()),
            0 if self._loose else 0.12,
        )

    def _comment(self) -> str:
        body = self._paragraphs(3) if self._chance(0.7) else f"<p>{self._prose(12)}</p>"
        body = (
            self._box(body, self._random.choice(["content", "comment", None]))
            if self._chance(0.5)
            else body
        )
        inner = self._maybe(f"<div>{self._link(2)} {self._phrase()}</div>", 0.7) + body
        return self._box(
            inner,
            "comment" if self._chance(0.7) else None,
            "article" if self._chance(0.3) else None,
        )

    def _furniture(self, role: str) -> str:
        heading = self._maybe(f"<h3>{self._phrase()}</h3>", 0.5)
        brand = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        brand = brand.format(
            self._phrase() if self._marked and self._chance(0.4) else self._link()
        )
        builders = {
            "menu": lambda: self._links(2),
            "header": lambda: brand
            + self._maybe(f"<p>{self._phrase(10)}</p>", 0.4)
            + self._maybe(self._links(2), 0.5),
            "footer": lambda: self._paragraphs(2) + self._maybe(self._links(2), 0.5),
            "sidebar": lambda: heading + self._some(self._widget, 1, 2),
            "advert": lambda: (
                self._paragraphs(1) if self._chance(0.7) else self._link(10)
            ),
            "notice": lambda: self._paragraphs(2) + self._maybe(self._link(), 0.5),
            "form": lambda: f"{heading}<p>{self._prose(1)}</p><label>{self._phrase()}</label><input>",
            "comment": lambda: heading + self._some(self._comment, 1, 6),
        }
        return self._box(builders[role](), role)

    def _furnishings(self, roles: str, probability: float) -> str:
        return "".join(
            self._furniture(role) for role in roles.split() if self._chance(probability)
        )

    def _main(self, tag: str, text: str) -> str:
        """Record ``text`` as main text and render it as HTML, sometimes wrapping a few words in a link."""
        self._lines.append(text)
        words = text.split(" ")
        if tag != "h1" and self._chance(0.25):
            start = self._random.randrange(len(words))
            words[start : start + 4] = [
                f'<a href="/">{" ".join(words[start : start + 4])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<br>"

    def _passage(self, tag: str) -> str:
        def make_table_row() -> str:
            return (
                "<tr>"
                + self._some(lambda: self._main("td", self._phrase()), 2, 3)
                + "</tr>"
            )

        weighted_builders = [
            (12, lambda: self._main(tag, self._prose(self._random.choice([1, 4, 12])))),
            (2, lambda: self._main(tag, self._phrase(self._random.choice([2, 80])))),
            (
                2,
                lambda: self._main("h2", self._phrase(8))
                + self._main(tag, self._prose()),
            ),
            (
                1,
                lambda: "<ul>"
                + self._some(lambda: self._main("li", self._phrase(12)), 2, 5)
                + "</ul>",
            ),
            (
                1,
                lambda: self._main(
                    self._random.choice(["blockquote", "pre", "figcaption"]),
                    self._prose(),
                ),
            ),
            (
                1,
                lambda: self._box(
                    self._some(lambda: self._main(tag, self._prose(6)), 1, 3)
                ),
            ),
            (
                0.5,
                lambda: "<blockquote>"
                + self._main("p", self._prose())
                + "</blockquote>",
            ),
            (0.5, lambda: "<table>" + self._some(make_table_row, 1, 3) + "</table>"),
        ]
        if self._marked:
            boilerplate_roles = ["advert", "sidebar", "form", "notice", "menu"]
            weighted_builders.append(
                (1.5, lambda: self._furniture(self._random.choice(boilerplate_roles)))
            )
        weights, builders = zip(*weighted_builders)
        return self._random.choices(builders, weights)[0]()

    def _article(self) -> str:
        heading_tag = "h2" if self._marked and self._chance(0.2) else "h1"
        title = self._main(heading_tag, self._phrase(12)) if self._chance(0.85) else ""
        if title and self._chance(0.3):
            title = self._random.choice(_TITLE_TEMPLATES).format(title)
        tag = self._random.choice(["p"] * 6 + ["div", ""])
        body = self._main(tag, self._prose(6))
        body += self._some(
            lambda: self._passage(tag), 0, self._random.choice([1, 6, 14])
        )
        body = self._box(body, "content") if self._chance(0.3) else body
        if self._marked:
            body += self._furnishings("advert footer comment", 0.15)
        if self._loose:
            return title + body
        if title.startswith("<h1>") and self._chance(0.15):
            return self._box(title + self._box(body, "content", "article"))
        role = "content" if self._chance(0.85) else None
        return self._box(
            title + body, role, self._random.choice(["article"] * 3 + ["main", None])
        )

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        if self._loose and self._chance(0.4 if self._marked else 1):
            return self._article(), "\n".join(self._lines)
        middle = (
            self._furnishings("menu advert", 0.2) + self._article() + self._unnamed()
        )
        middle += self._furnishings("sidebar form comment", 0.3)
        if self._chance(0.5):
            middle = self._box(
                middle,
                self._random.choice(["content", None]),
                self._random.choice(["main", None]),
            )
        middle = (
            self._furnishings("sidebar", 0.25)
            + middle
            + self._furnishings("sidebar advert", 0.35)
        )
        middle = self._box(middle) if self._chance(0.4) else middle
        top = self._furnishings("notice", 0.25) + self._furnishings("header menu", 0.7)
        top += self._furnishings("advert", 0.3)
        body = (
            top
            + middle
            + self._unnamed()
            + self._furnishings("footer", 0.85)
            + self._furnishings("notice", 0.15)
        )
        if self._chance(0.3):
            tag = self._random.choice(["div", "div", "div", "form"])
            body = f'<{tag} class="{self._random.choice(_MISLEADING_NAMES + _NEUTRAL_NAMES)}">{body}</{tag}>'
        return (
            f"<html><body>{self._maybe(self._link(), 0.1)}{body}</body></html>",
            "\n".join(self._lines),
        )
