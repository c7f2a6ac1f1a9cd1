"""Generate synthetic labelled pages by filling random HTML layouts with words, so that the main text is known.

No single feature leaks the label. A layout may use semantic tags, class names or neither; an article may be a teaser or
a comment; a form, or a container with a boilerplate-like name, may wrap all of the main content; and the main content
may include links, legal notices, and sections with boilerplate-like names.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from chartmill.llm.dom import LAYOUT_WORDS, NAME_KEYWORDS, QUALIFIERS

_BOILERPLATE_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
}
_BLOCKS_BEFORE_CONTENT = ("notice", "header", "navigation", "advert", "sidebar")
_BLOCKS_WITHIN_CONTENT = (
    "advert",
    "sharing",
    "related",
    "form",
    "sidebar",
    "navigation",
    "notice",
    "footer",
)
_BLOCKS_AFTER_CONTENT = (
    "sharing",
    "related",
    "comments",
    "sidebar",
    "form",
    "advert",
    "footer",
)
# Boilerplate that is distinguishable from main content even without a semantic tag or class name.
_OBVIOUS_BOILERPLATE = ("navigation", "sharing", "related", "footer", "notice", "form")
_LEGAL_LINES = (
    "© {}",
    "{} All rights reserved.",
    "We use cookies. {}",
    "{} Privacy policy",
)


def compose_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a random page built from ``words``, which must not be empty."""
    builder = _PageBuilder(words, random.Random(seed))
    return builder.page(), "\n\n".join(builder.story_blocks)


class _PageBuilder:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._draw = words, rng
        self._style = rng.choice(["tags", "tags", "tags", "names", "names", "bare"])
        self.story_blocks: list[str] = []

    def page(self) -> str:
        inner_html = self._story_box()
        for _ in range(self._draw.choice([0, 0, 1, 1, 2])):
            inner_html = self._wrapper(
                self._some(_BLOCKS_BEFORE_CONTENT, 0.1)
                + inner_html
                + self._nameless()
                + self._some(_BLOCKS_AFTER_CONTENT, 0.2)
            )
        inner_html = (
            self._some(_BLOCKS_BEFORE_CONTENT, 0.4)
            + inner_html
            + self._nameless()
            + self._some(_BLOCKS_AFTER_CONTENT, 0.3)
        )
        return self._pick(
            ["{}"] * 12
            + ["<form>{}</form>"] * 2
            + ['<div style="display: none">{}</div>'],
            inner_html,
        )

    def _wrapper(self, inner_html: str) -> str:
        if self._style == "bare":
            menu = self._filling("navigation")
            footer = self._filling("footer")
            return self._pick(
                [
                    "<div>{}</div>",
                    f"<table><tr><td>{menu}<td>{{}}<tr><td>{footer}</table>",
                ],
                inner_html,
            )
        misleading_group = self._draw.choice(
            ["sidebar", "sidebar", *_BLOCKS_BEFORE_CONTENT]
        )
        class_names = (
            "",
            self._name("content"),
            self._qualified(),
            self._name(misleading_group),
            self._odd_name(misleading_group),
        )
        templates = [f'<div class="{name}">{{}}</div>' for name in class_names] + [
            "<section>{}</section>",
            "<form>{}</form>",
        ]
        return self._pick(
            templates + ["<main>{}</main>"] * 3 * ("<main" not in inner_html),
            inner_html,
        )

    def _story_box(self) -> str:
        if self._style == "bare":
            return self._pick(["<div>{}</div>", "{}"], self._story())
        class_names = " ".join(
            [
                self._name("content"),
                *(self._qualified() for _ in range(self._draw.randrange(3))),
            ]
        )
        if self._style == "names":
            return self._pick(
                [f'<div class="{class_names}">{{}}</div>'] * 2 + ["<div>{}</div>"],
                self._story(),
            )
        if self._chance(0.2):
            return f"<main>{self._story()}</main>"
        if self._chance(0.06):
            return f"<article><article>{self._story()}</article></article>"
        class_names = self._draw.choice(
            [
                "",
                "",
                "",
                class_names,
                class_names,
                f"{class_names} {self._odd_name('comments')}",
            ]
        )
        replies = self._repeated(lambda: f"<article>{self._remark()}</article>", 8)
        thread = self._pick(
            ["<section>{}</section>", "<div>{}</div>"], self._maybe_heading() + replies
        )
        comments_inside, comments_after = (
            self._draw.choice([""] * empty_weight + [replies, thread, thread])
            for empty_weight in (4, 12)
        )
        return f'<article class="{class_names}">{self._story()}{comments_inside}</article>{comments_after}'

    def _story(self) -> str:
        tag = self._draw.choice(["h1", "h1", "h1", "h2", "h2", None])
        title = f"<{tag}>{self._kept(1, 10)}</{tag}>" if tag else ""
        if tag and self._style != "bare" and self._chance(0.3):
            title += f"<p>{self._kept(2, 20)}</p>" if self._chance(0.5) else ""
            title = self._pick(
                ["<header>{}</header>", '<div class="entry-header">{}</div>'], title
            )
        body = self._repeated(self._story_part, 9)
        if self._style == "bare":
            return title + body
        class_names = f"{self._name('content')} {self._odd_name('sharing') if self._chance(0.3) else ''}"
        body = self._pick(
            ["{}", "{}", "<div>{}</div>", f'<div class="{class_names}">{{}}</div>'],
            body,
        )
        return title + body + self._some(["comments"], 0.15)

    def _story_part(self) -> str:
        def build_paragraphs() -> str:
            return self._repeated(lambda: f"<p>{self._kept(1, 120)}</p>", 3)

        def build_section() -> str:
            heading = f"<h2>{self._kept(1, 6)}</h2>" if self._chance(0.7) else ""
            section_id = self._odd_name(self._draw.choice(_BLOCKS_AFTER_CONTENT))
            templates = [
                "{}",
                "<section>{}</section>",
                *[f'<section id="{section_id}">{{}}</section>'] * 2,
            ]
            return self._pick(templates, heading + build_paragraphs())

        common_builders = [
            *[build_paragraphs] * 6,
            *[build_section] * 2,
            lambda: f"<ul>{self._repeated(lambda: f'<li>{self._kept(1, 15)}</li>', 4)}</ul>",
            lambda: self._pick(
                ["<div>{}</div>", "<hr>{}<hr>", "<pre>{}</pre>"], self._kept(1, 80)
            ),
            lambda: f'<p class="{self._odd_name("sharing")}">{self._kept(5, 80)}</p>',
            lambda: f"<p>{self._kept(1, 40)}{self._unseen()}</p>",
            lambda: f"<section>{self._repeated(lambda: f'<div>{self._kept(5, 80)}', 8)}</section>",
        ]
        semantic_layout_builders = [
            lambda: self._pick(
                ["<p><a href=/>{}</a></p>", "<ul><li><a href=/>{}</a></ul>"],
                self._kept(1, 10),
            ),
            lambda: f"<p>{self._kept(1, 20, self._draw.choice(_LEGAL_LINES))}</p>",
            *[
                lambda: build_paragraphs()
                + self._furniture(self._draw.choice(_BLOCKS_WITHIN_CONTENT))
            ]
            * 4,
        ]
        return self._draw.choice(
            common_builders + semantic_layout_builders * (self._style != "bare")
        )()

    def _some(self, groups: Sequence[str], probability: float) -> str:
        allowed_groups = (
            group
            for group in groups
            if self._style != "bare" or group in _OBVIOUS_BOILERPLATE
        )
        return "".join(
            self._furniture(group)
            for group in allowed_groups
            if self._chance(probability)
        )

    def _nameless(self) -> str:
        """Occasionally return an unnamed block of links that only its position identifies as boilerplate."""
        blurb = self._pick(["", "", "<p>{}</p>"], self._text(2, 10))
        return (
            f"<div>{self._maybe_heading()}{blurb}{self._links()}</div>"
            if self._chance(0.15)
            else ""
        )

    def _links(self) -> str:
        return f"<ul>{self._repeated(lambda: f'<li><a href=/>{self._text(1, 4)}</a></li>', 5)}</ul>"

    def _furniture(self, group: str) -> str:
        inner_html = self._filling(group)
        if group == "form" and (self._style != "names" or self._chance(0.5)):
            return f"<form>{inner_html}</form>"
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and group in _BOILERPLATE_TAGS and self._chance(0.8):
            return (
                f"<{_BOILERPLATE_TAGS[group]}>{inner_html}</{_BOILERPLATE_TAGS[group]}>"
            )
        if self._chance(0.15):
            return f'<div {self._draw.choice(["class", "class", "id"])}="{self._odd_name(group)}">{inner_html}</div>'
        tag = self._draw.choice(
            [
                "div",
                "div",
                "div",
                "section",
                *(["ol"] if "<" in inner_html else ["p", "span"]),
            ]
        )
        return f'<hr><{tag} {self._draw.choice(["class", "class", "id"])}="{self._name(group)}">{inner_html}</{tag}><hr>'

    def _filling(self, group: str) -> str:
        legal_notice = self._draw.choice(_LEGAL_LINES).format(self._text(1, 12))
        controls = f"<p>{self._text(2, 15)}</p><label>{self._text(1, 2)}</label><button>{self._text(1, 2)}</button>"
        default_html = {
            "footer": legal_notice,
            "notice": legal_notice,
            "form": controls,
        }.get(group, self._links())
        if group == "comments":
            template = self._draw.choice(
                [
                    "<article>{}</article>",
                    "<div>{}</div>",
                    '<div class="comment">{}</div>',
                    "{}",
                ]
            )
            return self._maybe_heading() + self._repeated(
                lambda: template.format(self._remark()), 25
            )
        if self._style == "bare" or (
            group in _OBVIOUS_BOILERPLATE and self._chance(0.6)
        ):
            return default_html
        if group == "header":
            return self._pick(
                ["<h1>{}</h1>", "<p>{}</p>", "{}"], self._text(1, 8)
            ) + self._pick(["", "{}"], default_html)
        if group in ("sidebar", "related") and self._chance(0.5):
            return self._repeated(
                lambda: f"<article>{self._heading()}<p>{self._text(5, 40)}</p></article>",
                3,
            )
        return self._pick(
            ["{}", "{}", "<p>{}</p>", self._heading() + "<p>{}</p>"], self._text(1, 80)
        )

    def _unseen(self) -> str:
        return self._pick(
            ["<span hidden>{}</span>", "<button>{}</button>"], self._text(1, 60)
        )

    def _remark(self) -> str:
        return self._maybe_heading() + self._repeated(
            lambda: f"<p>{self._text(3, 150)}</p>", 2
        )

    def _maybe_heading(self) -> str:
        return self._heading() if self._chance(0.4) else ""

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _name(self, group: str) -> str:
        keyword = self._draw.choice(NAME_KEYWORDS[group].split())
        layout_word = self._draw.choice(LAYOUT_WORDS)
        return self._draw.choice(
            [keyword, f"{keyword}-{layout_word}", f"{layout_word}_{keyword}"]
        )

    def _odd_name(self, group: str) -> str:
        return f"{self._name(group)}-unheard"

    def _qualified(self) -> str:
        return f"{self._draw.choice(QUALIFIERS)}-{self._name(self._draw.choice(_BLOCKS_AFTER_CONTENT))}"

    def _kept(self, min_words: int, max_words: int, template: str = "{}") -> str:
        """Generate the next block of main text, record it in ``story_blocks`` and return it escaped."""
        self.story_blocks.append(
            template.format(self._run_of_words(min_words, max_words))
        )
        return _escape_text(self.story_blocks[-1])

    def _text(self, min_words: int, max_words: int) -> str:
        return _escape_text(self._run_of_words(min_words, max_words))

    def _run_of_words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._draw.random() ** 0.6)
        start = self._draw.randrange(1 << 30)
        return " ".join(
            self._words[i % len(self._words)] for i in range(start, start + count)
        )

    def _repeated(self, build: Callable[[], str], max_repeats: int) -> str:
        return "".join(
            build() for _ in range(round(max_repeats ** self._draw.random()))
        )

    def _pick(self, templates: Sequence[str], inner_html: str) -> str:
        return self._draw.choice(templates).format(inner_html)

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability


def _escape_text(text: str) -> str:
    """Escape HTML characters and also braces, since the text may become part of a ``str.format`` template."""
    return escape(text).replace("{", "&#123;").replace("}", "&#125;")
