"""A lenient HTML parser that builds a page's block tree. It annotates nodes but does not decide which are content."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import groupby

import numpy as np

# Block-level tags, grouped by the kind of node they create.
_BLOCK_TAGS = {
    "paragraph": "p pre blockquote figcaption caption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd td th",
    "list": "ul ol dl table tr",
    "box": "div figure center address details summary fieldset hgroup",
    "section": "section",
    "main": "main",
    "article": "article",
    "header": "header",
    "furniture": "nav menu footer aside dialog",
    "form": "form",
}
NODE_KINDS = (*_BLOCK_TAGS, "inner_article", "inline", "control", "hidden", "text")
_TAG_TO_KIND = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "template",
    "textarea",
    "title",
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords commonly found in class, id and role attributes, grouped by category.
NAME_KEYWORDS = {
    "advert": "ad ads advert adverts advertisement advertising promo sponsor sponsored",
    "navigation": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner header masthead topbar",
    "footer": "contentinfo copyright disclaimer foot footer",
    "notice": "alert alertdialog consent cookie cookies dialog modal notice popup",
    "sidebar": "aside complementary side sidebar widget",
    "sharing": "share sharing social",
    "related": "recommended related",
    "form": "login newsletter search signup subscribe",
    "comments": "comment comments replies reply",
    "content": "article articlebody content entry main post story",
}
# Words that describe position or layout and do not affect an element's category.
LAYOUT_WORDS = (
    "area articles bar block body bottom box buttons column container form inner item left links list page panel "
    "posts primary right section site slot text thread top unit wrap wrapper"
).split()
# Prefixes that mark a name as describing an element's state or topic rather than its category.
QUALIFIERS = "category has is no tag topic with without".split()
# Flags derived from a node's class, id, role and itemprop names. Each is one bit of its ``Page.names`` bitmask.
NAME_FLAGS = (
    *(f"named_{group}" for group in NAME_KEYWORDS),
    "word_in_class",
    "word_in_id",
    "qualified_word",
)
_FLAG_MASKS = {flag: 1 << bit for bit, flag in enumerate(NAME_FLAGS)}
_WORD_TO_FLAG_MASK = dict.fromkeys(LAYOUT_WORDS, 0) | {
    word: _FLAG_MASKS[f"named_{group}"]
    for group, words in NAME_KEYWORDS.items()
    for word in words.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Page:
    """A parsed page, with parent nodes stored before their children.

    Text nodes are the leaves, and leaves with the same block ID form one text block. An inline element gets a node
    only if it is hidden, is a control, or starts its block and has name flags. Missing end tags are inferred and
    unmatched ones are ignored.
    """

    def __init__(self, html: str):
        self.parents = [-1]
        self.depths = [0]
        self.kinds = ["box"]
        self.names = [0]
        self.link_chars = [0]
        self.leaves: list[tuple[int, int, str]] = []
        self._open, self._open_tags = [("", 0)], Counter()
        self._pending: list[str] = []
        self._pending_links = 0
        self._in_link = False
        self._block = 0
        self._block_has_text = False
        self._read(html)

    def blocks(self, leaves: Iterable[tuple[int, int, str]]) -> dict[int, str]:
        """Return the whitespace-normalized text of the given leaves by block ID, omitting blank blocks."""
        block_texts = (
            (block_id, "".join(leaf[2] for leaf in group))
            for block_id, group in groupby(leaves, lambda leaf: leaf[1])
        )
        return {
            block_id: " ".join(words)
            for block_id, text in block_texts
            if (words := text.split())
        }

    def text(self, is_content: np.ndarray) -> str:
        return "\n\n".join(
            self.blocks(leaf for leaf in self.leaves if is_content[leaf[0]]).values()
        )

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup[2]:
                tag, attributes = markup[2].lower(), markup[3]
                if markup[1]:
                    self._close(tag)
                elif tag in _END_TAG_PATTERNS and not attributes.endswith("/"):
                    position = _END_TAG_PATTERNS[tag].search(html, position).end()
                elif tag not in _IGNORED_TAGS:
                    self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_leaf(ends_block=True)

    def _add_text(self, raw: str) -> None:
        if raw:
            self._pending.append(
                unescape(
                    _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw)
                )
                if "&" in raw
                else raw
            )
            self._pending_links += (
                len(self._pending[-1].strip()) if self._in_link else 0
            )
            self._block_has_text |= not raw.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
            return
        is_block = tag in _TAG_TO_KIND
        if is_block or tag == "hr":
            self._end_leaf(ends_block=True)
            if self._open_tags["p"]:
                self._close("p")
            while self._open[-1][0] in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(self._open[-1][0])
        self._in_link |= tag == "a" and "href" in attributes.lower()
        kind, name_flags = self._describe(tag, attributes)
        is_self_closing = tag == "hr" or (attributes.endswith("/") and not is_block)
        if not is_self_closing and (
            kind != "inline" or name_flags or self._open_tags[tag]
        ):
            self._end_leaf(ends_block=False)
            self._open.append((tag, self._add_node(kind, name_flags)))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        is_block = tag in _TAG_TO_KIND
        self._in_link &= tag != "a" and not is_block
        if is_block or self._open_tags[tag]:
            self._end_leaf(ends_block=is_block)
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _describe(self, tag: str, attributes: str) -> tuple[str, int]:
        """Return an element's kind and ``NAME_FLAGS`` bitmask.

        Headings, code and mid-sentence inline elements get no flags, because their names describe their topic.
        """
        kind = "control" if tag in _CONTROL_TAGS else _TAG_TO_KIND.get(tag, "inline")
        if kind == "article" and self._open_tags[tag]:
            kind = "inner_article"
        if not attributes:
            return kind, 0
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return "hidden", 0
        if (
            kind in ("title", "heading")
            or self._open_tags["pre"]
            or (kind == "inline" and self._block_has_text)
        ):
            return kind, 0
        name_flags = 0
        for attribute in ("class", "id", "role", "itemprop"):
            for name in attrs.get(attribute, "").split():
                name_flags |= _get_name_flags(name, attribute)
        role = attrs.get("role")
        return (
            role if kind == "box" and role in ("main", "article") else kind
        ), name_flags

    def _add_node(self, kind: str, name_flags: int = 0, link_chars: int = 0) -> int:
        parent = self._open[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.kinds.append(kind)
        self.names.append(name_flags)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    def _end_leaf(self, ends_block: bool) -> None:
        if self._pending:
            text = "".join(self._pending)
            if not (text.isspace() and ends_block):
                self.leaves.append(
                    (
                        self._add_node("text", link_chars=self._pending_links),
                        self._block,
                        text,
                    )
                )
            self._pending, self._pending_links = [], 0
        self._block += ends_block
        self._block_has_text &= not ends_block


def _get_name_flags(name: str, attribute: str) -> int:
    """Return the ``NAME_FLAGS`` bitmask for one name in an attribute value.

    For example, ``post-comments`` sets ``named_comments``, ``related-work`` merely contains a keyword and sets
    ``word_in_class`` or ``word_in_id``, and ``has-sidebar`` sets ``qualified_word``.
    """
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    flags = 0
    for word in words:
        flags |= _WORD_TO_FLAG_MASK.get(word, 0)
    boilerplate_flags = flags & ~_FLAG_MASKS["named_content"]
    if flags and words[0] in QUALIFIERS:
        return _FLAG_MASKS["qualified_word"]
    if boilerplate_flags and not _WORD_TO_FLAG_MASK.keys() >= set(words):
        return _FLAG_MASKS["word_in_id" if attribute == "id" else "word_in_class"]
    return boilerplate_flags or flags
