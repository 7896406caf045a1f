"""Strip HTML markup while preserving structure: one line per text block, in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noframes".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NESTING_TAGS = frozenset(
    "address article aside caption center dd details div dt figcaption footer form h1 h2 h3 h4 h5 h6 "
    "header li main nav p pre section summary td th".split()
)
_BLOCK_TAGS = _NESTING_TAGS | set(
    "blockquote body br dl fieldset figure hr ol table tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"li": ("li",), "option": ("option",), "tr": ("td", "th", "tr")}
_IMPLIED_END_TAGS |= {
    tag: pair for pair in (("td", "th"), ("dd", "dt")) for tag in pair
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as "has-sidebar", "comments-open" or "tag-cookies" describe the article or its layout, not boilerplate.
_QUALIFIER_PATTERN = re.compile(
    r"\b(category|has|layout|no|tag|with|without|comments.(open|closed)|content.sidebar)\b"
)

ELSEWHERE, IN_MAIN, IN_ARTICLE = range(3)
_CONTENT_SCOPES = {"main": IN_MAIN, "article": IN_ARTICLE}


class Line(NamedTuple):
    """A text block. ``distance`` is the number of block elements closed and opened since the previous line."""

    text: str
    linked_chars: int
    distance: int
    standing: int
    is_title: bool


class _Element(NamedTuple):
    tag: str = ""
    depth: int = 0
    standing: int = ELSEWHERE
    hidden_by: str = ""


def extract_text_lines(html: str) -> Iterator[Line]:
    """Yield text blocks, skipping scripts, styles and boilerplate. Malformed HTML is handled as in a browser."""
    elements = _OpenElements()
    parts = []
    linked_chars = 0
    for text, tag, is_end_tag, attributes in _tokenize(html):
        current = elements.innermost
        if text and not current.hidden_by:
            parts.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            linked_chars += len(parts[-1]) * elements.has("a")
        if parts and (tag in _BLOCK_TAGS or tag is None):
            if block := " ".join("".join(parts).split()):
                yield Line(
                    block,
                    linked_chars,
                    elements.distance_moved(),
                    current.standing,
                    elements.has("h1"),
                )
            parts, linked_chars = [], 0
        if is_end_tag:
            elements.leave(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            elements.enter(tag, attributes)


def _tokenize(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield each text segment with the tag that follows it. The tag is "" for a comment and None at end of input."""
    position = 0
    while match := _MARKUP.search(html, position):
        is_end_tag = match[1] == "/"
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        yield html[position : match.start()], tag, is_end_tag, attributes
        position = match.end()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not is_end_tag
            and not attributes.endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], None, False, ""


class _OpenElements:
    def __init__(self) -> None:
        self._stack, self._open = [_Element()], Counter()
        self._last_depth = self._least_depth = 0

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def has(self, tag: str) -> bool:
        return self._open[tag] > 0

    def enter(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.leave("p")
        elif tag == "a":
            self.leave("a")
        while self.innermost.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.leave(self.innermost.tag)
        parent = self.innermost
        hidden_by = parent.hidden_by
        if tag == "main" or tag == "article" and hidden_by == "form":
            # Some sites wrap the whole page in a form.
            hidden_by = ""
        elif hidden_by in ("", "form") and _is_boilerplate(
            tag, attributes, parent.standing
        ):
            hidden_by = tag
        scope = max(parent.standing, _CONTENT_SCOPES.get(tag, ELSEWHERE))
        # Sections and headers inside an article are part of its content, so they add no nesting depth.
        adds_depth = tag in _NESTING_TAGS and not (
            scope == IN_ARTICLE and tag in ("section", "header")
        )
        self._stack.append(_Element(tag, parent.depth + adds_depth, scope, hidden_by))
        self._open[tag] += 1

    def leave(self, tag: str) -> None:
        """Close the innermost ``tag`` element and any unclosed elements inside it."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._stack.pop().tag] -= 1
        self._least_depth = min(self._least_depth, self.innermost.depth)

    def distance_moved(self) -> int:
        """Return the number of nesting levels traversed up and down since the last call."""
        distance = self._last_depth + self.innermost.depth - 2 * self._least_depth
        self._last_depth = self._least_depth = self.innermost.depth
        return distance


def _is_boilerplate(tag: str, attributes: str, scope: int) -> bool:
    if tag in ("html", "body"):
        return False
    if tag == "article" and scope == IN_ARTICLE:
        # Per the HTML standard, a nested article represents a comment on the outer article.
        return True
    signals = _find_boilerplate_signals(attributes) | {tag} & _BOILERPLATE_TAGS
    # Keep headers inside <main> or <article>, since they contain the title.
    return bool(signals - {"header"} if scope else signals)


@lru_cache(1_024)
def _find_boilerplate_signals(attributes: str) -> frozenset[str]:
    signals = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            for label in re.sub(r"_|(?<=[a-z])(?=[A-Z])", "-", value).lower().split():
                if not _QUALIFIER_PATTERN.search(label):
                    signals |= {
                        word.rstrip("0123456789") for word in label.split("-")
                    } & _BOILERPLATE_NAMES
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            signals.add("hidden")
        elif name == "style" and _HIDDEN_STYLE.search(value.lower()):
            signals.add("hidden")
    return frozenset(signals)
