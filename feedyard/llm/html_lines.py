"""Strip a page's markup, leaving one line of text per block together with where in the page it stood.

What a browser would not show as text leaves no line: code, styling, drawings, form controls and hidden elements. A line
made of links is left blank. Tags may stay open or be closed twice, as they do on real pages. The work is linear in the
length of the page.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?P<content>.*?)(?:</(?P=raw)\s*+>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}+;?")

# HTML elements by the part that they play in a page's layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div fieldset footer form header main nav section td".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_OTHER_BLOCK_TAGS = "address body br caption dd details dl dt figcaption figure hr li ol summary table th tr ul".split()
_BLOCK_TAGS = _CONTAINER_TAGS.union(_PROSE_TAGS, _OTHER_BLOCK_TAGS)
_NON_TEXT_TAGS = frozenset("button select svg template".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# The open elements that a start tag ends, besides a paragraph.
_CELLS, _DEFINITIONS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _DEFINITIONS,
    "dt": _DEFINITIONS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

# Words in a class, id or role that hint at page furniture.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)

# An id may spell a heading, as in "related-work". It is a hint only if its other words speak of layout, as these do.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons col column container content form inner item left links list main
    outer page panel posts primary reader right secondary section side signup site slot stories thread top user wrap
    wrapper""".split()
)

# Class names that begin with one of these describe the content, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with".split())


class Container(NamedTuple):
    """An element that lays out a part of the page. Those inside an article do not count.

    ``parent`` is the ``number`` of the container around it. ``path`` is equal for containers that are nested and
    classed alike, except for articles, each of which stands alone.
    """

    number: int = 0
    tag: str = ""
    parent: int = 0
    path: int = 0


class ElementContext(NamedTuple):
    """An open element. Elements are numbered in page order from 1, and 0 stands for none.

    ``block`` is the tag of the nearest block, and ``article`` the number of the outermost article. ``zone`` is the
    number of the nearest element whose tag or name hints at furniture.
    """

    tag: str = ""
    block: str = ""
    container: Container = Container()
    article: int = 0
    zone: int = 0
    in_main: bool = False
    in_link: bool = False
    is_hidden: bool = False


class Line(NamedTuple):
    """A line of text, with the number of blank lines between it and the one before in its zone."""

    text: str
    place: ElementContext
    blanks: int


def extract_title_and_lines(page: str) -> tuple[str, list[Line]]:
    """A page's title and its lines in order, with references decoded and white space reduced to single spaces."""
    reader, position, title = _LineParser(), 0, ""
    for markup in _MARKUP_PATTERN.finditer(page):
        reader.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            reader.close(markup["tag"].lower())
        elif markup["tag"]:
            reader.open(markup["tag"].lower(), markup["attributes"])
        elif not title and (markup["raw"] or "").lower() == "title":
            title = " ".join(_decoded(markup["content"].partition(">")[2]).split())
    reader.add_text(page[position:])
    reader.end_line()
    return title, reader.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [ElementContext()]
        self._open = Counter()
        self._elements = 0
        self._paths: dict[tuple, int] = {}
        self._parts: list[tuple[str, ElementContext]] = []
        self._blanks: Counter[int] = Counter()

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            self._parts.append((_decoded(text), self._stack[-1]))

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        if not (
            sized := [
                (size, place) for part, place in parts if (size := len(part.strip()))
            ]
        ):
            return
        place = min((place for _, place in sized), key=lambda place: place.zone)
        linked = sum(size for size, where in sized if where.in_link)
        plain = sum(size for size, _ in sized) - linked
        if (
            (linked > 9 * plain and place.block not in _PROSE_TAGS)
            if place.article
            else linked > 2 * plain
        ):
            self._blanks[place.zone] += 1
        else:
            text = " ".join("".join(part for part, _ in parts).split())
            self.lines.append(Line(text, place, self._blanks.pop(place.zone, 0)))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while tag != "br" and self._stack[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(self._stack[-1].block)
            self.end_line()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes[-2:].lstrip(" \"'") == "/"
        ):
            return
        self._elements += 1
        number, outer = self._elements, self._stack[-1]
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        container = outer.container
        is_whole_page = tag in ("html", "body", "main")
        if tag in _CONTAINER_TAGS and not outer.article:
            kind = (
                container.path,
                tag,
                values.get("class") or values.get("id", "").rstrip("0123456789"),
            )
            path = number if tag == "article" else self._paths.setdefault(kind, number)
            container = Container(number, tag, container.number, path)
        self._open[tag] += 1
        self._stack.append(
            ElementContext(
                tag,
                tag if tag in _BLOCK_TAGS else outer.block,
                container,
                outer.article or number * (tag == "article"),
                (
                    0
                    if is_whole_page
                    else (
                        number
                        if _has_boilerplate_hint(outer, tag, values)
                        else outer.zone
                    )
                ),
                outer.in_main or "main" in (tag, values.get("role")),
                outer.in_link or (tag == "a" and "href" in values),
                not is_whole_page and (outer.is_hidden or _is_hidden(tag, values)),
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            closed = self._stack.pop().tag
            self._open[closed] -= 1
            if closed == tag:
                break


def _decoded(text: str) -> str:
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _is_hidden(tag: str, values: dict[str, str]) -> bool:
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower()))
    )


def _has_boilerplate_hint(
    outer: ElementContext, tag: str, values: dict[str, str]
) -> bool:
    hints = {tag} & _BOILERPLATE_TAGS
    for attribute in values.keys() & {"class", "id", "role"}:
        for name in values[attribute].split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            spells_heading = (
                attribute == "id" and set(words) - _BOILERPLATE_WORDS - _LAYOUT_WORDS
            )
            if _MODIFIER_WORDS.isdisjoint(words[:1]) and not spells_heading:
                hints |= _BOILERPLATE_WORDS.intersection(words)
    # An article's own header holds its headline.
    return bool(hints - ({"header"} if outer.article else set()))
