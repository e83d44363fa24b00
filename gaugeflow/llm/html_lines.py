"""Split an HTML page into text lines using the standard library's event-based parser.

No DOM tree is built. A line is the text a browser would render as one block, so minified and
indented pages produce the same number of lines.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML elements, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li "
        "ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style "
    "svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# A name containing one of these, such as "has-sidebar", describes the layout, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and the parser raises on thousands of digits.
_OVERLONG_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class Context(NamedTuple):
    """The parser state for the text at a given position in a page.

    Attributes:
        tag: The innermost element.
        block: The innermost block element.
        region: The id of the enclosing container, or 0 for the page. An article is a single
            region, and siblings with the same class share one.
        marking: Whether the text is inside a main or an article element.
        furniture: The id of the innermost element marked as boilerplate, or 0 if there is none.
    """

    tag: str = ""
    block: str = "body"
    region: int = 0
    marking: int = UNMARKED
    unseen: bool = False
    furniture: int = 0
    linked: bool = False


class Line(NamedTuple):
    """A block's text, its non-link and link character counts, and the tag count since the last line."""

    text: str
    own_chars: int
    link_chars: int
    tags: int
    context: Context

    @property
    def is_link_list(self) -> bool:
        in_prose = self.context.block == "p" and self.own_chars
        return self.link_chars > self.own_chars and not in_prose


class Page:
    """A parsed page: its non-empty `lines` in document order, and each region's range in `spans`."""

    def __init__(self, html: str):
        parser = _LineParser()
        parser.feed(_OVERLONG_CHARREF.sub(r"&#\1", html.removeprefix("\ufeff")))
        parser.close()
        self.lines = parser.lines
        self._parents = {
            region: region_key[0] for region_key, region in parser.regions.items()
        }
        self.spans: dict[int, range] = {}
        for i, line in enumerate(self.lines):
            self._extend(line.context.region, range(i, i + 1))
        for region, parent in reversed(self._parents.items()):
            if region in self.spans:
                self._extend(parent, self.spans[region])

    def outwards(self, region: int) -> Iterator[range]:
        """Yield the spans of a region and its ancestors, innermost first, excluding the page root."""
        while region:
            yield self.spans[region]
            region = self._parents[region]

    def _extend(self, region: int, span: range) -> None:
        current = self.spans.get(region, span)
        self.spans[region] = range(
            min(current.start, span.start), max(current.stop, span.stop)
        )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._stack = [Context()]
        self._open = Counter()
        self._numbers = count(1)
        self.regions: dict[tuple, int] = {}
        self._texts: list[str] = []
        self._context = Context()
        self._tags = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
        self._tags += 1
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
            self._close_up_to(self._stack[-1].block)
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._stack.append(self._context_within(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        if self._open[tag]:
            self._close_up_to(tag)

    def handle_data(self, data):
        context = self._stack[-1]
        if context.unseen:
            return
        self._texts.append(data)
        if not data.isspace():
            self._context, self._after_break = context, False
            if context.linked:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Parse `<![...>` as a comment, as browsers do; some Python versions would raise."""
        return self.parse_bogus_comment(i)

    def close(self):
        """Flush the last line, dropping any truncated tag or comment the parser would emit as text."""
        self.feed(" ")
        del self._stack[1:]
        self._end_line()

    def _end_line(self) -> None:
        if not self._texts or self._stack[-1].unseen:
            return
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(
                    text, len(text) - link_chars, link_chars, self._tags, self._context
                )
            )
            self._tags = 0
        self._texts, self._link_chars = [], 0

    def _close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _context_within(self, tag: str, attributes: dict) -> Context:
        parent = self._stack[-1]
        if tag in ("html", "body"):
            return parent._replace(tag=tag)
        # Ignore a heading's id: it is a slug of the heading text and may contain any keyword.
        keyword_attributes = (
            attributes | {"id": None} if tag in HEADING_TAGS else attributes
        )
        keywords = (
            _find_boilerplate_keywords(keyword_attributes) if attributes else set()
        )
        if tag in _BOILERPLATE_TAGS:
            keywords.add(tag)
        if parent.marking == IN_ARTICLE:
            # An article's header contains its title, and a nested article is a comment.
            keywords = {"comment"} if tag == "article" else keywords - {"header"}
        is_main = tag == "main" or attributes.get("role") == "main"
        marking = max(
            parent.marking, IN_ARTICLE if tag == "article" else IN_MAIN * is_main
        )

        region = parent.region
        if marking > parent.marking or marking == UNMARKED and tag in CONTAINER_TAGS:
            sibling_group = marking == UNMARKED and (
                attributes.get("class") or tag == "section"
            )
            region_key = (
                (parent.region, tag, sibling_group)
                if sibling_group
                else (parent.region, len(self.regions))
            )
            region = self.regions.setdefault(region_key, len(self.regions) + 1)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        is_block = tag in _BLOCK_TAGS
        # Strip inline boilerplate such as adverts, except in code, where a "comment" is content.
        is_inline_boilerplate = (
            keywords and not is_block and not (self._open["code"] or self._open["pre"])
        )
        boilerplate_id = (
            next(self._numbers) if keywords and is_block else parent.furniture
        )
        return Context(
            tag=tag,
            block=tag if is_block or tag in _IGNORED_TAGS else parent.block,
            region=region,
            marking=marking,
            unseen=bool(
                parent.unseen
                or tag in _IGNORED_TAGS
                or is_hidden
                or is_inline_boilerplate
            ),
            furniture=0 if is_main else boilerplate_id,
            linked="href" in attributes if tag == "a" else parent.linked,
        )


def _find_boilerplate_keywords(attributes: dict) -> set[str]:
    keywords = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _WORD.findall(name)}
        if not words & _QUALIFIERS:
            keywords |= words & _BOILERPLATE_KEYWORDS
    return keywords
