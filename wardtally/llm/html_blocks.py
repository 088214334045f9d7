"""Split an HTML page into text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"
HIDDEN = "hidden"

# Groups of HTML elements.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside dialog div footer form header main menu nav section td".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote caption center dd details dl dt fieldset figcaption figure hr li ol p pre summary table "
        "tbody tfoot th thead tr ul".split()
    )
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"p": _BLOCK_TAGS, "tr": {"tr"}}

# Tag names and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer form header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Prefixes and suffixes of modifier names, which describe an element but not its role: `has-sidebar`, `ads-enabled`.
_MODIFIER_PREFIXES = set("category has no tag topic with without".split())
_MODIFIER_SUFFIXES = set("allowed disabled enabled free".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block with its number of link text characters (`linked`) and its enclosing `tag`.

    `container` is the innermost enclosing container element. `shared` is the depth of the lowest common ancestor of
    this block and the previous one.
    """

    text: str
    linked: int
    tag: str
    container: "Element"
    shared: int


@dataclass(eq=False)
class Element:
    """An HTML element spanning the blocks from `start` to `stop`.

    Elements have the same `path` if they match in tag and class, and so do their parent containers.
    """

    tag: str
    mark: str | None
    path: tuple[str, str]
    parent: "Element | None"
    start: int
    stop: int = 0


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks in document order, and the labeled elements.

    Block text has HTML entities decoded and whitespace collapsed to single spaces.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        (closing_slash, tag, attributes), position = markup.groups(""), markup.end()
        if closing_slash:
            parser.close(tag.lower())
        elif tag.lower() in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag.lower()}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.close("")
    return parser.blocks, parser.marked


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str | None, str]:
    """Return an element's label, if any, and its `tag.class` signature.

    Ids of headings and inline elements are ignored: they are anchors derived from the text, such as `related-work`.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    keyword_attrs = (
        ("class", "role", "id")
        if tag in _BLOCK_TAGS and tag not in HEADING_TAGS
        else ("class", "role")
    )
    keywords = {tag}.union(
        *(
            _extract_name_keywords(name)
            for attr in keyword_attrs
            for name in attrs.get(attr, "").split()
        )
    )
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        label = HIDDEN
    elif MAIN in (tag, attrs.get("role")):
        label = MAIN
    elif keywords & _BOILERPLATE_WORDS:
        label = FURNITURE if tag in _BLOCK_TAGS else HIDDEN
    else:
        label = (
            ARTICLE
            if ARTICLE in (tag, attrs.get("role"))
            or attrs.get("itemprop") == "articleBody"
            else None
        )
    return label, f"{tag}.{attrs.get('class', '')}"


def _extract_name_keywords(name: str) -> list[str]:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    return (
        []
        if words and (words[0] in _MODIFIER_PREFIXES or words[-1] in _MODIFIER_SUFFIXES)
        else words
    )


class _PageParser:
    """Tracks open elements and completed blocks. Inline elements are tracked only if they are links or hidden."""

    def __init__(self) -> None:
        self.blocks, self.marked = [], []
        root = Element("", None, ("", ""), None, 0)
        self._open = [root]
        self._holders = [root]
        self._containers = [root]
        self._counts = Counter([""])
        self._parts = []
        self._linked = 0
        self._hidden = 0
        self._shared = 0

    def add_text(self, text: str) -> None:
        if text and not self._hidden:
            self._parts.append(_unescape_html(text))
            self._linked += (
                len(" ".join(self._parts[-1].split())) if self._counts["a"] else 0
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._hidden:
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._holders[-1].tag, ()):
            self.close(self._holders[-1].tag)
        if tag in ("a", "br"):
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            return
        # Inside `<pre>`, a class such as `comment` is only for syntax highlighting.
        label, signature = _classify_element(
            tag, "" if tag == "a" or self._counts["pre"] else attributes
        )
        if tag in _BLOCK_TAGS or tag == "a" or label or self._hidden:
            parent = self._containers[-1]
            self._open.append(
                element := Element(
                    tag, label, (parent.path[1], signature), parent, len(self.blocks)
                )
            )
            self._counts[tag] += 1
            self._hidden += label == HIDDEN
            self._holders += [element] * (tag in _BLOCK_TAGS)
            self._containers += [element] * (tag in _CONTAINER_TAGS)

    def close(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._counts[tag]):
            self.add_text(" ")
        while self._counts[tag]:
            element = self._open.pop()
            if element is self._holders[-1]:
                if not self._hidden:
                    self._end_block()
                self._holders.pop()
                self._shared = min(self._shared, len(self._holders))
            if element is self._containers[-1]:
                self._containers.pop()
            self._counts[element.tag] -= 1
            self._hidden -= element.mark == HIDDEN
            element.stop = len(self.blocks)
            self.marked += [element] * (
                element.mark is not None and element.stop > element.start
            )
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(
                    text,
                    self._linked,
                    self._holders[-1].tag,
                    self._containers[-1],
                    self._shared,
                )
            )
            self._shared = len(self._holders)
        self._parts, self._linked = [], 0


def _unescape_html(text: str) -> str:
    """Decode HTML entities, first truncating oversized decimal character references.

    Python rejects integer strings with thousands of digits, and no valid code point has more than seven.
    """
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
