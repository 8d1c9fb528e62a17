"""Single-pass, fault-tolerant HTML parser that extracts text blocks and their enclosing elements."""

import re
from collections import Counter
from typing import NamedTuple

from zonesift.functions.markup import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags structure body text, while container tags only group other content.
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "address article aside center details dialog div fieldset footer form header hgroup main menu".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | {"nav", "section", "summary", "td"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Words in a class, id or role that suggest boilerplate. Layout words are a weaker signal, because they also appear on
# content that is only adjacent to boilerplate or structured like it.
LAYOUT_WORDS = frozenset(
    """alert aside banner dialog discussion footer form header hidden menu modal nav notice search sidebar
    widget""".split()
)
BOILERPLATE_WORDS = LAYOUT_WORDS | set(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus gdpr login masthead navbar navigation newsletter
    pager pagination popup promo related replies reply respond share sharing signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Prefixes and suffixes that don't change a boilerplate word's meaning, often concatenated: mainmenu, commentlist.
_BEFORE = ("main", "page", "site", "sub", "top")
_AFTER = ("area", "bar", "block", "box", "list", "slot", "wrapper")
_FILLER_WORDS = {*_BEFORE, *_AFTER, "container", "section"}
_COMPOUND_WORDS = {
    prefix + word + suffix: word
    for prefix in ("", *_BEFORE)
    for word in sorted(BOILERPLATE_WORDS - {"header"})
    for suffix in ("", *_AFTER)
}

# Sentinel added to the names of an element that a browser would hide.
INVISIBLE = "(invisible)"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z!/?]))
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=unseen)(?=[\s/>])[^>]*+>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches classes that describe an element's features, taxonomy or layout rather than its role, and letters that
# follow a digit, which are part of an auto-generated name.
_IGNORED_NAME_PARTS = re.compile(
    r"(?<![\w-])(?:category|has|no|overflow|tag|with|without)[-_][\w-]*+|(?<=\d)[a-zA-Z]++"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element(NamedTuple):
    """A block-level element: its tag, the name tokens from its attributes, and the index of its parent.

    ``hints`` holds the tokens of an id that mixes boilerplate words with others. Such an id may just be a heading slug.
    """

    tag: str
    names: frozenset[str]
    parent: int
    hints: frozenset[str] = frozenset()


class Block(NamedTuple):
    """The text between two block-level tags, the length of its link text, and the index of its element."""

    text: str
    linked: int
    element: int


class _OpenTag(NamedTuple):
    """A parser stack entry. ``marks`` holds the boilerplate words of inline elements since the last block element."""

    tag: str
    element: int
    in_link: bool = False
    unseen: bool = False
    marks: frozenset[str] = frozenset()


def _words(value: str) -> set[str]:
    return {
        _COMPOUND_WORDS.get(word, word)
        for word in map(
            str.lower, _NAME_TOKEN.findall(_IGNORED_NAME_PARTS.sub("", value))
        )
    }


def _parse_attributes(attributes: str) -> tuple[frozenset[str], frozenset[str], bool]:
    """Return an element's name tokens, its hint tokens, and whether a browser would hide it."""
    names, hints, is_hidden = set(), set(), False
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        value = raw_value.strip("\"'").lower()
        if name in ("class", "id", "itemprop", "role"):
            words = _words(raw_value)
            (
                hints
                if name == "id"
                and words & BOILERPLATE_WORDS
                and words - BOILERPLATE_WORDS - _FILLER_WORDS
                else names
            ).update(words)
        elif name == "aria-label" and value in BOILERPLATE_WORDS:
            names.add(value)
        elif (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            is_hidden = True
    return frozenset(names), frozenset(hints), is_hidden


class Page:
    """A parsed page: its ``elements`` (root first, parents before children) and its ``blocks`` in document order.

    An inline element's names never remove text from a block. Only blocks fully inside that element inherit them.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", frozenset(), 0)]
        self.blocks = []
        self._stack = [_OpenTag("body", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_pieces = []
        self._marks = BOILERPLATE_WORDS
        for token in _TOKEN.finditer(markup):
            text, _, closing_slash, tag, attributes = token.groups()
            if text:
                self._add_text(text)
            elif closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not (current := self._stack[-1]).unseen:
            self._pieces.append(decoded := unescape(text))
            if current.in_link:
                self._link_pieces.append(decoded)
            if self._marks and not decoded.isspace():
                self._marks &= current.marks

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_length = len(" ".join(" ".join(self._link_pieces).split()))
            element_idx = self._stack[-1].element
            if self._marks:
                self.elements.append(Element("span", self._marks, element_idx))
                element_idx = len(self.elements) - 1
            self.blocks.append(Block(text, min(link_length, len(text)), element_idx))
        self._pieces, self._link_pieces, self._marks = [], [], BOILERPLATE_WORDS

    def _open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                unclosed_tag := self.elements[self._stack[-1].element].tag, ()
            ):
                self._close(unclosed_tag)
            parent, (names, hints, is_hidden) = self._stack[-1], _parse_attributes(
                attributes
            )
            self._push(_OpenTag(tag, len(self.elements), parent.in_link, parent.unseen))
            hidden_marks = {INVISIBLE} if is_hidden else set()
            self.elements.append(
                Element(tag, names | parent.marks | hidden_marks, parent.element, hints)
            )
        elif (
            tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and (tag == "a" or not attributes.endswith("/"))
        ):
            (_, element_idx, in_link, in_hidden, marks), (names, _, is_hidden) = (
                self._stack[-1],
                _parse_attributes(attributes),
            )
            is_link = tag == "a" and "href" in attributes.lower()
            hides_text = is_hidden or tag in _CONTROL_TAGS
            own_marks = (
                frozenset()
                if self._open_tags["pre"]
                else BOILERPLATE_WORDS & {*tag.split("-"), *names}
            )
            # Skip formatting-only tags, unless their end tag could be mistaken for that of an ancestor.
            if is_link or hides_text or own_marks or self._open_tags[tag]:
                self._push(
                    _OpenTag(
                        tag,
                        element_idx,
                        in_link or is_link,
                        in_hidden or hides_text,
                        marks | own_marks,
                    )
                )

    def _push(self, open_tag: _OpenTag) -> None:
        self._stack.append(open_tag)
        self._open_tags[open_tag.tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
