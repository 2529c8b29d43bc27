"""Parse HTML into lines of visible text using the standard library's HTML parser.

Minified pages have no line breaks in their source, so a line is defined as a block of text, such as
a paragraph, a heading or a list item.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, as defined by the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with optional end tags that each start tag implicitly closes. Any block closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_DISCUSSION_WORDS = frozenset(
    "comment comments discussion related replies reply".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser raises on character references with thousands of digits. Truncating them to eight
# significant digits is safe because the value is still outside the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: "Block | None"
    first: int
    end: int = 0
    is_furniture: bool = False
    is_discussion: bool = False
    is_landmark: bool = False
    in_landmark: bool = False


@dataclass(slots=True)
class Line:
    """A line of text, with its link character count and the tag count since the previous line."""

    text: str
    block: Block
    tags: int
    link_chars: int


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    """HTML parser that tracks open elements on a stack and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, 0)]
        self._block = self.blocks[0]
        self._stack: list[tuple[str, bool]] = []
        self._open = Counter()
        self._hiding = 0
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._hiding:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
            self._end_line()
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data):
        if self._hiding:
            return
        self._parts.append(data)
        if not data.isspace():
            self._after_break = False
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self._stack:
            self._close(self._stack[-1][0])
        self._end_line()
        self._block.end = len(self.lines)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "a" and "href" not in attrs:
            return
        attr_words = _extract_attribute_words(attrs)
        is_hidden = (
            tag in _NON_PROSE_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
            or (
                tag in ("span", "ins") and not _BOILERPLATE_WORDS.isdisjoint(attr_words)
            )
        )
        self._stack.append((tag, is_hidden))
        self._open[tag] += 1
        self._hiding += is_hidden
        if tag in _BLOCK_TAGS:
            self._block = _build_block(
                tag, attrs, attr_words, self._block, len(self.lines)
            )
            self.blocks.append(self._block)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_hidden = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                if not self._hiding:
                    self._end_line()
                self._block.end = len(self.lines)
                self._block = self._block.parent
            self._hiding -= is_hidden

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._block, self._tags, min(self._link_chars, len(text)))
            )
            self._tags = 0
        self._parts.clear()
        self._link_chars = 0


def _extract_attribute_words(attrs: dict[str, str]) -> set[str]:
    if not attrs:
        return set()
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    return {word.lower() for word in _NAME_WORD.findall(class_and_id)}


def _build_block(
    tag: str,
    attrs: dict[str, str],
    attr_words: set[str],
    parent: Block,
    first_line: int,
) -> Block:
    block = Block(tag, attrs.get("class", ""), parent, first_line)
    role = attrs.get("role", "").lower()
    block.is_landmark = tag in ("article", "main") or role in ("article", "main")
    block.in_landmark = block.is_landmark or parent.in_landmark
    if tag not in ("html", "body"):
        block.is_discussion = not _DISCUSSION_WORDS.isdisjoint(attr_words)
        block.is_furniture = (
            block.is_discussion
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or (
                tag not in HEADING_TAGS
                and not _BOILERPLATE_WORDS.isdisjoint(attr_words)
            )
        )
    return block
