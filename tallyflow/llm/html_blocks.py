"""Split an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements do not end a block; void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp script "
    "small span strike strong style sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing side sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# A name with one of these words, such as "has-sidebar", describes the layout, not boilerplate.
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})


class Block(NamedTuple):
    """Text between two block boundaries."""

    text: str
    link_density: float
    is_heading: bool
    is_furniture: bool
    in_article: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    is_unread: bool = False
    is_link: bool = False
    is_furniture: bool = False
    in_article: bool = False
    # The one tag that still counts as content when nested in this boilerplate element.
    exception: str = ""


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    # Any unparsed input is either plain text or a truncated tag or comment.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._around = self._open[0]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS:
            self._open.append(_open_element(self._open[-1], tag, dict(attrs)))
            self._depths[tag] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and tag != "br":
            self.end_block()
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1

    def handle_data(self, data):
        element = self._open[-1]
        if element.is_unread:
            return
        if element.is_furniture != self._around.is_furniture:
            self.end_block()
        self._around = element
        self._parts.append(data)
        if element.is_link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=True):
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._around
            is_heading = element.block_tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            features = is_heading, element.is_furniture, element.in_article
            self.blocks.append(Block(text, self._link_chars / len(text), *features))
        self._parts, self._link_chars = [], 0


def _open_element(parent: _Element, tag: str, attributes: dict) -> _Element:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    is_main = (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )
    has_boilerplate_name = (
        bool(attributes)
        and tag not in ("html", "body")
        and _has_boilerplate_name(attributes)
    )
    is_boilerplate_root = has_boilerplate_name or tag in _BOILERPLATE_TAGS
    exempt_tag = "" if is_boilerplate_root else parent.exception
    # An article's header holds its headline, and some sites wrap the whole page in a form.
    if tag == "header" and parent.in_article and not parent.is_furniture:
        exempt_tag = "h1"
    elif tag == "form" and not (
        parent.is_furniture or parent.in_article or has_boilerplate_name
    ):
        exempt_tag = "article"
    return _Element(
        tag,
        parent.block_tag if tag in _INLINE_TAGS else tag,
        parent.is_unread or is_hidden or tag in _IGNORED_TAGS,
        parent.is_link or (tag == "a" and "href" in attributes),
        not is_main
        and (is_boilerplate_root or (parent.is_furniture and tag != parent.exception)),
        parent.in_article or is_main or tag == "article",
        exempt_tag,
    )


def _has_boilerplate_name(attributes: dict) -> bool:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    for name in names:
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & _BOILERPLATE_NAMES and not words & _LAYOUT_WORDS:
            return True
    return False
