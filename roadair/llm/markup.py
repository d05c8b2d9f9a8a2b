"""Tokenize HTML into a flat sequence of tags and text nodes, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how they affect the rendered text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b button cite code em font i img input label mark q s select small span strong sub sup"
    " time u".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "template",
    "noscript",
    "iframe",
    "svg",
)

# Maps elements with optional end tags to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# An element's zone is determined by its tag name, or by a keyword in its class, id or role.
ZONE_ELEMENTS = {
    "article": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form button select",
}
ZONE_KEYWORDS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination share social",
    "header": "header masthead",
    "footer": "footer contentinfo copyright",
    "sidebar": "sidebar complementary related widget",
    "notice": "cookie cookies consent notice banner popup modal alert",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo",
    "form": "newsletter subscribe signup login search",
    "comments": "comment comments reply replies",
}

# Non-boilerplate zones. PAGE is outside the article and ARTICLE is inside it. Pages without
# article markup use LINKS for link-only blocks and UNMARKED for the rest.
PAGE, ARTICLE, UNMARKED, LINKS = CONTENT_ZONES = (
    "page",
    "article",
    "unmarked",
    "links",
)

_HEADINGS = frozenset(f"<h{level}>" for level in range(1, 7))
_ZONE_BY_ELEMENT = {
    name: zone for zone, names in ZONE_ELEMENTS.items() for name in names.split()
}
_ZONE_BY_KEYWORD = {
    word: zone for zone, words in ZONE_KEYWORDS.items() for word in words.split()
}

# Unclosed constructs match to the end of the page, so no text is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<invisible>{"|".join(INVISIBLE_TAGS)})(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</(?P=invisible)\s*>|\Z))
      | (?P<closing>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_CLASS_ID_ROLE_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Classes such as `has-sidebar` or `comments-open` describe an element's content, not the element.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:(?:has|no|with|without|tag|category)[-_]|comments[-_](?:open|closed))\S*"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_NAME_WORD = re.compile(r"(?<![a-z0-9])[a-z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_ATTRIBUTE = re.compile(r"(?<!\S)hidden(?![\w-])", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """An HTML tag, or a text node between two tags."""

    feature: str
    zone: str
    offset: int
    text: str | None = None
    ends_block: bool = False


class _Element(NamedTuple):
    """An open element, with its parent zone (`around`) and nearest `block`, which may be itself."""

    name: str
    offset: int
    around: str
    block: str


def tokens(html: str) -> list[Token]:
    """Tokenize a page into tags and decoded text, skipping comments and invisible elements.

    `feature` is the tag name for tags, `word` for text, or `link word` for text inside a link.
    `zone` is inherited from ancestors: the outermost boilerplate zone, or one of `CONTENT_ZONES`.
    If only links remain outside boilerplate, the attributes of the first article and its ancestors
    (e.g. the class `content-sidebar-wrap`) are assumed to describe the layout and are ignored.
    """
    page_tokens, article_path_offsets = _parse_html(html)
    if article_path_offsets and not any(map(_is_content, page_tokens)):
        page_tokens, _ = _parse_html(html, nameless=article_path_offsets)
    if any(token.zone == ARTICLE for token in page_tokens):
        return page_tokens
    return [
        token._replace(zone=zone) if token.zone == PAGE else token
        for zone, block in unmarked_blocks(page_tokens)
        for token in block
    ]


def unmarked_blocks(page_tokens: Iterable[Token]) -> Iterator[tuple[str, list[Token]]]:
    """Yield `(zone, tokens)` for each block, assigning zones as if there were no semantic markup."""
    for block in filter(None, _iter_blocks(page_tokens)):
        text_features = {
            token.feature for token in block if any(map(str.isalnum, token.text or ""))
        }
        is_link_only = (
            text_features == {"link word"} and block[0].feature not in _HEADINGS
        )
        yield LINKS if is_link_only else UNMARKED, block


def _iter_blocks(page_tokens: Iterable[Token]) -> Iterator[list[Token]]:
    block: list[Token] = []
    for token in page_tokens:
        if not token.ends_block:
            block.append(token)
        elif token.feature.startswith("</"):
            yield [*block, token]
            block = []
        else:
            yield block
            block = [token]
    yield block


def _is_content(token: Token) -> bool:
    return (
        token.feature == "word"
        and token.zone in CONTENT_ZONES
        and not token.text.isspace()
    )


def _parse_html(
    html: str, nameless: Collection[int] = ()
) -> tuple[list[Token], set[int]]:
    """Return the tokens and the start offsets of the first non-comment article and its ancestors.

    `nameless` holds the offsets of tags whose attributes should be ignored.
    """
    page_tokens: list[Token] = []
    open_elements: list[_Element] = []
    article_path_offsets: set[int] = set()
    open_counts: Counter[str] = Counter()
    zone, position = PAGE, 0

    def add_text(stop: int) -> None:
        feature = "link word" if open_counts["a"] else "word"
        page_tokens.append(
            Token(feature, zone, position, _decode_entities(html[position:stop]))
        )

    def close_element(tag: str) -> str:
        while True:
            element = open_elements.pop()
            open_counts[element.name] -= 1
            if element.name == tag:
                return element.around

    for match in _MARKUP.finditer(html):
        start = match.start()
        if start > position:
            add_text(start)
        position = match.end()
        if not match["name"]:
            continue
        tag = match["name"].lower()
        is_block = tag in BLOCK_TAGS
        feature_name = tag if is_block or tag in INLINE_TAGS else "other"
        if match["closing"]:
            page_tokens.append(Token(f"</{feature_name}>", zone, start, None, is_block))
            if open_counts[tag]:
                zone = close_element(tag)
            continue
        while open_elements and tag in IMPLICITLY_CLOSED_BY.get(
            open_elements[-1].block, ()
        ):
            zone = close_element(open_elements[-1].block)
        if tag not in VOID:
            block = tag if is_block or not open_elements else open_elements[-1].block
            open_elements.append(_Element(tag, start, zone, block))
            open_counts[tag] += 1
            zone = _resolve_zone(
                tag, "" if start in nameless else match["attributes"], zone
            )
        if tag == "article" and zone != "comments" and not article_path_offsets:
            article_path_offsets = {element.offset for element in open_elements}
        page_tokens.append(Token(f"<{feature_name}>", zone, start, None, is_block))
    if position < len(html):
        add_text(len(html))
    return page_tokens, article_path_offsets


def _decode_entities(text: str) -> str:
    """Decode character references, truncating numeric ones to avoid Python's int digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _resolve_zone(tag: str, attributes: str, parent_zone: str) -> str:
    # Some sites wrap the whole page in a form, or leave a menu or header unclosed.
    if tag == "main" or (
        tag == "article" and parent_zone in ("form", "header", "menu")
    ):
        parent_zone = PAGE
    if parent_zone not in CONTENT_ZONES or tag in ("html", "body"):
        return parent_zone
    zone = _ZONE_BY_ELEMENT.get(tag, parent_zone)
    if attributes:
        if _HIDDEN_STYLE.search(attributes) or _HIDDEN_ATTRIBUTE.search(
            _QUOTED.sub("", attributes)
        ):
            return "hidden"
        attribute_values = _CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(_CLASS_ID_ROLE_ATTRIBUTE.findall(attributes))
        ).lower()
        words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attribute_values))
        zone = next(
            (_ZONE_BY_KEYWORD[word] for word in words if word in _ZONE_BY_KEYWORD), zone
        )
    # A header inside an article contains the headline, so treat it as content.
    return ARTICLE if (parent_zone, zone) == (ARTICLE, "header") else zone
