"""Parse HTML pages into text blocks annotated with markup features. Malformed HTML is parsed on a best-effort basis."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Zones, ordered by how strongly the markup identifies a block as content. FURNITURE means boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(-1, 3)


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Block-level elements, void elements, and elements implicitly closed by the next tag of the same name.
_BLOCK_TAGS = _names(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_ITEM_TAGS = _names("dd dt li td th tr")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")

# Tags, and words in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = _names(
    "aside button dialog footer form header menu nav object select svg template"
)
_BOILERPLATE_WORDS = _names(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget"""
)

# Container and position words. Combined with any other word, as in "comments-open", a boilerplate word is only a hint.
_CONTAINER_WORDS = _names(
    """area bar block body bottom box buttons container inner item left links list main outer page posts primary right
    section site slot top unit wrap wrapper"""
)

# Class names such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_WORDS = _names("category has no tag with without")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HINT_ATTRIBUTE = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_PAGE_LABEL = re.compile(
    rf"[0-9]|(?<![a-z])(?:{'|'.join(sorted(_DESCRIPTIVE_WORDS))})(?![a-z])"
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block. ``tags`` lists the tags since the previous text. Matching siblings share a ``family`` number.

    ``hinted`` is true if an enclosing class, id or role within the block's zone is a weak boilerplate signal.
    """

    text: str
    tags: str
    zone: int
    family: int
    mostly_links: bool
    hinted: bool


class Page(NamedTuple):
    """A parsed page. ``skeleton`` is a layout signature: the parent>child pairs of block kinds around the article.

    It omits occurrence counts and the contents of articles and boilerplate, which vary from page to page.
    """

    blocks: list[Block]
    skeleton: str


class _Tag(NamedTuple):
    name: str
    token: str
    kind: str
    zone: int
    furniture: bool
    is_header: bool
    by_name_only: bool
    hinted: bool


def _parse_tag(name: str, attributes: str) -> _Tag:
    values = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    label_words = (set(re.findall("[a-z]+", label)) for label in labels)
    boilerplate_labels = [
        words
        for words in label_words
        if words & _BOILERPLATE_WORDS and not words & _DESCRIPTIVE_WORDS
    ]
    markers = {
        word
        for words in boilerplate_labels
        if words <= _BOILERPLATE_WORDS | _CONTAINER_WORDS
        for word in words & _BOILERPLATE_WORDS
    }
    markers |= {name} & _BOILERPLATE_TAGS
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    zone = MAIN if "main" in (name, values.get("role")) else UNMARKED
    if name == "article" or values.get("itemprop") == "articlebody":
        zone = ARTICLE
    is_boilerplate = name not in ("html", "body", "main") and (
        is_hidden or bool(markers)
    )
    classes = values.get("class", "").split()
    # Drop page-specific classes such as "post-17" or "tag-sport", which would make every layout signature unique.
    kind = ".".join(
        [name, *sorted(label for label in classes if not _PAGE_LABEL.search(label))]
    )
    token = ".".join([f"<{name}", *classes])
    by_name_only = not (is_hidden or name in _BOILERPLATE_TAGS)
    return _Tag(
        name,
        token,
        kind,
        zone,
        is_boilerplate,
        markers == {"header"},
        by_name_only,
        bool(boilerplate_labels) and not markers,
    )


@dataclass
class _Element:
    """An open element. ``furniture`` and ``block`` are its nearest boilerplate and block ancestors, including itself."""

    tag: _Tag
    number: int
    zone: int
    furniture: "_Element | None"
    outer_furniture: "_Element | None"
    block: "_Element | None"
    family: tuple[int, str]
    hinted: bool = False


class _BlockParser:
    def __init__(self, tag_cache: dict[tuple[str, str], _Tag]):
        self._known_tags = tag_cache
        root = _Element(_parse_tag("", ""), 0, UNMARKED, None, None, None, (0, ""))
        root.block = root
        self._open = [root]
        self._depths = Counter()
        self._n_elements = 0
        self._pieces = []
        self._link_chars = 0
        self._tags = []
        self._lead = ""
        self._found: list[tuple[str, str, _Element, bool]] = []
        self._wrappers: set[int] = set()
        self._frame: list[tuple[str, _Element | None]] = []

    def text(self, raw: str) -> None:
        current = self._open[-1]
        if (
            current.furniture is not current.block.furniture
            or not self._pieces
            and raw.isspace()
        ):
            return
        if not self._pieces:
            self._lead = " ".join(self._tags)
        if "&" in raw:
            raw = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
            )
        self._tags = []
        self._pieces.append(raw)
        self._link_chars += len(raw) if self._depths.get("a") else 0

    def start(self, name: str, attributes: str) -> None:
        cache_key = name, (
            attributes if attributes and _HINT_ATTRIBUTE.search(attributes) else ""
        )
        tag = self._known_tags.get(cache_key) or self._known_tags.setdefault(
            cache_key, _parse_tag(*cache_key)
        )
        if name in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].block.tag.name == "p":
                self._close("p")
            if name in _ITEM_TAGS and self._open[-1].block.tag.name == name:
                self._close(name)
        elif name == "br":
            self.text(" ")
        self._tags.append(tag.token)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._push(tag)

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        if self._depths[name]:
            self._close(name)
        self._tags.append(f"</{name}")

    def _push(self, tag: _Tag) -> None:
        parent = self._open[-1]
        self._n_elements += 1
        zone = max(parent.zone, tag.zone)
        outer_boilerplate = parent.furniture
        element = _Element(
            tag,
            self._n_elements,
            zone,
            outer_boilerplate,
            outer_boilerplate,
            parent.block,
            (parent.number, tag.token),
        )
        element.hinted = (
            not tag.zone and tag.name != "body" and (parent.hinted or tag.hinted)
        )
        if tag.furniture:
            element.furniture = element
        elif (
            tag.name in _HEADING_TAGS
            and outer_boilerplate
            and outer_boilerplate.tag.is_header
            and outer_boilerplate.zone
        ):
            element.furniture = outer_boilerplate.outer_furniture
        if tag.name in _BLOCK_TAGS:
            element.block = element
            if not parent.zone:
                self._frame.append(
                    (f"{parent.block.tag.kind}>{tag.kind}", outer_boilerplate)
                )
        if tag.zone == MAIN or tag.name == "h1" and zone:
            self._excuse(element.furniture)
        self._open.append(element)
        self._depths[tag.name] += 1

    def _excuse(self, boilerplate: _Element | None) -> None:
        """Reclassify forms and mislabeled divs around the main content or headline as wrappers, not boilerplate."""
        while (
            boilerplate
            and not boilerplate.zone
            and boilerplate.tag.name in ("form", "div")
        ):
            if boilerplate.number in self._wrappers:
                return
            self._wrappers.add(boilerplate.number)
            boilerplate = boilerplate.outer_furniture

    def _close(self, name: str) -> None:
        while True:
            closed_name = self._open[-1].tag.name
            if closed_name in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._depths[closed_name] -= 1
            if closed_name == name:
                return

    def _end_block(self) -> None:
        if self._pieces:
            joined = "".join(self._pieces)
            if text := " ".join(joined.split()):
                self._found.append(
                    (
                        text,
                        self._lead,
                        self._open[-1].block,
                        2 * self._link_chars > len(joined),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _zone(self, element: _Element) -> int:
        return (
            FURNITURE
            if element.furniture and element.furniture.number not in self._wrappers
            else element.zone
        )

    def _spare_the_only_text(self) -> None:
        """If every block is boilerplate, restore the longest content block excluded only by a class, id or role."""
        if any(self._zone(element) != FURNITURE for _, _, element, _ in self._found):
            return
        for _, _, element, mostly_links in sorted(
            self._found, key=lambda block: -len(block[0])
        ):
            ancestors = [element.furniture]
            while ancestors[-1].tag.by_name_only and ancestors[-1].outer_furniture:
                ancestors.append(ancestors[-1].outer_furniture)
            if ancestors[-1].tag.by_name_only and element.zone and not mostly_links:
                self._wrappers.update(ancestor.number for ancestor in ancestors)
                return

    def blocks(self) -> list[Block]:
        self._end_block()
        self._spare_the_only_text()
        sibling_group_ids: dict[tuple[int, str], int] = {}
        return [
            Block(
                text,
                tags,
                self._zone(element),
                sibling_group_ids.setdefault(element.family, len(sibling_group_ids)),
                mostly_links,
                element.hinted,
            )
            for text, tags, element, mostly_links in self._found
        ]

    def skeleton(self) -> str:
        kinds = {
            kind
            for kind, outer_boilerplate in self._frame
            if not outer_boilerplate or outer_boilerplate.number in self._wrappers
        }
        # A single element is not enough to identify a layout.
        return " ".join(sorted(kinds)) if len(kinds) > 1 else ""


def parse_pages(pages: list[str | None]) -> list[Page]:
    """Parse each page into its text blocks and layout signature."""
    tag_cache, result = {}, []
    for page in pages:
        parser = _BlockParser(tag_cache)
        leading_text, *parts = _MARKUP.split(page or "")
        parser.text(leading_text or " ")
        for closing_slash, name, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if closing_slash:
                parser.end(name.lower())
            elif name:
                parser.start(name.lower(), attributes)
            if text:
                parser.text(text)
        result.append(Page(parser.blocks(), parser.skeleton()))
    return result


def parse_blocks(pages: list[str | None]) -> list[list[Block]]:
    """Return each page's blocks in order. Hidden blocks and those marked as menus, ads, etc. are labeled boilerplate."""
    return [page.blocks for page in parse_pages(pages)]
