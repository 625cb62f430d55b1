"""Parse possibly malformed HTML into a tree of block-level elements and their text blocks."""

import re
import string
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = {
    *HEADING_TAGS,
    *"p pre li dt dd caption figcaption summary address".split(),
}
COMPOUND_TAGS = set("ul ol dl blockquote figure table thead tbody tfoot tr".split())

_BOILERPLATE_TAGS = set("nav aside footer menu dialog".split())
_BLOCK_TAGS = {
    *PARAGRAPH_TAGS,
    *COMPOUND_TAGS,
    *_BOILERPLATE_TAGS,
    *"html body main article section div header hgroup form fieldset details center td th".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = {
    *"title script style noscript template svg canvas iframe object audio video".split(),
    *"button label select textarea".split(),
}
_BOILERPLATE_ROLES = {
    *"banner navigation menu menubar search complementary contentinfo".split(),
    *"alert alertdialog dialog".split(),
}

# Tags nested inside these do not implicitly close an enclosing block.
_SCOPE_BOUNDARY_TAGS = ("noscript", "template", "object", "button")

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords matched against the tokens of class names and IDs.
_CONTENT_KEYWORDS = set("article body content entry main post story text".split())
_MODIFIER_KEYWORDS = set("has with without no tag category".split())
_BOILERPLATE_KEYWORDS = {
    *"menu nav navbar navigation breadcrumb breadcrumbs pager pagination toolbar topbar".split(),
    *"masthead footer foot copyright sidebar aside rail widget related recommended".split(),
    *"cookie cookies consent gdpr notice alert banner popup modal overlay".split(),
    *"ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split(),
    *"newsletter subscribe signup login share sharing social".split(),
    *"comment comments commentlist reply replies respond responses discussion disqus".split(),
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTMLParser raises on numeric character references with thousands of digits and, in older Python
# versions, on marked sections.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. Counts exclude descendants until they are rolled up the tree."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    article: "Element | None" = None
    looks_like_content: bool = False
    looks_like_furniture: bool = False
    has_landmark: bool = False
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text between two block boundaries."""

    element: Element
    text: str


@dataclass(frozen=True)
class _OpenTag:
    tag: str
    element: Element
    is_hidden: bool


def parse_page(html: str) -> tuple[str, list[Element], list[Block]]:
    """Parse a page into its title, elements and text blocks, in document order (parents first).

    Text that is clearly not prose is skipped: scripts, form controls, hidden elements, and elements
    whose tag or role marks them as navigation, an aside, a footer or a dialog.
    """
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return (
        " ".join("".join(parser.title_pieces).split()),
        parser.elements,
        parser.blocks,
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self.title_pieces: list[str] = []
        self._open = [_OpenTag("", self.elements[0], is_hidden=False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_hidden:
                self.end_block()
            return
        if self._is_boundary(tag):
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open[-1].element.tag in tags_to_close:
                self.handle_endtag(self._open[-1].element.tag)
            self.end_block()
        elif tag == "a":
            self.handle_endtag("a")
            if "href" not in dict(attrs):
                return
        self._depths[tag].append(len(self._open))
        self._open.append(
            self._describe(tag, {name: value or "" for name, value in attrs})
        )

    def handle_endtag(self, tag: str) -> None:
        if self._is_boundary(tag):
            self.end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        encloses_open_block = self._open[depth].element is not self._open[-1].element
        if (
            encloses_open_block
            and tag not in _BLOCK_TAGS
            and not self._open[depth].is_hidden
        ):
            self._depths[tag].pop()
            return
        if tag in _BLOCK_TAGS and not self._open[depth].is_hidden:
            self.end_block()
        while len(self._open) > depth:
            depths = self._depths[self._open.pop().tag]
            if depths and depths[-1] == len(self._open):
                depths.pop()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "title" and not self._depths["svg"]:
            self.title_pieces.append(data)
        elif not current.is_hidden:
            self._pieces.append(data)
            n_chars = len(data.strip())
            current.element.chars += n_chars
            if self._depths["a"] and n_chars:
                current.element.link_chars += n_chars
                current.element.n_links += 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._open[-1].element, text))
        self._pieces.clear()

    def _is_boundary(self, tag: str) -> bool:
        return tag in _BLOCK_TAGS and not any(
            self._depths[scope_tag] for scope_tag in _SCOPE_BOUNDARY_TAGS
        )

    def _describe(self, tag: str, attributes: dict[str, str]) -> _OpenTag:
        parent = self._open[-1]
        is_content, is_boilerplate = self._hints(tag, attributes)
        is_hidden = parent.is_hidden or _is_excluded_element(tag, attributes)
        if tag not in _BLOCK_TAGS:
            in_code = self._depths["pre"] or self._depths["code"]
            return _OpenTag(
                tag, parent.element, is_hidden or (is_boilerplate and not in_code)
            )
        element = Element(
            tag,
            parent=parent.element,
            classes=attributes.get("class", ""),
            looks_like_content=is_content,
            looks_like_furniture=is_boilerplate,
            has_landmark=tag in ("main", "h1") and not is_hidden,
        )
        element.article = element if tag == "article" else parent.element.article
        self.elements.append(element)
        return _OpenTag(tag, element, is_hidden)

    def _hints(self, tag: str, attributes: dict[str, str]) -> tuple[bool, bool]:
        """Return ``(is_content, is_boilerplate)`` hints based on the tag, class and ID."""
        if tag in ("html", "body", "main") or attributes.get("role") == "main":
            return tag not in ("html", "body"), False
        in_content = bool(self._depths["article"] or self._depths["main"])
        is_content = False
        is_boilerplate = tag == "form" or (tag == "header" and not in_content)
        # Ignore heading IDs: they are generated from the heading text and do not indicate purpose.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        for name in [*attributes.get("class", "").split(), *element_id.split()]:
            tokens = {
                token.lower().rstrip(string.digits)
                for token in _NAME_TOKEN_PATTERN.findall(name)
            }
            if not tokens & _MODIFIER_KEYWORDS:
                is_page_header = "header" in tokens and not (
                    in_content or tokens & _CONTENT_KEYWORDS
                )
                is_boilerplate |= is_page_header or bool(tokens & _BOILERPLATE_KEYWORDS)
                is_content |= bool(tokens & _CONTENT_KEYWORDS)
        return is_content and not is_boilerplate, is_boilerplate


def _is_excluded_element(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in _NON_PROSE_TAGS
        or tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    return tag not in ("html", "body") and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
