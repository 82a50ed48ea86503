"""Parse HTML, including malformed markup, into a tree of layout elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element kinds inferred from the markup: article, main content area, body text or table section, table cell,
# boilerplate, and generic container.
ARTICLE = "article"
MAIN = "main"
PART = "part"
CELL = "cell"
FURNITURE = "furniture"
BOX = "box"

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CAPTIONS = _HEADINGS | {"caption", "dt", "summary"}
_PARAGRAPHS = _HEADINGS | set(
    "address caption dd dt figcaption legend li p pre summary tbody tfoot thead tr".split()
)
_TAG_KINDS = {
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys(
        [*_PARAGRAPHS, *"blockquote details dl figure hgroup ol section ul".split()],
        PART,
    ),
    **dict.fromkeys("aside dialog footer header menu nav search".split(), FURNITURE),
    **dict.fromkeys("td th".split(), CELL),
    **dict.fromkeys("center div fieldset form table".split(), BOX),
}
_ROLE_KINDS = {
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys(
        "alert alertdialog banner complementary contentinfo dialog menu navigation search".split(),
        FURNITURE,
    ),
}
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo rail recommended related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe topbar widget""".split()
)
# Matches the stem of "comment" in most European languages.
_COMMENT_NAME = re.compile("[ck]omm?ent(?!ary|ator)")
_FORMS = frozenset(["fieldset", "form"])
_LINE_BREAKS = frozenset(["br", "hr"])
_UNTRACKED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ARTICLE_NAME = re.compile("article|entry|post|story")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Matches numeric suffixes, and classes that describe an element's state or topic rather than its role.
_IGNORED_NAME_PART = re.compile(r"[-_]\d+\b|(?<!\S)(?:category|has|is|no|tag|with)-\S+")


@dataclass(slots=True)
class LayoutElement:
    """An element that groups text. ``style`` lists its children's labels, with consecutive duplicates collapsed.

    ``suspect`` flags likely boilerplate: a form, or an element whose id or class is commonly used for boilerplate.
    """

    label: str
    kind: str
    parent: int
    suspect: bool = False
    style: list[str] = field(default_factory=list)
    titled: bool = False
    link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: layout elements in document order (body first), and text blocks with their element's index.

    ``captions`` holds the indices of blocks that are headings or terms, which belong to the text that follows them.
    """

    branches: list[LayoutElement]
    blocks: list[tuple[int, str]]
    captions: set[int]


class _OpenElement(NamedTuple):
    tag: str
    branch: int
    muted: bool


def parse_page(html: str) -> Page:
    """Extract a page's visible text in one pass, decoding HTML entities and collapsing whitespace within each block."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        position = match.end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    """Builds a page using a stack of open elements. Inline elements are tracked only if their text is suppressed."""

    def __init__(self) -> None:
        self.page = Page([LayoutElement("body", BOX, parent=-1)], [], set())
        self.stack = [_OpenElement("body", 0, False)]
        self.open_tags = Counter()
        self.pending, self.in_link = [], False

    def add_text(self, raw_text: str) -> None:
        if not self.stack[-1].muted:
            self.pending.append(text := unescape(raw_text))
            if self.in_link:
                self.page.branches[self.stack[-1].branch].link_chars += len(
                    text.strip()
                )

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                if self.stack[-1].tag in _CAPTIONS:
                    self.page.captions.add(len(self.page.blocks))
                self.page.blocks.append((self.stack[-1].branch, text))
            self.pending = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_KINDS:
            self._open_block(tag, *_classify_element(tag, attributes))
        elif tag in _LINE_BREAKS:
            self.end_block()
        elif tag not in _UNTRACKED_TAGS and (
            tag == "a" or not attributes.endswith("/")
        ):
            self.in_link = self.in_link or tag == "a" and "href" in attributes.lower()
            label, kind, _, hidden = _classify_element(tag, attributes)
            # A boilerplate name must match exactly ("share-price" does not), and never applies inside a sentence.
            has_boilerplate_name = (
                label.partition(".")[2] in _BOILERPLATE_NAMES
                and self.stack[-1].tag not in _PARAGRAPHS
            )
            is_boilerplate = (
                kind == FURNITURE
                or has_boilerplate_name
                and not "".join(self.pending).strip()
            )
            if (
                hidden
                or is_boilerplate
                or tag in _NON_TEXT_TAGS
                or self.stack[-1].muted
            ):
                self._push(tag, self.stack[-1].branch, muted=True)

    def close(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if tag in _TAG_KINDS and (self.open_tags[tag] or tag == "p"):
            self.end_block()
            self.in_link = self.in_link and tag in _HEADINGS
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass

    def _open_block(
        self, tag: str, label: str, kind: str, likely_boilerplate: bool, hidden: bool
    ) -> None:
        self.end_block()
        while self.stack[-1].tag == "p" or self.stack[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        elements, (_, element_index, muted) = self.page.branches, self.stack[-1]
        container = elements[element_index]
        if container.style[-1:] != [label]:
            container.style.append(label)
        if tag == "h1" or tag in _HEADINGS and kind == PART and not likely_boilerplate:
            # Attach a heading inside an article's header to the article itself.
            in_article = elements[container.parent].kind in (
                ARTICLE,
                MAIN,
            ) or _ARTICLE_NAME.search(container.label)
            if "header" in container.label and in_article:
                element_index = container.parent
            elements[element_index].titled |= tag == "h1"
        elif tag not in _PARAGRAPHS or label != tag or kind != PART:
            elements.append(
                LayoutElement(label, kind, element_index, likely_boilerplate)
            )
            element_index = len(elements) - 1
        self._push(tag, element_index, muted or hidden)

    def _push(self, tag: str, element_index: int, muted: bool) -> None:
        self.stack.append(_OpenElement(tag, element_index, muted))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool, bool]:
    """Return ``(label, kind, likely_boilerplate, hidden)``. The label is stable across pages that share a template."""
    kind = _TAG_KINDS.get(tag, BOX)
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return tag, kind, tag in _FORMS, False
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    element_id = values.get("id", "")
    # Ignore section and heading ids, which are anchors named after the topic, unless they mark comments.
    if (tag in _HEADINGS or tag == "section") and not _COMMENT_NAME.match(element_id):
        element_id = ""
    names = _IGNORED_NAME_PART.sub(
        "", f"{element_id} {values.get('class', '')}"
    ).split()
    kind = (
        ARTICLE
        if values.get("itemprop") == "articleBody"
        else _ROLE_KINDS.get(values.get("role"), kind)
    )
    words = (word.lower() for word in _NAME_WORD.findall(" ".join(names)))
    likely_boilerplate = tag in _FORMS or any(
        word in _BOILERPLATE_NAMES or _COMMENT_NAME.match(word) for word in words
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    return ".".join([tag, *names]), kind, likely_boilerplate, bool(hidden)
