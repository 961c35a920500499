"""Parse possibly malformed HTML into a balanced tree of block elements and text."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

from haulsight.llm.wrappers import HEADINGS, LINKS, TEXT, Slot, Term

# Elements nested deeper than this are flattened into their ancestor at this depth.
MAX_DEPTH = 60

# Matches, in order: comments, elements without readable content, declarations, and tags.
_TOKEN_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details div dl dt fieldset figcaption "
    "figure footer form header hgroup li main nav ol p pre section summary table td th tr "
    "ul".split()
)
_IGNORED_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Element kinds, in increasing precedence. _FURNITURE is boilerplate, _DOUBTFUL is boilerplate
# unless it wraps the main content, and a _HEADER may contain the title.
_CONTENT, _DOUBTFUL, _HEADER, _FURNITURE = range(4)

# Tags, ARIA roles and class name words that mark an element as boilerplate.
_BOILERPLATE_TAGS = (
    "aside audio button canvas dialog footer label menu nav object select svg template video"
).split()
_TAG_KINDS = dict.fromkeys(_BOILERPLATE_TAGS, _FURNITURE) | {
    "form": _DOUBTFUL,
    "header": _HEADER,
}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe widget".split()
)

# These words mark a modifier class, such as "has-sidebar", which does not imply boilerplate.
_MODIFIER_WORDS = set("category free has layout no open tag topic with without".split())

# In a multi-word class, such as "content-sidebar-wrap", these may indicate a page-level wrapper.
_LAYOUT_WORDS = {"sidebar", "widget"}

# These words mark a header class, such as "post-header", as belonging to the article.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}


def _classify_by_name(tag: str, words: set[str]) -> int:
    """Classify an element from the words in a single class name or id."""
    matched_words = words & _BOILERPLATE_WORDS
    if not matched_words or words & _MODIFIER_WORDS or tag == "main":
        return _CONTENT
    if matched_words != {"header"} and not (
        len(words) > 1 and matched_words <= _LAYOUT_WORDS
    ):
        return _FURNITURE
    if tag == "article" or tag in HEADINGS:
        return _CONTENT
    return _HEADER if "header" in matched_words else _DOUBTFUL


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label (its first class or its id, without digits) and kind."""
    kind = _TAG_KINDS.get(tag, _CONTENT)
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", kind
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = attrs.get("class", "").split()
    element_id = attrs.get("id", "")
    # The id of a heading or section is often just its title.
    if (
        element_id in _BOILERPLATE_WORDS
        or element_id
        and tag not in HEADINGS
        and tag != "section"
    ):
        names.append(element_id)
    name_words = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    label = "-".join(name_words[0]) if name_words else ""
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if is_hidden or attrs.get("role", "").lower() in _BOILERPLATE_ROLES:
        return label, _FURNITURE
    return label, max(
        [kind, *(_classify_by_name(tag, set(words)) for words in name_words)]
    )


def _iter_headings(terms: Sequence[Term]) -> Iterator[Term]:
    for term in terms:
        if not term.furniture:
            yield from [term] if term.tag in HEADINGS else _iter_headings(term.children)


@dataclass
class _OpenElement:
    tag: str
    label: str = ""
    kind: int = _CONTENT
    children: list[Term] = field(default_factory=list)


class _PageBuilder:
    """Parser state: the stack of open elements and the current text block."""

    def __init__(self, page_hash: int):
        self.page_hash = page_hash
        self.stack = [_OpenElement("html")]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.plain_chars = self.blocks = 0
        self.in_link = False

    def text(self, raw: str) -> None:
        text = unescape(
            _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
        )
        self.parts.append(text)
        if not self.in_link:
            self.plain_chars += len(text.strip().strip("|·•/>»,"))

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            text_hash = xxh3_64_intdigest(text.encode())
            slot = Slot(
                1,
                1,
                self.plain_chars,
                text_hash,
                self.page_hash,
                ((self.blocks, text),),
            )
            self.stack[-1].children.append(
                Term(TEXT if self.plain_chars else LINKS, slot=slot)
            )
            self.blocks += 1
        self.parts, self.plain_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _IGNORED_TAGS
            or tag not in _BLOCK_TAGS
            and attributes.endswith(('"/', " /"))
        ):
            self.parts += " " * (tag in ("br", "hr"))
            return
        self.in_link |= tag == "a" and "href" in attributes.lower()
        label, kind = _classify_element(tag, attributes)
        # Inside a code block, classes such as "comment" are only used for syntax highlighting.
        if kind != _CONTENT and self.open_tags["pre"]:
            kind = _CONTENT
        if tag not in _BLOCK_TAGS and kind == _CONTENT and not self.open_tags[tag]:
            return
        self.end_block()
        while tag in _BLOCK_TAGS and self.stack[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close()
        if tag in ("main", "article", "h1"):
            self.clear_frames(tag)
        self.stack.append(_OpenElement(tag, label, kind))
        self.open_tags[tag] += 1

    def clear_frames(self, content_tag: str) -> None:
        """Reclassify open forms and containers as content when the main content starts inside them.

        ``main`` or an article with a title reclassifies enclosing divs and forms regardless of
        their class names. A standalone title or article only reclassifies ``_DOUBTFUL`` elements,
        and a form's own title does not reclassify that form.
        """
        parent = self.stack[-1]
        is_article_title = content_tag == "h1" and (parent.tag, parent.kind) == (
            "article",
            _CONTENT,
        )
        is_main_content = content_tag == "main" or is_article_title
        for ancestor in self.stack[:MAX_DEPTH]:
            if ancestor.tag == "form":
                likely_wrapper = content_tag == "article" or ancestor is not parent
            else:
                likely_wrapper = content_tag != "article"
            if (
                is_main_content
                and ancestor.tag in ("div", "form")
                or likely_wrapper
                and ancestor.kind == _DOUBTFUL
            ):
                ancestor.kind = _CONTENT

    def heads_article(self, header: _OpenElement) -> bool:
        in_main_content = self.open_tags["article"] or self.open_tags["main"]
        return bool(
            in_main_content or _ARTICLE_WORDS.intersection(header.label.split("-"))
        )

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self.open_tags[tag]:
            self.end_block()
            while self.close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self.parts.append(" ")

    def close(self) -> str:
        element = self.stack.pop()
        self.open_tags[element.tag] -= 1
        siblings = self.stack[-1].children
        is_boilerplate = element.kind != _CONTENT
        if len(self.stack) > MAX_DEPTH:
            siblings += [] if is_boilerplate else element.children
        elif element.kind == _HEADER and self.heads_article(element):
            siblings += _iter_headings(element.children)
        elif element.children or element.tag in ("article", "main"):
            siblings.append(
                Term(element.tag, element.label, is_boilerplate, element.children)
            )
        return element.tag


def parse_page(html: str) -> Term:
    """Parse HTML into a wrapper that matches only this page, with its text stored in the slots.

    Drops inline markup, decodes character references, and collapses whitespace within each block.
    Missing end tags are inferred; unmatched end tags and empty elements are ignored. Only the
    headings are kept from an article's own header.
    """
    builder = _PageBuilder(xxh3_64_intdigest(html.encode()))
    position = 0
    for token in _TOKEN_PATTERN.finditer(html):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_block()
    while len(builder.stack) > 1:
        builder.close()
    return Term("html", children=builder.stack[0].children)
