"""Parse possibly malformed HTML into a tree of layout boxes and their text blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Box types inferred from markup. FURNITURE is boilerplate; PART is one of several sibling sections
# or boxes with the same class.
PLAIN, FURNITURE, MAIN, ARTICLE, PART = range(5)

# Layout elements, text structure elements, and elements with no content of their own.
_CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "details",
    "dialog",
    "div",
    "fieldset",
    "footer",
    "form",
    "header",
    "main",
    "menu",
    "nav",
    "section",
}
_TABLE_TAGS = {"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}
_PARAGRAPH_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _TABLE_TAGS
    | _PARAGRAPH_TAGS
    | {
        "address",
        "blockquote",
        "dd",
        "dl",
        "dt",
        "figcaption",
        "figure",
        "hgroup",
        "legend",
        "li",
        "ol",
        "pre",
        "summary",
        "ul",
    }
)
_CONTENTLESS_TAGS = {
    "area",
    "base",
    "body",
    "br",
    "col",
    "embed",
    "head",
    "hr",
    "html",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "footer",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
}
_ARTICLE_KEYWORDS = {"article", "content", "entry", "post", "story"}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MARKUP_PATTERN = re.compile(r"<[a-zA-Z!/?]")
_NUMBER_PATTERN = re.compile(r"\d+")
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


@dataclass
class Box:
    """A layout element. `path` hashes tags and classes from the root and is stable across pages."""

    path: int
    parent: int
    hint: int
    in_article: bool
    headline: bool = False
    characters: int = 0
    children: list[str] = field(default_factory=list)


def parse_page(html: str) -> tuple[list[tuple], list[tuple]]:
    """Return boxes (path, parent, style, hint, headline) and blocks (box, text, linked, repeat).

    A box's style is a hash of its sequence of child boxes. Paragraphs, headings and lists without a
    class belong to the enclosing box. `linked` counts a block's characters inside links, and
    `repeat` flags text already seen in the same box. Both lists are in document order.
    """
    parser = _PageParser()
    # Eight digits already exceed the Unicode range, and Python rejects ints with thousands of them.
    html = _LONG_CHARREF_PATTERN.sub(r"&#\1", html)
    # Browsers treat declarations such as `<![if IE]>` as comments, but this parser can fail on them.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    boxes = [
        (box.path, box.parent, _hash("/".join(box.children)), box.hint, box.headline)
        for box in parser.boxes
    ]
    return boxes, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.boxes = [Box(0, -1, PLAIN, False)]
        self.blocks = []
        self._open, self._open_tags = [("", 0)], Counter()
        self._siblings = defaultdict(list)
        self._seen = set()
        self._skipped = ""
        self._skip_depth = 0
        self._skipped_blocks = Counter()
        self._text = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skips(tag, 1):
            return
        if tag in _BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self._text.append(" ")
        elif tag in _NON_TEXT_TAGS or (
            attrs
            and tag not in _CONTENTLESS_TAGS
            and _is_hidden_or_boilerplate(dict(attrs))
        ):
            self._skipped, self._skip_depth = tag, 1
            self._skipped_blocks.clear()
        elif tag == "a":
            self._in_link = not self._open_tags["h1"]

    def handle_endtag(self, tag: str) -> None:
        if self._skips(tag, -1):
            return
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skip_depth:
            self._text.append(data)
            self._linked += len(data) * self._in_link

    def close(self) -> None:
        """Finish parsing, discarding any unterminated tag or comment at the end of the input."""
        if not _MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_text()
        _unflag_content_wrappers(self.boxes)

    def _skips(self, tag: str, depth_delta: int) -> bool:
        """Update the skip state and return whether the tag is inside a skipped element.

        An unclosed skipped element ends with its enclosing block, or at any block tag if inline.
        """
        if self._skip_depth and tag in _BLOCK_TAGS:
            self._skipped_blocks[tag] += depth_delta
            ends_outer_block = self._skipped_blocks[tag] < 0 and self._open_tags[tag]
            if ends_outer_block or self._skipped not in _NON_TEXT_TAGS:
                self._skip_depth = 0
        if not self._skip_depth:
            return False
        self._skip_depth += depth_delta * (tag == self._skipped)
        return True

    def _start_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_text()
        while self._open[-1][0] in _PARAGRAPH_TAGS or self._open[-1][
            0
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        box_index = self._open[-1][1]
        is_layout = tag in _CONTAINER_TAGS or (
            tag in _TABLE_TAGS and not self.boxes[box_index].in_article
        )
        if is_layout or (
            attributes
            and (attributes.get("class") or _is_hidden_or_boilerplate(attributes))
        ):
            box_index = self._add_box(box_index, tag, attributes)
        self.boxes[box_index].headline |= tag == "h1"
        self._open.append((tag, box_index))
        self._open_tags[tag] += 1

    def _add_box(
        self, parent_index: int, tag: str, attributes: dict[str, str | None]
    ) -> int:
        parent = self.boxes[parent_index]
        selector = _NUMBER_PATTERN.sub(
            "", f"{tag}#{attributes.get('id')}.{attributes.get('class')}"
        )
        parent.children.append(selector)
        siblings = self._siblings[parent_index, selector]
        path = _hash(f"{parent.path}/{selector}/{len(siblings)}")
        hint = _get_markup_hint(tag, attributes, parent.in_article)
        self.boxes.append(
            Box(path, parent_index, hint, parent.in_article or hint in (MAIN, ARTICLE))
        )
        if siblings and hint == PLAIN and (tag == "section" or attributes.get("class")):
            self.boxes[-1].hint, siblings[0].hint = PART, siblings[0].hint or PART
        siblings.append(self.boxes[-1])
        return len(self.boxes) - 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            box_index = self._open[-1][1]
            self.blocks.append(
                (
                    box_index,
                    text,
                    min(self._linked, len(text)),
                    (box_index, text) in self._seen,
                )
            )
            self._seen.add((box_index, text))
            self.boxes[box_index].characters += len(text)
            self._in_link = False
        self._text, self._linked = [], 0


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _tokenize_attributes(attributes: dict[str, str | None], *names: str) -> set[str]:
    values = " ".join(attributes.get(name) or "" for name in names)
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(values)}


def _is_hidden_or_boilerplate(attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden or marked as boilerplate by its class or role."""
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return True
    has_class_or_role = "class" in attributes or "role" in attributes
    return has_class_or_role and not _BOILERPLATE_KEYWORDS.isdisjoint(
        _tokenize_attributes(attributes, "class", "role")
    )


def _get_markup_hint(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    tokens = (
        _tokenize_attributes(attributes, "class", "id")
        if tag in _CONTAINER_TAGS | _TABLE_TAGS
        else set()
    )
    is_site_header = "header" in (tag, *tokens) and not (
        in_article or tokens & _ARTICLE_KEYWORDS
    )
    if (
        is_site_header
        or tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_KEYWORDS
        or _is_hidden_or_boilerplate(attributes)
    ):
        return FURNITURE
    return ARTICLE if tag == "article" else PLAIN


def _unflag_content_wrappers(boxes: list[Box]) -> None:
    """Unflag boilerplate boxes that wrap most of the text and the headline or first article."""
    subtree_sizes = [box.characters for box in boxes]
    has_main_content = [box.headline for box in boxes]
    has_main_content[next((i for i, box in enumerate(boxes) if box.in_article), 0)] = (
        True
    )
    total_size = sum(subtree_sizes)
    for i in range(len(boxes) - 1, 0, -1):
        box = boxes[i]
        if (
            box.hint == FURNITURE
            and has_main_content[i]
            and 2 * (subtree_sizes[i] - box.characters) > total_size
        ):
            box.hint = PLAIN
        subtree_sizes[box.parent] += subtree_sizes[i]
        has_main_content[box.parent] |= has_main_content[i]
