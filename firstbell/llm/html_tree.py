"""Parse a page into an element tree, inferring the optional tags that HTML allows. Parsing accepts any input."""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Element categories, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("caption colgroup tbody tfoot thead".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main nav p pre search section summary table xmp""".split()
    )
)

_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr"}
_SCOPE_TAGS = ("caption", "object", "table", "td", "template", "th")

# Start tag -> (tags it implicitly closes, scope boundaries). An open boundary nested in the element prevents closing.
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LIST_TAGS, *_SCOPE_TAGS)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby", *_SCOPE_TAGS))),
    **{
        tag: ((tag,), ("select", *_SCOPE_TAGS))
        for tag in ("a", "button", "optgroup", "option")
    },
}

# Closing delimiters are optional, so unterminated markup consumes the rest of the page instead of backtracking.
_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list[Element | str]


class HtmlTree:
    """A parsed page: its ``root`` element, its optional ``title`` and the text of its ``style_sheets``."""

    def __init__(self, html: str):
        self.root = Element("", {}, [])
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = {}

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attribute_text = markup.groups()
            if tag and closing_slash:
                self._end_tag(tag.lower())
            elif (
                tag
                and self._start_tag(tag := tag.lower(), attribute_text)
                and tag in RAW_TEXT_TAGS
            ):
                end_match = _RAW_TEXT_ENDS[tag].search(html, position)
                self._add_raw_text(
                    html[position : end_match.start() if end_match else None]
                )
                position = end_match.end() if end_match else len(html)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(unescape(text))

    def _add_raw_text(self, text: str) -> None:
        element = self._open[-1]
        if element.tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.style_sheets.append(text)
        elif (
            element.tag == "title" and self.title is None and "svg" not in self._depths
        ):
            self.title = " ".join(unescape(text).split())
        elif element.tag in ("textarea", "xmp"):
            element.children.append(text if element.tag == "xmp" else unescape(text))
        self._close_from(len(self._open) - 1)

    def _start_tag(self, tag: str, attribute_text: str) -> bool:
        """Add an element and return whether it stays open. ``head`` is skipped, as its valid content is never shown."""
        if tag == "head" or tag in _TABLE_PART_TAGS and not self._enter_table_part(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), ("button", *_SCOPE_TAGS))
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)

        # Reverse the matches so that the first occurrence of a duplicate attribute takes precedence.
        attribute_matches = reversed(_ATTRIBUTE.findall(attribute_text))
        self._push(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        if (
            tag in VOID_TAGS
            or attribute_text.endswith("/")
            and self._innermost(("math", "svg"))
        ):
            self._close_from(len(self._open) - 1)
            return False
        return True

    def _enter_table_part(self, tag: str) -> bool:
        """Close elements up to the tag's parent row, row group or table. Return False if no table is open."""
        table_depth = self._innermost(("table",))
        if not table_depth:
            return False
        parent_tags = (
            ()
            if tag in ROW_GROUP_TAGS
            else ("tbody", "tfoot", "thead", *(["tr"] if tag in CELL_TAGS else []))
        )
        self._close_from(
            max(table_depth, self._innermost(("template", *parent_tags))) + 1
        )
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push("tr", {})
        return True

    def _end_tag(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag in _TABLE_PART_TAGS or tag in ("table", "template"):
            self._close((tag,), () if tag == "template" else ("table", "template"))
        elif tag == "p":
            if not self._close(("p",), _SCOPE_TAGS):
                self._open[-1].children.append(Element("p", {}, []))
        elif tag in BLOCK_TAGS or tag in ("a", "button", "object"):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                (*LIST_TAGS, *_SCOPE_TAGS) if tag == "li" else _SCOPE_TAGS,
            )
        elif tag == "br":
            self._start_tag(tag, "")
        else:
            self._close((tag,), (*BLOCK_TAGS, *_SCOPE_TAGS))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, [])
        self._open[-1].children.append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth >= self._innermost(boundary_tags)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
