"""Resolve an element's style from browser defaults, the page's simple CSS rules and its inline ``style``."""

import re
from collections.abc import Iterable

from firstbell.llm.html_tree import BLOCK_TAGS, Element

# Elements whose content is not displayed by a browser with scripts and media enabled.
_HIDDEN_TAGS = """annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
template title video""".split()

_DEFAULT_STYLES = {
    **{tag: {"display": "block"} for tag in BLOCK_TAGS | {"caption", "option"}},
    **{
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("pre", "textarea", "xmp")
    },
    **{tag: {"display": "none"} for tag in _HIDDEN_TAGS},
}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|opacity|text-align|visibility|white-space)\s*:\s*([\w.-]+)\s*(!)?"
)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

# Cascade precedence: !important first, then higher specificity, then later source order.
_SELECTOR_SPECIFICITY = {".": 1, "#": 2}
_INLINE_SPECIFICITY = 3


class Styles:
    """A page's CSS rules that use a single tag, class or id selector. Rules inside ``@media`` are ignored."""

    def __init__(self, style_sheets: Iterable[str]):
        self._rules: dict[str, dict[str, tuple]] = {}
        depth, selectors = 0, ""
        tokens = re.split("([{}])", _COMMENT.sub("", "\n".join(style_sheets)))
        for source_order, (text, brace) in enumerate(zip(tokens[::2], tokens[1::2])):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif brace == "}" and depth == 1:
                for selector in filter(
                    _SIMPLE_SELECTOR.fullmatch, map(str.strip, selectors.split(","))
                ):
                    specificity = _SELECTOR_SPECIFICITY.get(selector[0], 0)
                    rule = self._rules.setdefault(
                        selector if specificity else selector.lower(), {}
                    )
                    for name, declaration in _parse_declarations(
                        text, specificity, source_order
                    ):
                        rule[name] = max(rule.get(name, ()), declaration)
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's non-inherited values for the CSS properties that affect text rendering."""
        tag, attributes, _ = element
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        default_style = (
            {"display": "none"} if is_hidden else _DEFAULT_STYLES.get(tag, {})
        )
        if not self._rules and "style" not in attributes:
            return default_style
        selectors = (
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        )
        declarations = [
            entry
            for selector in selectors
            for entry in self._rules.get(selector, {}).items()
        ]
        declarations += _parse_declarations(
            attributes.get("style", ""), _INLINE_SPECIFICITY, 0
        )
        return default_style | {
            name: declaration[-1] for name, declaration in sorted(declarations)
        }


def _parse_declarations(
    text: str, specificity: int, source_order: int
) -> list[tuple[str, tuple]]:
    """Return each property name with a tuple that sorts by cascade precedence and ends with the value."""
    matches = enumerate(_DECLARATION.findall(text.lower()))
    return [
        (name, (bool(important), specificity, source_order, index, value))
        for index, (name, value, important) in matches
    ]
