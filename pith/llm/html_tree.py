"""An HTML tree builder that infers omitted optional tags."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements nested deeper than this become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 128


def tag_set(names: str) -> frozenset[str]:
    """Build a set from whitespace-separated tag names."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCKS = (
    HEADINGS
    | LISTS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre section summary table"
    )
)
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
# Closing a formatting element does not close block elements opened inside it.
_FORMATTING_TAGS = tag_set(
    "a b big code em font i nobr s small span strike strong tt u"
)
# Head content is not rendered wherever it appears, so these three tags need no nodes.
_DOCUMENT_TAGS = tag_set("body head html")

# Scope boundaries: a search up the stack of open elements stops at these tags.
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELLS | tag_set("caption object")

# Each rule is (start tags, open elements they implicitly close, scope boundaries).
_IMPLIED_END_TAG_RULES = [
    (tag_set("li"), tag_set("li"), _DEFAULT_SCOPE | LISTS),
    (tag_set("dd dt"), tag_set("dd dt"), _DEFAULT_SCOPE | tag_set("dl")),
    (BLOCKS, tag_set("p"), _DEFAULT_SCOPE | tag_set("button")),
    (HEADINGS, HEADINGS, _DEFAULT_SCOPE | BLOCKS),
    (tag_set("a"), tag_set("a"), _DEFAULT_SCOPE | BLOCKS),
    (tag_set("optgroup option"), tag_set("option"), _DEFAULT_SCOPE | tag_set("select")),
    (tag_set("rp rt"), tag_set("rp rt"), _DEFAULT_SCOPE | tag_set("ruby")),
    (_TABLE_PARTS, CELLS | tag_set("caption colgroup"), _TABLE_SCOPE),
    (_TABLE_PARTS - CELLS, tag_set("tr"), _TABLE_SCOPE),
    (ROW_GROUPS | tag_set("caption"), ROW_GROUPS, _TABLE_SCOPE),
]

# Eight digits already exceed the Unicode range, and thousands would fail integer conversion.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element with its attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, str]:
    """Parse any string as HTML and return its body element and concatenated style sheets."""
    builder = _TreeBuilder()
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.body, "".join(builder.styles)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.body, self.styles = Element("body"), []
        self._open = [self.body]

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS or (
            tag in _TABLE_PARTS and not self._find({"table"}, _TABLE_SCOPE)
        ):
            return
        for start_tags, tags_to_close, scope in _IMPLIED_END_TAG_RULES:
            if tag in start_tags and (depth := self._find(tags_to_close, scope)):
                del self._open[depth:]
        if tag in CELLS and not self._find({"tr"}, _TABLE_SCOPE):
            self.handle_starttag("tr", [])
        if tag in _TABLE_PARTS:
            del self._open[self._find(ROW_GROUPS | {"table", "tr"}, _TABLE_SCOPE) + 1 :]
        del self._open[MAX_DEPTH:]
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in BLOCKS and tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        depth = self._find(
            {tag},
            _TABLE_SCOPE if tag in _TABLE_PARTS or tag == "table" else _DEFAULT_SCOPE,
        )
        if not depth:
            if tag in ("br", "p"):
                self._open[-1].children.append(Element(tag))
        elif tag in _FORMATTING_TAGS and any(
            element.tag in BLOCKS for element in self._open[depth:]
        ):
            del self._open[depth]
        else:
            del self._open[depth:]

    def handle_data(self, data):
        parent = self._open[-1]
        if parent.tag != "style":
            parent.children.append(data)
        elif parent.attributes.get("media", "all").lower() in ("", "all", "screen"):
            if not self._find({"noscript", "template"}, ()):
                self.styles.append(data)

    def _find(self, target_tags, scope) -> int:
        """Return the depth of the innermost matching open element in scope, or 0 if none exists."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in target_tags:
                return depth
            if self._open[depth].tag in scope:
                break
        return 0
