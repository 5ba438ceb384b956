"""Parse an HTML page into text blocks, each with its tag path from the root, and compute per-path statistics."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level elements hold either prose or page layout. All other elements are inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd pre blockquote figure figcaption summary table caption thead tbody tfoot tr td th".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center details address fieldset header footer nav aside form dialog".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Inline elements whose text is not part of the surrounding sentence.
CONTROL_TAGS = frozenset("button select label svg template audio video".split())
# Elements, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("header footer nav aside form dialog".split())
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    header masthead banner topbar footer contentinfo copyright disclaimer
    sidebar aside complementary widget byline
    cookie cookies consent gdpr notice dialog modal popup newsletter subscribe signup login
    ad ads advert adverts advertisement promo sponsor sponsored
    comment comments replies""".split()
)
# Words that indicate boilerplate about as often as they name the topic of an article section.
AMBIGUOUS_WORDS = frozenset(
    """search foot legal side related recommended tags meta share sharing social alert advertising
    reply discussion""".split()
)
# Words that indicate main content.
CONTENT_WORDS = frozenset("article body content entry main post story".split())

# Boilerplate penalties ("doubt"): the number of times a path's score is halved. A penalty alone never excludes a path.
FULL_DOUBT = 6.0
SLIGHT_DOUBT = 0.25
MAX_DOUBT = 8.0

_BLOCK_STATS_SCHEMA = (
    "struct<n_blocks: int, n_chars: bigint, n_link_chars: bigint, n_marks: bigint>"
)
PAGE_SCHEMA = f"""blocks array<struct<path: int, text: string>>, paths array<struct<
    kind: string, container: int, n_elements: int, emphasis: double, own: {_BLOCK_STATS_SCHEMA}, pooled: {_BLOCK_STATS_SCHEMA}>>"""

# Matches non-rendered markup, or a tag as (slash, name, attributes). Unterminated markup runs to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(script|style|title|textarea|noscript|iframe)[\s>].*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Truncate to eight digits, which already exceeds the maximum code point. int() raises on thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" or "entry-header" describe content rather than boilerplate.
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?:entry|post|article|story)[-_]*header"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = ".,;:!?。，；！？"
# Maps a start tag to the open elements that it implicitly closes.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}


@dataclass(eq=False)
class _Path:
    """All elements of a page with the same path of tags and classes. Text statistics roll up into ``container``."""

    number: int
    tag: str
    parent: "_Path | None"
    doubt: float
    container: "_Path | None" = None
    article: "_Path | None" = None
    n_elements: int = 0
    holds_main: bool = False
    has_headline: bool = False
    own: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    pooled: list[int] = field(default_factory=lambda: [0, 0, 0, 0])


class _Element(NamedTuple):
    tag: str
    path: _Path
    is_hidden: bool


def parse_page(html: str) -> dict:
    """Parse HTML into a dict matching ``PAGE_SCHEMA``. Malformed markup is parsed best-effort and never raises.

    A path's ``emphasis`` is its bonus for main-content markup or the headline, minus its boilerplate penalty.
    """
    parser, parts = _PageParser(), _MARKUP_PATTERN.split(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html)
    )
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._paths: dict[tuple, _Path] = {}
        self._stack = [_Element("", self._path(None, "body", "", 0), False)]
        self._open: Counter[str] = Counter()
        self._blocks: list[tuple[_Path, str]] = []
        self._texts: list[str] = []
        self._n_link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._texts.append(unescape(text))
            self._n_link_chars += len(self._texts[-1].strip()) if self._open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        classes, penalty, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", 0, False)
        )
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            while (
                current_tag := self._stack[-1].path.tag
            ) == "p" or current_tag in _CLOSED_BY.get(tag, ()):
                self.close(current_tag)
            if tag in ("html", "body", "main") or (
                tag == "header" and (self._open["article"] or self._open["main"])
            ):
                penalty = 0
            elif tag in BOILERPLATE_TAGS:
                penalty = FULL_DOUBT
            path = self._path(self._stack[-1].path, tag, classes, penalty)
            path.n_elements += 1
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            path = self._stack[-1].path
            is_hidden = is_hidden or tag in CONTROL_TAGS
        self._stack.append(_Element(tag, path, is_hidden or self._stack[-1].is_hidden))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            if self._stack[-1].path is not self._stack[-2].path:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1

    def finish(self) -> dict:
        """Flush the last block and return the page's blocks and paths.

        Descendants inherit a path's boilerplate penalty. The penalty is ignored if the path wraps the headline or
        ``<main>`` and contains most of the page's text.
        """
        self._end_block()
        n_chars: Counter[_Path | None] = Counter()
        for path in reversed(self._paths.values()):
            n_chars[path] += path.own[1]
            n_chars[path.parent] += n_chars[path]
        penalties = {None: 0.0}
        bonuses = {None: 0}
        paths = []
        for path in self._paths.values():
            wraps_page = path.holds_main and 2 * n_chars[path] > n_chars[None]
            penalties[path] = min(
                penalties[path.parent] + path.doubt * (not wraps_page), MAX_DOUBT
            )
            is_main_content = path.tag == "main" or (
                path.tag == "article" and not path.parent.article
            )
            bonuses[path] = (
                bonuses[path.parent] + 2 * is_main_content + path.has_headline
            )
            kind = (
                "heading"
                if path.tag in HEADING_TAGS
                else "prose" if path.tag in PROSE_TAGS else "box"
            )
            stats = tuple(path.own), tuple(path.pooled)
            paths.append(
                (
                    kind,
                    path.container.number,
                    path.n_elements,
                    bonuses[path] - penalties[path],
                    *stats,
                )
            )
        return {
            "blocks": [(path.number, text) for path, text in self._blocks],
            "paths": paths,
        }

    def _path(
        self, parent: _Path | None, tag: str, classes: str, penalty: float
    ) -> _Path:
        key = (parent, tag, classes, penalty)
        if key not in self._paths:
            path = self._paths[key] = _Path(len(self._paths), tag, parent, penalty)
            path.article = path if tag == "article" else parent and parent.article
            path.container = path
            if tag in PROSE_TAGS:
                # Treat a table cell with nested blocks as a layout container.
                path.container = path.article or (
                    parent if parent.tag == "td" else parent.container
                )
            path.container.has_headline |= tag == "h1"
            while tag in ("h1", "main") and parent and not parent.holds_main:
                parent.holds_main, parent = True, parent.parent
        return self._paths[key]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            path = self._stack[-1].path
            n_link_chars = 0 if path.tag == "h1" else min(self._n_link_chars, len(text))
            if 2 * n_link_chars > len(text) and path.tag != "p":
                path = self._path(path, "a", "", 0)
            for i, count in enumerate(
                (1, len(text), n_link_chars, sum(map(text.count, _PUNCTUATION)))
            ):
                path.own[i] += count
                path.container.pooled[i] += count
            self._blocks.append((path, text))
        self._texts, self._n_link_chars = [], 0


def _boilerplate_score(names: list[str]) -> float:
    """Compute a penalty from the highest fraction of boilerplate words in any name.

    Ambiguous words incur a small minimum penalty. Returns 0 if any name consists only of content words.
    """
    word_sets = [
        set(tokens)
        for name in names
        if (tokens := [word.lower() for word in _NAME_WORD_PATTERN.findall(name)])
    ]
    if not word_sets or any(words <= CONTENT_WORDS for words in word_sets):
        return 0
    is_ambiguous = any(words & AMBIGUOUS_WORDS for words in word_sets)
    return max(
        SLIGHT_DOUBT * is_ambiguous,
        *[
            FULL_DOUBT * len(words & BOILERPLATE_WORDS) / len(words)
            for words in word_sets
        ],
    )


def _parse_attributes(attributes: str) -> tuple[str, float, bool]:
    """Return an element's classes, its boilerplate penalty, and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _DESCRIPTIVE_NAME_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    # Strip digits so that numbered ids such as "p1" and "p2" map to the same path.
    return (
        values.get("class") or re.sub("[0-9]+", "", values.get("id", "")),
        _boilerplate_score(names.split()),
        is_hidden,
    )
