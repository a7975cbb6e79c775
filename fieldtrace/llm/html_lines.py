"""Extract text lines from an HTML page and classify each by its enclosing markup."""

from __future__ import annotations

import html
import re
from collections import Counter

# Line roles inferred from the markup: unclassified, article content, or boilerplate.
UNMARKED, ARTICLE, FURNITURE = 0, 1, 2

# Block elements start a new line, void elements have no end tag, item elements are implicitly
# closed by a sibling, and boilerplate elements hold navigation, forms and the like.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section "
    "summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
ITEM_TAGS = frozenset("dd dt li td th".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)

# Words that indicate boilerplate when they start or end a class, id or role.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer menu nav navbar navigation newsletter notice popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
# Words that indicate a class only describes the content, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("category has no tag with without".split())

MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")


def extract_text_lines(page: str) -> list[tuple[str, int]]:
    """Return the text and role of each block in document order, tolerating malformed HTML.

    Decodes character references, collapses whitespace, and skips empty blocks, comments, scripts
    and styles. An unmarked line that contains only links is classified as boilerplate.
    """
    reader = _LineReader()
    tokens = MARKUP_PATTERN.split(page)
    reader.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes)
        if text:
            reader.add_text(text)
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[tuple[str, int]] = []
        self.stack = [("", UNMARKED)]
        self.n_open: Counter[str] = Counter()
        # (text, role, in_link) for each fragment of the current line.
        self.pieces: list[tuple[str, int, bool]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (tag in ITEM_TAGS and self.stack[-1][0] in ITEM_TAGS):
            self.close(tag if tag == "a" else self.stack[-1][0])
        if tag not in VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            self.stack.append(
                (tag, _classify_element(tag, attributes, self.stack[-1][1]))
            )
            self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self.n_open[tag]:
            closed_tag, _ = self.stack.pop()
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, text: str) -> None:
        self.pieces.append(
            (html.unescape(text), self.stack[-1][1], self.n_open["a"] > 0)
        )

    def end_line(self) -> None:
        if not self.pieces:
            return
        pieces, self.pieces = self.pieces, []
        content = [piece for piece in pieces if piece[1] != FURNITURE]
        visible = [(role, in_link) for text, role, in_link in content if text.strip()]
        if any(role == ARTICLE for role, _ in visible):
            role = ARTICLE
        else:
            role = FURNITURE if all(in_link for _, in_link in visible) else UNMARKED
        text = " ".join(
            "".join(piece[0] for piece in (content if visible else pieces)).split()
        )
        if text:
            self.lines.append((text, role))


def _classify_element(tag: str, attributes: str, parent_role: int) -> int:
    if tag in ("html", "body", "main"):
        return ARTICLE if parent_role == ARTICLE else UNMARKED
    if parent_role == FURNITURE or tag in BOILERPLATE_TAGS:
        return FURNITURE
    boundary_words = set()
    for value in ATTRIBUTE_PATTERN.findall(attributes.lower()):
        for name in value.strip("\"'").split():
            words = re.split("[-_]+", name)
            if MODIFIER_WORDS.isdisjoint(words):
                boundary_words.update((words[0], words[-1]))
    # A header inside an article contains the headline, so it is not boilerplate.
    is_page_header = parent_role != ARTICLE and (
        tag == "header" or "header" in boundary_words
    )
    if is_page_header or not BOILERPLATE_WORDS.isdisjoint(boundary_words):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_role
