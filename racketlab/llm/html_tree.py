"""Lenient HTML parser that builds an element tree and flags boilerplate based on tags and attributes."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video select textarea".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
) | {TEXT}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and ARIA roles that explicitly mark non-article content.
BOILERPLATE_TAGS = frozenset("nav menu aside footer button dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert alertdialog".split()
)
# Class and id heuristics: keywords for likely boilerplate, keywords for user comments, and exact names for articles.
UNLIKELY_CANDIDATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer copyright "
    "sidebar aside widget related recommended share sharing social "
    "notice cookie cookies consent gdpr newsletter subscribe signup popup modal "
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored".split()
)
COMMENT_KEYWORDS = frozenset("comment comments reply replies disqus".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TAG_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
OVERLONG_CHAR_REF_PATTERN = re.compile(
    r"&#[0-9]{100,};?"
)  # Python's int() rejects strings with thousands of digits.


@dataclass(slots=True)
class Node:
    """An element or text node. Nodes are indexed in document order; ``end`` is the subtree's exclusive end index."""

    tag: str
    parent: int
    end: int
    text: str = ""
    in_link: bool = False
    in_code: bool = False
    is_unseen: bool = False
    is_boilerplate: bool = False
    is_suspect: bool = False
    is_header: bool = False


def parse_html(html: str) -> list[Node]:
    """Parse HTML into a list of nodes, body first. Tolerates missing and unmatched end tags at any depth."""
    truncated_tag = TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    html = html[: truncated_tag.start()] if truncated_tag else html
    builder = _TreeBuilder()
    # Browsers treat "<![...]>" as a comment. Rewrite it so Python's parser does the same instead of raising.
    builder.feed(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html).replace("<![", "<! ["))
    builder.close()
    for node_index in builder.open:
        builder.nodes[node_index].end = len(builder.nodes)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0, end=1)]
        self.open = [0]
        self.open_blocks = ["body"]
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        elif (
            tag not in INLINE_TAGS
            and tag not in VOID_TAGS
            and tag not in NON_CONTENT_TAGS
            and tag != "button"
        ):
            while self.open_blocks[-1] == "p" or self.open_blocks[
                -1
            ] in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.open_blocks[-1])
        node = self._append(tag)
        node.is_unseen |= tag in NON_CONTENT_TAGS
        node.in_code |= tag in ("pre", "code")
        node.is_boilerplate, node.is_suspect, node.is_header = (
            tag in BOILERPLATE_TAGS,
            tag == "form",
            tag == "header",
        )
        if attrs:
            _classify_by_attributes(node, {name: value or "" for name, value in attrs})
        if tag not in VOID_TAGS:
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
            if tag not in INLINE_TAGS:
                self.open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS and self.nodes[self.open[-1]].tag not in INLINE_TAGS:
            return  # A misnested inline end tag, such as </b> or </a>, must not close blocks opened inside it.
        remaining_open = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining_open, 0):
            node = self.nodes[self.open.pop()]
            node.end = len(self.nodes)
            self.open_tags[node.tag] -= 1
            if node.tag not in INLINE_TAGS:
                self.open_blocks.pop()

    def handle_data(self, data: str) -> None:
        if not self.nodes[self.open[-1]].is_unseen:
            self._append(TEXT).text = data

    def _append(self, tag: str) -> Node:
        parent = self.nodes[self.open[-1]]
        node = Node(
            tag,
            self.open[-1],
            len(self.nodes) + 1,
            "",
            parent.in_link,
            parent.in_code,
            parent.is_unseen,
        )
        self.nodes.append(node)
        return node


def _classify_by_attributes(node: Node, attributes: dict[str, str]) -> None:
    node.in_link |= node.tag == "a" and "href" in attributes
    node.is_unseen |= "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    node.is_boilerplate |= attributes.get("role") in BOILERPLATE_ROLES
    if node.in_code:
        return  # Inside code, class names are syntax highlighting token types.
    names = f"{attributes.get('class', '')} {attributes.get('id', '') if node.tag not in HEADING_TAGS else ''}"
    tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(names)}
    full_names = set(names.lower().split())
    # Comments are as text-dense as articles, so detect them by name. "post comments-open" is still an article.
    describes_article = bool(
        full_names & ARTICLE_NAMES or tokens & {"has", "with", "no"}
    )
    node.is_boilerplate |= bool(
        COMMENT_KEYWORDS & (full_names if describes_article else tokens)
    )
    node.is_suspect |= bool(tokens & UNLIKELY_CANDIDATE_KEYWORDS)
    node.is_header |= "header" in tokens and not (
        describes_article and "header" not in full_names
    )
