"""A lenient HTML parser that reduces a page to block elements and text blocks.

Every node has a ``token``: a hash of its ancestor path and its name or text, which is stable across
pages that share a template. Layout elements also have a ``seat``: a positional hash that
distinguishes same-named siblings by their order, such as the cells of a layout table.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)

# HTML element categories relevant to text extraction.
_BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside body center details dialog div fieldset footer form header hgroup html
    legend main menu nav section summary table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate is detected by tag, and by keywords in the class, id or ARIA role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu menubar modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Modifier classes that describe an element's features, state or topic rather than its role.
_QUALIFIER = re.compile(
    r"(?:category|has|no|tag|with|without)-.*|comments-(?:open|closed)"
)
# Elements beyond this depth still end a text block but are not nested, as in browsers.
_MAX_DEPTH = 256

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
          |(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
          |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|style)\s*=|\bhidden", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/\Z""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class NodeRole(Enum):
    """A node's role, inferred from the markup. In an article's header, only headings are content."""

    CONTENT = "content"
    HEADER = "header"
    FURNITURE = "furniture"
    UNSEEN = "unseen"


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``tag`` is empty. It follows its ``parent`` in the node list.

    ``chars`` is the number of content characters in the node's subtree, excluding link text.
    """

    token: int
    parent: int
    tag: str
    part: NodeRole = NodeRole.CONTENT
    text: str = ""
    chars: int = 0
    seat: int | None = None


def parse_page(source: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, root first. Accepts any string.

    Comments, scripts, styles and the title are dropped. Within a block, character references are
    decoded, and whitespace and line breaks are collapsed to a single space.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(source.removeprefix("\N{BYTE ORDER MARK}"))
    builder.add_text(parts[0])
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    _unmark_layout_wrappers(builder.nodes)
    _mark_comment_articles(builder.nodes)
    _propagate_roles(builder.nodes)
    return builder.nodes


def subtree_totals(nodes: list[Node], values: list) -> list:
    """Sum ``values`` over each node's subtree, including the node itself."""
    totals = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals


def _unescape_html(text: str) -> str:
    """Decode character references, replacing invalid ones that could exceed Python's int digit limit."""
    return html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _classify_element(tag: str, attributes: str) -> tuple[str, NodeRole]:
    """Return an element's name and role. Label digits are dropped, as they identify pages, not roles."""
    name, words, attrs = tag, set(), {}
    if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        name = ".".join([tag, *_NAME_WORD.findall("".join(labels[:1]))])
        # Ignore heading ids that are anchor slugs of the heading text, such as "social-history".
        is_anchor = (
            tag in HEADING_TAGS
            and _tokenize_names(attrs.get("id", "")) - _BOILERPLATE_KEYWORDS
        )
        anchor = attrs["id"] if is_anchor else None
        role_labels = (
            label
            for label in labels
            if label != anchor and not _QUALIFIER.fullmatch(label)
        )
        words = _tokenize_names(" ".join(role_labels))
    if tag in ("html", "body", "main"):
        return tag, NodeRole.CONTENT
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return name, NodeRole.UNSEEN
    if (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        or attrs.get("role") == "search"
    ):
        return name, NodeRole.FURNITURE
    return name, (
        NodeRole.HEADER if tag == "header" or "header" in words else NodeRole.CONTENT
    )


class _TreeBuilder:
    """Builds the node tree from tags and text, recovering from missing or unmatched end tags."""

    def __init__(self):
        self.nodes = [Node(token=0, parent=0, tag="#root", seat=1)]
        self._open, self._open_tags = [0], ["#root"]
        # Stack of open tags for an inline element whose entire content is skipped.
        self._skipped: list[str] = []
        self._pieces: list[str] = []
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._in_link, self._link_chars = False, 0

    def add_text(self, text: str) -> None:
        """Append text to the current block."""
        if not self._skipped:
            self._pieces.append(_unescape_html(text) if "&" in text else text)
            self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        """Handle a start tag."""
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and _SELF_CLOSING.search(attributes)
        ):
            return
        name, role = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS and not self._skipped:
            self._start_block(tag, name, role)
        elif self._skipped or self._is_left_out(role):
            if len(self._skipped) < _MAX_DEPTH:
                self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        """Handle an end tag, closing its element and any open descendants."""
        if tag in self._skipped:
            del self._skipped[_last_index(self._skipped, tag) :]
        elif tag in self._open_tags:
            self._close(_last_index(self._open_tags, tag))
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a node."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    f">{text}",
                    "",
                    text=text,
                    chars=max(len(text) - self._link_chars, 0),
                )
            self._pieces, self._link_chars = [], 0

    def _is_left_out(self, role: NodeRole) -> bool:
        """Check whether to skip an inline element. In prose, a boilerplate class is likely just styling."""
        return (
            role is NodeRole.UNSEEN
            or role is NodeRole.FURNITURE
            and self._open_tags[-1] not in PROSE_TAGS
        )

    def _start_block(self, tag: str, name: str, role: NodeRole) -> None:
        self.end_block()
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._open_tags[-1]) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in implied_end_tags
        ):
            self._close(len(self._open) - 1)
        if len(self._open) < _MAX_DEPTH:
            self._add(
                name,
                tag,
                part=role,
                seat=None if tag in PROSE_TAGS else self._next_seat(name),
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags.append(tag)

    def _close(self, depth: int) -> None:
        self.end_block()
        del self._open[depth:], self._open_tags[depth:], self._skipped[:]
        self._in_link = False

    def _next_seat(self, name: str) -> int:
        sibling_key = self._open[-1], name
        parent = self.nodes[self._open[-1]]
        self._siblings[sibling_key] += 1
        indexed_name = f"{name} {self._siblings[sibling_key]}"
        return (
            xxh3_64_intdigest(indexed_name.encode(), parent.seat or parent.token) >> 1
        )

    def _add(self, name: str, tag: str, **node_fields) -> None:
        parent = self._open[-1]
        token = xxh3_64_intdigest(name.encode(), self.nodes[parent].token) >> 1
        self.nodes.append(Node(token, parent, tag, **node_fields))


def _last_index(tags: list[str], tag: str) -> int:
    return len(tags) - 1 - tags[::-1].index(tag)


def _unmark_layout_wrappers(nodes: list[Node]) -> None:
    """Reclassify forms and containers that are layout wrappers as content, regardless of name.

    A wrapper contains either an ``h1`` or ``main`` element and most of the text, or all of the
    text and a nested content container with an ``h2``.
    """
    char_counts = subtree_totals(nodes, [node.chars for node in nodes])
    landmark_counts = subtree_totals(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    h2_counts = subtree_totals(
        nodes,
        [
            node.tag == "h2" and nodes[node.parent].part is NodeRole.CONTENT
            for node in nodes
        ],
    )
    for node, char_count, landmark_count, h2_count in zip(
        nodes, char_counts, landmark_counts, h2_counts, strict=True
    ):
        if node.part is NodeRole.FURNITURE and (
            node.tag == "form" or node.tag not in _BOILERPLATE_TAGS
        ):
            if (
                landmark_count
                and 2 * char_count > char_counts[0]
                or h2_count
                and char_count == char_counts[0]
            ):
                node.part = NodeRole.CONTENT


def _mark_comment_articles(nodes: list[Node]) -> None:
    """Mark nested articles that follow a paragraph of the enclosing article as boilerplate.

    This is the standard HTML markup for user comments. Containers holding only such comments and
    headings are marked too.
    """
    if sum(node.tag == "article" for node in nodes) < 2:
        return
    h1_counts = subtree_totals(nodes, [node.tag == "h1" for node in nodes])
    article_indices, body_chars, comment_flags = ([0] * len(nodes) for _ in range(3))
    articles_with_body = set()
    for index, node in enumerate(nodes):
        parent_article = article_indices[node.parent]
        is_comment = (
            node.tag == "article"
            and parent_article in articles_with_body
            and not h1_counts[index]
        )
        if is_comment or comment_flags[node.parent]:
            comment_flags[index] = 1
        elif node.part is NodeRole.CONTENT:
            article_indices[index] = index if node.tag == "article" else parent_article
            body_chars[index] = node.chars * (
                nodes[node.parent].tag not in HEADING_TAGS
            )
            if parent_article and node.chars and nodes[node.parent].tag == "p":
                articles_with_body.add(parent_article)
    totals = (
        subtree_totals(nodes, comment_flags),
        subtree_totals(nodes, body_chars),
        h1_counts,
    )
    for node, comment_node_count, body_char_count, h1_count in zip(
        nodes, *totals, strict=True
    ):
        if comment_node_count and not body_char_count and not h1_count:
            node.part = NodeRole.FURNITURE


def _propagate_roles(nodes: list[Node]) -> None:
    """Propagate roles to descendants, then sum content character counts over each subtree."""
    in_article = [False] * len(nodes)
    for index, node in enumerate(nodes):
        parent_role = nodes[node.parent].part
        in_article[index] = in_article[node.parent] or node.tag in ("article", "main")
        if parent_role is not NodeRole.CONTENT and (
            parent_role is not NodeRole.HEADER or node.part is NodeRole.CONTENT
        ):
            node.part = parent_role
        if (
            node.part is NodeRole.HEADER
            and node.tag in HEADING_TAGS
            and in_article[index]
        ):
            node.part = NodeRole.CONTENT
    content_chars = [node.chars * (node.part is NodeRole.CONTENT) for node in nodes]
    for node, char_count in zip(
        nodes, subtree_totals(nodes, content_chars), strict=True
    ):
        node.chars = char_count
