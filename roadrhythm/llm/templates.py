"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina 2003).

A token's *occurrence vector* holds its count on each page of its host. Tokens emitted by the same
template fragment share a vector, so grouping frequent tokens by vector yields *equivalence
classes*. A class is valid on a page if its tokens always appear in the same order and its spans
nest with those of the other classes. The valid classes form the page's template, and the remaining
text fills its slots. The article is the part of the template whose slots contain most of the
host's body text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from roadrhythm.llm.arrays import iter_text_slices
from roadrhythm.llm.columns import sanitize_text
from roadrhythm.llm.markup import (
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
    NodeRole,
    parse_page,
    subtree_totals,
)
from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import Workspace, materialize

MIN_SUPPORT = 0.2
MIN_PAGES = 3
# The article search descends into an element that exceeds this fraction of its parent's weight.
_DOMINANCE_THRESHOLD = 0.5
# A lower threshold applies to an element indicated by the markup or the headline.
_HINTED_SHARE = 0.25
# Link density above which a block is a menu, unless it is in a paragraph, heading or <article>.
_MENU_LINK_SHARE = 0.7
_SLICE_BYTES = 4 << 20
_TOKEN_METRICS = ("pages", "occurrences", "vector", "chars")


def url_host(url: Column | str = "url") -> Column:
    """Extract a URL's lowercase host without user info or port, or an empty string if absent."""
    pattern = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1))


def infer_templates(
    pages: DataFrame, min_support: float = MIN_SUPPORT, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Infer the equivalence ``classes`` for each ``host`` in ``pages`` (``url``, ``html``).

    A class must occur on at least ``min_pages`` pages and a ``min_support`` fraction of the host's
    pages. It must also include an element token, so a sentence shared by many articles is not
    mistaken for a template. A host's template size is therefore bounded by its mean tokens per page
    divided by ``min_support``, regardless of its page count.

    Each occurrence vector is fingerprinted by its dot product with the page hashes. This sum can be
    partially aggregated within each partition, so no task needs all of a host's pages.
    """
    schema = f"host string, token long, is_element boolean, {' long, '.join(_TOKEN_METRICS)} long"
    token_stats = (
        pages.select(url_host().alias("host"), sanitize_text("html").alias("html"))
        .mapInArrow(_aggregate_token_metrics, schema)
        .groupBy("host", "token", "is_element")
        .agg(*(F.sum(metric).alias(metric) for metric in _TOKEN_METRICS))
    )
    with Workspace(pages.sparkSession) as workspace:
        token_stats = workspace.save(token_stats.filter(F.col("pages") >= min_pages))
        # Every page has exactly one root (token 0), so its count is the host's page count.
        page_counts = token_stats.filter("token = 0").selectExpr(
            "host", "pages AS host_pages"
        )
        member = F.struct(
            "token", (F.col("chars") / F.col("occurrences")).alias("mean_chars")
        )
        classes = (
            join_lookup(token_stats, page_counts, ["host"], ["token"])
            .filter(F.col("pages") >= min_support * F.col("host_pages"))
            .groupBy("host", "pages", "occurrences", "vector")
            .agg(
                F.collect_list(member).alias("members"),
                F.max("is_element").alias("has_element"),
            )
            .filter("has_element")
        )
        # Sort the outermost classes first: those on the most pages, with the fewest occurrences.
        sort_key = F.struct(-F.col("pages"), "occurrences", "vector", "members")
        sorted_classes = F.sort_array(F.collect_list(sort_key))["members"].alias(
            "classes"
        )
        return materialize(classes.groupBy("host").agg(sorted_classes))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article text from ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``, which holds the article's blocks in page order, one
    per line. Slots marked up as menus, ads, comments or similar boilerplate are excluded.
    ``templates`` can be reused from an earlier crawl.

    Null or empty pages and pages without an article yield empty text. If a host has too few pages
    for a template, or its pages all have the same content, only the markup is used. Null URLs are
    grouped as one host, and duplicate rows are preserved. If two candidate containers tie on
    weight, the text of both is kept.
    """
    templates = infer_templates(pages) if templates is None else templates
    html_col = sanitize_text("html").alias("html")
    pages_with_host = pages.select("page_id", "url", url_host().alias("host"), html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[span] for span in iter_text_slices(batch["html"], _SLICE_BYTES)
            ):
                hosts = rows["host"].to_pylist()
                row_by_host = {host: row for row, host in enumerate(hosts)}
                template_by_host = {
                    h: Template.of(rows["classes"][row])
                    for h, row in row_by_host.items()
                }
                texts = [
                    main_text(parse_page(html), template_by_host[host])
                    for host, html in zip(hosts, rows["html"].to_pylist(), strict=True)
                ]
                yield rows.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts)
                )

    schema = pages_with_host.selectExpr("page_id", "url", "html AS text").schema
    return join_lookup(
        pages_with_host, templates, ["host"], ["page_id"], "left"
    ).mapInArrow(extract, schema)


def _aggregate_token_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of `_TOKEN_METRICS` per host and token for each slice of pages."""
    for batch in batches:
        for rows in (
            batch[span] for span in iter_text_slices(batch["html"], _SLICE_BYTES)
        ):
            page_counts, occurrences, fingerprints, char_counts = metrics = [
                Counter() for _ in _TOKEN_METRICS
            ]
            for host, html in zip(*rows.to_pydict().values(), strict=True):
                # A 24-bit hash keeps the sums exact for up to half a trillion occurrences.
                page_hash = xxh32_intdigest(html.encode()) >> 8
                nodes = parse_page(html)
                positioned_nodes = [node for node in nodes if node.seat]
                keys = [(host, node.token, bool(node.tag)) for node in nodes]
                keys += [(host, node.seat, True) for node in positioned_nodes]
                page_counts.update(set(keys))
                occurrences.update(keys)
                for key, node in zip(keys, nodes + positioned_nodes, strict=True):
                    fingerprints[key] += page_hash
                    char_counts[key] += node.chars
            sums = ([metric[key] for key in page_counts] for metric in metrics)
            columns = [*map(list, zip(*page_counts, strict=True)), *sums]
            yield pa.record_batch(
                columns, ["host", "token", "is_element", *_TOKEN_METRICS]
            )


@dataclass(frozen=True)
class Template:
    """Each frequent token's class id (numbered outermost first) and mean content length."""

    class_of: dict[int, int]
    mean_chars: dict[int, float]

    @classmethod
    def of(cls, classes: pa.ListScalar) -> "Template":
        """Build a template from a host's `infer_templates` row. Null yields an empty template."""
        members = [
            (class_id, member)
            for class_id, group in enumerate(classes.as_py() or [])
            for member in group
        ]
        return cls(
            {member["token"]: class_id for class_id, member in members},
            {member["token"]: member["mean_chars"] for _, member in members},
        )

    def outermost(self) -> "Template":
        """Return a template with only the root's class, which occurs once on every page."""
        return Template(
            {token: 0 for token, class_id in self.class_of.items() if class_id == 0},
            self.mean_chars,
        )

    def match(self, nodes: list[Node]) -> list[bool]:
        """Flag nodes whose class is consistently ordered on the page and nests in outer classes."""
        indices_by_class = defaultdict(list)
        for index, node in enumerate(nodes):
            if node.token in self.class_of:
                indices_by_class[self.class_of[node.token]].append(index)
        matched = [False] * len(nodes)
        for _, indices in sorted(indices_by_class.items()):
            tokens = [nodes[index].token for index in indices]
            size = len(set(tokens))
            is_ordered = tokens == tokens[:size] * (len(tokens) // size)
            spans = zip(indices[::size], indices[size - 1 :: size], strict=False)
            if is_ordered and not any(
                any(matched[first:last]) for first, last in spans
            ):
                for index in indices:
                    matched[index] = True
        return matched


def main_text(nodes: list[Node], template: Template) -> str:
    """Return the non-template text of a page's article, one block per line."""
    matched = template.match(nodes)
    node_matches = list(zip(nodes, matched, strict=True))
    template_chars = subtree_totals(
        nodes,
        [
            node.chars * (is_template and not node.tag)
            for node, is_template in node_matches
        ],
    )
    weights = [
        max(
            template.mean_chars.get(node.seat, node.chars) - static_chars,
            node.chars > static_chars,
        )
        for node, static_chars in zip(nodes, template_chars, strict=True)
    ]
    candidates = [
        index
        for index, node in enumerate(nodes)
        if node.tag == "article" and node.chars
    ]
    if template_chars[0] and all(
        nodes[index].chars == template_chars[index] for index in candidates or [0]
    ):
        # All slots are empty, so the apparent template may just be duplicates of one article.
        if any(template.class_of.values()):
            return main_text(nodes, template.outermost())
        if candidates or weights[0] < 1:
            return main_text(nodes, Template({}, {}))

    # Prefer candidates with a headline, since a comment or teaser can outweigh a short article.
    headline_chars = subtree_totals(
        nodes, [node.chars * (node.tag == "h1") for node in nodes]
    )
    with_headline = [
        n
        for n in candidates
        if 0 < headline_chars[n] < nodes[n].chars - template_chars[n]
    ]
    article_index = max(with_headline or candidates, key=weights.__getitem__, default=0)
    is_low_weight = weights[article_index] < _HINTED_SHARE * weights[0]
    if (
        not candidates
        or is_low_weight
        and _find_headline(nodes, article_index) <= article_index
    ):
        article_index = _find_main_container(nodes, weights, template)
    in_article = [False] * len(nodes)
    in_article[article_index] = in_article[_find_headline(nodes, article_index)] = True
    blocks = []
    for index, (node, is_template) in enumerate(node_matches):
        in_article[index] |= in_article[node.parent]
        if (
            in_article[index]
            and node.text
            and node.part is NodeRole.CONTENT
            and not is_template
        ):
            if nodes[article_index].tag == "article" or not _is_menu(
                node, nodes[node.parent]
            ):
                blocks.append(node.text)
    return "\n".join(blocks)


def _is_menu(block: Node, parent: Node) -> bool:
    is_link_dense = block.chars < (1 - _MENU_LINK_SHARE) * len(block.text)
    return is_link_dense and parent.tag != "p" and parent.tag not in HEADING_TAGS


def _find_main_container(
    nodes: list[Node], weights: list[float], template: Template
) -> int:
    """Return the main content node's index when ``<article>`` tags are absent or only wrap teasers.

    A list of similar records, such as comments, is weighted as a single record. The search does not
    descend into a container that is a repeated sibling or is adjacent to body text.
    """
    children, weights = defaultdict(list), list(weights)

    def is_container(index: int) -> bool:
        return nodes[index].tag not in PROSE_TAGS and any(
            nodes[n].tag for n in children[index]
        )

    def is_repeated(index: int) -> bool:
        """Check for same-token siblings, excluding fixed layouts (all in their parent's class)."""
        parent = nodes[index].parent
        siblings = [n for n in children[parent] if nodes[n].token == nodes[index].token]
        classes = {
            template.class_of.get(nodes[n].seat, -n - 1) for n in [parent, *siblings]
        }
        return len(siblings) > 1 and (len(classes) > 1 or nodes[index].tag == "section")

    headline_weights = subtree_totals(
        nodes, [w * (n.tag == "h1") for n, w in zip(nodes, weights)]
    )
    for index in range(len(nodes) - 1, 0, -1):
        child_indices = children[index]
        if len({nodes[child].token for child in child_indices}) == 1 and all(
            map(is_container, child_indices)
        ):
            if not headline_weights[index]:
                weights[index] = max(weights[child] for child in child_indices)
        if nodes[index].chars and weights[index] >= 1:
            children[nodes[index].parent].append(index)

    article_index = next(
        (i for i, node in enumerate(nodes) if node.tag == "main" and node.chars), 0
    )
    while (child_indices := children[article_index]) and all(
        nodes[child].tag not in ("", "p") for child in child_indices
    ):
        with_headline = [
            child
            for child in child_indices
            if 1 <= headline_weights[child] < weights[child] / 2
        ]
        best = max(with_headline or child_indices, key=weights.__getitem__)
        weight_ratio = weights[best] / sum(weights[child] for child in child_indices)
        is_hinted = (
            with_headline
            and weight_ratio > _HINTED_SHARE
            and nodes[best].tag != "section"
        )
        if (
            not is_container(best)
            and len(child_indices) > 1
            and any(nodes[n].tag in PROSE_TAGS for n in child_indices)
        ):
            break
        if (
            nodes[best].tag in PROSE_TAGS
            or not is_hinted
            and (is_repeated(best) or weight_ratio <= _DOMINANCE_THRESHOLD)
        ):
            break
        article_index = best
    return article_index


def _find_headline(nodes: list[Node], article_index: int) -> int:
    """Return the index of the last ``<h1>`` in or before the article, else ``article_index``."""
    headline_index = article_index
    for index, node in enumerate(nodes):
        if index > article_index and node.parent < article_index:
            break
        if node.tag == "h1" and node.chars:
            headline_index = index
    return headline_index
